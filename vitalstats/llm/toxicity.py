"""Score texts for toxicity by their nearest labelled examples.

A bounded sample of labelled texts, toxic and clean, is kept as TF-IDF vectors
over all their words and word beginnings.  Terms that occur more often in toxic
examples than in clean ones weigh more (relevance frequency), as a few insults
would otherwise drown in the rest of a text, but no term is left out.  An inverted
index in blocks, with the highest weight of each term in a block, finds the examples
with the highest cosine similarity and passes over blocks that cannot hold
one of them.  The nearest ones vote with their similarity, and are returned as evidence.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache, cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstats.llm.storing import stored

EXAMPLES = 12_000
NEIGHBOURS = 15
THRESHOLD = 0.7
PRIOR_WEIGHT = 0.5
BEGINNING_WEIGHT = 0.5
COMMON = 16
BLOCK = 256
ROUNDING = 1e-5
BATCH = 256

WORD = re.compile(r"\w+")
BEGINNINGS = range(4, 9)


@cache
def _factors(count: int) -> np.ndarray:
    """Odd factors by which letters at different places of a word differ."""
    return np.cumprod(np.full(count, 0x9E3779B97F4A7C15, np.uint64))


def count_terms(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes of a text's terms, and how often each occurs.

    Terms are the lower-case words and their beginnings of 4 to 8 letters.  Hashes
    of words are even, and those of beginnings odd."""
    words = WORD.findall((text or "").lower())
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    length = np.fromiter(map(len, words), np.int64, len(words))
    start = np.cumsum(length) - length
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    place = np.arange(len(letters)) - np.repeat(start, length)
    # Sums over all letters so far give the hash of any word and beginning as a difference.
    sums = np.append(np.uint64(0), np.cumsum(letters * _factors(1 << int(length.max()).bit_length())[place]))
    parts = [sums[start + length] - sums[start]]
    for letters_in in BEGINNINGS:
        longer = start[length > letters_in]
        parts.append(sums[longer + letters_in] - sums[longer])
    hashes = np.concatenate(parts)
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xFF51AFD7ED558CCD)
    hashes = (hashes ^ hashes >> np.uint64(32)) & ~np.uint64(1)
    hashes[len(words):] |= np.uint64(1)
    return np.unique(hashes, return_counts=True)


def similar_together(vectors: np.ndarray, groups: int = 16, rounds: int = 5) -> np.ndarray:
    """An order of the columns that puts those with a similar direction side by side."""
    if not vectors.size:
        return np.arange(vectors.shape[1])
    centres = vectors[:, np.linspace(0, vectors.shape[1] - 1, groups).astype(int)]
    for _ in range(rounds):
        group = (centres.T @ vectors).argmax(axis=0)
        centres = np.column_stack([vectors[:, group == g].sum(axis=1) for g in range(groups)])
        centres /= np.maximum(np.sqrt((centres ** 2).sum(axis=0)), 1e-9)
    return np.argsort(group, kind="stable")


class ExampleIndex:
    """Labelled examples as an inverted index.

    ``examples`` has (id, label, hashes of terms, their counts) for each."""

    def __init__(self, examples: Iterable[tuple[int, int, np.ndarray, np.ndarray]], neighbours: int = NEIGHBOURS) -> None:
        self.neighbours = neighbours
        ids, labels, sizes, hashes, counts = [], [], [], bytearray(), bytearray()
        for doc, toxic, found, times in examples:
            ids.append(doc)
            labels.append(toxic)
            sizes.append(len(found))
            hashes += found.data
            counts += times.astype(np.int32).data
        total = len(ids)
        self.ids, self.labels, sizes = np.array(ids, np.int64), np.array(labels, float), np.array(sizes, np.int64)
        self.prior = self.labels.mean() if total else 0.0
        self.wordless = self.labels[sizes == 0].mean() if (sizes == 0).any() else 0.0

        # Everything is kept in the order of the terms, and in small types: there are millions of postings.
        order = np.argsort(np.frombuffer(hashes, np.uint64))
        found = np.frombuffer(hashes, np.uint64)[order]
        self.starts = np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(found)])
        self.terms = found[self.starts]
        self.frequency = np.diff(self.starts, append=len(found))
        del found, hashes
        self.holders = np.repeat(np.arange(total, dtype=np.min_scalar_type(total)), sizes)[order]
        # Few different counts occur, so a posting has the place of its count in ``levels``.
        times = np.frombuffer(counts, np.int32)
        different = np.unique(times)
        self.levels = 1 + np.log(different, dtype=np.float32)
        place = np.zeros(different.max(initial=0) + 1, np.min_scalar_type(len(different)))
        place[different] = np.arange(len(different))
        self.held = place[times[order]]
        del order, times, counts
        toxic = np.add.reduceat(self.labels.astype(np.int32)[self.holders], self.starts) if len(self.starts) else np.zeros(0)
        relevance = np.log2(2 + toxic / np.maximum(self.frequency - toxic, 1))
        rarity = np.log(1 + total / self.frequency) * np.where(self.terms % 2, BEGINNING_WEIGHT, 1)
        # The last two weights are those of words and beginnings in no example.
        self.term_weights = np.append(rarity * relevance, np.log(1 + total) * np.array([1, BEGINNING_WEIGHT]))
        weights = self.levels[self.held] * np.repeat(self.term_weights[:-2].astype(np.float32), self.frequency)
        self.lengths = np.maximum(np.sqrt(np.bincount(self.holders, weights ** 2, total)), 1e-9).astype(np.float32)
        # All tasks get a copy of the index, so what follows from the rest is worked out there.
        self.frequency, self.term_weights = self.frequency.astype(np.int32), self.term_weights.astype(np.float32)
        del self.starts
        self.often = np.flatnonzero(self.frequency * COMMON > total)
        found = self.postings(self.often)
        weights = weights[found] / self.lengths[self.holders[found]]
        matrix = np.zeros((len(self.often), total), np.float32)
        matrix[np.repeat(np.arange(len(self.often)), self.frequency[self.often]), self.holders[found]] = weights
        order = similar_together(matrix)
        del matrix
        self.ids, self.labels, self.lengths = self.ids[order], self.labels[order], self.lengths[order]
        self.holders = np.argsort(order).astype(self.holders.dtype)[self.holders]

        # Postings of common terms are kept by block instead, each with its cell in a matrix of terms and examples.
        block, column = np.divmod(self.holders[found].astype(np.int64), BLOCK)
        cells = np.repeat(np.arange(len(self.often)), self.frequency[self.often]) * BLOCK + column
        order = np.argsort(block, kind="stable")
        self.cells, self.in_cells = cells[order].astype(np.uint32), weights[order]
        self.block_ends = np.cumsum(np.bincount(block, minlength=len(self.blocks)))
        rare = np.ones(len(self.held), bool)
        rare[found] = False
        self.holders, self.held = self.holders[rare], self.held[rare]
        self.frequency[self.often] = 0
        del self.starts

    @cached_property
    def starts(self) -> np.ndarray:
        """Where the postings of each term begin."""
        return np.cumsum(self.frequency, dtype=np.int64) - self.frequency

    @cached_property
    def row(self) -> np.ndarray:
        """The place of each term among those that one in ``COMMON`` examples has, or -1."""
        row = np.full(len(self.terms) + 2, -1, np.int32)
        row[self.often] = np.arange(len(self.often))
        return row

    @property
    def blocks(self) -> range:
        """Where each block of neighbouring examples begins."""
        return range(0, len(self.ids), BLOCK)

    def matrix(self, block: int) -> np.ndarray:
        """The weight of each common term in each example of a block, as these are faster to add up in
        matrices.  It is made anew each time: all blocks together would take more memory than the rest."""
        matrix = np.zeros((len(self.often), BLOCK), np.float32)
        found = slice(self.block_ends[block - 1] if block else 0, self.block_ends[block])
        matrix.reshape(-1)[self.cells[found]] = self.in_cells[found]
        return matrix[:, :len(self.ids) - self.blocks[block]]

    @cached_property
    def most(self) -> np.ndarray:
        """The highest weight of each common term in each block."""
        return np.column_stack([self.matrix(i).max(axis=1) for i in range(len(self.blocks))])

    def weights(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The vector of a text that has the terms ``at`` so many times, of length 1."""
        found = (1 + np.log(counts)) * self.term_weights[at]
        return (found / max(np.sqrt(found @ found), 1e-9)).astype(np.float32)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Where ``terms`` has each of the hashes; one of the two places after its end
        for words and beginnings that it lacks."""
        at = np.searchsorted(self.terms, hashes)
        inside = at < len(self.terms)
        inside[inside] = self.terms[at[inside]] == hashes[inside]
        return np.where(inside, at, len(self.terms) + (hashes % 2).astype(np.int64))

    def places_in_texts(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        """The ``places`` of each text's hashes, looking up what several texts share once."""
        found, back = np.unique(np.concatenate(texts), return_inverse=True)
        return np.split(self.places(found)[back], np.cumsum([len(hashes) for hashes in texts])[:-1])

    @cached_property
    def held_levels(self) -> np.ndarray:
        """The level of each posting's count.  Looking it up for each text would take longer than adding up."""
        return self.levels[self.held]

    def postings(self, at: np.ndarray) -> np.ndarray:
        """The positions in ``held`` of all postings of the terms ``at``, one term after the other."""
        length = self.frequency[at].astype(np.int64)
        found = np.repeat(self.starts[at] - np.cumsum(length) + length, length)
        found += np.arange(len(found))
        return found

    def products(self, at: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What the terms ``at``, with these weights, add to a text's similarity to each example."""
        found = self.postings(at)
        added = self.held_levels.take(found)
        added *= np.repeat(weights * self.term_weights[at], self.frequency[at])
        # These are the types that ``bincount`` adds up; it takes far longer to convert others itself.
        return np.bincount(self.holders.take(found).astype(np.intp), added.astype(float), len(self.ids)) / self.lengths

    def similarities(self, counted: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The cosine similarity of each counted text to each example that may be among its
        nearest; less than that for all others.

        Rare terms are added up first.  With the highest weight of each common term in a
        block, they bound what any example there can reach.  The best block of a text is added up in
        full, and then only those that could still hold a nearer example."""
        often = np.zeros((len(counted), len(self.often)), np.float32)
        out = np.zeros((len(counted), len(self.ids)), np.float32)
        if not self.blocks:
            return out
        for i, ((_, counts), at) in enumerate(zip(counted, self.places_in_texts([hashes for hashes, _ in counted]))):
            weights = self.weights(at, counts)
            common = self.row[at] >= 0
            often[i, self.row[at[common]]] = weights[common]
            rare = ~common & (at < len(self.terms))
            out[i] = self.products(at[rare], weights[rare])
        bounds = often @ self.most + np.maximum.reduceat(out, self.blocks, axis=1)
        best, least = bounds.argmax(axis=1), np.zeros(len(out), np.float32)
        for first in (True, False):
            for i, start in enumerate(self.blocks):
                texts = np.flatnonzero(best == i if first else (best != i) & (bounds[:, i] + ROUNDING >= least))
                if len(texts):
                    block = slice(start, start + BLOCK)
                    full = out[texts, block] + often[texts] @ self.matrix(i)
                    out[texts, block] = full
                    if first and full.shape[1] >= self.neighbours:
                        least[texts] = np.partition(full, -self.neighbours, axis=1)[:, -self.neighbours]
        return out

    def nearest(self, similar: np.ndarray) -> list[tuple[float, int]]:
        """The highest of a text's similarities, as (similarity, position)."""
        least = np.partition(similar, -self.neighbours)[-self.neighbours] if len(similar) > self.neighbours else 0
        found = np.flatnonzero((similar >= least) & (similar > 0))
        return [(float(similar[i]), int(i)) for i in found[np.lexsort((self.ids[found], -similar[found]))][:self.neighbours]]

    def score(self, texts: list[str | None]) -> Iterator[tuple[float, list[tuple[float, int]]]]:
        """For each text, the estimated chance that it is toxic, and the examples that say so."""
        for start in range(0, len(texts), BATCH):
            counted = [count_terms(t) for t in texts[start:start + BATCH]]
            # The similarities of one batch are gone before those of the next are worked out.
            nearest = [self.nearest(similar) for similar in self.similarities(counted)]
            for (hashes, _), found in zip(counted, nearest):
                votes = sum(s * self.labels[i] for s, i in found)
                score = (votes + PRIOR_WEIGHT * self.prior) / (sum(s for s, _ in found) + PRIOR_WEIGHT)
                yield float(score if len(hashes) else self.wordless), found


def fit(documents: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ExampleIndex:
    """Build an index from at most ``examples`` labelled documents.

    ``labels`` (doc_id, toxic) is sampled by hash; rows without a label or an id
    are left out.  All that reaches the driver is the sample's counted terms."""
    sample = (labels.filter("toxic is not null and doc_id is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counted = [count_terms(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "terms": [t.tobytes() for t, _ in counted],
                                "counts": [n.astype(np.int32).tobytes() for _, n in counted]})

    # The sample's size is bounded by ``examples``, so it may be broadcast.
    counted = stored(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                     .mapInPandas(count, "doc_id long, toxic int, terms binary, counts binary"), "examples")
    return ExampleIndex((r["doc_id"], r["toxic"], np.frombuffer(r["terms"], np.uint64), np.frombuffer(r["counts"], np.int32))
                        for r in counted.toLocalIterator())


def score_texts(documents: DataFrame, index: ExampleIndex) -> DataFrame:
    """doc_id, ``score`` from 0 to 1, and ``evidence``, the nearest examples' ids,
    labels and similarities.  Texts without words, empty and missing ones too, get
    the share of toxic ones among such examples.

    A broadcast index is set up once by each Python worker, and not for each task."""
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        for batch in batches:
            scored = list(index.score(list(batch["text"])))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [s for s, _ in scored], "evidence": [
                [{"doc_id": int(index.ids[i]), "toxic": int(index.labels[i]), "similarity": float(s)} for s, i in found]
                for _, found in scored]})

    return documents.select("doc_id", "text").mapInPandas(
        run, "doc_id long, score double, evidence array<struct<doc_id:long,toxic:int,similarity:double>>")


def held_out(doc_id: Column | str) -> Column:
    """Whether a document's label is kept for tests and never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def _fit_on(spark: SparkSession, documents: DataFrame, folder: str) -> ExampleIndex:
    return fit(documents, spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out("doc_id")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from labels that are not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(documents, _fit_on(spark, documents, folder)).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "evidence")


def without_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents, with all their columns, that score below the threshold."""
    index = spark.sparkContext.broadcast(_fit_on(spark, documents, folder))

    # Arrow keeps a batch of long texts in one piece, of which only a few at a time become Python strings.
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = (texts.slice(start, BATCH).to_pylist() for start in range(0, len(texts), BATCH))
            yield pa.array([s for part in parts for s, _ in index.value.score(part)], pa.float64())

    return documents.filter(score("text") < THRESHOLD)
