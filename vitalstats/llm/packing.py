"""Pack documents into batches of a fixed token budget with little padding.

Batches are padded to a common length, so documents are first sorted into
length buckets.  The bucket boundaries come from dynamic programming over the
histogram of all lengths and are the ones that need the least padding, up to the
width of its bins: lengths from 128 on share bins of at most 1/64 of their size,
so the padded total may exceed the least possible by under 1.6 %.  Inside a
bucket, consecutive documents fill batches up to the token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstats.llm.placing import as_stored, scattered, with_preceding
from vitalstats.llm.storing import stored

BUCKETS = 16
BATCH_TOKENS = 1 << 16
STEPS = 64


def token_estimate(text: str = "text") -> Column:
    """Words and punctuation marks in a text; 0 where it is missing."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")), F.lit(0)).cast("long")


def length_step(length: Column, steps: int = STEPS) -> Column:
    """The histogram bin of a length: exact below ``steps``, then ``steps``
    bins for each doubling, so that any range of lengths gives a small table."""
    octave = F.greatest(F.lit(0), F.floor(F.log2(F.greatest(length, F.lit(1)) / steps)) + 1)
    width = F.greatest(F.lit(1), F.pow(F.lit(2), octave - 1).cast("long"))
    return (octave * 2 * steps + F.floor(length / width)).cast("long")


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """The upper ends of at most ``buckets`` buckets with the least padding.

    ``lengths`` ascends and has no repeats; ``counts`` says how many documents
    have each.  As every document is padded to its bucket's upper end, the sum
    of upper end times count is what is minimised."""
    n = len(lengths)
    if n == 0:
        return []
    before = np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    cost = np.concatenate([[0.0], np.full(n, np.inf)])
    choices = []
    for _ in range(min(buckets, n)):
        new, choice = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        for end in range(1, n + 1):
            total = cost[:end] + lengths[end - 1] * (before[end] - before[:end])
            choice[end] = int(np.argmin(total))
            new[end] = total[choice[end]]
        choices.append(choice)
        cost = new
    ends, end = [], n
    for choice in reversed(choices):
        ends.append(int(lengths[end - 1]))
        end = choice[end]
    return ends[::-1]


def pack(documents: DataFrame, key: list[str], length: Column, order: tuple[Column, Column] | None = None,
         buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Assign every document to a batch.

    Returns the ``key`` columns with ``length``, ``bucket`` (from 0, shortest
    first), ``padded_length``, ``batch`` (from 0 in each bucket) and ``row`` (place
    in the batch).  Documents enter the batches of a bucket by ``order``, a slot
    and an order within it; by default they are scattered by key.  A batch holds as many rows of its padded length as the budget allows; a document
    longer than the budget has a batch of its own and is not cut.  Empty
    documents have length 0.  Repeated rows are packed as often as they occur,
    and an empty table gives an empty result."""
    slot, place = order or scattered(*key)
    lengths = stored(documents.select(
        *[F.col(k).alias(f"key_{i}") for i, k in enumerate(key)], F.coalesce(length, F.lit(0)).cast("long").alias("length"),
        slot.alias("slot"), place.alias("order")), "lengths")
    bins = (lengths.groupBy(length_step(F.col("length")).alias("bin"))
            .agg(F.max("length").alias("longest"), F.count("*").alias("n")).orderBy("longest").collect())
    ends = best_boundaries(np.array([b["longest"] for b in bins]), np.array([b["n"] for b in bins]), buckets)
    upper = F.array(*[F.lit(e).cast("long") for e in ends]).cast("array<bigint>")
    sorted_in = (lengths
                 .withColumn("bucket", F.size(F.filter(upper, lambda e: e < F.col("length"))))
                 .withColumn("padded_length", F.get(upper, F.col("bucket"))))
    rows = F.greatest(F.lit(1), F.floor(batch_tokens / F.greatest(F.col("padded_length"), F.lit(1))))
    in_order = [F.col("order"), *[F.col(f"key_{i}") for i in range(len(key))]]
    return (with_preceding(sorted_in, ["bucket"], "slot", in_order, F.lit(1).cast("long"), "place")
            .select(*[F.col(f"key_{i}").alias(k) for i, k in enumerate(key)], "length", "bucket", "padded_length",
                    F.floor(F.col("place") / rows).alias("batch"), (F.col("place") % rows).alias("row")))


def in_batches(documents: DataFrame) -> DataFrame:
    """The training batch of every document.  Documents that come straight from
    files enter the batches in the order of the files, so that a mix of sources
    carries over to them."""
    return pack(documents, ["doc_id"], token_estimate(), as_stored(documents))


def document_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The training batch of every document, scattered by id."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id"], token_estimate())
