"""Count the tokens of texts under a unigram vocabulary without making them.

The best segmentation of a text is the one whose pieces have the highest total
score.  An Aho-Corasick automaton lists all pieces that end at each character,
and dynamic programming carries the best score up to there with the number of
pieces in it; the pieces themselves are never kept.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED = 1 << 19

Vocabulary = list[tuple[str, float]]


def read_vocabulary(path: str) -> Vocabulary:
    """The ordinary pieces of a SentencePiece model file, with their scores."""
    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


class PieceCounter:
    """Counts pieces as a unigram tokenizer cuts them.

    Of two segmentations with equal scores, the one with the longer last piece
    wins.  A character that is no piece by itself may stand for an unknown one,
    at the lowest score less a penalty, and unknown characters in a row are one
    token.  Spaces are written as a visible mark, with one more before the text.

    A text falls apart wherever no piece can reach across: at runs of characters
    that are in no piece and, if no piece has the space mark after another
    character, at spaces.  Each part is counted once and remembered.  That is
    exact for scores that sum without rounding, such as whole numbers."""

    def __init__(self, vocabulary: Vocabulary):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.single = frozenset(piece for piece, _ in vocabulary if len(piece) == 1)
        self.parts = re.compile(self._part_pattern([piece for piece, _ in vocabulary]), re.DOTALL)
        self.known: dict[str, int] = {}

    def _part_pattern(self, pieces: list[str]) -> str:
        used = set().union(*pieces)
        if used != self.single or SPACE not in used or any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
            return ".+"
        letters = "".join(map(re.escape, sorted(used - {SPACE})))
        return f"{SPACE}*[{letters}]+|{SPACE}+|[^{SPACE}{letters}]+"

    def count_part(self, text: str) -> int:
        score = [0.0] + [float("-inf")] * len(text)
        count = [0] * (len(text) + 1)
        if not self.single.issuperset(text):
            return self._count_with_unknown(text, score, count)
        for last, (length, value) in self.pieces.iter(text):  # by end, the longest piece first
            end, start = last + 1, last + 1 - length
            if score[start] + value > score[end]:
                score[end], count[end] = score[start] + value, count[start] + 1
        return count[-1]

    def _count_with_unknown(self, text: str, score: list[float], count: list[int]) -> int:
        steps = [(last + 1, -length, value) for last, (length, value) in self.pieces.iter(text)]
        steps += [(i + 1, -1, None) for i, letter in enumerate(text) if letter not in self.single]
        unknown_last = [False] * len(score)
        for end, length, value in sorted(steps, key=lambda step: step[:2]):
            start = end + length
            total = score[start] + (self.unknown if value is None else value)
            if total > score[end]:
                fused = value is None and unknown_last[start]
                score[end], count[end], unknown_last[end] = total, count[start] + (not fused), value is None
        return count[-1]

    def count(self, text: str | None) -> int:
        """The number of tokens; none for a missing or empty text."""
        if not text:
            return 0
        total = 0
        for part in self.parts.findall(SPACE + text.replace(" ", SPACE)):
            found = self.known.get(part)
            if found is None:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                found = self.known[part] = self.count_part(part)
            total += found
        return total


def count_tokens(texts: DataFrame, key: str, text: str, vocabulary: Vocabulary) -> DataFrame:
    """The key and ``n_tokens`` of every row, whatever its key or text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(vocabulary)
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"], "n_tokens": [counter.count(t) for t in batch["text"]]})

    kind = texts.schema[key].dataType.simpleString()
    return (texts.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInPandas(run, f"key {kind}, n_tokens long").withColumnRenamed("key", key))


def document_token_counts(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Tokens in every document under the vocabulary of a SentencePiece
    ``model`` file, by default the one in the folder that TOKENIZER_DIR names."""
    vocabulary = read_vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text", vocabulary)
