"""Records of large CSV files, each read by many tasks.

Values may hold line breaks, so a task that starts in the middle of a file cannot know whether
its first line starts inside a value.  Blocks are therefore read twice: to learn how each one
leaves off after either start, and then, knowing its start, to join lines to records.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# What follows a closing quote belongs to the value up to the next comma, and
# a quote inside a value without quotes is plain text, as in Spark's own reader.
AFTER_QUOTE = '(?:[^",][^,]*)?'
VALUE = f'(?:"(?:[^"]|"")*"{AFTER_QUOTE}|[^",][^,]*)?'
# Lines after which no quoted value is open, if none or one was open before.
COMPLETE = f"(?s)^{VALUE}(?:,{VALUE})*$"
CLOSING = f'(?s)^(?:[^"]|"")*"{AFTER_QUOTE}(?:,{VALUE})*$'

BLOCK = ["file", "start"]


def open_after(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """After each line, whether a quoted value is open: if none was before the first line, and if one was."""
    fresh, inside = (~pc.match_substring_regex(lines, p).to_numpy(zero_copy_only=False) for p in (COMPLETE, CLOSING))
    # The last line with the same outcome for both starts decides; later ones keep or turn it.
    turns = np.append(0, np.cumsum(fresh & ~inside))
    decided = np.maximum.accumulate(np.where(fresh == inside, np.arange(1, len(fresh) + 1), 0))
    turned = (turns[1:] - turns[decided]) % 2 == 1
    return tuple(np.append(before, fresh)[decided] ^ turned for before in (False, True))


def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """The batches, parted where a new block starts."""
    for batch in batches:
        file, start = (batch[c].to_numpy() for c in BLOCK)
        cuts = np.flatnonzero((file[1:] != file[:-1]) | (start[1:] != start[:-1])) + 1
        for a, b in zip([0, *cuts], [*cuts, len(file)]):
            if b > a:
                yield (int(file[a]), int(start[a])), batch.slice(a, b - a)


def block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block, whether it ends inside a value after either start, and whether its first line ends in CR LF."""
    for (file, start), parts in groupby(in_blocks(batches), itemgetter(0)):
        fresh, inside, crlf = False, True, None
        for _, part in parts:
            crlf = part["value"][0].as_py().endswith("\r") if crlf is None else crlf
            ends = [bool(after[-1]) for after in open_after(part["value"])]
            fresh, inside = ends[fresh], ends[inside]
        yield pa.RecordBatch.from_pylist([{"file": file, "start": start, "fresh": fresh, "inside": inside, "crlf": crlf}])


def block_starts(blocks: pd.DataFrame) -> pd.DataFrame:
    """Whether each block of a file starts and ends inside a value."""
    blocks = blocks.sort_values("start")
    ends = []
    for fresh, inside in zip(blocks["fresh"], blocks["inside"]):
        ends.append(inside if ends and ends[-1] else fresh)
    return blocks[BLOCK].assign(opened=[False, *ends[:-1]], unfinished=ends, crlf=blocks["crlf"].iloc[0])


def joined_lines(batches: Iterator[pa.RecordBatch], pieces: bool) -> Iterator[pa.RecordBatch]:
    """The records that lie in one block, without headers and empty lines, or else the ``pieces`` of
    those that do not.  ``begins`` tells whether a piece is the first of its record."""
    def rows(texts: pa.Array, begins: bool) -> pa.RecordBatch:
        same = [pa.repeat(pa.scalar(v, t), len(texts)) for v, t in ((file, pa.int64()), (start, pa.int64()), (begins, pa.bool_()), (crlf, pa.bool_()))]
        return pa.RecordBatch.from_arrays([*same, texts], [*BLOCK, "begins", "crlf", "value"])

    def joined(lines: pa.Array, ends: np.ndarray) -> pa.Array:
        return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), lines), "\n")

    for (file, start), parts in groupby(in_blocks(batches), itemgetter(0)):
        rest, opened, header = pa.array([], pa.string()), None, start == 0
        for _, part in parts:
            if opened is None:
                opened, crlf = part["opened"][0].as_py(), part["crlf"][0].as_py()
            lines = pa.concat_arrays([rest, part["value"]])
            ends = np.flatnonzero(~open_after(lines)[opened]) + 1
            if not len(ends):
                rest = lines
                continue
            texts, rest = joined(lines, ends), lines[ends[-1]:]
            if pieces and opened:
                yield rows(texts[:1], False)
            if not pieces:
                texts = texts[int(opened):]
                texts = texts.filter(pc.invert(pc.is_in(texts, pa.array(["", "\r"]))))
                yield rows(texts[int(header):], True)
                header = header and not len(texts)
            opened = False
        if pieces and len(rest):
            yield rows(joined(rest, [len(rest)]), not opened)


def csv_records(spark: SparkSession, path: str, above: int) -> DataFrame:
    """The text of each record, as ``value``, in the files of more than ``above`` bytes at ``path``,
    and as ``crlf`` whether lines of its file end in CR LF.

    Each file has a header, which is left out, as empty lines are.  Values are parted by commas, a
    quote in a quoted value is doubled, and lines end in LF or CR LF.  No task holds more
    than a block of a file, unless a record is longer."""
    lines = (spark.read.option("lineSep", "\n").text(path).filter(F.col("_metadata.file_size") > above)
             .select(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value"))
    blocks = (lines.mapInArrow(block_ends, "file long, start long, fresh boolean, inside boolean, crlf boolean")
              .groupBy("file").applyInPandas(block_starts, "file long, start long, opened boolean, unfinished boolean, crlf boolean"))
    # One short row per block.  A shuffled join would lose the order of lines.
    started = lines.join(F.broadcast(blocks), BLOCK)
    columns = "file long, start long, begins boolean, crlf boolean, value string"
    whole = started.drop("unfinished").mapInArrow(lambda batches: joined_lines(batches, False), columns)
    pieces = started.filter("opened or unfinished").drop("unfinished").mapInArrow(lambda batches: joined_lines(batches, True), columns)
    parted = (pieces.withColumn("record", F.sum(F.col("begins").cast("int")).over(Window.partitionBy("file").orderBy("start", "begins")))
              .groupBy("file", "record").agg(F.first("crlf").alias("crlf"), F.sort_array(F.collect_list(F.struct("start", "begins", "value"))).alias("parts"))
              .select("crlf", F.array_join("parts.value", "\n").alias("value")))
    return (whole.select("crlf", "value").unionByName(parted)
            .select("crlf", F.when(F.col("crlf"), F.regexp_replace("value", r"\r\z", "")).otherwise(F.col("value")).alias("value")))
