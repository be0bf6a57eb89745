"""From raw documents to training batches.

Each stage is a function of (spark, docs, sf_dir), where ``docs`` is what the
stage before it kept and ``sf_dir`` the folder of the raw tables.  All but the
last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalstats.llm.credentials import without_credentials
from vitalstats.llm.mixing import in_mixed_order
from vitalstats.llm.near_duplicates import without_near_duplicates
from vitalstats.llm.packing import in_batches
from vitalstats.llm.storing import stored
from vitalstats.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that resemble labelled toxic ones."""
    return without_toxic(spark, docs, sf_dir)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its wording."""
    return without_near_duplicates(docs)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passwords, keys and tokens out of the texts."""
    return without_credentials(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order that holds all sources in their shares."""
    return in_mixed_order(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the documents, in that order, to batches of similar length."""
    return in_batches(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("credentials", redact_credentials),
    ("source mix", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each on the stored result of the last."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
