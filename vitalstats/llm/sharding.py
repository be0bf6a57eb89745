"""Spread records over shards of near-equal size through fixed virtual slots.

Every record hashes into one of a fixed number of slots.  A small versioned
table maps slots to shards.  When sizes drift or the number of shards changes,
that table is edited: only the slots that have to move do, and records are
never hashed anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstats.llm.placing import SLOTS, with_preceding
from vitalstats.llm.storing import stored


def slot_of(*keys: Column | str, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def plan_map(sizes: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """Map each slot of ``sizes`` (virtual_slot, bytes) to one of ``shards`` shards.

    Slots are taken from the largest down and given to the shard that holds
    the fewest bytes so far.  With a ``previous`` map (virtual_slot, shard,
    version), each shard keeps its slots, largest first, up to an equal share
    of the bytes, and only the rest is dealt out again.  Returns virtual_slot,
    shard and version; no slots give an empty map.

    The table has one row per slot, so it is planned as one value."""
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    if previous is None:
        known = sizes.select("virtual_slot", "bytes", F.lit(None).cast("int").alias("shard"), F.lit(0).alias("version"))
    else:
        kept_so_far = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
        known = (sizes.join(previous, "virtual_slot", "left")
                 .withColumn("share", share)
                 .withColumn("kept", (F.col("shard") < shards) & (F.sum("bytes").over(kept_so_far) <= F.col("share")))
                 .select("virtual_slot", "bytes", F.when(F.col("kept"), F.col("shard")).alias("shard"),
                         F.coalesce("version", F.lit(0)).alias("version")))
    one = known.agg(
        F.max("version").alias("version"),
        F.sort_array(F.collect_list(F.struct((-F.col("bytes")).alias("order"), "virtual_slot", "bytes", "shard")))
        .alias("slots"))
    kept, loose = (F.filter("slots", lambda s: s["shard"].isNotNull()), F.filter("slots", lambda s: s["shard"].isNull()))
    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda n: F.struct(
        F.aggregate(F.filter("kept", lambda s: s["shard"] == n), F.lit(0).cast("long"),
                    lambda total, s: total + s["bytes"]).alias("load"), n.alias("shard")))
    entry = "array<struct<virtual_slot:int,shard:int>>"

    def deal(state: Column, slot: Column) -> Column:
        least = F.array_min(state["loads"])
        return F.struct(
            F.transform(state["loads"], lambda x: F.struct(
                F.when(x["shard"] == least["shard"], x["load"] + slot["bytes"]).otherwise(x["load"]).alias("load"),
                x["shard"].alias("shard"))).alias("loads"),
            F.array_append(state["dealt"], F.struct(slot["virtual_slot"].alias("virtual_slot"),
                                                    least["shard"].alias("shard"))).alias("dealt"))

    dealt = F.aggregate("loose", F.struct(loads.alias("loads"), F.array().cast(entry).alias("dealt")), deal,
                        lambda state: state["dealt"])
    stay = F.transform("kept", lambda s: F.struct(s["virtual_slot"].alias("virtual_slot"), s["shard"].alias("shard")))
    return (one.select("version", kept.alias("kept"), loose.alias("loose"))
            .select((F.col("version") + 1).alias("version"), F.explode(F.concat(stay, dealt)).alias("entry"))
            .select("entry.virtual_slot", "entry.shard", "version"))


def shard_records(records: DataFrame, slot_map: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard counted from
    0 without gaps, to ``records`` that carry a ``virtual_slot``."""
    placed = records.join(slot_map.select("virtual_slot", "shard"), "virtual_slot")
    return with_preceding(placed, ["shard"], "virtual_slot", order, F.lit(1).cast("long"), "slot")


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """The shard of every document, with shards near equal in bytes.

    A document weighs the UTF-8 bytes of its text plus one; a missing text
    counts as empty.  Documents hash by id and text checksum, so copies of a
    text, or rows without an id, spread like any others."""
    text = F.coalesce("text", F.lit(""))
    records = stored(
        spark.read.parquet(f"{folder}/documents.parquet")
        .select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
        .withColumn("virtual_slot", slot_of("doc_id", "text_crc32")), "sizes")
    sizes = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    slot_map = stored(plan_map(sizes, shards), "slot-map")
    placed = shard_records(records, slot_map, [F.col("doc_id"), F.col("text_crc32")])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
