"""Interleave sources so that every stretch of a corpus holds them in target shares.

Each source is cut into blocks of equal size.  With a share w of the mix, its
block number j may start at slot floor(j/w) and has to be placed by slot
ceil((j+1)/w).  Taking, at each slot, the released block with the earliest
deadline meets all of them, so no source is ever a whole block ahead of or
behind its share (proportionate-fair scheduling).

Shares are whole numbers of blocks in a repeating cycle.  All sources are
exactly on target at the end of a cycle, so one cycle's schedule serves for
every cycle with the same sources left, and each block finds its place
without waiting for those before it.  When a source runs out, the others go
on in their shares: no row is dropped or repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstats.llm.placing import scattered, with_preceding
from vitalstats.llm.storing import stored

CYCLE = 400
BLOCK_BYTES = 1 << 16


def tempered_quotas(sources: DataFrame, power: float = 0.7, cycle: int = CYCLE) -> DataFrame:
    """Blocks per cycle for each row of ``sources`` (source, blocks): shares in
    proportion to blocks ** power, which lifts small sources above their size.
    Every source gets at least one block."""
    weight = F.pow(F.col("blocks").cast("double"), F.lit(power))
    share = weight / F.sum(weight).over(Window.partitionBy())
    return sources.withColumn("quota", F.greatest(F.lit(1), F.round(share * cycle)).cast("long"))


def cycle_schedules(sources: DataFrame) -> DataFrame:
    """The slot of each block in a cycle, for ``sources`` (source, blocks, quota).

    Rows: source, ``turn`` (which of the source's blocks in the cycle),
    ``offset`` (its slot in the cycle), and what holds for all cycles from
    ``first`` to ``last``: ``length`` in blocks, and ``start``, the slots before
    the first of them.  The size depends on the number of sources and the
    quotas alone."""
    def done_by(cycle: Column, s: Column) -> Column:
        return F.least(s["blocks"], cycle * s["quota"])

    def pick(state: Column, slot: Column, length: Column) -> Column:
        released = F.filter(state["queue"], lambda s: (s["turn"] < s["count"]) & (F.floor(s["turn"] * length / s["count"]) <= slot))
        first = F.array_min(F.transform(released, lambda s: F.struct(
            F.ceil((s["turn"] + 1) * length / s["count"]).alias("deadline"), s["place"].alias("place"), s["turn"].alias("turn"))))
        return F.struct(
            F.transform(state["queue"], lambda s: F.struct(
                s["place"].alias("place"), s["count"].alias("count"),
                (s["turn"] + F.when(s["place"] == first["place"], 1).otherwise(0)).alias("turn"))).alias("queue"),
            F.array_append(state["picked"], F.struct(first["place"].alias("place"), first["turn"].alias("turn"))).alias("picked"))

    listed = sources.agg(F.sort_array(F.collect_list(F.struct("source", "blocks", "quota"))).alias("sources"))
    changes = F.array_distinct(F.flatten(F.transform("sources", lambda s: F.array(
        F.lit(0).cast("long"), F.floor(s["blocks"] / s["quota"]), F.floor(s["blocks"] / s["quota"]) + 1))))
    cycles = (listed.select("sources", F.explode(changes).alias("first"))
              .withColumn("last", F.lead("first", 1, (1 << 62)).over(Window.partitionBy().orderBy("first")) - 1)
              .withColumn("start", F.aggregate("sources", F.lit(0).cast("long"), lambda n, s: n + done_by(F.col("first"), s)))
              .withColumn("queue", F.transform("sources", lambda s, i: F.struct(
                  i.alias("place"), (done_by(F.col("first") + 1, s) - done_by(F.col("first"), s)).alias("count"),
                  F.lit(0).cast("long").alias("turn"))))
              .withColumn("length", F.aggregate("queue", F.lit(0).cast("long"), lambda n, s: n + s["count"]))
              .filter("length > 0"))
    empty = F.array().cast("array<struct<place:int,turn:bigint>>")
    picked = F.aggregate(F.sequence(F.lit(0).cast("long"), F.col("length") - 1),
                         F.struct(F.col("queue"), empty.alias("picked")),
                         lambda state, slot: pick(state, slot, F.col("length")), lambda state: state["picked"])
    return (cycles.select("first", "last", "start", "length", "sources", F.posexplode(picked).alias("offset", "block"))
            .select(F.col("sources")[F.col("block.place")]["source"].alias("source"), F.col("block.turn").alias("turn"),
                    "first", "last", "start", "length", "offset"))


def mix(rows: DataFrame, source: str, size: Column, key: list[Column], quotas: DataFrame | None = None,
        block: int = BLOCK_BYTES) -> DataFrame:
    """Give every row of ``rows`` its place in the mixed corpus.

    ``size`` is what shares are measured in and ``key`` tells rows apart.
    ``quotas`` (source, quota) has the blocks of each source in a cycle; a
    source that it does not list gets one, and without it the quotas are
    tempered sizes.  Within a source, rows follow in hashed order; a row
    belongs to the block in which it starts.

    Returns the columns named ``key_0``, ``key_1``, ... with source, ``block``,
    ``position`` (slot of the block in the mix) and ``preceding`` (size of the
    source's earlier rows).  A missing source is a source of its own, sizes
    that are missing or below one count as one, and equal rows are kept."""
    names = [f"key_{i}" for i in range(len(key))]
    slot, hashed = scattered(*key)
    narrow = stored(rows.select(
        *[k.alias(n) for k, n in zip(key, names)], F.col(source).alias("source"),
        F.greatest(F.coalesce(size, F.lit(1)), F.lit(1)).cast("long").alias("size"),
        slot.alias("slot"), hashed.alias("hashed")), "sizes")
    placed = with_preceding(narrow, ["source"], "slot", [F.col("hashed"), *map(F.col, names)], F.col("size"), "preceding")
    sources = narrow.groupBy("source").agg(F.ceil(F.sum("size") / block).alias("blocks"))
    if quotas is None:
        sources = tempered_quotas(sources)
    else:
        given = quotas.select(F.col("source").alias("_source"), F.col("quota"))
        sources = (sources.join(given, F.col("source").eqNullSafe(F.col("_source")), "left")
                   .select("source", "blocks", F.greatest(F.coalesce("quota", F.lit(1)), F.lit(1)).cast("long").alias("quota")))
    sources = stored(sources, "sources")
    plan = cycle_schedules(sources).withColumnRenamed("source", "_source")
    in_cycle = (placed.withColumn("block", F.floor(F.col("preceding") / block))
                .join(sources.select(F.col("source").alias("_of"), "quota"), F.col("source").eqNullSafe(F.col("_of")))
                .withColumn("cycle", F.floor(F.col("block") / F.col("quota")))
                .withColumn("_turn", F.col("block") % F.col("quota")))
    here = (F.col("source").eqNullSafe(F.col("_source")) & (F.col("_turn") == F.col("turn"))
            & F.col("cycle").between(F.col("first"), F.col("last")))
    return in_cycle.join(plan, here).select(
        *names, "source", "block",
        (F.col("start") + (F.col("cycle") - F.col("first")) * F.col("length") + F.col("offset")).alias("position"),
        "preceding")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix of all sources, in bytes of text."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return (mix(documents, "source", F.octet_length("text"), [F.col("doc_id")])
            .withColumnRenamed("key_0", "doc_id"))


def in_mixed_order(documents: DataFrame) -> DataFrame:
    """The documents with their own columns, stored in the order of the mix."""
    digest = F.xxhash64(F.coalesce("text", F.lit("")))
    order = (mix(documents, "source", F.octet_length("text"), [F.col("doc_id"), digest])
             .select("key_0", "key_1", F.struct("position", "preceding").alias("place"))
             .groupBy("key_0", "key_1").agg(F.min("place").alias("place")))
    return (documents.join(order, documents["doc_id"].eqNullSafe(order["key_0"]) & (digest == order["key_1"]))
            .repartitionByRange(order["place"]).sortWithinPartitions(order["place"])
            .select(*[documents[c] for c in documents.columns]))
