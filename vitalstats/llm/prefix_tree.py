"""The tree of shared conversation beginnings, with totals for every subtree.

Conversations that start with the same turns share a path from the root, so a
trainer that caches prefixes reads those turns once.  A node is a distinct
sequence of first turns.  It is known by sums of hashes of (position, role,
text), which running totals give without comparing texts.

Subtree totals come from parallel tree contraction.  A round first rakes all
leaves into their parents, then compresses every chain of nodes with one child,
by doubling the distance that its links span.  The number of rounds grows with the
logarithm of the tree's size, however deep it is.  Afterwards, the
compressed nodes are put back in reverse order, each with its own total.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalstats.llm.storing import stored

HASHES = ["a", "b", "c"]
SLOT_TURNS = 12
HASH_BITS = 36


def running_sums(rows: DataFrame, order: list[str | Column], amounts: list[str]) -> DataFrame:
    """Add to each amount of a conversation's turn those of all earlier turns.

    Only the turns of one ``slot`` are sorted together, so a very long
    conversation is spread over many tasks.  ``rows`` should be a stored table."""
    totals = rows.groupBy("conv_id", "slot").agg(*[F.sum(a).alias(a) for a in amounts])
    before = Window.partitionBy("conv_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("conv_id", "slot", *[F.coalesce(F.sum(a).over(before), F.lit(0)).alias(f"before_{a}") for a in amounts])
    within = Window.partitionBy("conv_id", "slot").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumns({f"sum_{a}": F.sum(a).over(within) for a in amounts}).join(offsets, ["conv_id", "slot"])
            .select(*rows.columns, *[(F.col(f"sum_{a}") + F.col(f"before_{a}")).alias(f"sum_{a}") for a in amounts]))


def _node(depth: Column, sums: list[Column]) -> Column:
    return F.unhex(F.md5(F.concat_ws(",", depth, *sums)))


def _root() -> Column:
    return _node(F.lit(0), [F.lit(0)] * len(HASHES))


def prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with the nodes that its conversation reaches with it and had reached
    before it: conv_id, depth, ``node``, ``parent``, and the text's ``bytes``."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    numbered = stored(
        turns.filter("conv_id is not null")
        .select("conv_id", "turn", F.coalesce(F.shiftright("turn", SLOT_TURNS), F.lit(-1 << 62)).alias("slot"),
                F.octet_length(text).cast("long").alias("bytes"), F.lit(1).cast("long").alias("depth"),
                *[F.xxhash64(F.lit(h), role, text).alias(f"of_{h}") for h in HASHES]), "turns")
    placed = running_sums(numbered, [F.asc_nulls_first("turn"), *[f"of_{h}" for h in HASHES]], ["depth"])
    hashed = stored(placed.select("conv_id", "slot", "bytes", F.col("sum_depth").alias("depth"), *[
        F.shiftrightunsigned(F.xxhash64(f"of_{h}", "sum_depth"), 64 - HASH_BITS).alias(h) for h in HASHES]), "hashed-turns")
    return running_sums(hashed, ["depth"], HASHES).select(
        "conv_id", "depth", "bytes", _node(F.col("depth"), [F.col(f"sum_{h}") for h in HASHES]).alias("node"),
        _node(F.col("depth") - 1, [F.col(f"sum_{h}") - F.col(h) for h in HASHES]).alias("parent"))


def subtree_totals(nodes: DataFrame, amounts: list[str]) -> DataFrame:
    """For each of ``nodes`` (node, parent, amounts), the sums of the amounts over the
    node and all below it.  Roots have no parent."""
    def added(a: str, *parts: str) -> Column:
        return reduce(Column.__add__, [F.coalesce(F.col(f"{p}{a}"), F.lit(0)) for p in parts]).alias(a)

    # A link carries the amounts of the nodes that were compressed into it.
    links = stored(nodes.filter("parent is not null").select("parent", F.col("node").alias("child"), *[F.lit(0).cast("long").alias(a) for a in amounts]), "links")
    left = stored(nodes.select("node", *amounts), "nodes")
    finished, chains = [], []
    while True:
        # Rake: nodes without children are finished, and their totals go to their parents.
        inner = links.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"), F.first("child").alias("to"))
        leaves = stored(left.join(inner, "node", "left_anti"), "leaves")
        finished.append(leaves)
        raked = (links.join(leaves.select(F.col("node").alias("child"), *[F.col(a).alias(f"leaf_{a}") for a in amounts]), "child")
                 .groupBy(F.col("parent").alias("node")).agg(*[F.sum(F.col(a) + F.col(f"leaf_{a}")).alias(f"raked_{a}") for a in amounts]))
        left = stored(left.join(leaves, "node", "left_anti").join(raked, "node", "left").select("node", *[added(a, "", "raked_") for a in amounts]), "nodes")
        if left.isEmpty():
            break
        links = stored(links.join(leaves.select(F.col("node").alias("child")), "child", "left_anti"), "links")

        # Compress: each node with one child points to it, then to where that one points, and so on.
        single = (links.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"), F.first("child").alias("to"),
                                                                  *[F.first(a).alias(f"link_{a}") for a in amounts])
                  .filter("children = 1"))
        chain = stored(left.join(single, "node").select("node", "to", *[added(a, "", "link_") for a in amounts]), "chains")
        while not chain.join(chain.select(F.col("node").alias("to")), "to", "left_semi").isEmpty():
            further = chain.select(F.col("node").alias("to"), F.col("to").alias("next"), *[F.col(a).alias(f"next_{a}") for a in amounts])
            chain = stored(chain.join(further, "to", "left").select("node", F.coalesce("next", "to").alias("to"), *[added(a, "", "next_") for a in amounts]), "chains")
        chains.append(chain)
        left = stored(left.join(chain, "node", "left_anti"), "nodes")
        spanned = chain.select(F.col("node").alias("child"), "to", *[F.col(a).alias(f"chain_{a}") for a in amounts])
        kept = links.join(single.select(F.col("to").alias("child")), "child", "left_anti")
        links = stored(kept.join(spanned, "child", "left").select("parent", F.coalesce("to", "child").alias("child"), *[added(a, "", "chain_") for a in amounts]), "links")

    # Expand: a compressed node's total is that of the node at the chain's end, plus what lies between.
    totals = reduce(DataFrame.unionByName, finished)
    for chain in reversed(chains):
        ends = totals.select(F.col("node").alias("to"), *[F.col(a).alias(f"end_{a}") for a in amounts])
        totals = stored(totals.unionByName(chain.join(ends, "to").select("node", *[added(a, "", "end_") for a in amounts])), "totals")
    return totals


def digests_of_ids(ends: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of the ids of the conversations that end there, in
    ascending order.  The ids stream through their task and are never held together."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, running = None, None
        for batch in batches:
            done = []
            for key, ids in batch.groupby("node", sort=False)["conv_id"]:
                if key != node:
                    if running:
                        done.append((node, running.hexdigest()))
                    node, running = key, sha256()
                    text = ",".join(map(str, ids))
                else:
                    text = "".join(f",{i}" for i in ids)
                running.update(text.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if running:
            yield pd.DataFrame([(node, running.hexdigest())], columns=["node", "ends_sha256"])

    return (ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInPandas(digest, "node binary, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id,
    turn, role, text).

    A node's members are the conversations that start with it.  Returns
    ``conv_id`` (the smallest member) and ``depth``, which together name the node;
    ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves``, the childless nodes
    in its subtree; ``saved_tokens``, the text bytes below and including it that need
    not be read again; and ``ends_sha256``, a digest of the members that end there.

    ``conversations`` (conv_id) may name more conversations, which have no turns and
    end at the root.  Turns are ordered with missing numbers first, and by content
    where numbers repeat.  Missing roles and texts are empty ones; turns of no
    conversation are left out.  Without any conversation there are no nodes."""
    reached = stored(prefixes(turns), "prefixes")
    everyone = reached.select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.filter("conv_id is not null").select("conv_id"))
    last = reached.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = stored(everyone.distinct().join(last, "conv_id", "left").select("conv_id", F.coalesce("node", _root()).alias("node")), "ends")
    root = (ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
            .filter("n_convs > 0").select(_root().alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
                                          F.lit(0).cast("long").alias("bytes"), "conv_id", "n_convs"))
    below = reached.groupBy("node", "parent", "depth", "bytes").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = stored(below.unionByName(root), "tree")
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").na.fill(0, ["n_children"]), "tree")
    totals = subtree_totals(nodes.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                                         ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    parents = nodes.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, "node").join(parents, "parent", "left").join(digests_of_ids(ends), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
