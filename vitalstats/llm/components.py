"""Connected components of a graph that may have any number of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstats.llm.storing import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked node can reach, as ``node`` and ``component``.

    ``links`` has two columns of ids, in any order and with repeats; links to
    oneself or to a missing id are left out.  Nodes without links are not
    returned, nor are the components' smallest nodes themselves.

    Each round hangs every node's larger neighbours below its smallest one,
    then does the same with the smaller neighbours, until all that is left are
    stars.  Nothing is gathered by node, so a node may have any number of
    links, and the number of rounds grows with the logarithm of a path."""
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
                   .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    while True:
        both = edges.union(edges.select("component", "node"))
        large = (with_lowest(both).filter("component > node")
                 .select(F.col("component").alias("node"), F.least("node", "lowest").alias("component")).distinct())
        small = (with_lowest(large)
                 .select(F.explode(F.array(F.struct("node", F.col("lowest").alias("component")),
                                           F.struct(F.col("component").alias("node"), F.col("lowest").alias("component")))).alias("link"))
                 .select("link.*").filter("node > component").distinct())
        edges = stored(small, "links")
        chained = edges.join(edges.select(F.col("node").alias("component")), "component", "left_semi")
        if chained.isEmpty() and edges.groupBy("node").count().filter("count > 1").isEmpty():
            return edges


def with_lowest(edges: DataFrame) -> DataFrame:
    """The edges with the smallest component linked to each one's node.

    The smallest ones are stored first.  Both sides of the join are then read as
    they are, and Spark can split the edges of a node that has very many."""
    lowest = stored(edges.groupBy("node").agg(F.min("component").alias("lowest")), "lowest")
    return edges.join(lowest, "node")
