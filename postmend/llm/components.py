"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmend.llm.common import written


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Every node's neighbours linked to the smallest among the node and its neighbours.

    With ``larger_only`` just the neighbours above the node move, otherwise the node
    itself and those below it.
    """
    if larger_only:
        sides = links.union(links.select("b", "a"))
        lowest = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = sides.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        lowest = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(lowest, "a").select("b", "m", "a").select(
            F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                              F.struct(F.col("a").alias("a"), F.col("m").alias("b")))).alias("l")).select("l.*")
    return moved.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for all nodes in ``links`` (``a``, ``b``).

    Alternates between hanging larger neighbours and smaller neighbours on the
    smallest one until every node hangs on its component's smallest.  The number
    of rounds grows with the logarithm of the longest path, no round makes more
    links than it was given, and links are never collected.
    """
    links = written(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _is_flat(links):
        links = written(_star(_star(links, larger_only=True), larger_only=False), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _is_flat(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none downwards."""
    down = links.groupBy("a").agg(F.count("*").alias("n"))
    hanging = links.select(F.col("b").alias("a")).distinct().join(down, "a", "left_semi")
    return down.where("n > 1").isEmpty() and hanging.isEmpty()
