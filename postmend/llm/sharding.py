"""Sharding documents by a weighted hash tree of regions, racks and shards.

A document descends the tree from the root.  At every level each child makes a
weighted hash draw for the document, and the lowest draw wins, so a child is
chosen in proportion to its weight.  A draw depends on nothing but the key and
the child's path and weight: raising one child's weight can only pull documents
towards that child, and subtrees whose weights stay the same exchange nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Region name -> rack name -> shard number -> weight.
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]

SHARDS_PER_RACK = 2
RACKS_PER_REGION = 2

# Slots are numbered within this many key buckets per shard, in parallel.
SLOT_BUCKETS = 1024


def even_tree(shards: int, grown_by: int = 0) -> Tree:
    """``shards`` equal shards in racks of two and regions of two racks.

    Each of ``grown_by`` further shards opens a region of its own.  A document
    that moves into a region draws a rack and a shard anew there, so a region
    with one shard is what makes growth move documents into the new shard only.
    """
    tree: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK
        region = tree.setdefault(f"region{rack // RACKS_PER_REGION}", {})
        region.setdefault(f"rack{rack % RACKS_PER_REGION}", {})[shard] = 1.0
    for shard in range(shards, shards + grown_by):
        tree[f"added{shard}"] = {"rack0": {shard: 1.0}}
    return tree


def _draw(key: Column, path: str, weight: float) -> Column:
    """An exponential draw with rate ``weight``: the lowest of several wins by weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(path)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / F.lit(float(weight))


def _weight(node) -> float:
    return sum(_weight(child) for child in node.values()) if isinstance(node, Mapping) else float(node)


def _descend(key: Column, node, path: str) -> Column:
    """The shard number that ``key`` reaches below ``node``."""
    children = [(name, child) for name, child in node.items() if _weight(child) > 0]
    if not children:
        raise ValueError(f"no shard with a positive weight below {path or 'the root'}")
    below = [
        _descend(key, child, f"{path}/{name}") if isinstance(child, Mapping) else F.lit(int(name))
        for name, child in children
    ]
    if len(children) == 1:
        return below[0]
    draws = [_draw(key, f"{path}/{name}", _weight(child)) for name, child in children]
    lowest = F.least(*draws)
    chosen = F.when(draws[0] == lowest, below[0])
    for draw, shard in zip(draws[1:-1], below[1:-1], strict=True):
        chosen = chosen.when(draw == lowest, shard)
    return chosen.otherwise(below[-1])


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of each key; a null key is one more key value."""
    return _descend(F.coalesce(key.cast("string"), F.lit("\x00null")), tree, "").cast("int")


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree) -> DataFrame:
    """Every document with its shard, its slot there and its shard under ``grown``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard``, ``slot`` (0, 1, 2, … within the shard, by key bucket and id) and
    ``grown_shard``.  A null text counts as empty; repeated rows share a shard and
    get slots of their own; an empty table gives no rows; other columns are ignored.

    Only ids and sizes are shuffled.  The offsets come from a second scan that
    reads the id column alone, and hold one row per shard and bucket.
    """
    bucket = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(SLOT_BUCKETS)).cast("int")
    placed = docs.select("doc_id", shard_of(F.col("doc_id"), tree).alias("shard"), bucket.alias("bucket"))
    by_shard = Window.partitionBy("shard").orderBy("bucket")
    offsets = (
        placed.groupBy("shard", "bucket").count()
        .select("shard", "bucket", (F.sum("count").over(by_shard) - F.col("count")).alias("before"))
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        bucket.alias("bucket"),
        shard_of(F.col("doc_id"), grown).alias("grown_shard"),
    )
    within = Window.partitionBy("shard", "bucket").orderBy("doc_id", "size", "text_crc32")
    return (
        rows.withColumn("place", F.row_number().over(within))
        .join(F.broadcast(offsets), ["shard", "bucket"])
        .select("doc_id", "size", "text_crc32", "shard",
                (F.col("before") + F.col("place") - 1).cast("long").alias("slot"), "grown_shard")
    )
