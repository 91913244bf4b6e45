"""Exact top-k inner-product search over vectors of small integers.

Every component is split into binary digits.  The vectors that have digit ``b`` set
in dimension ``d`` form one posting segment, whose entries all have the impact
``2 ** b``.  Segments are processed from the highest impact down, for all queries
of a block at once, adding to running scores.  What the digits still to come can
add or take away is bounded, so processing stops as soon as few vectors can still
reach the top k of each query; only those are then scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmend.llm.common import written

SCALE = 256
TOP_K = 5
QUERY_EVERY = 50            # rows whose id this divides are the queries
VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 512

# Below this size of a component, sums of products are exact as floating-point numbers.
SMALL = 16384 * SCALE

# Processing stops once at most this many vectors per query can be in its top k.
RESCORE = 64


def _blocks(rows_per_block: int):
    """A function packing rows of (vec_id, impacts) into rows of (ids, matrix)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            values = batch.column(1)
            width = len(values[0]) if len(values) else 0
            matrix = values.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            for at in range(0, len(ids), rows_per_block):
                part = slice(at, at + rows_per_block)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[part].astype("<i8").tobytes()], pa.binary()),
                     pa.array([matrix[part].astype("<i4").tobytes()], pa.binary())], ["ids", "matrix"])

    return pack


def best_of_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, top_k: int, rescore: int = RESCORE
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``top_k`` best vectors of a block for each query, as (query id, ids, scores).

    Ties go to the smaller id, and a query never meets its own id.  Where components are too
    large for exact floating-point sums, every vector of the block is scored exactly.
    """
    small = max(np.abs(vectors).max(initial=0), np.abs(queries).max(initial=0)) < SMALL
    lowest = vectors.min(axis=0)
    digits = (vectors - lowest).astype(np.int64)                # all 0 or more
    q = queries.astype(np.float64)                              # products of small integers are exact
    gain, loss = np.maximum(q, 0).sum(axis=1), np.minimum(q, 0).sum(axis=1)
    scores = np.repeat((q @ lowest.astype(np.float64))[:, None], len(ids), axis=1)
    scores[query_ids[:, None] == ids[None, :]] = -np.inf
    kth = min(top_k, len(ids))
    possible = np.ones(scores.shape, bool)
    for b in range(int(digits.max()).bit_length() - 1 if small else -1, -1, -1):
        segment = ((digits >> b) & 1).astype(np.float64)        # one column per dimension's posting segment
        scores += float(1 << b) * (q @ segment.T)
        rest = (1 << b) - 1                                     # the most that later digits add to a component
        worst_kth = np.partition(scores, len(ids) - kth, axis=1)[:, len(ids) - kth] + rest * loss
        possible = scores + (rest * gain)[:, None] >= worst_kth[:, None]
        if possible.sum(axis=1).max() <= rescore:
            break
    for row, query in enumerate(query_ids):
        members = np.flatnonzero(possible[row] & (ids != query))
        exact = vectors[members].astype(np.int64) @ queries[row].astype(np.int64)
        best = np.lexsort((ids[members], -exact))[:top_k]
        yield query, ids[members[best]], exact[best]


def _search(width: int, top_k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids, query_ids = np.frombuffer(pair["ids"], "<i8"), np.frombuffer(pair["query_ids"], "<i8")
                vectors = np.frombuffer(pair["matrix"], "<i4").reshape(-1, width)
                queries = np.frombuffer(pair["query_matrix"], "<i4").reshape(-1, width)
                found = list(best_of_block(query_ids, queries, ids, vectors, top_k))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]), pa.int64()),
                    pa.array(np.concatenate([f[1] for f in found]), pa.int64()),
                    pa.array(np.concatenate([f[2] for f in found]), pa.int64())], ["query_id", "vec_id", "score"])

    return search


def top_matches(embeddings: DataFrame, top_k: int = TOP_K, query_every: int = QUERY_EVERY) -> DataFrame:
    """For each query row, the ``top_k`` other rows with the highest integer inner product.

    Components become ``floor(256 * x)``.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller id.  Rows with a null id, a null
    vector or a null or non-finite component take no part.  Shorter vectors count as filled up
    with zeros.  A component so large that a score might not fit 64 bits (above 1,000,000 for
    64 components) leaves its row out too.  Rows with equal ids count as one vector's copies
    and are never each other's match.  An empty table gives no rows.

    Queries and vectors are packed into blocks, and every block of queries meets
    every block of vectors once, so a task holds two blocks however many rows
    there are and however many of them are equal.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = embeddings.where(F.col("vec_id").isNotNull() & x.isNotNull()).where(finite)
    width = max(1, whole.agg(F.max(F.size(x))).first()[0] or 0)
    largest = math.isqrt((1 << 62) // width) // SCALE
    impacts = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE).cast("int"))
    usable = written(whole.where(F.forall(x, lambda v: F.abs(v) < largest)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.concat(impacts, F.array_repeat(F.lit(0), F.lit(width) - F.size(x))).alias("impacts")), "search-vectors")

    schema = "ids binary, matrix binary"
    vectors = usable.mapInArrow(_blocks(VECTORS_PER_BLOCK), schema)
    queries = usable.where(F.col("vec_id") % query_every == 0).mapInArrow(_blocks(QUERIES_PER_BLOCK), schema)
    # Each query block is copied to every group of vector blocks and meets its members there.
    # Groups grow in number with the vectors, so that each holds about one block.
    groups = max(8, -(-usable.count() // VECTORS_PER_BLOCK))
    paired = vectors.withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups))).join(
        queries.select(F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix"),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group")), "group")
    found = paired.select("ids", "matrix", "query_ids", "query_matrix").mapInArrow(
        _search(width, top_k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_k).select(
        "query_id", "rank", "vec_id", "score")
