"""Short codes for vectors: product quantization with nearest entries found by Orchard's search.

A vector is cut into parts, and each part is replaced by the number of the nearest entry
in that part's codebook.  Codebooks start as parts of given vectors and move to the mean
of the parts assigned to them, round by round.

Orchard's search keeps for every entry a list of all entries by distance from it.  It
walks along the list of the best entry so far.  A better entry must lie within twice the
current distance of that entry, so the walk stops beyond that; on finding one, it jumps
to the better entry's list.  Entries already compared with a part are marked and skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmend.llm.common import written

PARTS = 4
ENTRIES = 256               # one byte of code for each part
ROUNDS = 4
SCALE = 1024

# Scaled components stay below 2 ** 27, so that squared distances fit 64 bits.
LARGEST = float(1 << 17)

# Entries of a list that one step of the walk compares.
STEP = 16

# Tables with at most this many rows are copied to every task of a join.
BROADCAST_ROWS = 100_000


class Codebook:
    """The entries of one part, each with the list of all entries in order of distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        between = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self.neighbours = np.argsort(between, axis=1, kind="stable")
        # A part closer to its entry than this can't be closer to the neighbour: a quarter of the
        # squared distance, rounded up.
        self.reach = np.take_along_axis(between + 3 >> 2, self.neighbours, axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each point the nearest entry, ties to the lower number, and the squared distance."""
        count = len(self.entries)
        found = np.zeros(len(points), np.int64)
        distance = ((points - self.entries[0]) ** 2).sum(axis=1)
        seen = np.zeros((len(points), count), bool)
        seen[:, 0] = True
        place = np.zeros(len(points), np.int64)
        walking = np.arange(len(points))
        while len(walking):
            at = place[walking, None] + np.arange(STEP)
            listed = np.minimum(at, count - 1)
            current = found[walking, None]
            entries = self.neighbours[current, listed]
            close = (at < count) & (self.reach[current, listed] <= distance[walking, None])
            row, column = np.nonzero(close & ~seen[walking[:, None], entries])
            points_met, entries_met = walking[row], entries[row, column]
            seen[points_met, entries_met] = True
            met = np.full(entries.shape, np.iinfo(np.int64).max)
            met[row, column] = ((points[points_met] - self.entries[entries_met]) ** 2).sum(axis=1)
            least = met.min(axis=1)
            first = np.where(met == least[:, None], entries, count).min(axis=1)
            before = distance[walking]
            better = (least < before) | ((least == before) & (first < found[walking]))
            found[walking[better]], distance[walking[better]] = first[better], least[better]
            place[walking] = np.where(better, 0, place[walking] + STEP)
            walking = walking[better | close[:, -1]]
        return found, distance


def _parts(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The scaled vectors of a batch as (part, row, position)."""
    matrix = batch.column("scaled").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, PARTS, width)
    return np.ascontiguousarray(matrix.transpose(1, 0, 2))


def _sums(codebooks: np.ndarray):
    """A function adding up the parts nearest to each entry, one row per entry and task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(entries) for entries in codebooks]
        counts, sums = np.zeros(codebooks.shape[:2], np.int64), np.zeros_like(codebooks)
        for batch in batches:
            for part, points in enumerate(_parts(batch, codebooks.shape[2])):
                found, _ = books[part].nearest(points)
                order = np.argsort(found, kind="stable")
                entries, starts = np.unique(found[order], return_index=True)
                if len(entries):
                    sums[part, entries] += np.add.reduceat(points[order], starts, axis=0)
                    counts[part] += np.bincount(found, minlength=len(counts[part]))
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry], pa.int64()),
             pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    return add


def _encode(codebooks: np.ndarray):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(entries) for entries in codebooks]
        for batch in batches:
            nearest = [books[part].nearest(points) for part, points in enumerate(_parts(batch, codebooks.shape[2]))]
            codes = np.stack([found for found, _ in nearest], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes() for row in codes], pa.binary()),
                 pa.array(sum(distance for _, distance in nearest), pa.int64())], ["vec_id", "label", "code", "error"])

    return encode


@dataclass(frozen=True)
class Compressed:
    """``rows`` hold ``vec_id``, ``label``, ``code`` (a byte per part) and ``error``.

    ``codebooks`` is indexed by part, entry and position within the part.
    """

    rows: DataFrame
    codebooks: np.ndarray


def compress(embeddings: DataFrame, rounds: int = ROUNDS) -> Compressed:
    """Codebooks learned from all vectors, and the code and squared error of each.

    Components become ``floor(1024 * x)``.  The codebooks start as the parts of the
    vectors with the 256 smallest ids.  Each round assigns all parts and moves every used
    entry to the floor of its parts' mean.

    Rows whose vector is null or holds a null or non-finite component are left out.
    Shorter vectors count as filled up with zeros to the length of the longest, and that
    to a multiple of four.  A vector with a component of ``LARGEST`` or more, in either
    direction, has a null code and error.  Repeated rows count each time, equal ids
    stand in order of their vectors, and other columns are ignored.  Without vectors
    there are no rows and no entries.

    Tasks add up their own parts first, so what is shuffled and sent to the driver
    depends on the number of entries alone.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    kept = embeddings.where(x.isNotNull()).where(finite).select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    longest = kept.agg(F.max(F.size(x))).first()[0] or 0
    width = max(1, -(-longest // PARTS))
    fits = F.forall(x, lambda v: F.abs(v) < LARGEST)
    scaled = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE).cast("long"))
    filled = F.concat(scaled, F.array_repeat(F.lit(0).cast("long"), F.lit(width * PARTS) - F.size(x)))
    vectors = written(kept.where(fits).select("vec_id", "label", filled.alias("scaled")), "scaled-vectors")

    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "scaled").limit(ENTRIES).select("scaled").collect()
    codebooks = np.array([row[0] for row in first], np.int64).reshape(len(first), PARTS, width).transpose(1, 0, 2).copy()
    for _ in range(rounds if first else 0):
        sums = vectors.select("scaled").mapInArrow(_sums(codebooks), "part int, entry int, n long, sums array<long>")
        totals = sums.groupBy("part", "entry").agg(F.sum("n"), *(F.sum(F.col("sums")[k]) for k in range(width)))
        for part, entry, n, *total in totals.collect():         # one row per used entry
            codebooks[part, entry] = np.array(total) // n
    rows = vectors.mapInArrow(_encode(codebooks), "vec_id long, label int, code binary, error long") if first else (
        vectors.select("vec_id", "label", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error")))
    too_large = kept.where(~fits).select("vec_id", "label", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error"))
    return Compressed(written(rows.unionByName(too_large), "vector-codes"), codebooks)


def with_label_errors(rows: DataFrame) -> DataFrame:
    """``rows`` with ``label_error``, the error of all vectors with the same label; nulls count as one label."""
    totals = written(rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    if totals.count() <= BROADCAST_ROWS:
        totals = F.broadcast(totals)
    return rows.join(totals, F.col("label").eqNullSafe(F.col("of_label")), "left").drop("of_label")
