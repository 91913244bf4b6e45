"""Removing passages that occur more than once in a corpus, by level-wise doubling.

A passage counts as repeated when a window of ``window`` consecutive words also
starts anywhere else.  Such a window is repeated at every shorter length too, so
the search starts with short windows and extends only those that are repeated to
twice the length, until the full length is reached or no candidates survive.

Below the full length one short window stands for each candidate: the one with the
smallest hash among those inside it.  Equal candidates choose the same one, so none
is missed, and neighbours mostly share theirs, so few are compared.

Window hashes travel in packed blocks, one per task and hash bucket.  A task settles
the windows that it sees twice itself and sends each only once, so a window that
occurs in a third of all documents puts no more than one entry per task in a bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmend.llm import rolling
from postmend.operators.joins import estimated_size

WINDOW = 35
SHORTEST = 8                    # words; doubling starts at the first half that is no shorter than this
BYTES_PER_BUCKET = 32 << 20     # of the table's estimated size
LEAST_BUCKETS = 48
ENTRIES_PER_BLOCK = 2_000_000

ENTRY_COLUMNS = "bucket int, row_id long, hashes binary, rows binary, places binary"
PLACE_COLUMNS = "row_id long, places binary"
SETTLED = np.iinfo(np.int64).min  # row of an entry that is known to be repeated; its place is how often


def level_lengths(window: int, shortest: int = SHORTEST) -> list[int]:
    """``window`` and its repeated halves, rounded up, from the shortest on."""
    lengths = [window]
    while (lengths[0] + 1) // 2 >= shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def unpacked(packed: list[bytes] | None) -> np.ndarray:
    return np.unique(np.frombuffer(b"".join(packed or ()), "<u4"))


def _candidates(values: np.ndarray, length: int, below: int | None, repeated: np.ndarray, window: int):
    """Places and hashes of the ``length``-word windows to compare, given the repeated ones one level below."""
    count = len(values) - window + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    if below is None:
        alive = np.ones(count, bool)
    else:
        shorter = rolling.window_hashes(values, below)
        marked = np.full(len(shorter), rolling.LARGEST)
        marked[repeated] = shorter[repeated]
        width = window - below + 1
        alive = rolling.lowest_of_ranges(marked, width) == rolling.lowest_of_ranges(shorter, width)
    hashes = rolling.window_hashes(values, length)
    width = window - length + 1
    places = rolling.chosen_by_ranges(hashes, rolling.lowest_of_ranges(hashes, width), alive, width)
    return places, hashes[places]


def packed_by_row(rows: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """The places of each row, packed; ``rows`` must be sorted."""
    bounds = [0, *(np.flatnonzero(np.diff(rows)) + 1), len(rows)] if len(rows) else [0]
    for start, end in pairwise(bounds):
        yield int(rows[start]), places[start:end].astype("<u4").tobytes()


def _entry_batches(hashes: np.ndarray, rows: np.ndarray, places: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """One row per bucket with its entries, and one per document with what is settled here."""
    order = np.argsort(hashes, kind="stable")
    equal = hashes[order][1:] == hashes[order][:-1]
    again, first = np.zeros(len(order), bool), np.ones(len(order), bool)
    again[1:] |= equal
    again[:-1] |= equal
    first[1:] = ~equal
    twice = np.zeros(len(order), bool)
    twice[order] = again
    times = np.zeros(len(order), np.int64)
    times[order[first]] = np.diff(np.flatnonzero(first), append=len(order))
    sent = np.zeros(len(order), bool)
    sent[order] = first
    out: dict[str, list] = {name: [] for name in ("bucket", "row_id", "hashes", "rows", "places")}
    bucket_of = (hashes >> np.uint64(20)) % np.uint64(buckets)
    chosen = np.flatnonzero(sent)
    chosen = chosen[np.argsort(bucket_of[chosen], kind="stable")]
    bounds = np.searchsorted(bucket_of[chosen], np.arange(buckets + 1, dtype=np.uint64))
    for bucket in np.flatnonzero(np.diff(bounds)):
        part = chosen[bounds[bucket]:bounds[bucket + 1]]
        for name, value in (
            ("bucket", int(bucket)), ("row_id", None), ("hashes", hashes[part].astype("<u8").tobytes()),
            ("rows", np.where(twice[part], SETTLED, rows[part]).astype("<i8").tobytes()),
            ("places", np.where(twice[part], times[part], places[part]).astype("<u4").tobytes())):
            out[name].append(value)
    for row, packed in packed_by_row(rows[twice], places[twice]):
        for name, value in (("bucket", row % buckets), ("row_id", row), ("hashes", None), ("rows", None), ("places", packed)):
            out[name].append(value)
    yield pa.RecordBatch.from_arrays([
        pa.array(out["bucket"], pa.int32()), pa.array(out["row_id"], pa.int64()),
        *(pa.array(out[name], pa.binary()) for name in ("hashes", "rows", "places"))], list(out))


def word_values(data: bytes) -> np.ndarray:
    return rolling.word_hashes(data, *rolling.word_bounds(data))


def window_entries(
    length: int, below: int | None, window: int, buckets: int, values_of: Callable[[bytes], np.ndarray] = word_values
):
    """A function from texts to the entries of their candidate windows of ``length`` units.

    ``values_of`` splits a text into the units that windows are made of.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        count = 0
        for batch in batches:
            packed = batch.column("repeated") if below else None
            for k, (row, text) in enumerate(zip(batch.column("row_id"), batch.column("text"), strict=True)):
                data = memoryview(text.as_buffer()) if text.is_valid else b""
                values = values_of(data)
                places, hashes = _candidates(values, length, below, unpacked(packed[k].as_py()) if below else None, window)
                found.append((hashes, np.full(len(places), row.as_py(), np.int64), places))
                count += len(places)
                if count >= ENTRIES_PER_BLOCK:
                    yield from _entry_batches(*map(np.concatenate, zip(*found, strict=True)), buckets)
                    found, count = [], 0
        if count:
            yield from _entry_batches(*map(np.concatenate, zip(*found, strict=True)), buckets)

    return windows


def repeated_in_bucket(table: pa.Table) -> pa.Table:
    """The places of the windows of one bucket that occur twice or more, by document."""
    settled = table.filter(pc.is_valid(table["row_id"]))
    sent = table.filter(pc.is_null(table["row_id"]))
    hashes, rows, places = (
        np.frombuffer(b"".join(sent[name].to_pylist()), kind)
        for name, kind in (("hashes", "<u8"), ("rows", "<i8"), ("places", "<u4")))
    order = np.argsort(hashes, kind="stable")
    equal = hashes[order][1:] == hashes[order][:-1]
    again = np.zeros(len(order), bool)
    again[1:] |= equal
    again[:-1] |= equal
    again = order[again]
    again = again[rows[again] != SETTLED]
    again = again[np.argsort(rows[again], kind="stable")]
    packed = list(packed_by_row(rows[again], places[again]))
    return pa.table({
        "row_id": pa.array([*settled["row_id"].to_pylist(), *(p[0] for p in packed)], pa.int64()),
        "places": pa.array([*settled["places"].to_pylist(), *(p[1] for p in packed)], pa.binary())})


def _remove(window: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, packed in zip(batch.column("text"), batch.column("repeated"), strict=True):
                data = text.as_py().encode() if text.is_valid else b""
                starts, ends = rolling.word_bounds(data)
                # Every repeated window opens a stretch of removed words and closes it after its last.
                change = np.zeros(len(starts) + 1, np.int64)
                at = unpacked(packed.as_py()).astype(np.int64)
                change[at] += 1
                change[at + window] -= 1
                left = np.cumsum(change)[:-1] == 0
                counts.append(len(starts))
                removed.append(len(starts) - int(left.sum()))
                kept.append(b" ".join([data[a:b] for a, b in zip(starts[left].tolist(), ends[left].tolist(), strict=True)]).decode())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in batch.schema.names if name != "repeated"),
                 pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                [*(name for name in batch.schema.names if name != "repeated"), "n_words", "n_removed", "kept_text"])

    return remove


def remove_repeats(docs: DataFrame, window: int = WINDOW, shortest: int = SHORTEST) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``.

    Every word covered by a window of ``window`` words that also starts elsewhere,
    in the same document or another, is removed; all copies go.  ``kept_text`` holds
    the other words, joined by single spaces.  Windows are judged on the input, not on
    what is left.  Null and blank texts have no words; a repeated row repeats its
    windows; an empty table gives no rows.  ``docs`` must be read from files, so that
    reading it again gives the same rows in the same order.
    """
    rows = docs.drop("row_id", "n_words", "n_removed", "kept_text").withColumn("row_id", F.monotonically_increasing_id())
    texts = rows.select("row_id", "text")
    buckets = max(LEAST_BUCKETS, estimated_size(docs) // BYTES_PER_BUCKET)

    def with_repeats(left: DataFrame, repeats: DataFrame, how: str) -> DataFrame:
        by_row = repeats.groupBy("row_id").agg(F.collect_list("places").alias("repeated"))
        return left.join(by_row.hint("shuffle_hash"), "row_id", how)

    repeats, below = None, None
    for length in level_lengths(window, shortest):
        source = texts if below is None else with_repeats(texts, repeats, "inner")
        repeats = (
            source.mapInArrow(window_entries(length, below, window, buckets), ENTRY_COLUMNS)
            .groupBy("bucket").applyInArrow(repeated_in_bucket, PLACE_COLUMNS)
        )
        below = length
    joined = with_repeats(rows, repeats, "left").drop("row_id")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema if f.name != "repeated")
    return joined.mapInArrow(_remove(window), f"{schema}, n_words long, n_removed long, kept_text string")
