"""Removing byte strings that an earlier document holds, by sorting suffixes bucket by bucket.

A byte goes when a 50-byte string that covers it also starts in a document with a
smaller id.  Suffixes that agree in their first 50 bytes stand together in suffix
order, so sorting shows for each the smallest document of its group.

The suffixes of a corpus are many times larger than the corpus.  A first pass drops
those that cannot have a partner: within every 50-byte string the 20-byte string with
the smallest hash, its anchor, must occur twice.  The anchor also decides the bucket.
Neighbouring suffixes mostly share theirs, so they travel as one piece of text.  Around an
anchor that is very frequent, each suffix goes to a bucket chosen by its whole 50 bytes.

Each bucket is sorted on its own.  Its suffixes are compared by their first and last
12 bytes; longer ties are decided by a difference cover.  The cover holds 4 of every
13 places, so chosen that any two places reach it after the same number of steps,
fewer than 13.  The 38-byte strings at the cover's places are ranked once per bucket.
Two tied suffixes are equal exactly when their ranks are after those common steps.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmend.llm import rolling
from postmend.llm.common import written
from postmend.llm.repeated_passages import (
    BYTES_PER_BUCKET, ENTRY_COLUMNS, LEAST_BUCKETS, PLACE_COLUMNS, SETTLED, repeated_in_bucket, unpacked, window_entries,
)
from postmend.operators.joins import estimated_size

LENGTH = 50
ANCHOR = 20
BUCKETS = 8                     # suffix buckets for each bucket of the first pass

PERIOD = 13
COVER = (0, 1, 3, 9)            # every difference modulo 13 occurs between two of these
REACH = LENGTH - PERIOD + 1     # bytes ranked at a cover place; never reaches past a suffix's first 50

LONGEST_PIECE = 4096            # suffixes of a piece; only periodic text comes near it
PIECES_PER_BATCH = 200_000
BYTES_PER_BATCH = 32 << 20

# An anchor is frequent when it occurs more often than once per this many bytes of an
# average bucket, and at least so often.
BYTES_PER_OCCURRENCE = 128
LEAST_FREQUENT = 1000
FILTER_BITS = 1 << 23           # of the filter that tells every task the frequent anchors

_PIECES = "bucket int, pieces binary, lengths binary, ids binary, places binary, doc_id long, ranges binary"
_RANGES = "doc_id long, ranges binary"
_IN_COVER = np.isin(np.arange(PERIOD), COVER)
# After how many steps two places, given by their remainders, both reach the cover.
_COMMON_STEPS = np.array([
    [next(k for k in range(PERIOD) if _IN_COVER[(a + k) % PERIOD] and _IN_COVER[(b + k) % PERIOD]) for b in range(PERIOD)]
    for a in range(PERIOD)])


def _ranges(ids: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """For each document its places as (first, end) pairs; ``ids`` must be sorted."""
    breaks = np.flatnonzero((np.diff(ids) != 0) | (np.diff(places) != 1)) + 1
    starts = np.concatenate([[0], breaks]).astype(np.int64)
    ends = np.concatenate([breaks, [len(ids)]]).astype(np.int64)
    pairs = np.stack([places[starts], places[ends - 1] + 1], axis=1).astype("<u4")
    owner = ids[starts]
    bounds = np.concatenate([[0], np.flatnonzero(np.diff(owner)) + 1, [len(owner)]])
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        yield int(owner[start]), pairs[start:end].tobytes()


def _frequent_anchors(least: int):
    """A function from a bucket's entries to its repeated places, and in a row without id its frequent anchors."""

    def repeated(table: pa.Table) -> pa.Table:
        sent = table.filter(pc.is_null(table["row_id"]))
        hashes, rows, times = (
            np.frombuffer(b"".join(sent[name].to_pylist()), kind)
            for name, kind in (("hashes", "<u8"), ("rows", "<i8"), ("places", "<u4")))
        times = np.where(rows == SETTLED, times, 1)
        bins = (hashes & np.uint64(0xFFFF)).astype(np.int64)
        likely = np.bincount(bins, times, 1 << 16)[bins] >= least   # only these few need exact counts
        anchors, at = np.unique(hashes[likely], return_inverse=True)
        frequent = anchors[np.bincount(at, times[likely], len(anchors)) >= least]
        found = repeated_in_bucket(table)
        if not len(frequent):
            return found
        return pa.concat_tables([found, pa.table(
            {"row_id": pa.array([None], pa.int64()), "places": pa.array([frequent.astype("<u8").tobytes()], pa.binary())})])

    return repeated


def _bit_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = np.unique(np.frombuffer(b"".join(batch.column("places").to_pylist()), "<u8") % np.uint64(FILTER_BITS))
        values = (np.uint64(1) << (bits % np.uint64(64))).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array((bits >> np.uint64(6)).astype(np.int32)), pa.array(values)], ["word", "bits"])


def _frequent_filter(anchors: DataFrame) -> np.ndarray:
    """The frequent anchors as a bit filter of fixed size.

    An anchor that only shares a frequent one's bit is treated as frequent everywhere, which costs time alone.
    """
    words = np.zeros(FILTER_BITS // 64, np.int64)
    rows = (
        anchors.where("row_id is null").mapInArrow(_bit_words, "word int, bits long")
        .groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas())     # at most one row per word of the filter
    words[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return words.view(np.uint64)


class _Pieces(NamedTuple):
    """Stretches of a text that hold candidate suffixes, as columns."""

    starts: np.ndarray          # in the joined texts
    sizes: np.ndarray
    ids: np.ndarray
    places: np.ndarray          # of the first suffix in its document
    keys: np.ndarray            # choose the bucket

    def take(self, chosen: np.ndarray | slice) -> _Pieces:
        return _Pieces(*(column[chosen] for column in self))


def _candidate_runs(data: bytes, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place, end and anchor of each run of suffixes that can have partners."""
    short = rolling.window_hashes(rolling.byte_values(data), ANCHOR)
    marked = np.full(len(short), rolling.LARGEST)
    repeated = repeated[repeated < len(short)]                  # rows with equal ids can have texts of any length
    marked[repeated] = short[repeated]
    width = LENGTH - ANCHOR + 1
    anchors = rolling.lowest_of_ranges(short, width)
    places = np.flatnonzero(rolling.lowest_of_ranges(marked, width) == anchors)
    anchors = anchors[places]
    new = np.ones(len(places), bool)
    new[1:] = (np.diff(places) != 1) | (anchors[1:] != anchors[:-1])
    firsts = np.flatnonzero(new)
    lengths = np.diff(firsts, append=len(places))
    if len(lengths) and lengths.max() > LONGEST_PIECE:
        new[np.concatenate([np.arange(f, f + n, LONGEST_PIECE) for f, n in zip(firsts, lengths, strict=True)])] = True
        firsts = np.flatnonzero(new)
        lengths = np.diff(firsts, append=len(places))
    return places[firsts], places[firsts] + lengths, anchors[firsts]


def _eights(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where to read eight bytes at a time to see pieces of these sizes whole, with the pieces that reach so far."""
    members = np.arange(len(sizes))
    for offset in range(0, int(sizes.max(initial=0)), 8):
        members = members[sizes[members] > offset]
        yield members, np.minimum(offset, sizes[members] - 8)


def _copies(text: np.ndarray, pieces: _Pieces) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each piece's bytes, and whether a smaller document has the same piece."""
    eight = np.ndarray(max(len(text) - 7, 0), "<u8", text, strides=(1,))
    hashes = pieces.sizes.astype(np.uint64)
    for members, offsets in _eights(pieces.sizes):
        hashes[members] = rolling.mixed(hashes[members] * np.uint64(3) ^ eight[pieces.starts[members] + offsets])
    order = np.lexsort((pieces.ids, hashes))
    groups = _groups(hashes[order])[:len(order)]
    lowest = np.empty(len(order), np.int64)
    lowest[order] = np.repeat(order[groups], np.diff(groups, append=len(order)))
    copied = (pieces.ids > pieces.ids[lowest]) & (pieces.sizes == pieces.sizes[lowest])
    for members, offsets in _eights(np.where(copied, pieces.sizes, 0)):     # equal hashes alone prove nothing
        copied[members] &= eight[pieces.starts[members] + offsets] == eight[pieces.starts[lowest[members]] + offsets]
    return hashes, copied


def _single_suffixes(pieces: _Pieces) -> _Pieces:
    counts = pieces.sizes - LENGTH + 1
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return _Pieces(
        np.repeat(pieces.starts, counts) + within, np.full(len(within), LENGTH), np.repeat(pieces.ids, counts),
        np.repeat(pieces.places, counts) + within, np.repeat(pieces.keys, counts))


def _cut_pieces(buckets: int, frequent: Broadcast):
    """A function from texts to the pieces that hold their candidate suffixes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, found, size, count = [], [], 0, 0
        for batch in batches:
            for doc_id, text, packed in zip(batch.column("doc_id"), batch.column("text"), batch.column("repeated"), strict=True):
                data = memoryview(text.as_buffer())
                firsts, ends, anchors = _candidate_runs(data, unpacked(packed.as_py()))
                if not len(firsts):
                    continue
                texts.append(np.frombuffer(data, np.uint8))
                found.append(_Pieces(firsts + size, ends - firsts + LENGTH - 1, np.full(len(firsts), doc_id.as_py()), firsts, anchors))
                size += len(data)
                count += len(firsts)
                if count >= PIECES_PER_BATCH or size >= BYTES_PER_BATCH:
                    yield _by_bucket(np.concatenate(texts), _joined(found), buckets, frequent.value)
                    texts, found, size, count = [], [], 0, 0
        if found:
            yield _by_bucket(np.concatenate(texts), _joined(found), buckets, frequent.value)

    return cut


def _joined(parts: list[_Pieces]) -> _Pieces:
    return _Pieces(*map(np.concatenate, zip(*parts, strict=True)))


def _by_bucket(text: np.ndarray, pieces: _Pieces, buckets: int, frequent: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with its pieces, and one per document with what is settled here.

    Of equal pieces only the smallest document's is sent, since the others are known to
    have an earlier partner.  Suffixes around a frequent anchor are sent one by one, to
    buckets that their whole 50 bytes choose.  So a phrase that very many documents share
    fills no bucket, and a longer passage reaches its buckets no more than once per batch.
    """
    bits = pieces.keys % np.uint64(FILTER_BITS)
    often = (frequent[(bits >> np.uint64(6)).astype(np.int64)] >> (bits % np.uint64(64)) & np.uint64(1)).astype(bool)
    _, copied = _copies(text, pieces)
    single = _single_suffixes(pieces.take(often & ~copied))
    contents, copied_again = _copies(text, single)
    sent = _joined([pieces.take(~often & ~copied), single._replace(keys=contents).take(~copied_again)])
    settled = _joined([pieces.take(copied), single.take(copied_again)])

    bucket_of = ((sent.keys >> np.uint64(16)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket_of, kind="stable")
    sent, bucket_of = sent.take(order), bucket_of[order]
    rows = []
    for start, end in _stretches(bucket_of):
        part = sent.take(slice(start, end))
        before = np.cumsum(part.sizes) - part.sizes
        content = text[np.repeat(part.starts - before, part.sizes) + np.arange(part.sizes.sum())]
        rows.append((int(bucket_of[start]), content.tobytes(), part.sizes.astype("<u4").tobytes(), part.ids.astype("<i8").tobytes(),
                     part.places.astype("<u4").tobytes(), None, None))
    settled = settled.take(np.argsort(settled.ids, kind="stable"))
    pairs = np.stack([settled.places, settled.places + settled.sizes - LENGTH + 1], axis=1).astype("<u4")
    for start, end in _stretches(settled.ids):
        row = int(settled.ids[start])
        rows.append((row % buckets, None, None, None, None, row, pairs[start:end].tobytes()))
    names = ["bucket", "pieces", "lengths", "ids", "places", "doc_id", "ranges"]
    kinds = [pa.int32(), *[pa.binary()] * 4, pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def _stretches(ordered: np.ndarray) -> Iterator[tuple[int, int]]:
    """First place and end of each run of equal values."""
    if len(ordered):
        yield from pairwise([*_groups(ordered).tolist(), len(ordered)])


def _groups(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.concatenate([[0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1])


def _sorted(text: np.ndarray, places: np.ndarray, offsets: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``places`` by their first eight bytes, then by the four bytes at each of ``offsets``.

    Also the rank of each in that order, where equal ones share theirs.  After the first
    bytes only groups whose members differ are sorted again.
    """
    four = np.ndarray(len(text) - 3, ">u4", text, strides=(1,))
    keys = np.ndarray(len(text) - 7, ">u8", text, strides=(1,))[places].astype(np.uint64)
    order = np.argsort(keys)
    keys = keys[order]
    ranks = np.zeros(len(keys), np.int64)
    np.cumsum(keys[1:] != keys[:-1], out=ranks[1:])
    for offset in offsets:
        values = four[places[order] + offset].astype(np.int64)
        differs = (values[1:] != values[:-1]) & (ranks[1:] == ranks[:-1])
        if not differs.any():
            continue
        mixed = np.zeros(ranks[-1] + 1, bool)
        mixed[ranks[1:][differs]] = True
        members = np.flatnonzero(mixed[ranks])
        again = members[np.argsort(ranks[members] << 32 | values[members])]
        order[members], values[members] = order[again], values[again]
        np.cumsum((values[1:] != values[:-1]) | (ranks[1:] != ranks[:-1]), out=ranks[1:])
    return order, ranks


def _cover_ranks(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """At the cover's places that ``starts`` reach, the rank of the ``REACH`` bytes from there; 0 elsewhere."""
    reached = np.zeros(len(text), bool)
    for steps in range(PERIOD):
        reached[starts + steps] = True
    places = np.flatnonzero(reached)
    places = places[_IN_COVER[places % PERIOD]]
    ranks = np.zeros(len(text), np.uint64)
    order, by_order = _sorted(text, places, (*range(8, REACH - 4, 4), REACH - 4))
    ranks[places[order]] = by_order
    return ranks


def earliest_partners(text: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For the suffix at each of ``starts``, the smallest id among those with the same first 50 bytes."""
    order, ties = _sorted(text, starts, (8, LENGTH - 12, LENGTH - 8, LENGTH - 4))
    groups = _groups(ties)
    sizes = np.diff(groups, append=len(ties))
    ordered = ids[order]
    lowest = np.minimum.reduceat(ordered, groups)
    mixed = np.repeat(lowest < np.maximum.reduceat(ordered, groups), sizes)
    earliest = ids.copy()
    open_ties = order[mixed]                                    # a single document's suffixes need no decision
    if not len(open_ties):
        return earliest
    ranks = _cover_ranks(text, starts[open_ties])

    # Most tied suffixes equal one of their group's smallest document.
    first = np.zeros(len(groups), np.int64)
    at_lowest = np.flatnonzero(ordered == np.repeat(lowest, sizes))
    first[ties[at_lowest]] = order[at_lowest]
    first = first[ties[mixed]]
    steps = _COMMON_STEPS[starts[open_ties] % PERIOD, starts[first] % PERIOD]
    equal = ranks[starts[open_ties] + steps] == ranks[starts[first] + steps]
    earliest[open_ties[equal]] = ids[first[equal]]

    tie = ties[mixed][~equal].astype(np.uint64) << np.uint64(32)
    open_ties = open_ties[~equal]
    for steps in range(PERIOD):
        reached = _IN_COVER[(starts[open_ties] + steps) % PERIOD]
        members = open_ties[reached]
        if not len(members):
            continue
        keys = tie[reached] | ranks[starts[members] + steps]
        by_key = np.argsort(keys)
        members, equal = members[by_key], _groups(keys[by_key])
        lowest = np.repeat(np.minimum.reduceat(ids[members], equal), np.diff(equal, append=len(members)))
        earliest[members] = np.minimum(earliest[members], lowest)
    return earliest


def _sort_bucket(table: pa.Table) -> pa.Table:
    """The places of one bucket's suffixes whose first bytes an earlier document holds too."""
    settled = table.filter(pc.is_valid(table["doc_id"])).select(["doc_id", "ranges"])
    sent = table.filter(pc.is_null(table["doc_id"]))
    if not sent.num_rows:
        return settled
    text, lengths, owners, firsts = (
        np.frombuffer(b"".join(sent[name].to_pylist()), kind)
        for name, kind in (("pieces", "u1"), ("lengths", "<u4"), ("ids", "<i8"), ("places", "<u4")))
    before = np.cumsum(lengths, dtype=np.int64) - lengths
    order = np.lexsort((firsts, owners))
    lengths, owners, firsts, before = lengths[order], owners[order], firsts[order], before[order]
    counts = lengths.astype(np.int64) - LENGTH + 1
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = within + np.repeat(before, counts)
    ids = np.repeat(owners, counts)
    later = np.flatnonzero(ids > earliest_partners(text, starts, ids))
    places = within[later] + np.repeat(firsts, counts)[later]
    found = list(_ranges(ids[later], places)) if len(later) else []
    return pa.concat_tables([settled, pa.table(
        {"doc_id": pa.array([f[0] for f in found], pa.int64()), "ranges": pa.array([f[1] for f in found], pa.binary())})])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, spans, kept = [], [], [], []
        for text, packed in zip(batch.column("text"), batch.column("ranges"), strict=True):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            pairs = np.frombuffer(b"".join(packed.as_py() or ()), "<u4").reshape(-1, 2).astype(np.int64)
            np.add.at(change, np.minimum(pairs[:, 0], len(data)), 1)
            np.add.at(change, np.minimum(pairs[:, 1] + LENGTH - 1, len(data)), -1)
            gone = np.cumsum(change)[:-1] > 0
            sizes.append(len(data))
            removed.append(int(gone.sum()))
            spans.append(int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(data) else 0)
            kept.append(data[~gone].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps, which nothing refers to any more."""
    for _ in range(2):  # one collection often leaves the last job's files
        gc.collect()
        spark.sparkContext._jvm.System.gc()


def remove_earlier_strings(docs: DataFrame) -> DataFrame:
    """Per document ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    Texts are UTF-8 bytes and a null text is empty.  Removed are all bytes covered by a
    50-byte string that also starts in a document with a smaller id; strings are judged
    on the input.  ``doc_id`` must tell documents apart: rows with equal ids count as
    copies of one document and never remove each other's bytes.  Rows with a null id
    are returned whole.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = rows.where("doc_id is not null and octet_length(text) >= 50")
    buckets = max(LEAST_BUCKETS, estimated_size(docs) // BYTES_PER_BUCKET)

    least = max(LEAST_FREQUENT, estimated_size(docs) // (BYTES_PER_OCCURRENCE * BUCKETS * buckets))

    anchors = written(
        texts.withColumnRenamed("doc_id", "row_id")
        .mapInArrow(window_entries(ANCHOR, None, LENGTH, buckets, rolling.byte_values), ENTRY_COLUMNS)
        .groupBy("bucket").applyInArrow(_frequent_anchors(least), PLACE_COLUMNS), "repeated-anchors")
    frequent = spark.sparkContext.broadcast(_frequent_filter(anchors))
    _release_shuffles(spark)
    by_document = anchors.where("row_id is not null").groupBy(F.col("row_id").alias("doc_id")).agg(F.collect_list("places").alias("repeated"))
    found = written(
        texts.join(by_document.hint("shuffle_hash"), "doc_id")
        .mapInArrow(_cut_pieces(BUCKETS * buckets, frequent), _PIECES)
        .groupBy("bucket").applyInArrow(_sort_bucket, _RANGES), "removed-ranges")
    _release_shuffles(spark)
    ranges = found.groupBy("doc_id").agg(F.collect_list("ranges").alias("ranges"))
    return rows.join(ranges.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
