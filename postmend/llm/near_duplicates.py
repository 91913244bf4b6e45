"""Near-duplicate documents by circulant MinHash, banding and exact verification.

A document is the set of its five-word shingles.  One permutation scatters the
shingles over the 32-bit numbers; a second one, applied after a circular shift by
``k`` steps, gives signature coordinate ``k``.  Documents that agree in a whole band
of coordinates are candidates, and candidates are linked only when their full sets
are similar enough.

Documents with equal sets are one node from the start.  Within a band bucket every
member is compared with the most central member instead of with all others.
Only where members of a bucket end up in different components can a link be missing
that matters.  Those members are compared by short sketches inside the tasks, and the
pairs that look similar enough by their full sets.  Of the links found there, a task
returns only those that join two components.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmend.llm import rolling
from postmend.llm.common import written
from postmend.llm.components import components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# At a similarity of 0.75 two documents share none of 24 bands of 3 coordinates
# with a probability of 2 in a million.
BANDS = 24
ROWS_PER_BAND = 3

# A sketch holds one bit of each of 1024 coordinates.  Two sets with a similarity of
# 0.75 differ in 128 bits on average, and in more than 179 once in a million times.
SKETCH_BITS = 1024
SKETCH_DISTANCE = 179

# Members compared with one document, and with each other, by one task.
GROUP_MEMBERS = 512
BLOCK_MEMBERS = 4096

_SHIFT = np.uint32(0x9E3779B1)
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted hashes of the distinct shingles of ``text``; A-Z count as a-z.

    A text with fewer words is one shingle, and one without words has none.
    """
    data = (text or "").encode().translate(_LOWER)
    hashes = rolling.word_hashes(data, *rolling.word_bounds(data))
    return np.unique(rolling.window_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def _second_permutation(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    x = (x ^ (x >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return x ^ (x >> np.uint32(16))


def signature(shingles: np.ndarray, coordinates: int = BANDS * ROWS_PER_BAND) -> np.ndarray:
    """The circulant MinHash coordinates of a set of 64-bit shingle hashes."""
    scattered = (shingles >> np.uint64(32)).astype(np.uint32)
    shifts = (np.arange(coordinates, dtype=np.uint32) * _SHIFT)[:, None]
    parts = [_second_permutation(scattered[None, at:at + 4096] + shifts).min(axis=1) for at in range(0, len(scattered), 4096)]
    return np.minimum.reduce(parts)


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different for each band number."""
    values = coordinates.reshape(BANDS, ROWS_PER_BAND).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in range(ROWS_PER_BAND):
        keys = rolling.mixed(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, row])
    return keys.view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests, keys = [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py())
            counts.append(len(shingles))
            digests.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            keys.append(band_keys(signature(shingles)) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_digest", "bands"])


def _compare(table: pa.Table) -> pa.Table:
    """The links between one document and the members of its group."""
    is_hub = table["a"].to_numpy() == table["hub"].to_numpy()
    texts = table["text"]
    hub = shingle_set(texts[int(np.flatnonzero(is_hub)[0])].as_py())
    linked = []
    for k in np.flatnonzero(~is_hub):
        member = shingle_set(texts[int(k)].as_py())
        shared = len(np.intersect1d(hub, member, assume_unique=True))
        if 100 * shared >= SIMILARITY_PERCENT * (len(hub) + len(member) - shared):
            linked.append(k)
    return table.select(["a", "hub"]).take(pa.array(linked, pa.int64())).rename_columns(["a", "b"])


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``hub``) whose full shingle sets are similar enough, as links."""
    sizes = pairs.groupBy("hub").agg(F.ceil(F.count("*") / GROUP_MEMBERS).alias("groups"))
    members = pairs.join(sizes, "hub").select("a", "hub", F.pmod(F.xxhash64("a"), "groups").alias("part"))
    hubs = sizes.select(F.col("hub").alias("a"), "hub", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("part"))
    return (
        members.unionByName(hubs).join(texts, F.col("a") == F.col("doc_id")).select("a", "hub", "part", "text")
        .groupBy("hub", "part").applyInArrow(_compare, "a long, b long")
    )


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signatures = [signature(shingle_set(text.as_py()), SKETCH_BITS) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([np.packbits((s & 1).astype(bool)).tobytes() for s in signatures], pa.binary()),
            pa.array([band_keys(s[:BANDS * ROWS_PER_BAND]).tobytes() for s in signatures], pa.binary())], ["node", "sketch", "keys"])


def _similar_looking(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows of one bucket, or of two blocks of it, that have yet to be compared.

    Their components differ, their sketches are similar, and this bucket is the first that they share.
    """
    found, blocks = (table[name].to_numpy() for name in ("component", "block"))
    sketches, keys = (np.frombuffer(b"".join(table[name].to_pylist()), np.uint64).reshape(len(found), -1) for name in ("sketch", "keys"))
    left = np.flatnonzero(blocks == blocks.min())
    right = np.flatnonzero(blocks == blocks.max())
    pairs = [np.empty((2, 0), np.int64)]
    for at in range(0, len(left), 64):
        part = left[at:at + 64]
        distance = sum(np.bitwise_count(sketches[part, k][:, None] ^ sketches[right, k][None, :]).astype(np.int16)
                       for k in range(sketches.shape[1]))
        i, j = np.nonzero((distance <= SKETCH_DISTANCE) & (found[part][:, None] != found[right][None, :]))
        pairs.append(np.sort(np.stack([part[i], right[j]]), axis=0))
    a, b = np.unique(np.concatenate(pairs, axis=1), axis=1)
    first = (keys[a] == keys[b]).argmax(axis=1)
    here = keys[a, first].view(np.int64) == table["band"][0].as_py()
    return a[here], b[here]


def _with_partners(table: pa.Table) -> pa.Table:
    """The rows that stand in some similar-looking pair."""
    return table.take(pa.array(np.unique(np.concatenate(_similar_looking(table)))))


def _joining_links(table: pa.Table) -> pa.Table:
    """Links between similar-looking rows whose full shingle sets are similar enough.

    A pair is left out only where links found before join its ends already, so there are
    fewer links than rows.
    """
    sets = [shingle_set(text.as_py()) for text in table["text"]]
    group = {component: component for component in table["component"].to_pylist()}

    def joined(component: int) -> int:
        while group[component] != component:
            group[component] = component = group[group[component]]
        return component

    found, links = table["component"].to_pylist(), []
    for a, b in zip(*(side.tolist() for side in _similar_looking(table)), strict=True):
        low, high = sorted((len(sets[a]), len(sets[b])))
        if 100 * low < SIMILARITY_PERCENT * high or joined(found[a]) == joined(found[b]):
            continue
        shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
        if 100 * shared >= SIMILARITY_PERCENT * (low + high - shared):
            group[joined(found[a])] = joined(found[b])
            links.append((a, b))
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": table["node"].take(pa.array(ends[:, 0])), "b": table["node"].take(pa.array(ends[:, 1]))})


def _missing_links(members: DataFrame, grouped: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between members of a bucket that lie in different components.

    Only members with a similar-looking partner are sent on with their texts.  Both steps
    return at most the rows they were given.
    """
    placed = members.join(grouped, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    split = placed.groupBy("band").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.ceil(F.count("*") / BLOCK_MEMBERS).alias("blocks")).where("low < high").select("band", "blocks")
    opened = written(placed.join(split, "band"), "open-members")
    wanted = texts.join(opened.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sketches = wanted.select("doc_id", "text").mapInArrow(_sketch, "node long, sketch binary, keys binary")
    columns = "band long, low long, high long, block long, node long, component long, sketch binary, keys binary"
    partners = written(
        opened.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .join(sketches, "node").select("band", "low", "high", "block", "node", "component", "sketch", "keys")
        .groupBy("band", "low", "high").applyInArrow(_with_partners, columns), "open-partners")
    return partners.join(texts, F.col("node") == F.col("doc_id")).drop("doc_id").groupBy("band", "low", "high").applyInArrow(
        _joining_links, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their shingle sets have a Jaccard similarity of at least
    0.75; ``component_id`` is the smallest ``doc_id`` reachable over links, and that
    document is the one kept.  Texts without words are linked with nothing.  Rows
    with a null ``doc_id`` take no part and are kept, with a null component.  Rows
    with equal ids count as one document; an empty table gives no rows.
    """
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = written(
        known.mapInArrow(_describe, "doc_id long, n_shingles long, set_digest binary, bands array<long>"), "signatures")
    equal_sets = described.where("set_digest is not null and doc_id is not null").groupBy("set_digest").agg(
        F.min("doc_id").alias("node"))
    # Bands depend on the set alone, so the smallest document stands for all equal ones.
    nodes = written(described.select("set_digest", "doc_id", "bands").join(
        equal_sets, (F.col("doc_id") == F.col("node")) & (described["set_digest"] == equal_sets["set_digest"])).select(
        "node", F.explode("bands").alias("band")).distinct(), "band-members")
    shared = nodes.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    in_buckets = written(nodes.join(shared, "band"), "bucket-members")
    # The original of many edited copies keeps more of their bands than any copy does.
    sharing = in_buckets.groupBy("node").agg(F.sum("n").alias("sharing"))
    hubs = in_buckets.join(sharing, "node").groupBy("band").agg(
        F.max_by("node", F.struct("sharing", -F.col("node"))).alias("hub"))
    members = written(in_buckets.drop("n").join(hubs, "band"), "bucket-hubs")

    texts = written(known.join(
        members.select(F.col("node").alias("doc_id")).distinct().hint("shuffle_hash"), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"]), "candidate-texts")
    links = written(_verified(members.where("node != hub").select(F.col("node").alias("a"), "hub").distinct(), texts), "links")
    grouped = written(components(links), "components")

    more = written(_missing_links(members, grouped, texts), "links")
    if not more.isEmpty():
        grouped = written(components(links.union(more)), "components")

    by_set = equal_sets.join(grouped, "node", "left").select("set_digest", F.coalesce("component", "node").alias("found"))
    component = F.coalesce("found", "doc_id")
    return described.drop("bands").join(by_set, "set_digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
