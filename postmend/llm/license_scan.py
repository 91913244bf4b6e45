"""Finding license notices in documents by MinHash over overlapping text windows.

Notices and texts are cut into words and five-word shingles; a notice of fewer words is
one shingle of its own length, sought among the texts' shingles of that length.  For
every length of notice, a window of that length starts at each word of a text.  A window and a notice
are a candidate pair when one of twelve MinHash bands agrees, and a match when the
window holds at least three quarters of the notice's shingles.

Licenses of one family differ in a few words, such as the version.  So where a notice
is nearly held by another license's, the window must also hold most of the difference.
And where one notice stands inside a longer one, as in "version 3 or later", the longer
one alone counts.

A window's minimum is always one of its own shingles.  Only windows around a shingle
that is the minimum of a notice of their length can have a candidate, and only those
are built.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from postmend.llm.license_notices import NOTICES

SHINGLE_WORDS = 5
MIN_CONTAINED = 0.75
# One coordinate per band: a window that holds three quarters of a notice, and as much
# other text, has a similarity of 0.6 and misses all 12 bands once in 60,000 times.
BANDS = 12


def shingle_hashes(text: Column, sizes: Sequence[int]) -> Column:
    """For each of ``sizes``, a hash of every so many consecutive words of ``text``.

    Case and punctuation do not matter.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    hashed = F.transform(F.array(words), lambda w: F.array(*(_runs(w, size) for size in sizes)))
    return F.element_at(hashed, 1)


def _runs(words: Column, size: int) -> Column:
    return F.slice(
        F.transform(words, lambda x, i: F.xxhash64(x, *(F.get(words, i + k) for k in range(1, size)))),
        F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(0)))


def _rank(shingle: Column, band: int) -> Column:
    """A permutation of the 64-bit numbers for each band, so a rank stands for one shingle."""
    return F.xxhash64(shingle, F.lit(band))


def minima(shingles: Column) -> Column:
    """For each band, the smallest ``rank`` and its ``shingle``."""
    return F.array(*(_minimum(shingles, band) for band in range(BANDS)))


def _minimum(shingles: Column, band: int) -> Column:
    return F.array_min(F.transform(shingles, lambda h: F.struct(_rank(h, band).alias("rank"), h.alias("shingle"))))


def _window_minima(stretch: Column, length: Column) -> Column:
    """For each window of ``length`` shingles in ``stretch``, the smallest rank of every band."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(stretch) - length, F.lit(0)))
    ranks = F.array(*(_ranks(stretch, band) for band in range(BANDS)))
    # Windows overlap, so the shingles are ranked once for all of them.
    return F.flatten(F.transform(F.array(ranks), lambda ranked: F.transform(starts, lambda s: F.array(*(
        F.array_min(F.slice(F.get(ranked, F.lit(band)), s + 1, length)) for band in range(BANDS))))))


def _ranks(shingles: Column, band: int) -> Column:
    return F.transform(shingles, lambda h: _rank(h, band))


def _numbers(values: Iterable[int]) -> Column:
    """A constant array of 64-bit numbers."""
    return F.split(F.lit(",".join(map(str, sorted(values)))), ",").cast("array<long>")


def _differences(known: Sequence[Row]) -> list[list[list[int]]]:
    """For each notice, what it holds more than each notice of another license that nearly holds it."""
    sets = [(row["license"], set(row["shingles"])) for row in known]
    return [
        [sorted(more) for other, theirs in sets if other != name
         for more in [own - theirs] if 0 < len(more) <= (1 - MIN_CONTAINED) * len(own)]
        for name, own in sets]


def _stretches(shingles: Column, words: Column, length: Column, wanted: Column) -> Column:
    """The stretches of a text whose windows of ``length`` shingles hold a wanted one.

    Each such window lies in one stretch, that of the first wanted shingle in it.  A text
    shorter than the window is a stretch of its own.
    """
    last = F.greatest(F.size(shingles) - length, F.lit(0))
    places = F.filter(F.transform(shingles, lambda h, i: F.when(F.array_contains(wanted, h), i)), lambda i: i.isNotNull())
    starts = F.flatten(F.transform(F.array(places), lambda at: F.transform(at, lambda i, n: F.struct(
        F.greatest(i - (length - 1), F.coalesce(F.get(at, n - 1) + 1, F.lit(0))).alias("first"), F.least(i, last).alias("last")))))
    return F.transform(F.filter(starts, lambda s: s["first"] <= s["last"]), lambda s: F.struct(
        words.alias("words"), length.alias("length"), s["first"].alias("from_word"),
        F.slice(shingles, s["first"] + 1, s["last"] - s["first"] + length).alias("stretch")))


def _outermost(matches: DataFrame) -> DataFrame:
    """``matches`` without those that stand inside a longer notice found whole."""
    end = F.col("first_word") + F.col("length") + F.col("words") - 1
    spans = matches.withColumn("end", end).groupBy("doc_id", "first_word", "end").agg(
        F.collect_set(F.struct("license", "contained")).alias("found"), F.max("contained").alias("most"))
    before = Window.partitionBy("doc_id").orderBy("first_word", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max(F.when(F.col("most") == 1, F.col("end"))).over(before)
    return (
        spans.withColumn("reached", reached).where("reached is null or reached < end")
        .select("doc_id", "first_word", F.inline("found")))


def find_notices(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES) -> DataFrame:
    """One row per document and license found: ``doc_id``, ``license``, ``first_word``, ``contained``.

    ``notices`` has the wordings of each license.  ``contained`` is the share of a
    wording's shingles in the best window, and ``first_word`` (from 0) is where the
    first such window starts.  A notice inside a longer one that stands there whole gives no
    row of its own.  Documents without a notice or with a null text give no
    row; a repeated row gives the row of its document once.
    """
    spark = docs.sparkSession
    wordings = [(name, wording) for name, several in notices.items() for wording in several]
    # As many rows as there are wordings.
    sizes = range(SHINGLE_WORDS, 0, -1)
    by_size = spark.createDataFrame(wordings, "license string, notice string").select(
        "license", F.posexplode(shingle_hashes(F.col("notice"), sizes)).alias("place", "all")).where(F.size("all") > 0)
    known = by_size.where((F.col("place") == 0) | (F.size("all") == 1)).select(
        "license", (SHINGLE_WORDS - F.col("place")).alias("words"), F.size("all").alias("length"),
        F.array_distinct("all").alias("shingles")).select("*", minima(F.col("shingles")).alias("minima")).collect()
    wanted = defaultdict(set)
    for row in known:
        wanted[row["words"], row["length"]].update(least["shingle"] for least in row["minima"])

    used = sorted({words for words, _ in wanted})
    sized = F.col("sized")
    likely = docs.select("doc_id", shingle_hashes(F.col("text"), used).alias("sized")).where(reduce(or_, (
        F.arrays_overlap(sized[at], _numbers(set().union(*(v for (words, _), v in wanted.items() if words == size))))
        for at, size in enumerate(used))))
    lengths = F.array(*(
        F.struct(F.lit(used.index(words)).alias("at"), F.lit(words).alias("words"), F.lit(length).alias("length"), _numbers(values).alias("wanted"))
        for (words, length), values in sorted(wanted.items())))
    around = F.flatten(F.transform(
        F.filter(lengths, lambda k: F.arrays_overlap(F.get(sized, k["at"]), k["wanted"])),
        lambda k: _stretches(F.get(sized, k["at"]), k["words"], k["length"], k["wanted"])))
    stretch, length = F.col("stretch"), F.col("length")
    banded = likely.select("doc_id", F.inline(around)).select(
        "doc_id", "words", "length", "from_word", "stretch", F.posexplode(_window_minima(stretch, length)).alias("place", "minima")
    ).select("*", F.posexplode("minima").alias("band", "minimum")).drop("minima")
    bands = spark.createDataFrame(
        [(row["license"], row["shingles"], more, row["words"], row["length"], band, least["rank"])
         for row, more in zip(known, _differences(known), strict=True) for band, least in enumerate(row["minima"])],
        "license string, notice array<long>, differences array<array<long>>, words int, length int, band int, minimum long")
    held = F.size(F.array_intersect("window", "notice"))
    told_apart = F.forall("differences", lambda more: F.size(F.array_intersect("window", more)) * 2 > F.size(more))
    matches = (
        banded.join(F.broadcast(bands), ["words", "length", "band", "minimum"])
        .withColumn("first_word", F.col("from_word") + F.col("place")).withColumn("window", F.slice(stretch, F.col("place") + 1, length))
        .withColumn("contained", held / F.size("notice")).where((F.col("contained") >= MIN_CONTAINED) & told_apart))
    return (
        _outermost(matches).groupBy("doc_id", "license").agg(
            F.max(F.struct("contained", (-F.col("first_word")).alias("place"))).alias("best"))
        .select("doc_id", "license", (-F.col("best.place")).alias("first_word"), F.col("best.contained").alias("contained"))
    )
