"""Mixing document sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots.  Slot ``i`` has the point ``frac(i * golden
ratio)``; these points fill the unit interval evenly, so laying the sources'
targets end to end along it gives every stretch of the mix nearly the target
shares.  The ``r``-th slot of a source reads the ``r``-th of that source's
equal-sized blocks of words, cut from its documents in shuffled order.  A source
whose target exceeds its size is read again from the start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmend.llm.common import word_count, written

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5     # words of the mix as a share of all words
MAX_PASSES = 2      # no source is read more often than this
SLOTS = 1 << 16     # slots of the schedule, whatever the size of the corpus
GOLDEN = 0.6180339887498949

# Sources are laid over this many equal cells of the unit interval, so that a
# slot meets only the few sources that touch its cell.
CELLS = 256

# Running word offsets are taken within this many buckets per source, in parallel.
ORDER_BUCKETS = 1024


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, passes: int) -> DataFrame:
    """One row per source: its number in code-point order, size and target.

    Targets share ``share`` times all words by weight.  None exceeds ``passes``
    times its source's size; what is cut off goes to the others by weight.  That
    is the level at which the capped shares add up to the whole: sources are
    taken in the order in which a rising level fills them, and the first that
    would not be full fixes the level.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    sources = (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(order) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * float(passes))
    )
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    levels = (
        sources.withColumn("total", F.sum("source_size").over(everything) * share)
        .withColumn("left", F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.col("open_weight"))
    )
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    return levels.withColumn("fill", F.first(fits, ignorenulls=True).over(
        filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).select(
        "source", "source_no", "source_size",
        F.when(F.col("fill").isNull(), F.col("cap"))
        .otherwise(F.least(F.col("fill") * F.col("weight"), F.col("cap"))).alias("target"))


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """The slots of the mix: position, source and rank among the source's slots.

    A source with a target so small that no point falls on it gets one slot at the
    end.  ``n_slots`` is the number of slots of the source.
    """
    everything = Window.partitionBy(F.lit(0))
    upto = Window.orderBy("source_no")
    share = F.sum("target").over(upto) / F.sum("target").over(everything)
    spans = (
        targets.where("target > 0").withColumn("high", share)
        .withColumn("low", F.coalesce(F.lag("high").over(upto), F.lit(0.0)))
        .withColumn("high", F.when(F.col("source_no") == F.max("source_no").over(everything), 1.0).otherwise(F.col("high")))
        .select("source_no", "low", "high")
    )
    touched = F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))
    points = targets.sparkSession.range(slots).select(
        F.col("id").alias("position"), (F.col("id") * GOLDEN % 1.0).alias("point"))
    drawn = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(spans.withColumn("cell", F.explode(touched)), "cell")
        .where("low <= point and point < high")
        .select("position", "source_no")
    )
    missed = spans.join(drawn, "source_no", "left_anti").select(
        (F.col("source_no") + slots).alias("position"), "source_no")
    by_source = Window.partitionBy("source_no")
    return drawn.unionByName(missed).select(
        "position", "source_no",
        (F.row_number().over(by_source.orderBy("position")) - 1).cast("long").alias("rank"),
        F.count("*").over(by_source).alias("n_slots"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    passes: int = MAX_PASSES,
    slots: int = SLOTS,
    row_id: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The documents with their sizes and targets, and the pieces that the mix reads.

    The first DataFrame has one row per input row: ``row_id``, ``doc_id``, ``size``
    (words), ``source_size`` and ``target``.  The second has ``position`` (of the
    slot), ``row_id``, ``pass_no``, ``from_word`` and ``n_words``.  The column named ``row_id``
    numbers the rows; without one they are numbered here.

    A null source is a source of its own, last in order.  Null or blank texts have
    size 0 and are never read.  Repeated rows count as separate documents.  Equal
    tables give equal mixes.  An empty table gives empty results.
    """
    sized = written(docs.select(
        (F.col(row_id) if row_id else F.monotonically_increasing_id()).alias("row_id"), "doc_id",
        F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"),
        F.xxhash64(F.col("doc_id").cast("string"), F.lit("mix")).alias("shuffled")), "mix-sizes")
    targets = written(source_targets(sized, weights, share, passes), "mix-targets")
    slot_table = schedule(targets, slots)
    per_source = slot_table.groupBy("source_no").agg(F.count("*").alias("n_slots"))

    bucket = F.pmod("shuffled", F.lit(ORDER_BUCKETS)).cast("int")
    numbered = sized.withColumn("bucket", bucket).join(
        targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    offsets = sized.withColumn("bucket", bucket).groupBy("source", "bucket").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("name"), F.col("bucket").alias("bucket_no"),
        (F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")).alias("before"))
    running = Window.partitionBy("source_no", "bucket").orderBy("shuffled", "doc_id", "row_id")
    streamed = (
        numbered.withColumn("start", F.sum("size").over(running) - F.col("size"))
        .join(offsets, F.col("source").eqNullSafe(F.col("name")) & (F.col("bucket") == F.col("bucket_no")))
        .withColumn("start", F.col("start") + F.col("before"))
    )

    end = F.round("target").cast("long")
    reads = (
        streamed.where("size > 0").join(per_source, "source_no")
        .withColumn("pass_no", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
        .withColumn("low", F.col("start") + F.col("pass_no") * F.col("source_size"))
        .withColumn("end", end)
        .withColumn("high", F.least(F.col("low") + F.col("size"), F.col("end")))
        .where("low < high")
        .withColumn("rank", F.explode(F.sequence(
            F.greatest(F.floor(F.col("low") * F.col("n_slots") / F.col("end")) - 1, F.lit(0)),
            F.least(F.floor(F.col("high") * F.col("n_slots") / F.col("end")) + 1, F.col("n_slots") - 1))))
    )
    cut = F.floor(F.col("rank") * F.col("end") / F.col("n_slots"))
    next_cut = F.floor((F.col("rank") + 1) * F.col("end") / F.col("n_slots"))
    pieces = (
        reads.withColumn("from", F.greatest("low", cut)).withColumn("to", F.least("high", next_cut))
        .where("from < to")
        .join(slot_table.drop("n_slots"), ["source_no", "rank"])
        .select("position", "row_id", "pass_no", (F.col("from") - F.col("low")).alias("from_word"),
                (F.col("to") - F.col("from")).alias("n_words"))
    )
    rows = sized.join(
        targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        "row_id", "doc_id", "size", "source_size", "target")
    return rows, pieces


def words_taken(rows: DataFrame, pieces: DataFrame) -> DataFrame:
    """``rows`` with ``taken``, the words that the mix reads of each, repeats counted, and ``first_slot``.

    ``first_slot`` is the place in the mix where a row is first read; null when it is not.
    """
    taken = pieces.groupBy("row_id").agg(F.sum("n_words").alias("taken"), F.min("position").alias("first_slot"))
    return rows.join(taken, "row_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))
