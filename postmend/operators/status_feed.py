"""Queries over the payment status change feed.

The feed may hold an event twice (rows with one ``event_id`` are equal), and
events arrive out of order, some days late.  Every query first keeps one row
per event id; order within a payment is by ``event_ts`` then ``event_id``,
never by arrival.  Aggregations use partial aggregation, so a payment with a
very large share of events is reduced on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmend.config import POSTING_ERROR, SETTLEMENT_COMPLETED
from postmend.functions.columns import seconds_between, utc_date


def distinct_events(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(["event_id"])


def current_status(events: DataFrame) -> DataFrame:
    """One row per payment: the newest event by event time, ties to the larger id."""
    agg = distinct_events(events).groupBy("payment_id").agg(
        F.max(F.struct("event_ts", "event_id", "status_cd")).alias("_cur"),
        F.count(F.lit(1)).alias("events"),
    )
    return agg.select(
        "payment_id",
        F.col("_cur.status_cd").alias("status_cd"),
        F.col("_cur.event_ts").alias("status_ts"),
        F.col("_cur.event_id").alias("event_id"),
        "events",
    )


def flapping(events: DataFrame, min_errors: int = 3, failed: str = POSTING_ERROR) -> DataFrame:
    """Payments with at least ``min_errors`` failed-posting events."""
    errs = distinct_events(events.where(F.col("status_cd") == F.lit(failed)))
    agg = errs.groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("error_events"),
        F.min("event_ts").alias("first_error_ts"),
        F.max("event_ts").alias("last_error_ts"),
    )
    return agg.where(F.col("error_events") >= min_errors)


def time_to_settle(events: DataFrame, failed: str = POSTING_ERROR, settled: str = SETTLEMENT_COMPLETED) -> DataFrame:
    """Per payment, the time from its first failure to its first settlement after it.

    Copies of an event change no minimum, so they need not be removed.
    """
    first_error = events.where(F.col("status_cd") == F.lit(failed)).groupBy("payment_id").agg(
        F.min("event_ts").alias("first_error_ts")
    )
    settlements = events.where(F.col("status_cd") == F.lit(settled)).select("payment_id", "event_ts")
    settled_after = (
        settlements.join(first_error, "payment_id")
        .where(F.col("event_ts") >= F.col("first_error_ts"))
        .groupBy("payment_id", "first_error_ts")
        .agg(F.min("event_ts").alias("settled_ts"))
    )
    return settled_after.select(
        "payment_id", "first_error_ts", "settled_ts",
        seconds_between("first_error_ts", "settled_ts").alias("seconds"),
    )


def daily_counts(events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Events per UTC day and status, and how many arrived late."""
    ev = distinct_events(events)
    late = (F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) > F.lit(late_after_seconds * 1_000_000)
    return ev.groupBy(utc_date("event_ts").alias("event_date"), "status_cd").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(late.cast("long")).alias("late_events"),
    )


def status_drift(payments: DataFrame, events: DataFrame) -> DataFrame:
    """Payment statuses that differ from the newest status in the change feed.

    One row per distinct (payment id, status) of the payment table whose
    status is not exactly the feed's current status for that payment;
    payments the feed does not know are left out.  Both sides are reduced
    (distinct pairs, one row per payment) before the join.
    """
    table = payments.select("payment_id", "payment_status_cd").distinct()
    current = current_status(events).select(
        "payment_id", F.col("status_cd").alias("feed_status_cd"), F.col("status_ts").alias("feed_status_ts")
    )
    joined = table.join(current, "payment_id")
    return joined.where(~F.col("payment_status_cd").eqNullSafe(F.col("feed_status_cd")))


def backlog_by_day(events: DataFrame, failed: str = POSTING_ERROR) -> DataFrame:
    """Payments in ``failed`` status at the end of every UTC day, and how many joined or left them that day.

    Only each payment's last event of a day matters, so what is ordered per payment is at
    most one row a day.  Days without events have a row too.
    """
    ends = events.groupBy("payment_id", utc_date("event_ts").alias("day")).agg(
        F.max(F.struct("event_ts", "event_id", "status_cd")).alias("end")).select(
        "payment_id", "day", F.coalesce(F.col("end.status_cd") == failed, F.lit(False)).cast("int").alias("failed"))
    before = F.coalesce(F.lag("failed").over(Window.partitionBy("payment_id").orderBy("day")), F.lit(0))
    moves = ends.withColumn("move", F.col("failed") - before).groupBy("day").agg(
        F.count_if(F.col("move") == 1).alias("joined"), F.count_if(F.col("move") == -1).alias("cleared"))
    days = moves.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    filled = days.join(moves, "day", "left").select("day", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("joined", "cleared")))
    # One row a day, so a single task can add them up.
    return filled.select("day", F.sum(F.col("joined") - F.col("cleared")).over(Window.orderBy("day")).alias("failed"), "joined", "cleared")


def refreshed(payments: DataFrame, events: DataFrame) -> DataFrame:
    """``payments`` with the newest status of the change feed, for payments that have events."""
    newest = current_status(events).select(F.col("payment_id").alias("_id"), F.col("status_cd").alias("_status"))
    status = F.when(F.col("_id").isNotNull(), F.col("_status")).otherwise(F.col("payment_status_cd"))
    return payments.join(newest, F.col("payment_id") == F.col("_id"), "left").withColumn("payment_status_cd", status).select(payments.columns)
