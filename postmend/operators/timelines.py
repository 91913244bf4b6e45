"""What happened to every payment, in order of time.

A window over one payment's rows puts them all into one task, so a payment with a third
of all events would make one task sort a third of the table.  A ``Timeline`` cuts the rows
into slices by payment and time together.  Windows run within a slice, and what earlier
slices of the same payment add comes from a small table: only the first and last payment
of a slice can reach into another one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmend.config import POSTING_ERROR, SETTLEMENT_COMPLETED
from postmend.operators.ledger import with_payment
from postmend.session import written

SLICE = "slice"


class Timeline:
    """Rows of ``df`` in the order of ``order`` within each ``group``, written in slices.

    ``order`` must tell the rows of a group apart.  Spark's shuffle settings decide the
    number of slices unless ``slices`` does.
    """

    def __init__(self, df: DataFrame, group: str, order: Sequence[str], slices: int | None = None):
        self.group = group
        keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
        ranged = df.repartitionByRange(slices, *keys) if slices else df.repartitionByRange(*keys)
        self.rows = written(ranged.withColumn(SLICE, F.spark_partition_id()), "timeline")
        self.in_slice = Window.partitionBy(group, SLICE).orderBy(*keys[1:])

    @cached_property
    def border_rows(self) -> DataFrame:
        """The rows of all groups that may have rows in several slices."""
        borders = self.rows.groupBy(SLICE).agg(F.array(F.min(self.group), F.max(self.group)).alias("ends")).select(
            F.explode("ends").alias("border")).distinct()
        # At most two groups for each slice.
        return self.rows.join(F.broadcast(borders), F.col(self.group).eqNullSafe(F.col("border")), "left_semi")

    def with_earlier(self, rows: DataFrame, name: str, summary: Column, combine: Callable[[Column], Column],
                     border_rows: DataFrame | None = None) -> DataFrame:
        """``rows`` with ``name``: ``combine`` over the ``summary`` of each earlier slice of the group.

        It is null in the first slice of a group.  ``border_rows`` replaces this timeline's
        own where the summary needs columns added since.
        """
        summaries = (self.border_rows if border_rows is None else border_rows).groupBy(
            F.col(self.group).alias("of_group"), F.col(SLICE).alias("of_slice")).agg(summary.alias("summary"))
        before = Window.partitionBy("of_group").orderBy("of_slice").rowsBetween(Window.unboundedPreceding, -1)
        earlier = summaries.select("of_group", "of_slice", combine(F.col("summary")).over(before).alias(name))
        same = F.col(self.group).eqNullSafe(F.col("of_group")) & (F.col(SLICE) == F.col("of_slice"))
        return rows.join(F.broadcast(earlier), same, "left").drop("of_group", "of_slice")


def status_periods(events: DataFrame, slices: int | None = None) -> DataFrame:
    """One row per payment and period of unchanged status, with its validity.

    Events of one id count once.  They are ordered by event time, then id, whenever they
    arrived.  Statuses compare exactly, and a null equals a null.  A period ends where the
    payment's next one begins; the last one has no end.
    """
    line = Timeline(events.select("payment_id", "event_ts", "event_id", "status_cd").dropDuplicates(["event_id"]),
                    "payment_id", ["event_ts", "event_id"], slices)
    newest = F.max(F.struct("event_ts", "event_id", "status_cd"))

    def marked(rows: DataFrame) -> DataFrame:
        """``rows`` with ``begins``: 1 where the status differs from the one before, else 0."""
        before = F.coalesce(F.lag(F.struct("status_cd")).over(line.in_slice), F.when(
            F.col("last_event").isNotNull(), F.struct(F.col("last_event.status_cd").alias("status_cd"))))
        begins = before.isNull() | ~before["status_cd"].eqNullSafe(F.col("status_cd"))
        return line.with_earlier(rows, "last_event", newest, F.max).withColumn("begins", begins.cast("long")).drop("last_event")

    numbered = line.with_earlier(marked(line.rows), "begun", F.sum("begins"), F.sum, marked(line.border_rows)).withColumn(
        "period_no", F.coalesce("begun", F.lit(0)) + F.sum("begins").over(line.in_slice))
    periods = written(numbered.groupBy("payment_id", "period_no").agg(
        F.first("status_cd").alias("status_cd"), F.min("event_ts").alias("valid_from"), F.count("*").alias("events")), "status-periods")
    following = periods.select("payment_id", (F.col("period_no") - 1).alias("period_no"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, ["payment_id", "period_no"], "left").select(
        "payment_id", "period_no", "status_cd", "valid_from", "valid_to", "events")


def status_transitions(events: DataFrame, slices: int | None = None) -> DataFrame:
    """How often a payment's status was followed by each status, itself included.

    Events of one id count once, in the order of ``status_periods``.  A payment's first
    event follows a null.
    """
    line = Timeline(events.select("payment_id", "event_ts", "event_id", "status_cd").dropDuplicates(["event_id"]),
                    "payment_id", ["event_ts", "event_id"], slices)
    event = F.struct("event_ts", "event_id", "status_cd")
    before = F.coalesce(F.lag(event).over(line.in_slice), F.col("last_event"))
    return line.with_earlier(line.rows, "last_event", F.max(event), F.max).select(
        before["status_cd"].alias("from_status"), F.col("status_cd").alias("to_status")
    ).groupBy("from_status", "to_status").agg(F.count("*").alias("transitions"))


def recovery_by_cause(events: DataFrame, failed: str = POSTING_ERROR, settled: str = SETTLEMENT_COMPLETED,
                      slices: int | None = None) -> DataFrame:
    """Per cause of failure, what the payments' next ``failed`` or ``settled`` events were.

    A cause is the error text with every number replaced by ``#``; a null is one too.
    """
    decisive = events.where(F.col("status_cd").isin(failed, settled)).dropDuplicates(["event_id"])
    fails = (F.col("status_cd") == failed).alias("fails")
    line = Timeline(decisive.select("payment_id", "event_ts", "event_id", fails, F.regexp_replace("detail", "[0-9]+", "#").alias("cause")),
                    "payment_id", ["event_ts", "event_id"], slices)
    event = F.struct("event_ts", "event_id", "fails", "cause")
    before = F.coalesce(F.lag(event).over(line.in_slice), F.col("last_event"))
    # Each event counts for its own cause and answers the failure before it.
    found = line.with_earlier(line.rows, "last_event", F.max(event), F.max).withColumn("before", before)
    counted = found.select("fails", F.explode(F.array(
        F.struct("cause", F.col("fails").alias("counts"), F.lit(False).alias("answers")),
        F.struct("before.cause", F.coalesce("before.fails", F.lit(False)).alias("counts"), F.lit(True).alias("answers")))).alias("of")
    ).where("of.counts").groupBy("of.cause").agg(
        F.count_if(~F.col("of.answers")).alias("failures"), F.count_if(F.col("of.answers") & ~F.col("fails")).alias("settled"),
        F.count_if(F.col("of.answers") & F.col("fails")).alias("failed_again"))
    return counted.withColumn("open", F.col("failures") - F.col("settled") - F.col("failed_again"))


def sent_while_settled(ledger: DataFrame, events: DataFrame, settled: str = SETTLEMENT_COMPLETED,
                       slices: int | None = None) -> DataFrame:
    """Results of sends at whose time the payment's newest status was ``settled``.

    ``settled_at`` is the time of that status event, and ``known`` tells whether it had
    arrived before the send.  Repeated rows in either table change nothing.
    """
    event = F.struct("event_ts", "event_id", "status_cd", "ingest_ts")
    send = F.struct("ledger_id", "run_id", "sent_at", "status_code")
    sends = with_payment(ledger).select(
        "payment_id", F.col("sent_at").alias("at"), F.lit(1).alias("kind"), F.col("ledger_id").alias("id"),
        F.lit(None).cast(events.select(event.alias("e")).schema["e"].dataType).alias("event"), send.alias("send"))
    # An event at the very time of a send comes before it.
    changes = events.select(
        "payment_id", F.col("event_ts").alias("at"), F.lit(0).alias("kind"), F.col("event_id").alias("id"),
        event.alias("event"), F.lit(None).cast(sends.schema["send"].dataType).alias("send"))
    line = Timeline(changes.unionByName(sends), "payment_id", ["at", "kind", "id"], slices)
    in_force = F.coalesce(F.last("event", ignorenulls=True).over(line.in_slice), F.col("earlier_event"))
    return line.with_earlier(line.rows, "earlier_event", F.max("event"), F.max).withColumn("in_force", in_force).where(
        F.col("send").isNotNull() & (F.col("in_force.status_cd") == settled)).select(
        "send.ledger_id", "send.run_id", "payment_id", "send.sent_at", "send.status_code",
        F.col("in_force.event_ts").alias("settled_at"), (F.col("in_force.ingest_ts") <= F.col("send.sent_at")).alias("known"))


def audit_trail(events: DataFrame, staged: DataFrame, ledger: DataFrame, slices: int | None = None) -> DataFrame:
    """Status changes, stagings and sends of every payment, numbered from 1 in order of time.

    At one time, status changes come first and sends last, by event id, by run and request
    id, and by ledger id.  Replayed requests, which name no payment, are left out.
    """
    none = F.lit(None)

    def entries(rows: DataFrame, rank: int, kind: str, at: str, number: Column, run: Column, request: Column, detail: Column) -> DataFrame:
        return rows.select(
            "payment_id", F.col(at).alias("happened_at"), F.lit(rank).alias("rank"), number.cast("long").alias("number"),
            run.cast("string").alias("run_id"), request.cast("string").alias("request_id"),
            F.lit(kind).alias("kind"), detail.cast("string").alias("detail"))

    everything = (
        entries(events.dropDuplicates(["event_id"]), 0, "status", "event_ts", F.col("event_id"), none, none, F.col("status_cd"))
        .unionByName(entries(staged, 1, "staged", "staged_at", none, F.col("run_id"), F.col("request_id"), F.col("request_id")))
        .unionByName(entries(with_payment(ledger), 2, "sent", "sent_at", F.col("ledger_id"), F.col("run_id"), none, F.col("status_code")))
    )
    line = Timeline(everything, "payment_id", ["happened_at", "rank", "number", "run_id", "request_id"], slices)
    seq = F.coalesce("earlier_entries", F.lit(0)) + F.row_number().over(line.in_slice)
    return line.with_earlier(line.rows, "earlier_entries", F.count("*"), F.sum).select(
        "payment_id", seq.alias("seq"), "happened_at", "kind", "run_id", "detail")
