"""Failed payments whose account has since settled another payment of the same amount.

Comparing every failed payment with every later one of its account would make all pairs
of a busy account.  Instead the rows of an account and amount are put in order from the
newest to the oldest, so what came later than a failure has been counted before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmend.config import SETTLEMENT_COMPLETED
from postmend.operators.joins import broadcast_if_small
from postmend.operators.timelines import Timeline
from postmend.session import written

CHARGE = ("billing_application_cd", "billing_application_accnt_id", "payment_amt")

# Kinds of entries, in their order at one time: a payment settled at the very time of a failure is not later.
_FAILURE, _SETTLEMENT, _NEWEST_SETTLEMENT = range(3)
_AGES_FROM = "TIMESTAMP_NTZ '9999-12-31 00:00:00'"


def paid_again(failed: DataFrame, payments: DataFrame, settled: str = SETTLEMENT_COMPLETED, slices: int | None = None) -> DataFrame:
    """Payments of ``failed`` with rows that a later settled payment seems to have paid.

    Such a payment has another id, the same account and amount, and a later creation time.
    ``later_payments`` counts them, each once, and ``first_paid_at`` is the earliest creation
    time among their rows.  Nulls match nothing, and repeated rows change nothing.
    """
    known = " and ".join(f"{name} is not null" for name in (*CHARGE, "payment_create_dt"))
    columns = [F.struct(*CHARGE).alias("charge"), "payment_id", F.col("payment_create_dt").alias("at")]
    failures = failed.where(known).select(*columns).groupBy("charge", "payment_id").agg(F.min("at").alias("failed_at"))
    failures = written(failures, "failed-charges")
    charges = broadcast_if_small(failures.select("charge").distinct())
    settlements = written(payments.where((F.col("payment_status_cd") == settled) & F.expr(known)).select(*columns).join(
        charges, "charge", "left_semi").distinct(), "settled-charges")
    newest = settlements.groupBy("charge", "payment_id").agg(F.max("at").alias("settled_at"))

    counted = _later_by_charge(failures, settlements, newest, slices)
    totals = counted.groupBy("payment_id").agg(F.sum("later").alias("later"), F.min("first_paid_at").alias("first_paid_at"))
    return totals.join(_counted_twice(failures, newest), "payment_id", "left").where("later > 0").select(
        "payment_id", (F.col("later") - F.coalesce("surplus", F.lit(0))).alias("later_payments"), "first_paid_at")


def _later_by_charge(failures: DataFrame, settlements: DataFrame, newest: DataFrame, slices: int | None) -> DataFrame:
    """For every failed payment and charge, how many others settled later, and the first time one did."""
    own = F.coalesce(F.col("settled_at") > F.col("failed_at"), F.lit(False))

    def entries(rows: DataFrame, kind: int, at: str) -> DataFrame:
        return rows.select("charge", "payment_id", F.col(at).alias("at"), F.lit(kind).alias("kind"),
                           (own if kind == _FAILURE else F.lit(False)).alias("own"))

    everything = entries(failures.join(newest, ["charge", "payment_id"], "left"), _FAILURE, "failed_at").unionByName(
        entries(settlements, _SETTLEMENT, "at")).unionByName(entries(newest, _NEWEST_SETTLEMENT, "settled_at"))
    line = Timeline(everything.withColumn("age", F.expr(f"{_AGES_FROM} - at")), "charge", ["age", "kind", "payment_id"], slices)
    before = line.in_slice.rowsBetween(Window.unboundedPreceding, -1)
    place = ("age", "kind", "payment_id")
    settlement = F.when(F.col("kind") == _SETTLEMENT, F.struct(*place, "at"))

    def with_previous(rows: DataFrame) -> DataFrame:
        """``rows`` with ``previous``, the settlement before each, and ``turn``, that of another payment before a settlement."""
        found = line.with_earlier(rows, "earlier", F.max(settlement), F.max)
        found = found.withColumn("previous", F.coalesce(F.last(settlement, ignorenulls=True).over(before), "earlier")).drop("earlier")
        turns = (F.col("kind") == _SETTLEMENT) & (F.col("previous.payment_id") != F.col("payment_id"))
        return found.withColumn("turn", F.when(turns, F.struct(*place, F.col("previous.at").alias("at"))))

    found = line.with_earlier(with_previous(line.rows), "earlier_turn", F.max("turn"), F.max, with_previous(line.border_rows))
    is_newest = F.count_if(F.col("kind") == _NEWEST_SETTLEMENT)
    found = line.with_earlier(found, "earlier_count", is_newest, F.sum)
    # Where the settlement before is the payment's own, the last change of payment names the other one.
    other = F.coalesce(F.last("turn", ignorenulls=True).over(before), "earlier_turn")
    first = F.when(F.col("previous.payment_id") != F.col("payment_id"), F.col("previous.at")).otherwise(other["at"])
    later = F.coalesce("earlier_count", F.lit(0)) + is_newest.over(before) - F.col("own").cast("long")
    return found.withColumn("first_paid_at", first).withColumn("later", later).where(F.col("kind") == _FAILURE).select(
        "charge", "payment_id", "later", "first_paid_at")


def _counted_twice(failures: DataFrame, newest: DataFrame) -> DataFrame:
    """How often a later payment counts again for a failed one, because they share several charges.

    Only payments whose own rows disagree in account or amount can; no others are joined.
    """
    def with_several(rows: DataFrame) -> DataFrame:
        several = rows.groupBy("payment_id").agg(F.count("*").alias("n")).where("n > 1")
        return rows.join(several, "payment_id", "left_semi")

    later = with_several(newest).withColumnRenamed("payment_id", "later_id")
    pairs = with_several(failures).join(later, "charge").where("later_id != payment_id and settled_at > failed_at")
    return pairs.groupBy("payment_id", "later_id").agg((F.count("*") - 1).alias("again")).groupBy("payment_id").agg(
        F.sum("again").alias("surplus"))
