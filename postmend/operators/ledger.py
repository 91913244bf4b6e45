"""Reconciling the delivery ledger.

The ledger may hold a result twice when a write was retried outside this
library; rows with one ``ledger_id`` are equal, so every query filters first and
then keeps one row per id.  All queries here are aggregations with partial (map-side)
aggregation, so a payment or run that holds a large share of the rows is
reduced on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmend.config import POSTING_ERROR, SETTLEMENT_COMPLETED
from postmend.functions.columns import is_accepted, outcome
from postmend.functions.json_text import (
    is_json, is_object, line_status, member, number_at, parse_strict, string_at, strip_ws, variant_type,
)


def results(ledger: DataFrame) -> DataFrame:
    """One row per result.

    Rows with one ledger id are equal.  Run and request are compared too, since ids made
    by hashing could meet in a very large ledger.
    """
    return ledger.dropDuplicates(["ledger_id", "run_id", "request_id"])


def with_payment(ledger: DataFrame) -> DataFrame:
    return results(ledger.where(F.col("payment_id").isNotNull()))


def accepted_results(ledger: DataFrame) -> DataFrame:
    """One row per accepted result of a payment; copies are equal, so filters come first."""
    return with_payment(ledger.where(is_accepted("status_code")))


def run_summary(ledger: DataFrame) -> DataFrame:
    """Results counted by outcome and HTTP status."""
    return (
        results(ledger)
        .groupBy(outcome("status_code").alias("outcome"), "status_code")
        .agg(F.count(F.lit(1)).alias("results"))
    )


def _latest(prefix: str = "last"):
    return F.max(F.struct("sent_at", "ledger_id", "status_code")).alias(f"_{prefix}")


def reconcile(ledger: DataFrame) -> DataFrame:
    """Per payment: results, accepted results and the latest outcome."""
    agg = with_payment(ledger).groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("results"),
        F.sum(is_accepted("status_code").cast("long")).alias("accepted"),
        _latest(),
    )
    return agg.select(
        "payment_id", "results", "accepted",
        F.col("_last.sent_at").alias("last_sent_at"),
        F.col("_last.status_code").alias("last_status_code"),
        outcome(F.col("_last.status_code")).alias("last_outcome"),
    )


def retry_candidates(ledger: DataFrame) -> DataFrame:
    """Payments whose latest result is a transport failure or a server error."""
    agg = with_payment(ledger).groupBy("payment_id").agg(F.count(F.lit(1)).alias("results"), _latest())
    last_status = F.col("_last.status_code")
    return agg.where(last_status.isNull() | last_status.between(500, 599)).select(
        "payment_id",
        F.col("_last.sent_at").alias("last_sent_at"),
        last_status.alias("last_status_code"),
        "results",
    )


def error_name(body: str = "response_body"):
    """The string under ``error`` of a JSON object body, ``(text)`` or ``(none)``."""
    v = parse_strict(strip_ws(body))
    err = member(v, "$.error")
    named = F.when(is_object(v) & (variant_type(err) == F.lit("STRING")), F.try_variant_get(err, "$", "string"))
    return F.when(~is_json(body), F.lit("(text)")).otherwise(F.coalesce(named, F.lit("(none)")))


def rejection_reasons(ledger: DataFrame) -> DataFrame:
    """Rejected results counted by status and the error named in the body."""
    rejected = results(ledger.where(F.col("status_code").isNotNull() & ~F.col("status_code").between(200, 299)))
    return rejected.groupBy("status_code", error_name().alias("error")).agg(F.count(F.lit(1)).alias("results"))


def run_totals(ledger: DataFrame) -> DataFrame:
    """Per run: results by outcome, accepted amount and the span of its sends."""
    res = results(ledger)
    o = outcome("status_code")
    amount = number_at(parse_strict(strip_ws("request")), "$.requestInfo.paymentInfo.paymentAmount")
    return res.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("results"),
        F.sum((o == "accepted").cast("long")).alias("accepted"),
        F.sum((o == "rejected").cast("long")).alias("rejected"),
        F.sum((o == "transport_error").cast("long")).alias("transport_errors"),
        F.coalesce(F.sum(F.when(o == "accepted", amount)), F.lit(0.0)).alias("accepted_amount"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )


def double_sent(ledger: DataFrame) -> DataFrame:
    """Payments the service accepted more than once."""
    acc = accepted_results(ledger)
    agg = acc.groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("accepted_results"),
        F.count_distinct("run_id").alias("runs"),
        F.min("sent_at").alias("first_accepted_at"),
        F.max("sent_at").alias("last_accepted_at"),
    )
    return agg.where(F.col("accepted_results") > 1)


def accepted_ids(ledger: DataFrame) -> DataFrame:
    """Distinct payment ids with at least one accepted result."""
    accepted = ledger.where(F.col("payment_id").isNotNull() & is_accepted("status_code"))
    return accepted.select("payment_id").distinct()


def outcomes_by_source(ledger: DataFrame, payments: DataFrame) -> DataFrame:
    """Results per source application of their payment, and outcome."""
    sources = payments.select("payment_id", "source_application_cd").distinct()
    res = with_payment(ledger).select("payment_id", outcome("status_code").alias("outcome"))
    return res.join(sources, "payment_id").groupBy("source_application_cd", "outcome").agg(
        F.count(F.lit(1)).alias("results")
    )


def accepted_but_unsettled(ledger: DataFrame, payments: DataFrame, failed: str = POSTING_ERROR) -> DataFrame:
    """Payments accepted by the service that the payment table still shows as failed."""
    acc = accepted_results(ledger).groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("accepted_results"),
        F.min("sent_at").alias("first_accepted_at"),
    )
    still_failed = payments.where(F.col("payment_status_cd") == F.lit(failed)).groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("posting_error_rows")
    )
    return acc.join(still_failed, "payment_id").select(
        "payment_id", "accepted_results", "first_accepted_at", "posting_error_rows"
    )


def undelivered(selected: DataFrame, ledger: DataFrame) -> DataFrame:
    """Selected payment ids that no ledger row names, with their selection rows."""
    held = ledger.where(F.col("payment_id").isNotNull()).select("payment_id").distinct()
    per_id = selected.groupBy("payment_id").agg(F.count(F.lit(1)).alias("selected_rows"))
    return per_id.join(held, "payment_id", "left_anti")


def apply_status_updates(payments: DataFrame, accepted: DataFrame, settled: str = SETTLEMENT_COMPLETED) -> DataFrame:
    """The payment table with accepted payments set to settled.

    Returns all payment columns plus ``previous_status`` and ``changed``.
    Applying it again to its own output changes nothing more.
    """
    ids = accepted.select(F.col("payment_id").alias("_acc_id"), F.lit(True).alias("_acc"))
    joined = payments.join(ids, F.col("payment_id") == F.col("_acc_id"), "left")
    hit = F.coalesce(F.col("_acc"), F.lit(False))
    new_status = F.when(hit, F.lit(settled)).otherwise(F.col("payment_status_cd"))
    cols = [new_status.alias(c) if c == "payment_status_cd" else F.col(c) for c in payments.columns]
    changed = hit & ~F.coalesce(F.col("payment_status_cd") == F.lit(settled), F.lit(False))
    return joined.select(
        *cols,
        F.col("payment_status_cd").alias("previous_status"),
        changed.alias("changed"),
    )


def reply_latency(replies: DataFrame, timeout_ms: int = 30_000) -> DataFrame:
    """Answer times of the payment service per HTTP status (null: no status).

    Approximate median, 90th and 99th percentile latency, the slowest answer
    and how many calls hit the timeout, to size timeouts and the number of
    concurrent calls.  The percentile sketches merge across partitions, so a
    status holding most replies is never gathered in one place.
    """
    return replies.groupBy("status_code").agg(
        F.count(F.lit(1)).alias("replies"),
        F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], 10_000).alias("_q"),
        F.max("latency_ms").alias("max_latency_ms"),
        F.sum((F.col("latency_ms") >= F.lit(timeout_ms)).cast("long")).alias("timeouts"),
    ).select(
        "status_code", "replies",
        F.col("_q")[0].alias("p50_latency_ms"), F.col("_q")[1].alias("p90_latency_ms"),
        F.col("_q")[2].alias("p99_latency_ms"), "max_latency_ms", "timeouts",
    )


def traced_replays(ledger: DataFrame, payments: DataFrame) -> DataFrame:
    """Results of replayed requests, which name no payment, with the payments that carry their vendor id.

    Adds ``vendor_payment_id``, the number of ``candidates`` and ``payment_id``, which is null
    unless there is exactly one candidate.  Ids compare exactly.
    """
    vendor = string_at(parse_strict(strip_ws("request")), "$.requestInfo.paymentInfo.vendorPaymentId")
    replayed = results(ledger.where(F.col("payment_id").isNull())).drop("payment_id").withColumn("vendor_payment_id", vendor)
    carriers = payments.where("vendor_payment_id is not null").groupBy("vendor_payment_id", "payment_id").agg(F.lit(1)).groupBy(
        "vendor_payment_id").agg(F.count("*").alias("candidates"), F.min("payment_id").alias("only"))
    return replayed.join(carriers, "vendor_payment_id", "left").withColumns({
        "candidates": F.coalesce("candidates", F.lit(0)), "payment_id": F.when(F.col("candidates") == 1, F.col("only"))}).drop("only")


def charges(ledger: DataFrame, traced: DataFrame, payments: DataFrame) -> DataFrame:
    """Per payment the accepted results, their exact sum and what the payment owes.

    Replayed results count for the payment that ``traced`` found.  An amount that is no number
    counts as 0.  ``owed`` is the largest amount of the payment's rows, null when none is known.
    """
    amount = number_at(parse_strict(strip_ws("request")), "$.requestInfo.paymentInfo.paymentAmount")
    cents = F.coalesce(F.round(amount, 2), F.lit(0.0)).cast("decimal(18,2)")
    accepted = accepted_results(ledger).select("payment_id", "request").unionByName(
        traced.where(F.col("payment_id").isNotNull() & is_accepted("status_code")).select("payment_id", "request"))
    charged = accepted.select("payment_id", cents.alias("amount")).groupBy("payment_id").agg(
        F.count("*").alias("charges"), F.sum("amount").cast("decimal(28,2)").alias("charged"))
    return charged.join(payments.groupBy("payment_id").agg(F.max("payment_amt").alias("owed")), "payment_id", "left")


# What names a person or holds digits of an account in a request.
PERSONAL_KEYS = (
    "customerEmail", "businessName", "customerFirstName", "customerLastName", "payerFirstName", "payerLastName", "maskedAccountNumber")


def redacted(ledger: DataFrame, keys: tuple[str, ...] = PERSONAL_KEYS) -> DataFrame:
    """One row per result without its response, and with nulls for ``keys`` in the request's payment part.

    ``removed`` counts the keys that held something.  A request that is not valid, or has no
    such part, is left out whole.  All other keys and values stay.
    """
    parsed = parse_strict(strip_ws("request"))
    rows = results(ledger).select("*", parsed.alias("_parsed")).withColumn(
        "_parsed", F.when(line_status("request", strip_ws("request"), F.col("_parsed")) == "valid", F.col("_parsed")))

    def members(path: str) -> Column:
        return F.when(is_object(member(F.col("_parsed"), path)), F.try_variant_get("_parsed", path, "map<string,variant>"))

    def replaced(whole: Column, key: str, value: Column) -> Column:
        return F.transform_values(whole, lambda k, v: F.when(k == key, value).otherwise(v))

    payment = F.col("_payment")
    emptied = F.transform_values(payment, lambda k, v: F.when(k.isin(*keys), F.parse_json(F.lit("null"))).otherwise(v))
    info = F.to_variant_object(replaced(members("$.requestInfo"), "paymentInfo", F.to_variant_object(emptied)))
    held = F.map_filter(payment, lambda k, v: k.isin(*keys) & ~F.is_variant_null(v))
    return rows.withColumn("_payment", members("$.requestInfo.paymentInfo")).select(
        "ledger_id", "run_id", "sent_at", "payment_id", "request_id", "status_code",
        F.when(payment.isNotNull(), F.to_json(F.to_variant_object(replaced(members("$"), "requestInfo", info)))).alias("request"),
        F.when(payment.isNotNull(), F.size(held)).otherwise(0).cast("long").alias("removed"))
