"""Checks between what was staged, what was sent and what became of the payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmend.config import POSTING_ERROR, SETTLEMENT_COMPLETED
from postmend.functions.columns import is_accepted
from postmend.functions.json_text import fingerprint, strip_ws
from postmend.operators.joins import broadcast_if_small
from postmend.operators.ledger import results
from postmend.sources.request_files import VALID


def settlement_answers(ledger: DataFrame, events: DataFrame, settled: str = SETTLEMENT_COMPLETED,
                       failed: str = POSTING_ERROR) -> DataFrame:
    """For every accepted payment, the first ``settled`` or ``failed`` event after its latest acceptance.

    Repeated rows in either table change nothing.
    """
    accepted = ledger.where(F.col("payment_id").isNotNull() & is_accepted("status_code")).groupBy("payment_id").agg(
        F.max("sent_at").alias("accepted_at"))
    news = events.where(F.col("status_cd").isin(settled, failed)).select("payment_id", "event_ts", "event_id", "status_cd")
    # The first answer is chosen where the join leaves its rows, so they don't move again.
    answers = news.join(accepted, "payment_id").where("event_ts > accepted_at").groupBy("payment_id").agg(
        F.min(F.struct("event_ts", "event_id", "status_cd")).alias("answer"))
    outcome = F.when(F.col("answer.status_cd") == settled, "settled").when(F.col("answer").isNotNull(), "failed_again").otherwise("no_news")
    return accepted.join(answers, "payment_id", "left").select(
        "payment_id", "accepted_at", outcome.alias("outcome"), F.col("answer.event_ts").alias("answered_at"))


def recorded_requests(staged: DataFrame, ledger: DataFrame) -> DataFrame:
    """``staged`` with ``recorded_at``, the latest ledger time of each request; null when it has no ledger row.

    A request is known by run, request id and payment together.
    """
    keys = ["run_id", "request_id", "payment_id"]
    return staged.join(ledger.groupBy(*keys).agg(F.max("sent_at").alias("recorded_at")), keys, "left")


def gaps_by_run(recorded: DataFrame) -> DataFrame:
    """Runs with staged requests that the ledger lacks: how many, their amount and the last record."""
    missing = F.col("recorded_at").isNull()
    amount = F.sum(F.when(missing, F.col("payment_amt"))).cast("decimal(28,2)")
    return recorded.groupBy("run_id").agg(
        F.count("*").alias("staged"), F.count_if(missing).alias("missing"),
        F.coalesce(amount, F.lit(0).cast("decimal(28,2)")).alias("missing_amount"),
        F.max("recorded_at").alias("last_recorded_at")).where("missing > 0")


def request_sources(ledger: DataFrame, classified: DataFrame) -> DataFrame:
    """The request-file lines that each replay result in ``ledger`` came from.

    ``classified`` holds lines as ``classified_requests`` returns them.  Texts are compared by
    fingerprint, so they don't travel themselves.  Equal lines share a result, and each of
    them is a source.  A result without a source has one row with a null file and line.
    """
    sent = results(ledger.where(F.col("payment_id").isNull())).select(
        "ledger_id", "run_id", "sent_at", "status_code", fingerprint(strip_ws("request")).alias("line_hash"))
    lines = classified.where(F.col("line_status") == VALID).select("line_hash", "file_name", "line_no")
    return sent.join(lines, "line_hash", "left").drop("line_hash")


def shared_vendor_ids(selected: DataFrame, payments: DataFrame, settled: str = SETTLEMENT_COMPLETED) -> DataFrame:
    """Selected payments whose vendor payment id other payments carry too, and how many of those settled.

    Members of a vendor id are counted once and the payment itself is taken off, so an id
    that very many payments share costs no more than its rows.
    """
    chosen = selected.select("vendor_payment_id", "payment_id").where("vendor_payment_id is not null").distinct()
    wanted = broadcast_if_small(chosen.select("vendor_payment_id").distinct())
    done = payments.where(F.col("payment_status_cd") == settled).select("payment_id", F.lit(1).cast("long").alias("done")).distinct()
    members = payments.select("vendor_payment_id", "payment_id").join(wanted, "vendor_payment_id", "left_semi").distinct().join(
        done, "payment_id", "left").select("vendor_payment_id", "payment_id", F.coalesce("done", F.lit(0)).alias("done"))
    totals = members.groupBy("vendor_payment_id").agg(F.count("*").alias("n"), F.sum("done").alias("n_done")).where("n > 1")
    own = members.join(chosen, ["vendor_payment_id", "payment_id"], "left_semi")
    return own.join(totals, "vendor_payment_id").select(
        "vendor_payment_id", "payment_id", (F.col("n") - 1).alias("other_payments"), (F.col("n_done") - F.col("done")).alias("other_settled"))
