"""The re-posting job: stage, review, deliver, reconcile.

``stage`` selects eligible payments, numbers them, decrypts their emails,
builds their requests and writes four outputs to a run folder before anything
is sent: the staged table, the rejects, the request file and the update
script.  ``deliver_staged`` sends the staged requests after approval and
records every result in the ledger; ``repost`` does both and writes the audit
report and the run summary.  Each step ends in a write, and every later step
reads what was written, so a restarted job never depends on recomputing a
side effect.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmend.config import RequestSettings, Selection
from postmend.functions.columns import payment_amount, update_statement
from postmend.operators import delivery as D
from postmend.operators import ledger as L
from postmend.operators import requests as R
from postmend.operators.decryption import decrypt_column
from postmend.operators.selection import select_plain_payments, select_rule_payments
from postmend.sinks.files import write_audit_report, write_lines

STAGED_COLUMNS = ("payment_id", "request_id", "customer_email", "payment_amount", "statement", "request")


@dataclass(frozen=True)
class StagedRun:
    """The outputs of one staging run, all under ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    @property
    def staged(self) -> DataFrame:
        return self.spark.read.parquet(self.path("staged"))

    @property
    def rejects(self) -> DataFrame:
        return self.spark.read.parquet(self.path("rejects"))

    @property
    def request_file(self) -> DataFrame:
        return self.spark.read.text(self.path("requests"))

    @property
    def update_script(self) -> DataFrame:
        return self.spark.read.text(self.path("update_script"))

    @property
    def decryptions(self) -> DataFrame:
        return self.spark.read.parquet(self.path("decryptions"))

    def selected_count(self) -> int:
        return self.update_script.count()


def stage(payments: DataFrame, rules: DataFrame, decryption_service, folder: str,
          sel: Selection = Selection(), settings: RequestSettings = RequestSettings(),
          selected: DataFrame | None = None) -> StagedRun:
    """Stage re-posting requests for review; nothing is sent to the payment service.

    Writes, in order: the update script (one statement per selected row), the
    rejects (rows with a null amount), the decrypted values (one service call
    per distinct flagged email), the staged table and the request file.  An
    empty selection writes empty outputs, replacing any earlier ones.  ``selected``,
    rows with the request columns, replaces the selection by ``sel``.
    """
    spark = payments.sparkSession
    run = StagedRun(spark, folder)
    chosen = select_rule_payments(payments, rules, sel) if selected is None else selected
    numbered = R.number_requests(chosen, settings.id_base)

    # Numbered rows are already range-partitioned and sorted by request id,
    # so the script is written in id order without another sort.
    write_lines(numbered, update_statement("payment_id"), run.path("update_script"))
    R.amount_rejects(numbered).write.mode("overwrite").parquet(run.path("rejects"))

    sendable = R.requestable(numbered)
    decrypted = decrypt_column(sendable, "email_adrs", decryption_service,
                               lookup_path=run.path("decryptions"))
    leaves = R.leaf_columns(decrypted, settings, customer_email=F.col("customer_email"))
    staged = decrypted.select(
        "payment_id",
        R.REQUEST_ID,
        "customer_email",
        payment_amount("payment_amt").alias("payment_amount"),
        update_statement("payment_id").alias("statement"),
        R.request_json(R.nest_request(leaves)).alias("request"),
        "vendor_payment_id",
        "source_application_cd",
        "payment_amt",
        "decrypt_status",
    )
    staged.write.mode("overwrite").parquet(run.path("staged"))
    write_lines(run.staged, "request", run.path("requests"))
    return run


def preview(run: StagedRun) -> DataFrame:
    """One row summarising a staged run for review before approval."""
    staged = run.staged.agg(
        F.count(F.lit(1)).alias("staged"),
        F.sum("payment_amt").cast("decimal(28,2)").alias("total_amount"),
        F.count_distinct("payment_id").alias("distinct_payments"),
    )
    # The reject count is one scalar; the staged side is one aggregate row.
    summary = staged.withColumn("rejected", F.lit(run.rejects.count()).cast("long"))
    return summary.select(
        (F.col("staged") + F.col("rejected")).alias("pending_updates"),
        "staged", "rejected",
        F.coalesce(F.col("total_amount"), F.lit(0).cast("decimal(28,2)")).alias("total_amount"),
        "distinct_payments",
    )


def deliver_staged(run: StagedRun, service, ledger: D.Ledger, run_id: str | None = None,
                   approved: bool = True, only_unsent: bool = True) -> DataFrame:
    """Send the staged requests of ``run`` once each, after approval.

    With ``only_unsent`` the requests whose payment the ledger already holds
    are skipped, so calling this again after a stop sends only the rest.
    Returns this delivery's results, read back from the ledger.
    """
    spark = run.spark
    if not approved:
        return spark.createDataFrame([], _delivery_schema())
    run_id = run_id or f"run-{uuid.uuid4().hex}"
    requests = run.staged.select("payment_id", R.REQUEST_ID, "vendor_payment_id", "request")
    if only_unsent:
        requests = D.unsent(requests, ledger)
    sent = D.send_and_record(requests, service, ledger, run_id, attempt=1)
    return D.delivery_results(sent)


def _delivery_schema() -> T.StructType:
    return T.StructType([
        T.StructField("payment_id", T.StringType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("vendor_payment_id", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("response_body", T.StringType()),
        T.StructField("body_is_json", T.BooleanType()),
        T.StructField("outcome", T.StringType()),
    ])


def repost(payments: DataFrame, rules: DataFrame, decryption_service, payment_service,
           folder: str, ledger: D.Ledger, settings: RequestSettings, approve=lambda run: True,
           sel: Selection = Selection(),
           run_id: str | None = None) -> DataFrame:
    """The whole job: stage, ask for approval, deliver, report.

    ``settings`` holds the clock and initiation address that the requests carry.
    ``approve`` receives the staged run (for example to show ``preview``) and
    returns whether to send.  After delivery the audit report and the run
    summary are written beside the staged outputs.  Returns this run's
    delivery results.
    """
    run = stage(payments, rules, decryption_service, folder, sel, settings)
    if not approve(run):
        return run.spark.createDataFrame([], _delivery_schema())
    run_id = run_id or f"run-{uuid.uuid4().hex}"
    results = deliver_staged(run, payment_service, ledger, run_id)
    this_run = ledger.read().where(F.col("run_id") == F.lit(run_id))
    write_audit_report(this_run, run.path("audit_report"))
    L.run_summary(this_run).write.mode("overwrite").parquet(run.path("run_summary"))
    return results


def export_plain(payments: DataFrame, folder: str, sel: Selection = Selection(),
                 settings: RequestSettings = RequestSettings(variant="plain")) -> DataFrame:
    """The export-only job: select without rules and write the request file.

    No decryption, update script or delivery.  Rows with a null amount are
    written to the rejects.  Returns the written requests with their lines.
    """
    spark = payments.sparkSession
    numbered = R.number_requests(select_plain_payments(payments, sel), settings.id_base)
    R.amount_rejects(numbered).write.mode("overwrite").parquet(f"{folder}/rejects")
    sendable = R.requestable(numbered)
    leaves = R.leaf_columns(sendable, settings)
    built = sendable.select(
        "payment_id", R.REQUEST_ID,
        leaves["cardType"].alias("cardType"),
        leaves["customerEmail"].alias("customerEmail"),
        leaves["businessName"].alias("businessName"),
        leaves["paymentAmount"].alias("paymentAmount"),
        R.request_json(R.nest_request(leaves)).alias("line"),
    )
    built.write.mode("overwrite").parquet(f"{folder}/exported")
    exported = spark.read.parquet(f"{folder}/exported")
    write_lines(exported, "line", f"{folder}/requests")
    return exported

