"""The complete re-posting run: stage, approve, send, report and settle, resumable at every step.

All outputs of a run lie under one folder, together with a record of the steps that are
finished.  Starting the run again with the same folder goes on behind the last finished
step: nothing is staged or approved twice, and only requests that the ledger lacks are sent.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmend.config import POSTING_ERROR, RequestSettings, Selection
from postmend.operators import delivery as D
from postmend.operators import ledger as L
from postmend.plans import repost as J
from postmend.session import path_exists
from postmend.sinks.files import write_audit_report

RESULT_SCHEMA = "payment_id string, sent long, accepted boolean, still_failed long"


@dataclass(frozen=True)
class RunRecord:
    """The finished steps of a run, one small file for each, with a value to remember."""

    spark: SparkSession
    folder: str

    def _path(self, step: str) -> str:
        return f"{self.folder.rstrip('/')}/finished/{step}"

    def finished(self, step: str) -> str | None:
        """The value remembered with ``step``; None while it is not finished."""
        if not path_exists(self.spark, f"{self._path(step)}/_SUCCESS"):
            return None
        return self.spark.read.text(self._path(step)).first()["value"]

    def finish(self, step: str, value: str = "done") -> str:
        self.spark.range(1).select(F.lit(value).alias("value")).coalesce(1).write.mode("overwrite").text(self._path(step))
        return value


def repost_and_settle(payments: DataFrame, rules: DataFrame, decryption_service, payment_service, folder: str,
                      ledger: D.Ledger, settings: RequestSettings = RequestSettings(),
                      approve: Callable[[J.StagedRun], bool] = lambda run: True, sel: Selection = Selection(),
                      selected: DataFrame | None = None, failed: str = POSTING_ERROR) -> DataFrame:
    """Re-post failed payments and write the next payment snapshot to ``snapshot`` under ``folder``.

    ``selected`` replaces the selection by ``sel``, for example with the rows of a query given
    at run time.  ``approve`` sees the staged run and decides whether to send.  Payments that
    the ledger holds are not sent again, whatever their outcome.  In the snapshot all accepted
    payments are settled; ``payments`` itself stays as it is.

    Returns per staged payment the requests ``sent`` in this run, whether the
    service has ever ``accepted`` it, and its ``still_failed`` rows in the snapshot.  Without
    approval nothing is sent or written, and no rows come out.
    """
    spark = payments.sparkSession
    record = RunRecord(spark, folder)
    run = J.StagedRun(spark, folder)
    if not record.finished("staging"):
        J.stage(payments, rules, decryption_service, folder, sel, settings, selected)
        record.finish("staging")
    run_id = record.finished("approval")
    if not run_id:
        if not approve(run):
            return spark.createDataFrame([], RESULT_SCHEMA)
        # Remembered before the first send, so that a restart continues this delivery.
        run_id = record.finish("approval", f"run-{uuid.uuid4().hex}")
    if not record.finished("delivery"):
        J.deliver_staged(run, payment_service, ledger, run_id)
        record.finish("delivery")
    sent = ledger.recorded(run_id, 1)
    sent = spark.createDataFrame([], D.LEDGER_SCHEMA) if sent is None else sent
    if not record.finished("snapshot"):
        write_audit_report(sent, run.path("audit_report"))
        L.run_summary(sent).write.mode("overwrite").parquet(run.path("run_summary"))
        L.apply_status_updates(payments, L.accepted_ids(ledger.read())).select(payments.columns).write.mode(
            "overwrite").parquet(run.path("snapshot"))
        record.finish("snapshot")

    staged = run.staged.select("payment_id").distinct()
    failures = spark.read.parquet(run.path("snapshot")).where(F.col("payment_status_cd") == failed)
    return (
        staged.join(sent.groupBy("payment_id").agg(F.count("*").alias("sent")), "payment_id", "left")
        .join(L.accepted_ids(ledger.read()).withColumn("accepted", F.lit(True)), "payment_id", "left")
        .join(failures.join(staged, "payment_id", "left_semi").groupBy("payment_id").agg(F.count("*").alias("still_failed")), "payment_id", "left")
        .select("payment_id", F.coalesce("sent", F.lit(0)).alias("sent"), F.coalesce("accepted", F.lit(False)).alias("accepted"),
                F.coalesce("still_failed", F.lit(0)).alias("still_failed"))
    )
