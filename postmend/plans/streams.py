"""Streaming queries over a folder of tables.

Each query streams one table of the folder through its job until everything
available has been processed, then returns the job's output table read back.
Checkpoints and outputs go to a fresh folder under the shared checkpoint
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postmend.config import RequestSettings
from postmend.operators import delivery as D
from postmend.operators.decryption import RecordedDecryptions
from postmend.session import new_run_folder
from postmend.sources.tables import PAYMENT, STATUS_EVENTS, Tables, table_path
from postmend.streaming import jobs as S
from postmend.streaming.common import KeyedTable


def _paths(spark: SparkSession, job: str) -> S.StreamPaths:
    base = new_run_folder(spark, job)
    return S.StreamPaths(checkpoint=f"{base}/checkpoint", output=f"{base}/output")


def stream_select_failed(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible failed payments selected from the payment table read as a stream."""
    paths = _paths(spark, "stream_select_failed")
    S.run_select_failed(spark, table_path(folder, PAYMENT), Tables(spark, folder).rules, paths)
    return S.read_selected(spark, paths.output)


def stream_status_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current status per payment, upserted from the change feed read as a stream."""
    paths = _paths(spark, "stream_status_snapshot")
    S.run_status_snapshot(spark, table_path(folder, STATUS_EVENTS), paths)
    return KeyedTable(spark, paths.output, S.STATUS_SCHEMA, "payment_id").read()


def stream_hourly_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Failed-posting events per UTC hour, from the change feed read as a stream."""
    paths = _paths(spark, "stream_hourly_errors")
    S.run_hourly_errors(spark, table_path(folder, STATUS_EVENTS), paths)
    return KeyedTable(spark, paths.output, S.HOURLY_SCHEMA, "window_start").read()


def stream_dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct event of the change feed once, written by a stream."""
    paths = _paths(spark, "stream_dedupe_events")
    S.run_dedupe_events(spark, table_path(folder, STATUS_EVENTS), paths)
    return S.read_events(spark, paths.output)


def stream_deliver_new_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver newly failed eligible payments as they stream in; the results.

    The existing ledger counts as already delivered, so its payments are not
    sent again.  Returns the delivery results this stream recorded.
    """
    t = Tables(spark, folder)
    base = new_run_folder(spark, "stream_deliver")
    ledger = D.Ledger(spark, f"{base}/ledger", history=(t.ledger,))
    S.run_deliver_new_failures(
        spark, table_path(folder, PAYMENT), t.rules, RecordedDecryptions(t.decrypt_replies),
        D.RecordedPaymentReplies(t.post_replies), ledger, f"{base}/work", f"{base}/checkpoint", RequestSettings(),
    )
    return D.delivery_results(ledger.appended())
