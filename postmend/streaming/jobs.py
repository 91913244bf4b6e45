"""Streaming jobs: selection, status snapshot, hourly errors, dedupe, delivery.

Every job keeps a checkpoint folder; stopping a job and starting it again
with the same checkpoint resumes where it stopped, without losing or
repeating rows.  Events and selected payments are compared with those already written.
A micro-batch reads only ids between its own smallest and largest one, and Parquet
skips the files of other batches by their statistics.  So no row is too late and no
state is kept in memory, in whatever order the files arrive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmend.config import POSTING_ERROR, REQUEST_SOURCE_COLUMNS, RequestSettings, Selection
from postmend.functions.columns import payment_amount
from postmend.operators import delivery as D
from postmend.operators import requests as R
from postmend.operators.decryption import decrypt_column
from postmend.operators.selection import failed_since_cutoff, project_request_columns, semi_join_rules, with_vendor_id
from postmend.session import path_exists
from postmend.sources.tables import PAYMENT_SCHEMA, STATUS_EVENT_SCHEMA
from postmend.streaming.common import KeyedTable, stream_files

# Files taken per micro-batch, so that a first run over a long history is many batches.
FILES_PER_BATCH = 1000

# Request ids of one micro-batch lie within this many of each other.
IDS_PER_BATCH = 1_000_000_000

SELECTED_SCHEMA = T.StructType([PAYMENT_SCHEMA[c] for c in REQUEST_SOURCE_COLUMNS])

# Payment ids of a micro-batch that are copied to every task reading the ledger.
BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output."""

    checkpoint: str
    output: str


def _run(writer, available_now: bool = True, timeout_seconds: float | None = None):
    """Start a query; with ``available_now`` process what is there and stop."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination(timeout_seconds)
        return query
    return writer.start()


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch", T.LongType())])


def _record_new(rows: DataFrame, batch_id: int, path: str, schema: T.StructType, key: str,
                unseen: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Write the ``unseen`` rows of a micro-batch and return them, read back.

    ``unseen`` gets the distinct rows and those of earlier batches whose ``key`` lies in the
    same range.  A batch that is run again compares itself with earlier batches only and
    writes the same rows to the same folder.
    """
    spark = rows.sparkSession
    part = f"{path}/batch={batch_id}"
    if path_exists(spark, path):
        rows = rows.persist()
        low, high = rows.agg(F.min(key), F.max(key)).first()
        earlier = spark.read.schema(_with_batch(schema)).parquet(path).where(
            (F.col("batch") < F.lit(batch_id)) & F.col(key).between(low, high)).select(schema.names)
        unseen(rows, earlier).write.mode("overwrite").parquet(part)
        rows.unpersist()
    else:
        rows.write.mode("overwrite").parquet(part)
    return spark.read.schema(schema).parquet(part)


# Selection -----------------------------------------------------------------

def eligible_payments_stream(payments: DataFrame, rules: DataFrame, sel: Selection = Selection()) -> DataFrame:
    """The eligible rows of a payment stream, repeats included.

    The rule table is static and small and is joined to every micro-batch.
    """
    candidates = with_vendor_id(failed_since_cutoff(payments, sel))
    return project_request_columns(semi_join_rules(project_request_columns(candidates), rules, sel.rule_name))


def read_selected(spark: SparkSession, path: str) -> DataFrame:
    """The distinct payment rows that ``run_select_failed`` has written to ``path``."""
    return spark.read.schema(_with_batch(SELECTED_SCHEMA)).parquet(path).select(SELECTED_SCHEMA.names)


def run_select_failed(spark: SparkSession, payment_path: str, rules: DataFrame, paths: StreamPaths,
                      sel: Selection = Selection(), files_per_trigger: int = FILES_PER_BATCH,
                      available_now: bool = True):
    """Select eligible payments into a Parquet table, each distinct row once."""
    stream = stream_files(spark, payment_path, PAYMENT_SCHEMA, files_per_trigger)

    def record(batch: DataFrame, batch_id: int) -> None:
        # Rows compare in all columns, and a null equals a null.
        _record_new(batch.distinct(), batch_id, paths.output, SELECTED_SCHEMA, "payment_id", DataFrame.subtract)

    writer = eligible_payments_stream(stream, rules, sel).writeStream.option("checkpointLocation", paths.checkpoint)
    return _run(writer.foreachBatch(record), available_now)


# Event dedupe ----------------------------------------------------------------

def record_new_events(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Write the events of a micro-batch that earlier batches did not hold; return them."""
    return _record_new(batch.dropDuplicates(["event_id"]), batch_id, path, STATUS_EVENT_SCHEMA, "event_id",
                       lambda events, earlier: events.join(earlier.select("event_id"), "event_id", "left_anti"))


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The distinct events that ``run_dedupe_events`` has written to ``path``."""
    return spark.read.schema(_with_batch(STATUS_EVENT_SCHEMA)).parquet(path).select(STATUS_EVENT_SCHEMA.names)


def _run_batches(spark, events_path, checkpoint, files_per_trigger, available_now, handle):
    stream = stream_files(spark, events_path, STATUS_EVENT_SCHEMA, files_per_trigger)
    return _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle), available_now)


def run_dedupe_events(spark: SparkSession, events_path: str, paths: StreamPaths,
                      files_per_trigger: int = FILES_PER_BATCH, available_now: bool = True):
    """Write each distinct event once to a Parquet table."""
    return _run_batches(spark, events_path, paths.checkpoint, files_per_trigger, available_now,
                        lambda batch, batch_id: record_new_events(batch, batch_id, paths.output))


# Status snapshot ---------------------------------------------------------------

STATUS_SCHEMA = T.StructType([
    T.StructField("payment_id", T.StringType()),
    T.StructField("status_cd", T.StringType()),
    T.StructField("status_ts", T.TimestampType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("events", T.LongType()),
])


def _merged(table: KeyedTable, changes: DataFrame, batch_id: int) -> DataFrame:
    """``changes`` together with the rows that earlier batches left for the same keys."""
    earlier = table.read(through=batch_id - 1).join(changes.select(table.key).distinct(), table.key, "left_semi")
    return changes.unionByName(earlier.select(changes.columns))


def status_updates(rows: DataFrame) -> DataFrame:
    """Per payment, the newest status by event time (ties to the larger id) and the event count."""
    newest = F.max(F.struct("status_ts", "event_id", "status_cd")).alias("_cur")
    return rows.groupBy("payment_id").agg(newest, F.sum("events").alias("events")).select(
        "payment_id", "_cur.status_cd", "_cur.status_ts", "_cur.event_id", "events")


def run_status_snapshot(spark: SparkSession, events_path: str, paths: StreamPaths,
                        files_per_trigger: int = FILES_PER_BATCH, available_now: bool = True):
    """Upsert the current status per payment into a keyed table as events arrive."""
    table = KeyedTable(spark, paths.output, STATUS_SCHEMA, "payment_id")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        events = record_new_events(batch, batch_id, f"{paths.checkpoint}-events")
        changes = status_updates(events.select(
            "payment_id", "status_cd", F.col("event_ts").alias("status_ts"), "event_id",
            F.lit(1).cast("long").alias("events")))
        table.upsert(status_updates(_merged(table, changes, batch_id)), batch_id)

    return _run_batches(spark, events_path, paths.checkpoint, files_per_trigger, available_now, upsert)


# Hourly failures ---------------------------------------------------------------

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("error_events", T.LongType()),
])


def run_hourly_errors(spark: SparkSession, events_path: str, paths: StreamPaths,
                      files_per_trigger: int = FILES_PER_BATCH, available_now: bool = True,
                      failed: str = POSTING_ERROR):
    """Keep the distinct failed-posting events per UTC hour in a keyed table, late events included."""
    table = KeyedTable(spark, paths.output, HOURLY_SCHEMA, "window_start")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        events = record_new_events(batch.where(F.col("status_cd") == F.lit(failed)), batch_id, f"{paths.checkpoint}-events")
        changes = events.groupBy(F.window("event_ts", "1 hour").alias("w")).agg(F.count("*").alias("error_events")).select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "error_events")
        totals = _merged(table, changes, batch_id).groupBy("window_start", "window_end").agg(
            F.sum("error_events").alias("error_events"))
        table.upsert(totals, batch_id)

    return _run_batches(spark, events_path, paths.checkpoint, files_per_trigger, available_now, upsert)


# Continuous delivery -------------------------------------------------------------

def deliver_batch(batch: DataFrame, batch_id: int, decryption_service, payment_service, ledger: D.Ledger,
                  folder: str, settings: RequestSettings) -> None:
    """Stage and deliver the newly selected payments of one micro-batch.

    Payments the ledger already holds are skipped.  Every batch has request ids of its own
    and is staged once: run again after a stop, it sends what is missing of the same
    requests under the same ids.
    """
    spark = batch.sparkSession
    staged_path = f"{folder}/staged/batch={batch_id}"
    if not path_exists(spark, f"{staged_path}/_SUCCESS"):
        numbered = R.number_requests(_not_sent(batch, ledger), settings.id_base + batch_id * IDS_PER_BATCH)
        sendable = R.requestable(numbered)
        decrypted = decrypt_column(sendable, "email_adrs", decryption_service,
                                   lookup_path=f"{folder}/decryptions/batch={batch_id}")
        leaves = R.leaf_columns(decrypted, settings, customer_email=F.col("customer_email"))
        decrypted.select(
            "payment_id", R.REQUEST_ID, "vendor_payment_id",
            payment_amount("payment_amt").alias("payment_amount"),
            R.request_json(R.nest_request(leaves)).alias("request"),
        ).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path).select("payment_id", R.REQUEST_ID, "vendor_payment_id", "request")
    D.send_and_record(staged, payment_service, ledger, f"stream-batch-{batch_id:012d}")


def _not_sent(batch: DataFrame, ledger: D.Ledger) -> DataFrame:
    """The distinct rows of ``batch`` whose payment the ledger does not hold.

    The ids of the batch go to the ledger, so that only matching ledger rows are shuffled.
    """
    batch = batch.distinct().persist()
    ids = batch.select("payment_id").distinct()
    ids = F.broadcast(ids) if batch.count() <= BROADCAST_IDS else ids
    held = ledger.read().select("payment_id").join(ids, "payment_id", "left_semi").distinct()
    return batch.join(held, "payment_id", "left_anti")


def run_deliver_new_failures(spark: SparkSession, payment_path: str, rules: DataFrame,
                             decryption_service, payment_service, ledger: D.Ledger, folder: str,
                             checkpoint: str, settings: RequestSettings, sel: Selection = Selection(),
                             files_per_trigger: int = FILES_PER_BATCH, available_now: bool = True):
    """Deliver requests for newly failed eligible payments as they arrive.

    ``settings`` holds the clock and initiation address that the requests carry.
    """
    stream = stream_files(spark, payment_path, PAYMENT_SCHEMA, files_per_trigger)
    writer = (
        eligible_payments_stream(stream, rules, sel)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: deliver_batch(
            batch, batch_id, decryption_service, payment_service, ledger, folder, settings))
    )
    return _run(writer, available_now)
