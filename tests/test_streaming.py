"""Streaming jobs give the batch answers, also across a stop and restart."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from postmend.plans import reports, selection
from postmend.sources.tables import Tables
from postmend.streaming import jobs as S
from postmend.streaming.common import KeyedTable
from tests.conftest import normalized_rows


def _split(table: pd.DataFrame, folder: str, parts: int, start: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    size = -(-len(table) // parts)
    for i in range(parts):
        chunk = table.iloc[i * size:(i + 1) * size]
        chunk.to_parquet(os.path.join(folder, f"part-{start + i:04d}.parquet"), index=False)


def _two_phases(scratch, table, run):
    """Stream half of ``table``'s files, stop, add the rest with repeats, restart."""
    source = os.path.join(scratch, "source")
    half = len(table) // 2
    _split(table.iloc[:half], source, 3)
    run(source)
    # The second half arrives later, with the first 50 rows sent again.
    _split(pd.concat([table.iloc[half:], table.iloc[:50]]), source, 3, start=3)
    run(source)


def test_select_failed_restarts_without_loss_or_repeats(spark, sf001, scratch):
    payments = pd.read_parquet(os.path.join(sf001, "payment.parquet"))
    rules = Tables(spark, sf001).rules
    paths = S.StreamPaths(os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    _two_phases(scratch, payments, lambda src: S.run_select_failed(spark, src, rules, paths, files_per_trigger=1))
    got = S.read_selected(spark, paths.output).collect()
    expected = selection.select_rule_payments(spark, sf001).collect()
    assert normalized_rows(got) == normalized_rows(expected)


def test_status_snapshot_and_dedupe_stream(spark, sf001, scratch):
    events = pd.read_parquet(os.path.join(sf001, "payment_status_event.parquet"))
    snap = S.StreamPaths(os.path.join(scratch, "ck1"), os.path.join(scratch, "status"))
    dedupe = S.StreamPaths(os.path.join(scratch, "ck2"), os.path.join(scratch, "events"))
    hourly = S.StreamPaths(os.path.join(scratch, "ck3"), os.path.join(scratch, "hourly"))

    def run(src):
        S.run_status_snapshot(spark, src, snap, files_per_trigger=2)
        S.run_dedupe_events(spark, src, dedupe, files_per_trigger=2)
        S.run_hourly_errors(spark, src, hourly, files_per_trigger=2)

    _two_phases(scratch, events, run)
    status = KeyedTable(spark, snap.output, S.STATUS_SCHEMA, "payment_id").read().collect()
    assert normalized_rows(status) == normalized_rows(reports.status_snapshot(spark, sf001).collect())
    distinct = S.read_events(spark, dedupe.output)
    assert distinct.count() == distinct.select("event_id").distinct().count() == events["event_id"].nunique()
    per_hour = KeyedTable(spark, hourly.output, S.HOURLY_SCHEMA, "window_start").read().toPandas()
    failed = events.drop_duplicates("event_id")
    failed = failed[failed["status_cd"] == "Posting_Error"]
    expected = failed["event_ts"].dt.floor("h").value_counts()
    got = per_hour.set_index(per_hour["window_start"].dt.tz_localize("UTC") if per_hour["window_start"].dt.tz is None
                             else per_hour["window_start"])["error_events"]
    assert len(got) == len(expected)
    for hour, count in expected.items():
        assert got[hour] == count


def test_keyed_table_merges_on_read_and_compacts(spark, scratch):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    table = KeyedTable(spark, os.path.join(scratch, "table"), schema, "k", compact_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3), ("b", 4)], [("a", 5)], [("d", 6)]]
    expected = {}
    for batch_id, rows in enumerate(batches):
        table.upsert(spark.createDataFrame(rows, schema), batch_id)
        expected.update(dict(rows))
        assert dict((r["k"], r["v"]) for r in table.read().collect()) == expected
    # Running a batch again replaces its own rows instead of adding to them.
    table.upsert(spark.createDataFrame([("d", 6)], schema), 4)
    assert dict((r["k"], r["v"]) for r in table.read().collect()) == expected
    assert dict((r["k"], r["v"]) for r in table.read(through=1).collect()) == {"a": 2, "b": 1}
    assert os.path.exists(os.path.join(scratch, "table", "base", "v=000000000004"))


def test_files_that_arrive_newest_first_lose_no_event(spark, sf0001, scratch):
    events = pd.read_parquet(os.path.join(sf0001, "payment_status_event.parquet")).sort_values("event_ts", ascending=False)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    size = -(-len(events) // 4)
    for n in range(4):
        path = os.path.join(source, f"{n}.parquet")
        events.iloc[n * size:(n + 1) * size].to_parquet(path, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))
    paths = {name: S.StreamPaths(os.path.join(scratch, f"{name}-ck"), os.path.join(scratch, name)) for name in ("a", "b")}
    S.run_dedupe_events(spark, source, paths["a"], files_per_trigger=1)
    assert S.read_events(spark, paths["a"].output).count() == events["event_id"].nunique()
    S.run_status_snapshot(spark, source, paths["b"], files_per_trigger=1)
    status = KeyedTable(spark, paths["b"].output, S.STATUS_SCHEMA, "payment_id").read().collect()
    assert normalized_rows(status) == normalized_rows(reports.status_snapshot(spark, sf0001).collect())


def test_a_restart_in_another_time_zone_repeats_no_event(spark, sf0001, scratch):
    events = pd.read_parquet(os.path.join(sf0001, "payment_status_event.parquet"))
    paths = S.StreamPaths(os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    zone = spark.conf.get("spark.sql.session.timeZone")

    def run(source):
        S.run_dedupe_events(spark, source, paths)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")

    try:
        _two_phases(scratch, events, run)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert S.read_events(spark, paths.output).count() == events["event_id"].nunique()
    files = [name for _, _, names in os.walk(paths.output) for name in names if name.endswith(".parquet")]
    assert len(files) <= 2 * 8                                  # a few for each batch, however many days the events span
