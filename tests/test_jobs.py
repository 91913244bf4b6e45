"""Staging, delivery, resume, replay and export jobs, end to end."""

from __future__ import annotations

import base64
import binascii
import glob
import json
import os
import re
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pandas as pd
import psutil
import pytest
from pyspark.sql import functions as F
from postmend.operators import ledger as L
from postmend.operators.decryption import CallableDecryptionService, RecordedDecryptions
from postmend.plans import  reports, selection
from postmend.plans import repost as J
from postmend.sinks.files import write_audit_report
from postmend.sources.tables import LEDGER_SCHEMA, Tables


def _stage(spark, folder, out, service=None):
    t = Tables(spark, folder)
    return J.stage(t.payment, t.rules, service or RecordedDecryptions(t.decrypt_replies), out)


def test_stage_writes_every_output_before_sending(spark, sf001, scratch):
    run = _stage(spark, sf001, scratch)
    selected = selection.select_rule_payments(spark, sf001).count()
    staged = run.staged.toPandas()
    assert len(staged) + run.rejects.count() == selected == run.update_script.count()
    assert run.request_file.count() == len(staged)
    assert sorted(staged["request_id"].astype(int)) == sorted(set(staged["request_id"].astype(int)))
    # The request file holds the staged requests, nulls written as JSON null.
    lines = [json.loads(r["value"]) for r in run.request_file.collect()]
    by_id = {d["headerInfo"]["requestId"]: d for d in lines}
    for _, row in staged.iterrows():
        parsed = json.loads(row["request"])
        assert by_id[row["request_id"]] == parsed
        assert len(parsed["headerInfo"]) == 4 and len(parsed["requestInfo"]["paymentInfo"]) == 24
        assert parsed["requestInfo"]["paymentInfo"]["customerEmail"] == row["customer_email"]
    # Nothing was delivered: no ledger exists in the run folder.
    assert not os.path.exists(os.path.join(scratch, "ledger"))


def test_staged_requests_equal_built_requests_but_for_email(spark, sf001, scratch):
    staged = _stage(spark, sf001, scratch).staged.toPandas().set_index("request_id")
    built = selection.build_requests(spark, sf001).toPandas().set_index("requestId")
    assert set(staged.index) == set(built.index)
    decrypted = reports.decrypt_column_query(spark, sf001).toPandas()
    email_map = dict(zip(decrypted["email_adrs"], decrypted["customer_email"]))
    for rid, row in staged.iterrows():
        info = json.loads(row["request"])["requestInfo"]["paymentInfo"]
        expected = built.loc[rid]
        for leaf in ("cardType", "businessName", "billingAccountNumber", "vendorPaymentId", "checkId"):
            assert info[leaf] == (None if pd.isna(expected[leaf]) else expected[leaf])
        assert abs(info["paymentAmount"] - expected["paymentAmount"]) < 1e-9
        source_email = expected["customerEmail"]
        if source_email is not None and not pd.isna(source_email):
            assert info["customerEmail"] == email_map[source_email]


def _fake_decryptor_factory(calls):
    # A stand-in decryption service for the test: hex first, then Base64.
    def make_client():
        def call(value):
            calls.add(1)
            try:
                return 200, json.dumps({"decrypted": bytes.fromhex(value).decode("utf-8")})
            except (ValueError, UnicodeDecodeError):
                pass
            try:
                return 200, json.dumps({"data": base64.b64decode(value, validate=True).decode("utf-8")})
            except (binascii.Error, UnicodeDecodeError):
                return 400, '{"error":"bad padding"}'
        return call
    return make_client


def test_decryption_calls_once_per_distinct_flagged_value(spark, sf001, scratch):
    calls = spark.sparkContext.accumulator(0)
    service = CallableDecryptionService(_fake_decryptor_factory(calls), partitions=4)
    run = _stage(spark, sf001, scratch, service)
    staged = run.staged
    staged.count()
    staged.count()
    expected = run.decryptions.count()
    assert calls.value == expected
    flagged = staged.where(F.col("decrypt_status") != "plain").select("customer_email").distinct().count()
    assert expected >= 1 and flagged >= 1


def _fake_payment_service(calls):
    # A stand-in payment service for the test, answering by request id.
    def make_sender():
        def send(text):
            calls.add(1)
            rid = int(json.loads(text)["headerInfo"]["requestId"])
            kind = rid % 10
            if kind <= 6:
                return 200, '{"status":"OK"}'
            if kind == 7:
                return 400, '{"error":"invalid"}'
            if kind == 8:
                return 502, "Bad Gateway"
            raise TimeoutError("read timed out")
        return send
    return make_sender


def test_the_audit_report_is_in_send_order(spark, scratch):
    # Results made up for the test; the later ones are longer and fill larger files.
    start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    results = [(i, "run", start + timedelta(minutes=i), f"p{i}", str(i), 200, "{}", "x" * i * 20) for i in range(200)]
    ledger = spark.createDataFrame(results, LEDGER_SCHEMA).repartitionByRange(6, "ledger_id")
    blocks = write_audit_report(ledger, f"{scratch}/report")
    assert blocks.columns == ["ledger_id", "status_line", "block"]
    report = "".join(part.read_text() for part in sorted(Path(scratch, "report").glob("part-*")))
    assert report == "".join(f"{r.block}\n" for r in sorted(blocks.collect()))


def _python_workers(spark):
    """The processes that run Python code for the session's tasks."""
    return psutil.Process(spark.sparkContext._gateway.proc.pid).children(recursive=True)


def test_the_audit_report_holds_few_long_requests_in_memory(spark, scratch):
    # 150 MB of requests made up for the test, all in one task.
    text = F.concat(F.lit('{"note": "'), F.repeat(F.lit("x"), 50_000), F.lit('"}'))
    ledger = spark.range(0, 3_000, 1, 1).select(
        F.col("id").alias("ledger_id"), F.current_timestamp().alias("sent_at"), F.lit(200).alias("status_code"),
        F.lit("{}").alias("response_body"), text.alias("request"))
    before = {}
    for worker in _python_workers(spark):
        Path(f"/proc/{worker.pid}/clear_refs").write_text("5")  # the peak starts again from here
        before[worker.pid] = worker.memory_info().rss
    blocks = write_audit_report(ledger, f"{scratch}/report")
    grown = [int(re.search(r"VmHWM:\s+(\d+)", Path(f"/proc/{worker.pid}/status").read_text())[1]) / 1024
             - before.get(worker.pid, 0) / 2**20 for worker in _python_workers(spark)]
    assert 0 < max(grown) < 200
    assert blocks.where(F.length("block") > 50_000).count() == 3_000


def _made_up_requests(spark, folder, n=40):
    # Requests made up for the test.
    rows = [(f"p{i}", str(i), f"v{i}", '{"requestInfo":{"paymentInfo":{"vendorPaymentId":"v%d"}}}' % i) for i in range(n)]
    spark.createDataFrame(rows, "payment_id string, request_id string, vendor_payment_id string, request string").write.parquet(folder)
    return spark.read.parquet(folder)


def test_the_written_snapshot_has_the_payment_columns_and_can_be_updated_again(spark, sf0001):
    report = reports.apply_status_updates(spark, sf0001)
    folder = spark.sparkContext.getCheckpointDir() + "/runs/payment_snapshot"
    path = max(glob.glob(folder.removeprefix("file:") + "/*/payment"), key=os.path.getmtime)
    snapshot = spark.read.parquet(path)
    assert snapshot.columns == Tables(spark, sf0001).payment.columns and len(snapshot.columns) == 25
    again = L.apply_status_updates(snapshot, L.accepted_ids(Tables(spark, sf0001).ledger))
    assert report.where("changed").count() > 0 and again.where("changed").count() == 0


def test_the_redacted_ledger_names_nobody(spark):
    # Requests made up for the test.
    payment = {"customerEmail": "a@example.com", "customerFirstName": "", "payerLastName": None, "paymentAmount": 12.5, "more": {"customerEmail": "x", "n": [1, None]}}
    requests = [
        {"headerInfo": {"requestId": 7}, "requestInfo": {"paymentInfo": payment, "other": "y"}, "customerEmail": "top"},
        {"requestInfo": {"paymentInfo": "text"}}, {"requestInfo": {}}, {"a": 1}, {"headerInfo": 3, "requestInfo": {"paymentInfo": {}}}, {"requestInfo": {"paymentInfo": {}}}]
    texts = [json.dumps(r) for r in requests] + ["{", "", None]
    ledger = spark.createDataFrame([(i, "r", None, None, "1", 200, "secret", text) for i, text in enumerate(texts)] * 2, LEDGER_SCHEMA)
    got = {r.ledger_id: (r.request and json.loads(r.request), r.removed) for r in L.redacted(ledger).collect()}
    expected = json.loads(json.dumps(requests[0]))
    expected["requestInfo"]["paymentInfo"].update(customerEmail=None, customerFirstName=None)
    assert got == {0: (expected, 2), 5: (requests[5], 0)} | {i: (None, 0) for i in (1, 2, 3, 4, 6, 7, 8)}
    assert "response_body" not in L.redacted(ledger).columns
