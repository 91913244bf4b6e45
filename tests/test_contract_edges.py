"""Edge cases: decryption replies, status updates, schema checks, empty runs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from postmend.config import Selection
from postmend.operators import ledger as L
from postmend.operators.decryption import RecordedDecryptions, decrypt_column, read_reply
from postmend.plans import repost as J
from postmend.sources.extract import SchemaMismatch, ingest_extract
from postmend.sources.tables import Tables


def test_decryption_replies_of_every_shape(spark):
    # Replies made up for the test, one per shape the service can answer with.
    replies = [
        ("c1", 200, '{"decrypted":"x","data":"y"}', True, "x", None),
        ("c2", 200, '{"data":"y"}', True, "y", None),
        ("c3", 200, '{"decrypted":null,"data":"y"}', True, None, None),
        ("c4", 200, '{"decrypted":"x"}', True, "x", None),
        ("c5", 200, "{}", False, "c5", "no_value"),
        ("c6", 400, '{"error":"bad padding"}', False, "c6", "http_error"),
        ("c7", None, None, False, "c7", "timeout"),
        ("c8", 200, "<html>maintenance</html>", False, "c8", "not_json"),
        ("c9", 200, '["x"]', False, "c9", "not_json"),
        ("c10", 200, ' {"decrypted":" Padded@Example.COM "} ', True, " Padded@Example.COM ", None),
    ]
    df = spark.createDataFrame([r[:3] for r in replies], "cipher_text string, http_status int, reply_body string")
    read = read_reply(F.col("cipher_text"), F.col("http_status"), F.col("reply_body"))
    got = {r["cipher_text"]: (r["ok"], r["decrypted"], r["error"])
           for r in df.select("cipher_text", read["ok"].alias("ok"), read["decrypted"].alias("decrypted"),
                              read["error"].alias("error")).collect()}
    for cipher, _, _, ok, value, error in replies:
        assert got[cipher] == (ok, value, error), cipher


def test_unflagged_values_are_never_looked_up(spark):
    # Emails made up for the test: one plain, one encoded without a reply, one decrypted.
    payments = spark.createDataFrame([("p1", "a@example.com"), ("p2", "QUJD"), ("p3", "6162"), ("p4", None)],
                                     "payment_id string, email_adrs string")
    replies = spark.createDataFrame([("6162", 200, '{"decrypted":"ab"}', None), ("a@example.com", 200, '{"decrypted":"no"}', None)],
                                    "cipher_text string, http_status int, reply_body string, replied_at timestamp")
    got = {r["payment_id"]: (r["customer_email"], r["decrypt_status"])
           for r in decrypt_column(payments, "email_adrs", RecordedDecryptions(replies)).collect()}
    assert got == {"p1": ("a@example.com", "plain"), "p2": ("QUJD", "kept"), "p3": ("ab", "decrypted"),
                   "p4": (None, "plain")}


def test_status_update_is_idempotent(spark, sf001):
    t = Tables(spark, sf001)
    accepted = L.accepted_ids(t.ledger)
    once = L.apply_status_updates(t.payment, accepted)
    snapshot = once.drop("previous_status", "changed")
    twice = L.apply_status_updates(snapshot, accepted)
    assert twice.where(F.col("changed")).count() == 0
    cols = list(t.payment.columns)
    assert once.select(*cols).exceptAll(twice.select(*cols)).count() == 0
    assert once.count() == t.payment.count()


def test_wrong_extract_schema_stops_before_writing(spark, sf001, scratch):
    raw = Tables(spark, sf001).payment
    out = os.path.join(scratch, "typed")
    with pytest.raises(SchemaMismatch, match="payment_amt"):
        ingest_extract(raw.withColumn("payment_amt", F.col("payment_amt").cast("string")), out)
    with pytest.raises(SchemaMismatch, match="missing column check_no"):
        ingest_extract(raw.drop("check_no"), out)
    assert not os.path.exists(out)
    table = ingest_extract(raw, out)
    assert table.count() == raw.count()


def test_empty_selection_replaces_earlier_outputs(spark, sf001, scratch):
    t = Tables(spark, sf001)
    service = RecordedDecryptions(t.decrypt_replies)
    first = J.stage(t.payment, t.rules, service, scratch)
    assert first.staged.count() > 0 and first.request_file.count() > 0
    empty = J.stage(t.payment, t.rules, service, scratch, Selection(cutoff=Selection().cutoff.replace(year=2100)))
    assert empty.staged.count() == empty.rejects.count() == 0
    assert empty.request_file.count() == empty.update_script.count() == empty.decryptions.count() == 0
