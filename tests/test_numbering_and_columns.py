"""Dense request ids, column functions and their edge cases."""

from __future__ import annotations

from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postmend.functions import columns as C
from postmend.operators.numbering import dense_numbers

KEYS = st.lists(st.tuples(st.one_of(st.none(), st.text(alphabet="abcÅé'", max_size=3)),
                          st.integers(-3, 3)), min_size=0, max_size=60)


@settings(max_examples=8, deadline=None)
@given(rows=KEYS, parts=st.integers(1, 7))
def test_dense_ids_do_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, v int").repartition(parts)
    got = sorted(
        (r["n"], r["k"], r["v"]) for r in dense_numbers(df, ["k", "v"], "n", base=100).collect()
    )
    expected = sorted(rows, key=lambda r: ((r[0] is not None), (r[0] or "").encode(), r[1]))
    assert [g[0] for g in got] == list(range(100, 100 + len(rows)))
    assert [(g[1], g[2]) for g in got] == [tuple(e) for e in expected]


def test_shape_tests_edge_cases(spark):
    # Values made up for the test, including words that only look encoded.
    cases = {None: (False, False), "": (False, False), "a@example.com": (False, False),
             "QUI=": (True, False), "QQ==": (True, False), "test": (True, False), "abc": (False, True),
             "deadbeef": (True, True), "A===": (False, False), "====": (False, False),
             "ab-_": (False, False), "QUJD\n": (False, False)}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    for r in df.select("v", C.is_base64("v").alias("b"), C.is_hex("v").alias("h")).collect():
        assert (r["b"], r["h"]) == cases[r["v"]]


def test_business_name_card_type_and_statement(spark):
    df = spark.createDataFrame(
        [("Acme", "Sam", "visa", "A'1"), (None, "Sam", None, "B"), (None, None, "", None), ("", "Sam", "", "C")],
        "b string, f string, c string, id string")
    got = df.select(C.business_name("b", "f").alias("n"), C.card_type_rule("c").alias("c"),
                    C.update_statement("id").alias("s")).collect()
    assert [r["n"] for r in got] == ["Acme", "Sam", ".", ""]
    assert [r["c"] for r in got] == ["VISA", "", "", ""]
    assert got[0]["s"] == "UPDATE payment SET PAYMENT_STATUS_CD = 'Settlement_Completed' WHERE PAYMENT_ID = 'A''1';"
    assert got[2]["s"] is None


def test_eastern_clock_across_daylight_saving(spark):
    cases = [
        (datetime(2025, 2, 1, 4, 59, 59, tzinfo=timezone.utc), "2025-01-31T23:59:59.000000-05:00", "2025-01-31T00:00:00"),
        (datetime(2025, 3, 9, 6, 59, 59, 500000, tzinfo=timezone.utc), "2025-03-09T01:59:59.500000-05:00", "2025-03-09T00:00:00"),
        (datetime(2025, 3, 9, 7, 0, 0, tzinfo=timezone.utc), "2025-03-09T03:00:00.000000-04:00", "2025-03-09T00:00:00"),
        (datetime(2025, 11, 2, 5, 30, tzinfo=timezone.utc), "2025-11-02T01:30:00.000000-04:00", "2025-11-02T00:00:00"),
        (datetime(2025, 11, 2, 6, 30, tzinfo=timezone.utc), "2025-11-02T01:30:00.000000-05:00", "2025-11-02T00:00:00"),
    ]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            for instant, stamp, day in cases:
                row = spark.range(1).select(C.send_timestamp(C.instant(instant)).alias("s"),
                                            C.process_date(C.instant(instant)).alias("d")).first()
                assert (row["s"], row["d"]) == (stamp, day)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_cutoff_is_inclusive_and_null_is_out(spark):
    from postmend.config import Selection
    from postmend.operators.selection import failed_since_cutoff

    df = spark.createDataFrame(
        [("Posting_Error", "2025-01-31 23:59:59", "ENS"), ("Posting_Error", "2025-02-01 00:00:00", "ENS"),
         ("Posting_Error", None, "ENS"), ("posting_error", "2025-03-01 00:00:00", "ENS")],
        "payment_status_cd string, t string, billing_application_cd string",
    ).withColumn("payment_create_dt", F.col("t").cast("timestamp_ntz"))
    got = failed_since_cutoff(df, Selection()).collect()
    assert [r["t"] for r in got] == ["2025-02-01 00:00:00"]


def test_dense_ids_with_a_hot_repeated_row(spark):
    rows = [("same", 1)] * 3000 + [(f"k{i}", i) for i in range(100)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(5)
    got = dense_numbers(df, ["k", "v"], "n", base=0).collect()
    assert sorted(r["n"] for r in got) == list(range(len(rows)))
    by_key = sorted((r["k"].encode(), r["v"], r["n"]) for r in got)
    assert [n for _, _, n in sorted(by_key, key=lambda x: x[2])] == list(range(len(rows)))
    assert [(k, v) for k, v, _ in sorted(by_key, key=lambda x: x[2])] == sorted((k.encode(), v) for k, v in rows)


def test_queries_do_not_depend_on_the_session_zone(spark):
    import os

    from pyspark.sql import types as T

    from postmend.plans import reports

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")

    def rows(df):
        cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType)
                else F.col(f.name).cast("string").alias(f.name) for f in df.schema.fields]
        return sorted(tuple("\x00" if v is None else str(v) for v in r) for r in df.select(*cols).collect())

    previous = spark.conf.get("spark.sql.session.timeZone")
    results = {}
    try:
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results[zone] = [rows(q(spark, folder)) for q in (
                reports.request_clock, reports.daily_status_counts, reports.backlog_aging, reports.time_to_settle)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results["UTC"] == results["America/Los_Angeles"]
