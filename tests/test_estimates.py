"""Approximate queries stay within their allowed error of the exact answers."""

from __future__ import annotations

import math
import os

import pandas as pd

from postmend.plans import reports, selection
from tests.conftest import duckdb_rows


def _flagged(s: pd.Series) -> pd.Series:
    text = s.fillna("")
    b64 = (text.str.len() % 4 == 0) & text.str.fullmatch(r"[A-Za-z0-9+/]+={0,2}")
    hexed = text.str.fullmatch(r"[0-9A-Fa-f]+")
    return (b64 | hexed) & s.notna()


def test_decrypt_call_estimate_within_five_percent(spark, sf001):
    p = pd.read_parquet(os.path.join(sf001, "payment.parquet"))
    flagged = p[_flagged(p["email_adrs"])]
    exact = flagged.groupby(flagged["source_application_cd"].fillna("\0null"))["email_adrs"].nunique()
    got = reports.estimate_decrypt_calls(spark, sf001).toPandas()
    got["key"] = got["source_application_cd"].fillna("\0null")
    assert set(got["key"]) == set(exact.index)
    for _, row in got.iterrows():
        assert abs(row["distinct_values_estimate"] - exact[row["key"]]) <= 0.05 * exact[row["key"]]


def test_account_estimate_within_five_percent(spark, sf001):
    p = pd.read_parquet(os.path.join(sf001, "payment.parquet"))
    failed = p[p["payment_status_cd"] == "Posting_Error"]
    exact = failed.groupby(failed["source_application_cd"].fillna("\0null"))["billing_application_accnt_id"].nunique()
    got = reports.approx_accounts_by_source(spark, sf001).toPandas()
    got["key"] = got["source_application_cd"].fillna("\0null")
    assert set(got["key"]) == set(exact.index)
    for _, row in got.iterrows():
        assert abs(row["accounts_estimate"] - exact[row["key"]]) <= 0.05 * exact[row["key"]]


def test_quantiles_follow_the_rank_rule(spark, sf001):
    sel = selection.select_rule_payments(spark, sf001).toPandas()
    sel = sel[sel["payment_amt"].notna()]
    got = reports.amount_quantiles_by_source(spark, sf001).toPandas()
    for _, row in got.iterrows():
        key = row["source_application_cd"]
        amounts = sorted(float(a) for a in sel.loc[sel["source_application_cd"] == key, "payment_amt"])
        n = len(amounts)
        assert row["n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, a in enumerate(amounts) if a == row[col]]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_heavy_accounts(spark, sf001):
    p = pd.read_parquet(os.path.join(sf001, "payment.parquet"))
    n = len(p)
    counts = p["billing_application_accnt_id"].value_counts()
    got = reports.approx_heavy_accounts(spark, sf001).toPandas().set_index("billing_application_accnt_id")
    assert set(counts[counts >= 0.01 * n].index) <= set(got.index)
    assert not set(counts[counts < 0.009 * n].index) & set(got.index)
    for acct, row in got.iterrows():
        assert abs(row["rows_estimate"] - counts[acct]) <= 0.001 * n


def test_learned_detector_beats_the_shape_rule(spark, sf001):
    scored = reports.learned_ciphertext_detector(spark, sf001).toPandas()
    test = scored[scored["held_out"]]
    assert len(test) > 20
    accuracy = (test["predicted_ciphertext"].astype(float) == test["label"]).mean()
    shape_rule = test["label"].mean()
    assert accuracy >= shape_rule
    assert accuracy > 0.9
    flagged = duckdb_rows(sf001, "SELECT count(DISTINCT email_adrs) FROM payment WHERE "
                          "coalesce((length(email_adrs) % 4 = 0 AND regexp_full_match(email_adrs, "
                          "'[A-Za-z0-9+/]+={0,2}')) OR regexp_full_match(email_adrs, '[0-9A-Fa-f]+'), false)")[1][0][0]
    assert len(scored) == flagged


def test_reply_latency_follows_the_rank_rule(spark, sf001):
    replies = pd.read_parquet(os.path.join(sf001, "post_reply.parquet"))
    got = reports.reply_latency_by_status(spark, sf001).toPandas()
    assert got["replies"].sum() == len(replies)
    for _, row in got.iterrows():
        group = replies[replies["status_code"].isna()] if pd.isna(row["status_code"]) else \
            replies[replies["status_code"] == row["status_code"]]
        values = sorted(group["latency_ms"])
        n = len(values)
        assert row["max_latency_ms"] == values[-1]
        assert row["timeouts"] == sum(v >= 30000 for v in values)
        for q, col in ((0.5, "p50_latency_ms"), (0.9, "p90_latency_ms"), (0.99, "p99_latency_ms")):
            positions = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert positions and min(abs(p - math.ceil(q * n)) for p in positions) <= max(1, math.ceil(0.01 * n))
