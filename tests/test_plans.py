"""Physical plans: filters reach the scan, small sides are broadcast, no hot task."""

from __future__ import annotations

import re

from postmend.operators.joins import broadcast_if_small, estimated_size
from postmend.plans import reports, selection
from postmend.sources.tables import Tables


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_selection_pushes_filters_and_broadcasts_rules(spark, sf001):
    plan = _plan(selection.select_rule_payments(spark, sf001))
    assert "PushedFilters: [IsNotNull(payment_status_cd)" in plan
    assert "EqualTo(payment_status_cd,Posting_Error)" in plan
    assert "EqualTo(billing_application_cd,ENS)" in plan
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "SinglePartition" not in plan


def test_narrow_reports_read_only_their_columns(spark, sf001):
    plan = _plan(reports.decrypt_call_count(spark, sf001))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas == ["ReadSchema: struct<source_application_cd:string,email_adrs:string>"]


def test_broadcast_check_uses_the_size_estimate(spark, sf001):
    t = Tables(spark, sf001)
    assert estimated_size(t.rules) < 10_000
    assert "broadcast" in str(broadcast_if_small(t.rules)._jdf.queryExecution().logical()).lower()
    assert broadcast_if_small(t.payment, max_bytes=1) is not None
    assert "broadcast" not in str(broadcast_if_small(t.payment, max_bytes=1)._jdf.queryExecution().logical()).lower()


def test_ledger_and_feed_aggregates_combine_before_the_shuffle(spark, sf001):
    for df in (reports.reconcile_deliveries(spark, sf001), reports.flapping_payments(spark, sf001),
               reports.failed_payment_backlog(spark, sf001)):
        plan = _plan(df)
        assert "SinglePartition" not in plan


def test_jdbc_options_split_the_read():
    from postmend.sources.jdbc import jdbc_options

    opts = jdbc_options("jdbc:example://db/payments", "SELECT * FROM payment", "payment_no", 1, 1000, 16,
                        properties={"user": "reader"})
    assert opts["dbtable"] == "(SELECT * FROM payment) extract"
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == (
        "payment_no", "1", "1000", "16")
    assert opts["user"] == "reader"


def test_transitions_never_window_over_a_payment(spark, sf001):
    plan = _plan(reports.status_transitions(spark, sf001))
    # A payment's rows are shuffled and ordered by slice, so no task gets all of them.
    keys = re.findall(r"(?:hashpartitioning|windowspecdefinition)\((payment_id#\d+, \w+)", plan)
    assert len(keys) >= 2 and all(key.endswith(", slice") for key in keys)


def test_jdbc_reads_queries_and_tables():
    from postmend.sources.jdbc import jdbc_options

    for query in ("select\n* from payment", "WITH p AS (SELECT * FROM payment) SELECT * FROM p"):
        assert jdbc_options("jdbc:example://db/payments", query)["dbtable"] == f"({query}) extract"
    for table in ("payment", "with_rules", "selected_payments"):
        assert jdbc_options("jdbc:example://db/payments", table)["dbtable"] == table
