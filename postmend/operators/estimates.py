"""Quick estimates: distinct counts, amount quantiles and heavy accounts.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Spark's Greenwald-Khanna summaries (``percentile_approx``); both merge
partial sketches across partitions, so a hot group never holds its values in
one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmend.config import POSTING_ERROR
from postmend.functions.columns import looks_encrypted
from postmend.session import written

# Relative standard deviation of the distinct-count sketches: 1%, so the
# usual error stays well inside a 5% bound.
DISTINCT_RSD = 0.01

# Accuracy of the quantile summaries: the rank error is at most n / 10000.
QUANTILE_ACCURACY = 10_000


def decrypt_calls_estimate(payments: DataFrame) -> DataFrame:
    """Per source application, the estimated number of distinct flagged emails."""
    flagged = payments.where(looks_encrypted("email_adrs"))
    return flagged.groupBy("source_application_cd").agg(
        F.approx_count_distinct("email_adrs", DISTINCT_RSD).cast("double").alias("distinct_values_estimate")
    )


def accounts_estimate(payments: DataFrame, failed: str = POSTING_ERROR) -> DataFrame:
    """Per source application, the estimated number of distinct failed accounts."""
    rows = payments.where(F.col("payment_status_cd") == F.lit(failed))
    return rows.groupBy("source_application_cd").agg(
        F.approx_count_distinct("billing_application_accnt_id", DISTINCT_RSD).cast("double").alias("accounts_estimate")
    )


def amount_quantiles(selected: DataFrame) -> DataFrame:
    """Row count and approximate 50th, 90th and 99th percentile amounts per source."""
    rows = selected.where(F.col("payment_amt").isNotNull()).select(
        "source_application_cd", F.col("payment_amt").cast("double").alias("_amt")
    )
    agg = rows.groupBy("source_application_cd").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_amt", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "source_application_cd", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def heavy_accounts(payments: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``min_share`` of all payment rows, with their row counts.

    The per-account counts are exact and combine on the map side.  They are written
    once, and the total row count is one scalar summed from them.
    """
    per_account = written(
        payments.groupBy("billing_application_accnt_id").agg(F.count(F.lit(1)).alias("_rows")), "account-rows")
    total = per_account.agg(F.sum("_rows").alias("n")).first()["n"] or 0
    return per_account.where(
        F.col("billing_application_accnt_id").isNotNull() & (F.col("_rows") >= F.lit(min_share * total))
    ).select("billing_application_accnt_id", F.col("_rows").cast("double").alias("rows_estimate"))
