"""Data-quality reports on the payment extract and the backlog it describes.

The extract holds exact repeats, ids with conflicting versions and code values
that differ only by case or spacing, all of which the exact selection filters
handle silently.  These reports make them visible.  Every one is an
aggregation that combines on the map side before its shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmend.config import PAYMENT_COLUMNS, POSTING_ERROR, Selection
from postmend.functions.columns import wall_time
from postmend.functions.json_text import strip_ws
from postmend.operators.joins import broadcast_if_small
from postmend.operators.selection import RULE_KEYS, failed_since_cutoff, matching_rules, with_vendor_id
from postmend.session import written


def _rows() -> F.Column:
    return F.count(F.lit(1))


def duplicate_ids(payments: DataFrame) -> DataFrame:
    """Payment ids held by more than one row, with how many rows are exact repeats."""
    versions = payments.groupBy(*payments.columns).agg(_rows().alias("_copies"))
    per_id = versions.groupBy("payment_id").agg(
        F.sum("_copies").alias("rows"), _rows().alias("distinct_rows")
    )
    return per_id.where(F.col("rows") > 1).select(
        "payment_id", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats")
    )


def conflicting_versions(payments: DataFrame, columns=PAYMENT_COLUMNS) -> DataFrame:
    """Payment ids whose rows disagree, with the names of the columns that differ.

    A column takes more than one value (null counting as a value of its own)
    exactly when the smallest and largest ``(value is null, value)`` pairs
    differ.  Both are bounded aggregates, so a payment id with many rows never
    has its values collected.  Only rows of repeated ids are compared.
    """
    repeated = written(payments.groupBy("payment_id").agg(_rows().alias("rows")).where("rows > 1").select("payment_id"), "repeated-ids")
    versions = payments.select(*columns).join(broadcast_if_small(repeated), "payment_id", "left_semi").distinct()
    aggs = [_rows().alias("versions")]
    for c in columns:
        pair = F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v"))
        aggs += [F.min(pair).alias(f"_min_{c}"), F.max(pair).alias(f"_max_{c}")]
    per_id = versions.groupBy("payment_id").agg(*aggs)
    differs = [F.when(F.col(f"_min_{c}") != F.col(f"_max_{c}"), F.lit(c)) for c in sorted(columns)]
    return per_id.where(F.col("versions") > 1).select(
        "payment_id", "versions", F.array_compact(F.array(*differs)).alias("differing_columns")
    )


CODE_COLUMNS = ("payment_status_cd", "source_application_cd", "input_channel_cd",
                "billing_application_cd", "card_type_cd")


def canonical_code(value) -> F.Column:
    """A code value trimmed of white space at both ends and upper-cased."""
    return F.upper(strip_ws(value))


def code_variants(payments: DataFrame, columns=CODE_COLUMNS) -> DataFrame:
    """Raw code values that share a canonical form with another raw value."""
    pairs = ", ".join(f"'{c}', {c}" for c in columns)
    stacked = payments.select(F.expr(f"stack({len(columns)}, {pairs}) as (column_name, raw_value)"))
    counted = stacked.where(F.col("raw_value").isNotNull()).groupBy("column_name", "raw_value").agg(
        _rows().alias("rows")
    )
    with_form = counted.withColumn("canonical", canonical_code("raw_value"))
    forms = Window.partitionBy("column_name", "canonical")
    return with_form.withColumn("_raws", F.count(F.lit(1)).over(forms)).where(F.col("_raws") > 1).select(
        "column_name", "raw_value", "canonical", "rows"
    )


def failed_backlog(payments: DataFrame, failed: str = POSTING_ERROR) -> DataFrame:
    """The failed-posting backlog by source, channel and billing application."""
    distinct_failed = payments.where(F.col("payment_status_cd") == F.lit(failed)).distinct()
    return distinct_failed.groupBy("source_application_cd", "input_channel_cd", "billing_application_cd").agg(
        _rows().alias("rows"),
        F.count_distinct("payment_id").alias("payments"),
        F.sum("payment_amt").cast("decimal(28,2)").alias("total_amount"),
        F.min("payment_create_dt").alias("oldest_create_dt"),
    )


AGE_BUCKETS = ((0, 7, "0-7"), (8, 30, "8-30"), (31, 90, "31-90"))


def backlog_aging(payments: DataFrame, as_of: datetime, failed: str = POSTING_ERROR) -> DataFrame:
    """Failed payments counted by how many whole days they have been stuck."""
    per_id = payments.where(F.col("payment_status_cd") == F.lit(failed)).groupBy("payment_id").agg(
        F.min("payment_create_dt").alias("_created")
    )
    ref = wall_time(as_of)
    days = F.floor(F.timestamp_diff("MICROSECOND", F.col("_created"), ref) / F.lit(86_400_000_000))
    bucket = F.when(F.col("_created").isNull(), F.lit("unknown")).when(F.col("_created") > ref, F.lit("future"))
    for low, high, name in AGE_BUCKETS:
        bucket = bucket.when(days.between(low, high), F.lit(name))
    bucket = bucket.otherwise(F.lit("91+"))
    return per_id.groupBy(bucket.alias("age_bucket")).agg(_rows().alias("payments"))


def account_failures(payments: DataFrame, failed: str = POSTING_ERROR) -> DataFrame:
    """Distinct failed rows per billing account (null accounts left out)."""
    rows = payments.where(
        (F.col("payment_status_cd") == F.lit(failed)) & F.col("billing_application_accnt_id").isNotNull()
    ).distinct()
    return rows.groupBy("billing_application_accnt_id").agg(_rows().alias("failed_rows"))


def top_accounts(per_account: DataFrame, total_rows: int, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most failed rows and their share of all of them.

    ``orderBy(...).limit(k)`` plans as a top-k per partition, not a full sort.
    """
    top = per_account.orderBy(F.col("failed_rows").desc(), F.col("billing_application_accnt_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("failed_rows").desc(), F.col("billing_application_accnt_id")))
    share = F.col("failed_rows") / F.lit(float(total_rows)) if total_rows else F.lit(None).cast("double")
    return top.select(
        rank.cast("int").alias("rank"), "billing_application_accnt_id", "failed_rows", share.alias("share")
    )


def rule_coverage_gaps(payments: DataFrame, rules: DataFrame, sel: Selection = Selection()) -> DataFrame:
    """Candidates that miss every rule, per key pair, and whether a near rule exists.

    A near rule equals the payment's keys and the rule name once white space
    is trimmed at both ends and case is ignored.  Both rule tables are reduced
    to distinct key pairs before the joins, and the candidates to one row per pair.
    """
    candidates = with_vendor_id(failed_since_cutoff(payments, sel)).select(*RULE_KEYS)
    exact = matching_rules(rules, sel.rule_name).where(
        F.col(RULE_KEYS[0]).isNotNull() & F.col(RULE_KEYS[1]).isNotNull()
    ).distinct()
    per_pair = candidates.groupBy(*RULE_KEYS).agg(_rows().alias("payment_rows")).join(exact, list(RULE_KEYS), "left_anti")
    near = rules.where(canonical_code("rule_nm") == F.lit(sel.rule_name.strip().upper())).select(
        canonical_code(RULE_KEYS[0]).alias("_s"), canonical_code(RULE_KEYS[1]).alias("_c"),
    ).where(F.col("_s").isNotNull() & F.col("_c").isNotNull()).distinct().withColumn("_near", F.lit(True))
    joined = per_pair.join(
        near,
        (canonical_code(RULE_KEYS[0]) == F.col("_s")) & (canonical_code(RULE_KEYS[1]) == F.col("_c")),
        "left",
    )
    return joined.select(*RULE_KEYS, "payment_rows", F.coalesce(F.col("_near"), F.lit(False)).alias("near_rule"))

