"""Selecting the payments that qualify for re-posting.

The rule variant keeps failed postings since a cutoff for one billing
application that carry a vendor id and match a rule on source application and
input channel, then removes repeated rows.  The plain variant applies only the
first three filters and keeps repeats.

All comparisons are exact (case and white space matter) and a null never
matches, which is SQL's ``=`` semantics; the filters are plain column
predicates so that Parquet pushdown applies them at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmend.config import REQUEST_SOURCE_COLUMNS, Selection
from postmend.functions.columns import wall_time
from postmend.operators.joins import broadcast_if_small

RULE_KEYS = ("source_application_cd", "input_channel_cd")


def failed_since_cutoff(payments: DataFrame, sel: Selection = Selection()) -> DataFrame:
    """Status, cutoff and billing application filters shared by both variants."""
    return payments.where(
        (F.col("payment_status_cd") == F.lit(sel.status))
        & (F.col("payment_create_dt") >= wall_time(sel.cutoff))
        & (F.col("billing_application_cd") == F.lit(sel.billing_application))
    )


def with_vendor_id(payments: DataFrame) -> DataFrame:
    """Rows that carry a vendor payment id; an empty string counts as one."""
    return payments.where(F.col("vendor_payment_id").isNotNull())


def matching_rules(rules: DataFrame, rule_name: str) -> DataFrame:
    """Rule rows of one name, keyed on source application and input channel."""
    return rules.where(F.col("rule_nm") == F.lit(rule_name)).select(*RULE_KEYS)


def rule_keys(rules: DataFrame, rule_name: str) -> DataFrame:
    """The distinct key pairs of the named rules; nulls dropped, as they never match."""
    return (
        matching_rules(rules, rule_name)
        .where(F.col(RULE_KEYS[0]).isNotNull() & F.col(RULE_KEYS[1]).isNotNull())
        .distinct()
    )


def semi_join_rules(payments: DataFrame, rules: DataFrame, rule_name: str) -> DataFrame:
    """Payment rows with at least one rule of ``rule_name`` on their two keys.

    A semi join emits each payment row once however many rules match, which is
    what the inner join followed by DISTINCT would give, without the fan-out.
    The rule table is broadcast only after its size is checked.
    """
    keys = broadcast_if_small(rule_keys(rules, rule_name))
    return payments.join(keys, list(RULE_KEYS), "left_semi")


def project_request_columns(payments: DataFrame) -> DataFrame:
    return payments.select(*REQUEST_SOURCE_COLUMNS)


def select_rule_payments(payments: DataFrame, rules: DataFrame, sel: Selection = Selection()) -> DataFrame:
    """Payments eligible for re-posting, one row per distinct 23-column value."""
    candidates = with_vendor_id(failed_since_cutoff(payments, sel))
    # The rule keys are among the 23 request columns, so pruning before the
    # join keeps it narrow.
    matched = semi_join_rules(project_request_columns(candidates), rules, sel.rule_name)
    return project_request_columns(matched).distinct()


def select_plain_payments(payments: DataFrame, sel: Selection = Selection()) -> DataFrame:
    """The export-only selection: no rules, no vendor-id test, repeats kept."""
    return project_request_columns(failed_since_cutoff(payments, sel))


def rule_match_counts(payments: DataFrame, rules: DataFrame, rule_name: str) -> DataFrame:
    """Each payment row that matches a rule, with the number of matching rule rows.

    Repeated rule rows count each time.  The rule side is reduced to one row
    per key pair with its multiplicity before the join, so the join never fans
    out and a payment row meets exactly one rule row.
    """
    counted = (
        matching_rules(rules, rule_name)
        .where(F.col(RULE_KEYS[0]).isNotNull() & F.col(RULE_KEYS[1]).isNotNull())
        .groupBy(*RULE_KEYS)
        .agg(F.count(F.lit(1)).alias("matching_rules"))
    )
    return payments.select("payment_id", *RULE_KEYS, "payment_status_cd").join(
        broadcast_if_small(counted), list(RULE_KEYS), "inner"
    ).select("payment_id", *RULE_KEYS, "payment_status_cd", "matching_rules")


def distinct_with_copies(payments: DataFrame) -> DataFrame:
    """One row per distinct 23-column value, with the number of rows it stands for.

    Grouping on all columns aggregates partially before the shuffle, so exact
    copies collapse on the map side.
    """
    return payments.groupBy(*REQUEST_SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
