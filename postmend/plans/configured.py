"""Selecting the working set with SQL text supplied at run time.

The payment and rule tables are visible to the text under their own names,
so an operator can change the selection without changing code.  The default
text is the rule selection written in Spark SQL; the cutoff is a typed
``TIMESTAMP_NTZ`` literal (a bare date string does not compare with a
timestamp under ANSI mode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postmend.sources.tables import PAYMENT, RULES, Tables

DEFAULT_SELECTION_SQL = """
SELECT DISTINCT p.payment_id, p.source_application_cd, p.input_channel_cd,
       p.masked_payment_accnt_no, p.card_type_cd, p.email_adrs, p.payment_amt,
       p.payment_method_cd, p.payment_type_cd, p.created_application_cd,
       p.customer_type_cd, p.payment_schedule_cd, p.order_no, p.business_nm,
       p.first_nm, p.last_nm, p.billing_application_cd,
       p.billing_application_accnt_id, p.vendor_payment_id, p.payer_first_nm,
       p.payer_last_nm, p.convenience_fee_amt, p.check_no
FROM payment p
JOIN payment_process_rule_ref r
  ON p.source_application_cd = r.source_application_cd
 AND p.input_channel_cd = r.input_channel_cd
WHERE p.payment_create_dt >= TIMESTAMP_NTZ '2025-02-01 00:00:00'
  AND p.payment_status_cd = 'Posting_Error'
  AND p.vendor_payment_id IS NOT NULL
  AND p.billing_application_cd = 'ENS'
  AND r.rule_nm = 'VendorForPayment'
"""


def run_selection_sql(payments: DataFrame, rules: DataFrame, sql_text: str = DEFAULT_SELECTION_SQL,
                      args: dict | None = None) -> DataFrame:
    """Run ``sql_text`` with ``payment`` and ``payment_process_rule_ref`` in scope.

    The two tables are registered as temporary views of the session under
    those names (replacing views of the same names); ``args`` binds named
    parameter markers such as ``:cutoff``.
    """
    spark = payments.sparkSession
    payments.createOrReplaceTempView(PAYMENT)
    rules.createOrReplaceTempView(RULES)
    return spark.sql(sql_text, args=args)


def configured_query(spark: SparkSession, folder: str) -> DataFrame:
    """The default selection text run over the tables of ``folder``."""
    t = Tables(spark, folder)
    return run_selection_sql(t.payment, t.rules)
