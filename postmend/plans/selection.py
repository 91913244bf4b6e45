"""Selection and request-building queries over a folder of tables.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame; they use the default selection (failed postings since
2025-02-01 for billing application ENS with a VendorForPayment rule) and the
example run clock, so their results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmend.config import REQUEST_SOURCE_COLUMNS, RequestSettings, Selection
from postmend.functions import columns as C
from postmend.operators import requests as R
from postmend.operators import selection as S
from postmend.sources.tables import Tables

DEFAULT_SELECTION = Selection()
RULE_REQUESTS = RequestSettings(variant="rule")


def selected_rule_payments(spark: SparkSession, folder: str, sel: Selection = DEFAULT_SELECTION) -> DataFrame:
    t = Tables(spark, folder)
    return S.select_rule_payments(t.payment, t.rules, sel)


def numbered_rule_payments(spark: SparkSession, folder: str, base: int = RULE_REQUESTS.id_base) -> DataFrame:
    return R.number_requests(selected_rule_payments(spark, folder), base)


def select_rule_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments eligible for re-posting, repeats removed."""
    return selected_rule_payments(spark, folder)


def select_plain_payments(spark: SparkSession, folder: str) -> DataFrame:
    """The export-only selection: no rules, no vendor-id test, repeats kept."""
    return S.select_plain_payments(Tables(spark, folder).payment, DEFAULT_SELECTION)


def project_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment row reduced to the 23 columns a request is built from."""
    return S.project_request_columns(Tables(spark, folder).payment)


def filter_status(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows whose status is exactly the failed-posting status."""
    p = Tables(spark, folder).payment
    return p.where(F.col("payment_status_cd") == F.lit(DEFAULT_SELECTION.status))


def filter_created_since(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows created at or after the cutoff (null creation times are out)."""
    p = Tables(spark, folder).payment
    return p.where(F.col("payment_create_dt") >= C.wall_time(DEFAULT_SELECTION.cutoff))


def filter_billing_app(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows of exactly the selected billing application."""
    p = Tables(spark, folder).payment
    return p.where(F.col("billing_application_cd") == F.lit(DEFAULT_SELECTION.billing_application))


def filter_vendor_id(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows that carry a vendor payment id (an empty string counts)."""
    return S.with_vendor_id(Tables(spark, folder).payment)


def filter_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule rows named exactly VendorForPayment, with their two keys."""
    return S.matching_rules(Tables(spark, folder).rules, DEFAULT_SELECTION.rule_name)


def rule_join(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows matching a VendorForPayment rule, with the matching rule count."""
    t = Tables(spark, folder)
    return S.rule_match_counts(t.payment, t.rules, DEFAULT_SELECTION.rule_name)


def distinct_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct 23-column payment rows with the number of copies of each."""
    return S.distinct_with_copies(Tables(spark, folder).payment)


def request_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense request ids of the selected payments, in payment order."""
    return numbered_rule_payments(spark, folder).select("payment_id", "vendor_payment_id", R.REQUEST_ID)


def build_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Flat request leaves of the selected payments with an amount, no decryption."""
    numbered = numbered_rule_payments(spark, folder)
    return R.request_fields(R.requestable(numbered), RULE_REQUESTS)


def amount_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Selected payments that cannot become a request, with the reason."""
    return R.amount_rejects(numbered_rule_payments(spark, folder))


# Columns left out of the extract to show how absent columns are defaulted.
ABSENT_COLUMNS = ("card_type_cd", "email_adrs", "convenience_fee_amt", "billing_application_cd", "payment_amt")


def default_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Requests built from an extract that lacks five columns.

    Absent columns take their defaults; nulls in present columns stay null.
    """
    numbered = numbered_rule_payments(spark, folder).drop(*ABSENT_COLUMNS)
    fields = R.request_fields(R.requestable(numbered), RULE_REQUESTS)
    return fields.select(
        "payment_id", "requestId", "cardType", "customerEmail",
        "convenienceFeeAmount", "billingApplicationCd", "paymentAmount", "customerFirstName",
    )


def business_name(spark: SparkSession, folder: str) -> DataFrame:
    """The request's business name for every payment row."""
    p = Tables(spark, folder).payment
    return p.select("payment_id", "business_nm", "first_nm",
                    C.business_name("business_nm", "first_nm").alias("business_name"))


def card_type(spark: SparkSession, folder: str) -> DataFrame:
    """The request's card type for every payment row, under both job variants."""
    p = Tables(spark, folder).payment
    return p.select("payment_id", "card_type_cd",
                    C.card_type_rule("card_type_cd").alias("card_type_rule"),
                    F.col("card_type_cd").alias("card_type_plain"))


def payment_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Every amount as the request's double, with null amounts marked as rejects."""
    p = Tables(spark, folder).payment
    return p.select("payment_id", "payment_amt",
                    C.payment_amount("payment_amt").alias("payment_amount"),
                    F.col("payment_amt").isNull().alias("reject"))


def update_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The settle statement of every selected payment row, rejects included."""
    sel = selected_rule_payments(spark, folder)
    return sel.select("payment_id", C.update_statement("payment_id").alias("statement"))


def looks_encrypted(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct email value with its row count and shape flags."""
    p = Tables(spark, folder).payment
    counted = p.groupBy("email_adrs").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        "email_adrs", "rows",
        C.is_base64("email_adrs").alias("is_base64"),
        C.is_hex("email_adrs").alias("is_hex"),
        C.looks_encrypted("email_adrs").alias("looks_encrypted"),
    )




# Expected-result SQL (DuckDB dialect) stating what the queries above return, over
# the tables registered as views under their own names.

REQUEST_COLUMNS_SQL = ", ".join(REQUEST_SOURCE_COLUMNS)

ELIGIBLE_PAYMENTS_SQL = f"""
SELECT DISTINCT {REQUEST_COLUMNS_SQL}
FROM payment p
WHERE p.payment_status_cd = 'Posting_Error'
  AND p.payment_create_dt >= TIMESTAMP '2025-02-01 00:00:00'
  AND p.billing_application_cd = 'ENS'
  AND p.vendor_payment_id IS NOT NULL
  AND EXISTS (
    SELECT 1 FROM payment_process_rule_ref r
    WHERE r.rule_nm = 'VendorForPayment'
      AND r.source_application_cd = p.source_application_cd
      AND r.input_channel_cd = p.input_channel_cd)
"""

PLAIN_SELECTION_SQL = f"""
SELECT {REQUEST_COLUMNS_SQL}
FROM payment
WHERE payment_status_cd = 'Posting_Error'
  AND payment_create_dt >= TIMESTAMP '2025-02-01 00:00:00'
  AND billing_application_cd = 'ENS'
"""

RULE_MATCH_COUNTS_SQL = """
SELECT p.payment_id, p.source_application_cd, p.input_channel_cd, p.payment_status_cd,
       r.matching_rules
FROM payment p
JOIN (SELECT source_application_cd, input_channel_cd, count(*) AS matching_rules
      FROM payment_process_rule_ref WHERE rule_nm = 'VendorForPayment'
      GROUP BY source_application_cd, input_channel_cd) r
  ON p.source_application_cd = r.source_application_cd
 AND p.input_channel_cd = r.input_channel_cd
"""

PAYMENT_COPIES_SQL = f"""
SELECT {REQUEST_COLUMNS_SQL}, count(*) AS copies
FROM payment GROUP BY ALL
"""

_ORDER_SQL = ", ".join(f"{c} NULLS FIRST" for c in REQUEST_SOURCE_COLUMNS)

NUMBERED_PAYMENTS_CTE = f"""
numbered AS (
  SELECT *, CAST(134255678 + row_number() OVER (ORDER BY {_ORDER_SQL}) - 1 AS VARCHAR) AS request_id
  FROM ({ELIGIBLE_PAYMENTS_SQL}) s
)
"""

REQUEST_IDS_SQL = f"""
WITH {NUMBERED_PAYMENTS_CTE}
SELECT payment_id, vendor_payment_id, request_id FROM numbered
"""

REQUEST_FIELDS_SQL = f"""
WITH {NUMBERED_PAYMENTS_CTE}
SELECT payment_id,
       request_id AS requestId,
       '2025-03-09T22:30:00.123456-04:00' AS sendTimeStamp,
       source_application_cd AS srcApplicationCd,
       input_channel_cd AS inputChannelCd,
       masked_payment_accnt_no AS maskedAccountNumber,
       '' AS bankAccountType,
       coalesce(upper(card_type_cd), '') AS cardType,
       email_adrs AS customerEmail,
       convenience_fee_amt AS convenienceFeeAmount,
       CAST(payment_amt AS DOUBLE) AS paymentAmount,
       '2025-03-09T00:00:00' AS paymentProcessDate,
       payment_method_cd AS paymentMethodCd,
       payment_type_cd AS paymentTypeCd,
       created_application_cd AS paymentSubmittedBy,
       customer_type_cd AS customerType,
       payment_schedule_cd AS paymentScheduleCd,
       order_no AS orderOrInvoiceNumber,
       coalesce(business_nm, first_nm, '.') AS businessName,
       first_nm AS customerFirstName,
       last_nm AS customerLastName,
       billing_application_cd AS billingApplicationCd,
       billing_application_accnt_id AS billingAccountNumber,
       vendor_payment_id AS vendorPaymentId,
       '192.0.2.1' AS initiationIPAddress,
       check_no AS checkId,
       payer_first_nm AS payerFirstName,
       payer_last_nm AS payerLastName,
       'USD' AS currencyCd
FROM numbered
WHERE payment_amt IS NOT NULL
"""

MISSING_COLUMN_DEFAULTS_SQL = f"""
WITH {NUMBERED_PAYMENTS_CTE}
SELECT payment_id, request_id AS requestId, '' AS cardType, CAST(NULL AS VARCHAR) AS customerEmail,
       '' AS convenienceFeeAmount, 'ENS' AS billingApplicationCd, 0.0 AS paymentAmount,
       first_nm AS customerFirstName
FROM numbered
"""

AMOUNT_REJECTS_SQL = f"""
WITH {NUMBERED_PAYMENTS_CTE}
SELECT payment_id, request_id, 'null_amount' AS reason FROM numbered WHERE payment_amt IS NULL
"""

BUSINESS_NAMES_SQL = """
SELECT payment_id, business_nm, first_nm, coalesce(business_nm, first_nm, '.') AS business_name
FROM payment
"""

CARD_TYPES_SQL = """
SELECT payment_id, card_type_cd, coalesce(upper(card_type_cd), '') AS card_type_rule,
       card_type_cd AS card_type_plain
FROM payment
"""

PAYMENT_AMOUNTS_SQL = """
SELECT payment_id, payment_amt, CAST(payment_amt AS DOUBLE) AS payment_amount,
       payment_amt IS NULL AS reject
FROM payment
"""

EMAIL_SHAPES_SQL = """
SELECT email_adrs, rows, is_base64, is_hex, is_base64 OR is_hex AS looks_encrypted
FROM (
  SELECT email_adrs, count(*) AS rows,
         coalesce(length(email_adrs) % 4 = 0
                  AND regexp_full_match(email_adrs, '[A-Za-z0-9+/]+={0,2}'), false) AS is_base64,
         coalesce(regexp_full_match(email_adrs, '[0-9A-Fa-f]+'), false) AS is_hex
  FROM payment GROUP BY email_adrs)
"""

SETTLE_STATEMENTS_SQL = f"""
SELECT payment_id,
       'UPDATE payment SET PAYMENT_STATUS_CD = ''Settlement_Completed'' WHERE PAYMENT_ID = '''
       || replace(payment_id, '''', '''''') || ''';' AS statement
FROM ({ELIGIBLE_PAYMENTS_SQL}) s
"""

PROJECTED_PAYMENTS_SQL = f"SELECT {REQUEST_COLUMNS_SQL} FROM payment"

FAILED_STATUS_SQL = "SELECT * FROM payment WHERE payment_status_cd = 'Posting_Error'"

CREATED_SINCE_SQL = "SELECT * FROM payment WHERE payment_create_dt >= TIMESTAMP '2025-02-01 00:00:00'"

BILLING_APP_SQL = "SELECT * FROM payment WHERE billing_application_cd = 'ENS'"

WITH_VENDOR_ID_SQL = "SELECT * FROM payment WHERE vendor_payment_id IS NOT NULL"

NAMED_RULES_SQL = """
SELECT source_application_cd, input_channel_cd FROM payment_process_rule_ref
WHERE rule_nm = 'VendorForPayment'
"""
