"""Report queries over a folder of tables: ledger, status feed, quality, estimates.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame (a report that writes a table also returns it read back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmend.config import EXAMPLE_CLOCK, PAYMENT_COLUMNS
from postmend.functions import columns as C
from postmend.functions.json_text import is_json
from postmend.operators import data_quality as Q
from postmend.operators import estimates as E
from postmend.operators import ledger as L
from postmend.operators import status_feed as SF
from postmend.operators import timelines as TL
from postmend.operators.ciphertext_model import labelled_values, train_and_score
from postmend.operators.decryption import RecordedDecryptions, decrypt_column, decryption_lookup, read_reply
from postmend.plans.selection import ELIGIBLE_PAYMENTS_SQL, selected_rule_payments
from postmend.session import new_run_folder, written
from postmend.sources.extract import ingest_extract, rows_per_create_date
from postmend.sources.tables import Tables

# The example run clock as wall time, for ages of payments created without zone.
EXAMPLE_WALL_CLOCK = EXAMPLE_CLOCK.replace(tzinfo=None)


# Ledger -------------------------------------------------------------------

def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery results counted by outcome and HTTP status."""
    return L.run_summary(Tables(spark, folder).ledger)


def reconcile_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per payment: results, accepted results and latest outcome; written as a table."""
    out = new_run_folder(spark, "reconciled") + "/reconciled"
    L.reconcile(Tables(spark, folder).ledger).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def retry_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Payments whose latest delivery was a transport failure or a server error."""
    return L.retry_candidates(Tables(spark, folder).ledger)


def rejection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected deliveries by HTTP status and the error named in the body."""
    return L.rejection_reasons(Tables(spark, folder).ledger)


def compact_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger without rows written twice, written as a new table."""
    out = new_run_folder(spark, "compact_ledger") + "/ledger"
    L.results(Tables(spark, folder).ledger).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery run: results by outcome, accepted amount and send span."""
    return L.run_totals(Tables(spark, folder).ledger)


def double_sent_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments the service accepted more than once."""
    return L.double_sent(Tables(spark, folder).ledger)


def outcomes_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery outcomes per source application of the payment."""
    t = Tables(spark, folder)
    return L.outcomes_by_source(t.ledger, t.payment)


def accepted_but_unsettled(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted payments still shown as failed in the payment table."""
    t = Tables(spark, folder)
    return L.accepted_but_unsettled(t.ledger, t.payment)


def undelivered_selected(spark: SparkSession, folder: str) -> DataFrame:
    """Selected payments that no delivery run has sent."""
    return L.undelivered(selected_rule_payments(spark, folder), Tables(spark, folder).ledger)


def apply_status_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Set accepted payments to settled in a new payment snapshot.

    The snapshot with all 25 columns is written to a new folder; the input
    table is left as it is.  Returns the per-row change report.
    """
    t = Tables(spark, folder)
    updated = L.apply_status_updates(t.payment, L.accepted_ids(t.ledger))
    out = new_run_folder(spark, "payment_snapshot") + "/payment"
    updated.select(*t.payment.columns).write.parquet(out)
    return updated.select("payment_id", "previous_status", "payment_status_cd", "changed")


def reply_latency_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Payment-service answer times per HTTP status, with timeouts counted."""
    return L.reply_latency(Tables(spark, folder).post_replies)


def request_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger send time as the request's US Eastern send timestamp and process date."""
    res = L.results(Tables(spark, folder).ledger)
    return res.select("ledger_id", "sent_at", C.send_timestamp("sent_at").alias("send_timestamp"),
                      C.process_date("sent_at").alias("process_date"))


def response_body(spark: SparkSession, folder: str) -> DataFrame:
    """Each recorded response classified as JSON or text, with its outcome."""
    res = L.results(Tables(spark, folder).ledger)
    return res.select("ledger_id", "status_code", is_json("response_body").alias("body_is_json"),
                      C.outcome("status_code").alias("outcome"))


# Status feed ---------------------------------------------------------------

def status_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current status per payment, newest event by event time winning; written as a table."""
    out = new_run_folder(spark, "status_snapshot") + "/status"
    SF.current_status(Tables(spark, folder).status_events).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def status_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Payment statuses that the newest event of the change feed contradicts."""
    t = Tables(spark, folder)
    return SF.status_drift(t.payment, t.status_events)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of status transitions between consecutive events of a payment."""
    return TL.status_transitions(Tables(spark, folder).status_events)


def flapping_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments with three or more failed-posting events."""
    return SF.flapping(Tables(spark, folder).status_events)


def time_to_settle(spark: SparkSession, folder: str) -> DataFrame:
    """Per payment, seconds from first failure to the first settlement after it."""
    return SF.time_to_settle(Tables(spark, folder).status_events)


def daily_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per UTC day and status, and how many arrived over an hour late."""
    return SF.daily_counts(Tables(spark, folder).status_events)


# Payment quality and backlog -------------------------------------------------

def duplicate_payment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Payment ids held by several rows, with the number of exact repeats."""
    return Q.duplicate_ids(Tables(spark, folder).payment)


def conflicting_payment_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Payment ids whose rows disagree, with the columns that differ."""
    return Q.conflicting_versions(Tables(spark, folder).payment)


def code_hygiene_report(spark: SparkSession, folder: str) -> DataFrame:
    """Code values that differ from another only by case or surrounding space."""
    return Q.code_variants(Tables(spark, folder).payment)


def failed_payment_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """The failed-posting backlog by source, channel and billing application."""
    return Q.failed_backlog(Tables(spark, folder).payment)


def backlog_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Failed payments per age bucket at the example run clock."""
    return Q.backlog_aging(Tables(spark, folder).payment, EXAMPLE_WALL_CLOCK)


def hot_accounts_top20(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 billing accounts with the most failed rows, with their share."""
    per_account = written(Q.account_failures(Tables(spark, folder).payment), "account-failures")
    total = per_account.agg(F.sum("failed_rows").alias("n")).first()["n"] or 0
    return Q.top_accounts(per_account, total, 20)


def rule_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates that miss every rule, and whether a near rule exists."""
    t = Tables(spark, folder)
    return Q.rule_coverage_gaps(t.payment, t.rules)


# Decryption ----------------------------------------------------------------

def decrypted_value(spark: SparkSession, folder: str) -> DataFrame:
    """Each recorded decryption reply read into a value, or the input and an error."""
    r = Tables(spark, folder).decrypt_replies
    read = read_reply(F.col("cipher_text"), F.col("http_status"), F.col("reply_body"))
    return r.select("cipher_text", read["ok"].alias("ok"), read["decrypted"].alias("decrypted"),
                    read["error"].alias("error"))


def decrypt_column_query(spark: SparkSession, folder: str) -> DataFrame:
    """The email column of the whole payment table, decrypted where it looks encrypted."""
    t = Tables(spark, folder)
    service = RecordedDecryptions(t.decrypt_replies)
    out = decrypt_column(t.payment.select("payment_id", "email_adrs"), "email_adrs", service)
    return out.select("payment_id", "email_adrs", "customer_email", "decrypt_status")


def decrypt_call_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per source application, flagged email rows and distinct flagged values."""
    p = Tables(spark, folder).payment
    flagged = p.where(C.looks_encrypted("email_adrs"))
    return flagged.groupBy("source_application_cd").agg(
        F.count(F.lit(1)).alias("flagged_rows"),
        F.count_distinct("email_adrs").alias("distinct_values"),
    )


def decrypt_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged email values that could not be decrypted, by kind of failure."""
    t = Tables(spark, folder)
    service = RecordedDecryptions(t.decrypt_replies)
    emails = t.payment.select("email_adrs")
    lookup = decryption_lookup(emails, "email_adrs", service).where(~F.col("ok"))
    kind = F.when(F.col("_replied").isNull(), F.lit("no_reply")).otherwise(F.col("error"))
    replied = t.decrypt_replies.select(F.col("cipher_text").alias("value"), F.lit(True).alias("_replied"))
    failed = lookup.join(replied, "value", "left").select("value", kind.alias("error"))
    rows = emails.where(C.looks_encrypted("email_adrs")).groupBy(F.col("email_adrs").alias("value")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    per_value = failed.join(rows, "value")
    return per_value.groupBy("error").agg(
        F.count(F.lit(1)).alias("values"), F.sum("_rows").alias("rows")
    )


# Estimates -------------------------------------------------------------------

def estimate_decrypt_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct flagged emails per source application."""
    return E.decrypt_calls_estimate(Tables(spark, folder).payment)


def approx_accounts_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct failed billing accounts per source application."""
    return E.accounts_estimate(Tables(spark, folder).payment)


def amount_quantiles_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate amount percentiles of the selected payments per source."""
    return E.amount_quantiles(selected_rule_payments(spark, folder))


def approx_heavy_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Billing accounts holding at least 1% of all payment rows."""
    return E.heavy_accounts(Tables(spark, folder).payment)



# Loading and learning ----------------------------------------------------------

def ingest_payment_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Load the payment extract under its declared schema; rows per create date.

    The typed table is written partitioned by create date to a new folder.
    """
    out = new_run_folder(spark, "payment_extract") + "/payment"
    return rows_per_create_date(ingest_extract(Tables(spark, folder).payment, out))


def learned_ciphertext_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Every flagged email value scored by a model learned from recorded replies."""
    t = Tables(spark, folder)
    scored = train_and_score(labelled_values(t.payment, t.decrypt_replies))
    return scored.select(
        F.col("value").alias("email_adrs"), "rows", "label", "held_out", "probability", "predicted_ciphertext"
    )


# Expected-result SQL (DuckDB dialect) stating what the queries above return, over
# the tables registered as views under their own names.

_RESULTS = "(SELECT DISTINCT * FROM delivery_ledger)"
_OUTCOME = ("CASE WHEN status_code IS NULL THEN 'transport_error' "
            "WHEN status_code BETWEEN 200 AND 299 THEN 'accepted' ELSE 'rejected' END")
_EVENTS = "(SELECT DISTINCT * FROM payment_status_event)"

RESULTS_BY_OUTCOME_SQL = f"""
SELECT {_OUTCOME} AS outcome, status_code, count(*) AS results
FROM {_RESULTS} GROUP BY ALL
"""

_LATEST_RESULT = f"""
latest AS (
  SELECT payment_id, sent_at, status_code
  FROM {_RESULTS} WHERE payment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY sent_at DESC, ledger_id DESC) = 1),
per_payment AS (
  SELECT payment_id, count(*) AS results,
         count(*) FILTER (WHERE status_code BETWEEN 200 AND 299) AS accepted
  FROM {_RESULTS} WHERE payment_id IS NOT NULL GROUP BY payment_id)
"""

LEDGER_PER_PAYMENT_SQL = f"""
WITH {_LATEST_RESULT}
SELECT p.payment_id, p.results, p.accepted, l.sent_at AS last_sent_at, l.status_code AS last_status_code,
       CASE WHEN l.status_code IS NULL THEN 'transport_error'
            WHEN l.status_code BETWEEN 200 AND 299 THEN 'accepted' ELSE 'rejected' END AS last_outcome
FROM per_payment p JOIN latest l ON p.payment_id = l.payment_id
"""

RESEND_CANDIDATES_SQL = f"""
WITH {_LATEST_RESULT}
SELECT p.payment_id, l.sent_at AS last_sent_at, l.status_code AS last_status_code, p.results
FROM per_payment p JOIN latest l ON p.payment_id = l.payment_id
WHERE l.status_code IS NULL OR l.status_code BETWEEN 500 AND 599
"""

REJECTIONS_BY_ERROR_SQL = f"""
SELECT status_code,
       CASE WHEN NOT coalesce(json_valid(trim(response_body)), false) THEN '(text)'
            WHEN json_type(trim(response_body)) = 'OBJECT'
                 AND json_type(trim(response_body), '$.error') = 'VARCHAR'
            THEN trim(response_body) ->> '$.error'
            ELSE '(none)' END AS error,
       count(*) AS results
FROM {_RESULTS}
WHERE status_code IS NOT NULL AND NOT status_code BETWEEN 200 AND 299
GROUP BY ALL
"""

COMPACTED_LEDGER_SQL = f"SELECT * FROM {_RESULTS}"

RUN_TOTALS_SQL = f"""
SELECT run_id, count(*) AS results,
       count(*) FILTER (WHERE {_OUTCOME} = 'accepted') AS accepted,
       count(*) FILTER (WHERE {_OUTCOME} = 'rejected') AS rejected,
       count(*) FILTER (WHERE {_OUTCOME} = 'transport_error') AS transport_errors,
       coalesce(sum(CASE WHEN {_OUTCOME} = 'accepted'
                          AND json_type(request, '$.requestInfo.paymentInfo.paymentAmount')
                              IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                     THEN CAST(request ->> '$.requestInfo.paymentInfo.paymentAmount' AS DOUBLE) END), 0.0)
         AS accepted_amount,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM {_RESULTS} GROUP BY run_id
"""

ACCEPTED_TWICE_SQL = f"""
SELECT payment_id, count(*) AS accepted_results, count(DISTINCT run_id) AS runs,
       min(sent_at) AS first_accepted_at, max(sent_at) AS last_accepted_at
FROM {_RESULTS}
WHERE payment_id IS NOT NULL AND status_code BETWEEN 200 AND 299
GROUP BY payment_id HAVING count(*) > 1
"""

OUTCOMES_PER_SOURCE_SQL = f"""
SELECT s.source_application_cd, r.outcome, count(*) AS results
FROM (SELECT payment_id, {_OUTCOME} AS outcome FROM {_RESULTS} WHERE payment_id IS NOT NULL) r
JOIN (SELECT DISTINCT payment_id, source_application_cd FROM payment) s ON r.payment_id = s.payment_id
GROUP BY ALL
"""

ACCEPTED_STILL_FAILED_SQL = f"""
SELECT a.payment_id, a.accepted_results, a.first_accepted_at, f.posting_error_rows
FROM (SELECT payment_id, count(*) AS accepted_results, min(sent_at) AS first_accepted_at
      FROM {_RESULTS} WHERE payment_id IS NOT NULL AND status_code BETWEEN 200 AND 299
      GROUP BY payment_id) a
JOIN (SELECT payment_id, count(*) AS posting_error_rows FROM payment
      WHERE payment_status_cd = 'Posting_Error' GROUP BY payment_id) f
  ON a.payment_id = f.payment_id
"""

STATUS_UPDATE_REPORT_SQL = f"""
SELECT p.payment_id, p.payment_status_cd AS previous_status,
       CASE WHEN a.payment_id IS NOT NULL THEN 'Settlement_Completed' ELSE p.payment_status_cd END
         AS payment_status_cd,
       a.payment_id IS NOT NULL
         AND p.payment_status_cd IS DISTINCT FROM 'Settlement_Completed' AS changed
FROM payment p
LEFT JOIN (SELECT DISTINCT payment_id FROM {_RESULTS}
           WHERE payment_id IS NOT NULL AND status_code BETWEEN 200 AND 299) a
  ON p.payment_id = a.payment_id
"""

SEND_CLOCK_SQL = f"""
SELECT ledger_id, sent_at,
       strftime(timezone('America/New_York', sent_at), '%Y-%m-%dT%H:%M:%S.%f')
         || CASE WHEN epoch(timezone('America/New_York', sent_at)) - epoch(timezone('UTC', sent_at)) = -14400
                 THEN '-04:00' ELSE '-05:00' END AS send_timestamp,
       strftime(timezone('America/New_York', sent_at), '%Y-%m-%d') || 'T00:00:00' AS process_date
FROM {_RESULTS}
"""

CURRENT_STATUS_SQL = f"""
SELECT payment_id, status_cd, event_ts AS status_ts, event_id,
       count(*) OVER (PARTITION BY payment_id) AS events
FROM {_EVENTS}
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY event_ts DESC, event_id DESC) = 1
"""

STATUS_TRANSITIONS_SQL = f"""
SELECT from_status, to_status, count(*) AS transitions FROM (
  SELECT lag(status_cd) OVER (PARTITION BY payment_id ORDER BY event_ts, event_id) AS from_status,
         status_cd AS to_status
  FROM {_EVENTS})
GROUP BY ALL
"""

REPEATED_FAILURES_SQL = f"""
SELECT payment_id, count(*) AS error_events, min(event_ts) AS first_error_ts, max(event_ts) AS last_error_ts
FROM {_EVENTS} WHERE status_cd = 'Posting_Error'
GROUP BY payment_id HAVING count(*) >= 3
"""

SETTLE_DURATIONS_SQL = f"""
WITH ev AS {_EVENTS},
first_error AS (SELECT payment_id, min(event_ts) AS first_error_ts FROM ev
                WHERE status_cd = 'Posting_Error' GROUP BY payment_id)
SELECT f.payment_id, f.first_error_ts, min(e.event_ts) AS settled_ts,
       (epoch_us(min(e.event_ts)) - epoch_us(f.first_error_ts)) / 1e6 AS seconds
FROM first_error f JOIN ev e
  ON e.payment_id = f.payment_id AND e.status_cd = 'Settlement_Completed' AND e.event_ts >= f.first_error_ts
GROUP BY f.payment_id, f.first_error_ts
"""

DAILY_EVENTS_SQL = f"""
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_date, status_cd, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(event_ts) > 3600000000) AS late_events
FROM {_EVENTS} GROUP BY ALL
"""

REPEATED_PAYMENT_IDS_SQL = """
SELECT payment_id, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS exact_repeats
FROM (SELECT *, count(*) AS n FROM payment GROUP BY ALL)
GROUP BY payment_id HAVING sum(n) > 1
"""

HYGIENE_VARIANTS_SQL = """
WITH stacked AS (
  SELECT 'payment_status_cd' AS column_name, payment_status_cd AS raw_value FROM payment
  UNION ALL SELECT 'source_application_cd', source_application_cd FROM payment
  UNION ALL SELECT 'input_channel_cd', input_channel_cd FROM payment
  UNION ALL SELECT 'billing_application_cd', billing_application_cd FROM payment
  UNION ALL SELECT 'card_type_cd', card_type_cd FROM payment),
counted AS (
  SELECT column_name, raw_value, upper(regexp_replace(raw_value, '^\\s+|\\s+$', '', 'g')) AS canonical,
         count(*) AS rows
  FROM stacked WHERE raw_value IS NOT NULL GROUP BY column_name, raw_value)
SELECT column_name, raw_value, canonical, rows FROM counted
QUALIFY count(*) OVER (PARTITION BY column_name, canonical) > 1
"""

FAILED_BACKLOG_SQL = """
SELECT source_application_cd, input_channel_cd, billing_application_cd,
       count(*) AS rows, count(DISTINCT payment_id) AS payments,
       CAST(sum(payment_amt) AS DECIMAL(28, 2)) AS total_amount,
       min(payment_create_dt) AS oldest_create_dt
FROM (SELECT DISTINCT * FROM payment WHERE payment_status_cd = 'Posting_Error')
GROUP BY ALL
"""

BACKLOG_AGE_BUCKETS_SQL = """
WITH per_id AS (
  SELECT payment_id, min(payment_create_dt) AS created FROM payment
  WHERE payment_status_cd = 'Posting_Error' GROUP BY payment_id),
aged AS (
  SELECT *, floor((epoch_us(TIMESTAMP '2025-03-10 02:30:00.123456') - epoch_us(created)) / 86400000000) AS days
  FROM per_id)
SELECT CASE WHEN created IS NULL THEN 'unknown'
            WHEN created > TIMESTAMP '2025-03-10 02:30:00.123456' THEN 'future'
            WHEN days <= 7 THEN '0-7' WHEN days <= 30 THEN '8-30' WHEN days <= 90 THEN '31-90'
            ELSE '91+' END AS age_bucket,
       count(*) AS payments
FROM aged GROUP BY ALL
"""

TOP_FAILED_ACCOUNTS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM payment
              WHERE payment_status_cd = 'Posting_Error' AND billing_application_accnt_id IS NOT NULL),
per_account AS (SELECT billing_application_accnt_id, count(*) AS failed_rows FROM rows GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY failed_rows DESC, billing_application_accnt_id) AS INTEGER) AS rank,
       billing_application_accnt_id, failed_rows,
       failed_rows / (SELECT count(*) FROM rows) AS share
FROM per_account
ORDER BY failed_rows DESC, billing_application_accnt_id LIMIT 20
"""

RULE_GAPS_SQL = """
WITH candidates AS (
  SELECT source_application_cd, input_channel_cd FROM payment p
  WHERE payment_status_cd = 'Posting_Error'
    AND payment_create_dt >= TIMESTAMP '2025-02-01 00:00:00'
    AND billing_application_cd = 'ENS' AND vendor_payment_id IS NOT NULL
    AND NOT EXISTS (
      SELECT 1 FROM payment_process_rule_ref r
      WHERE r.rule_nm = 'VendorForPayment'
        AND r.source_application_cd = p.source_application_cd
        AND r.input_channel_cd = p.input_channel_cd)),
gaps AS (SELECT source_application_cd, input_channel_cd, count(*) AS payment_rows
         FROM candidates GROUP BY ALL)
SELECT g.source_application_cd, g.input_channel_cd, g.payment_rows,
       EXISTS (SELECT 1 FROM payment_process_rule_ref r
               WHERE upper(trim(r.rule_nm)) = 'VENDORFORPAYMENT'
                 AND upper(trim(r.source_application_cd)) = upper(trim(g.source_application_cd))
                 AND upper(trim(r.input_channel_cd)) = upper(trim(g.input_channel_cd))) AS near_rule
FROM gaps g
"""

_READ_REPLY = """
  SELECT cipher_text, http_status,
         coalesce(json_type(body) = 'OBJECT', false) AS is_object,
         coalesce(json_exists(body, '$.decrypted'), false) AS has_decrypted,
         coalesce(json_exists(body, '$.data'), false) AS has_data,
         body
  FROM (SELECT *, CASE WHEN coalesce(json_valid(trim(reply_body)), false) THEN trim(reply_body) END AS body
        FROM decrypt_reply)
"""

READ_REPLIES_SQL = f"""
WITH r AS ({_READ_REPLY}),
o AS (SELECT *, coalesce(http_status = 200 AND is_object AND (has_decrypted OR has_data), false) AS ok FROM r)
SELECT cipher_text, ok,
       CASE WHEN NOT ok THEN cipher_text
            WHEN has_decrypted THEN body ->> '$.decrypted' ELSE body ->> '$.data' END AS decrypted,
       CASE WHEN ok THEN NULL WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN NOT coalesce(is_object, false) THEN 'not_json' ELSE 'no_value' END AS error
FROM o
"""

_FLAGGED = ("coalesce((length(email_adrs) % 4 = 0 AND regexp_full_match(email_adrs, '[A-Za-z0-9+/]+={0,2}'))"
            " OR regexp_full_match(email_adrs, '[0-9A-Fa-f]+'), false)")

DECRYPTED_EMAILS_SQL = f"""
WITH replies AS ({READ_REPLIES_SQL})
SELECT p.payment_id, p.email_adrs,
       CASE WHEN NOT {_FLAGGED} THEN p.email_adrs WHEN r.ok THEN r.decrypted ELSE p.email_adrs END
         AS customer_email,
       CASE WHEN NOT {_FLAGGED} THEN 'plain' WHEN r.ok THEN 'decrypted' ELSE 'kept' END AS decrypt_status
FROM payment p LEFT JOIN replies r ON p.email_adrs = r.cipher_text
"""

DECRYPT_CALLS_SQL = f"""
SELECT source_application_cd, count(*) AS flagged_rows, count(DISTINCT email_adrs) AS distinct_values
FROM payment WHERE {_FLAGGED} GROUP BY source_application_cd
"""

DECRYPT_FAILURE_KINDS_SQL = f"""
WITH replies AS ({READ_REPLIES_SQL}),
flagged AS (SELECT email_adrs FROM payment WHERE {_FLAGGED})
SELECT coalesce(r.error, 'no_reply') AS error, count(DISTINCT f.email_adrs) AS values, count(*) AS rows
FROM flagged f LEFT JOIN replies r ON f.email_adrs = r.cipher_text
WHERE r.ok IS NULL OR NOT r.ok
GROUP BY ALL
"""

_DIFFERS = ", ".join(
    f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END"
    for c in sorted(PAYMENT_COLUMNS)
)

CONFLICTING_VERSIONS_SQL = f"""
SELECT payment_id, count(*) AS versions,
       list_filter([{_DIFFERS}], lambda x: x IS NOT NULL) AS differing_columns
FROM (SELECT DISTINCT * FROM payment)
GROUP BY payment_id HAVING count(*) > 1
"""

UNDELIVERED_SQL = f"""
SELECT payment_id, count(*) AS selected_rows
FROM ({ELIGIBLE_PAYMENTS_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM delivery_ledger l WHERE l.payment_id = s.payment_id)
GROUP BY payment_id
"""

RESPONSE_KINDS_SQL = f"""
SELECT ledger_id, status_code, coalesce(json_valid(trim(response_body)), false) AS body_is_json,
       {_OUTCOME} AS outcome
FROM {_RESULTS}
"""

ROWS_PER_CREATE_DATE_SQL = """
SELECT CAST(payment_create_dt AS DATE) AS create_date, count(*) AS rows,
       count(DISTINCT payment_id) AS distinct_payment_ids
FROM payment GROUP BY 1
"""

DISTINCT_EVENTS_SQL = "SELECT DISTINCT * FROM payment_status_event"

HOURLY_FAILURES_SQL = f"""
SELECT to_timestamp(floor(epoch(event_ts) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(event_ts) / 3600) * 3600 + 3600) AS window_end,
       count(*) AS error_events
FROM {_EVENTS} WHERE status_cd = 'Posting_Error' GROUP BY ALL
"""

STATUS_DRIFT_SQL = f"""
WITH current AS ({CURRENT_STATUS_SQL})
SELECT DISTINCT p.payment_id, p.payment_status_cd, c.status_cd AS feed_status_cd, c.status_ts AS feed_status_ts
FROM payment p JOIN current c ON p.payment_id = c.payment_id
WHERE p.payment_status_cd IS DISTINCT FROM c.status_cd
"""
