"""Audits over a folder of tables: payment histories, and sends held against what followed.

Expected-result SQL (DuckDB dialect) stands below each query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmend.functions.columns import is_accepted
from postmend.operators import audits as A
from postmend.operators import ledger as L
from postmend.operators import paid_again as PA
from postmend.operators import selection as S
from postmend.operators import status_feed as SF
from postmend.operators import timelines as TL
from postmend.plans.selection import DEFAULT_SELECTION, ELIGIBLE_PAYMENTS_SQL, selected_rule_payments
from postmend.session import written
from postmend.sources.request_files import classified_requests
from postmend.sources.tables import Tables


def status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of unchanged status per payment with their validity, written as a table."""
    return written(TL.status_periods(Tables(spark, folder).status_events), "status-history")


STATUS_PERIODS_SQL = """
WITH e AS (SELECT DISTINCT event_id, payment_id, status_cd, event_ts FROM payment_status_event),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR lag(status_cd) OVER w IS DISTINCT FROM status_cd THEN 1 ELSE 0 END AS begins
  FROM e WINDOW w AS (PARTITION BY payment_id ORDER BY event_ts, event_id)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY payment_id ORDER BY event_ts, event_id) AS period_no FROM marked),
periods AS (
  SELECT payment_id, period_no, any_value(status_cd) AS status_cd, min(event_ts) AS valid_from, count(*) AS events
  FROM numbered GROUP BY payment_id, period_no)
SELECT payment_id, CAST(period_no AS BIGINT) AS period_no, status_cd, valid_from,
       lead(valid_from) OVER (PARTITION BY payment_id ORDER BY period_no) AS valid_to, events
FROM periods
"""


def payment_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Status changes, stagings and sends of every payment in one order, written as a table."""
    t = Tables(spark, folder)
    return written(TL.audit_trail(t.status_events, t.staged_requests, t.ledger), "audit-trail")


AUDIT_TRAIL_SQL = """
WITH entries AS (
  SELECT DISTINCT payment_id, event_ts AS happened_at, 0 AS rank, event_id AS number, NULL AS run_id, NULL AS request_id,
         'status' AS kind, status_cd AS detail FROM payment_status_event
  UNION ALL SELECT payment_id, staged_at, 1, NULL, run_id, request_id, 'staged', request_id FROM staged_request
  UNION ALL SELECT DISTINCT payment_id, sent_at, 2, ledger_id, run_id, NULL, 'sent', CAST(status_code AS VARCHAR)
  FROM delivery_ledger WHERE payment_id IS NOT NULL)
SELECT payment_id, row_number() OVER (PARTITION BY payment_id ORDER BY happened_at, rank, number, run_id, request_id) AS seq,
       happened_at, kind, run_id, detail
FROM entries
"""


def sent_while_settled(spark: SparkSession, folder: str) -> DataFrame:
    """Requests sent although their payment was settled at that moment."""
    t = Tables(spark, folder)
    return TL.sent_while_settled(t.ledger, t.status_events)


SENT_WHILE_SETTLED_SQL = """
WITH sends AS (SELECT DISTINCT ledger_id, run_id, payment_id, sent_at, status_code FROM delivery_ledger WHERE payment_id IS NOT NULL),
in_force AS (
  SELECT s.*, e.status_cd, e.event_ts, e.ingest_ts,
         row_number() OVER (PARTITION BY s.ledger_id ORDER BY e.event_ts DESC, e.event_id DESC) AS newest
  FROM sends s JOIN payment_status_event e ON e.payment_id = s.payment_id AND e.event_ts <= s.sent_at)
SELECT ledger_id, run_id, payment_id, sent_at, status_code, event_ts AS settled_at, ingest_ts <= sent_at AS known
FROM in_force WHERE newest = 1 AND status_cd = 'Settlement_Completed'
"""


def confirm_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each accepted payment then settled, failed again or was never heard of."""
    t = Tables(spark, folder)
    return A.settlement_answers(t.ledger, t.status_events)


SETTLEMENT_ANSWERS_SQL = """
WITH accepted AS (
  SELECT payment_id, max(sent_at) AS accepted_at FROM delivery_ledger
  WHERE payment_id IS NOT NULL AND status_code BETWEEN 200 AND 299 GROUP BY payment_id),
answers AS (
  SELECT a.payment_id, e.status_cd, e.event_ts, row_number() OVER (PARTITION BY a.payment_id ORDER BY e.event_ts, e.event_id) AS n
  FROM accepted a JOIN payment_status_event e ON e.payment_id = a.payment_id AND e.event_ts > a.accepted_at
  WHERE e.status_cd IN ('Settlement_Completed', 'Posting_Error'))
SELECT a.payment_id, a.accepted_at,
       CASE w.status_cd WHEN 'Settlement_Completed' THEN 'settled' WHEN 'Posting_Error' THEN 'failed_again' ELSE 'no_news' END AS outcome,
       w.event_ts AS answered_at
FROM accepted a LEFT JOIN answers w ON w.payment_id = a.payment_id AND w.n = 1
"""


def ledger_gaps_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the staged requests without a ledger row; these are written as a table."""
    t = Tables(spark, folder)
    recorded = written(A.recorded_requests(t.staged_requests, t.ledger), "recorded-requests")
    written(recorded.where("recorded_at is null").select("run_id", "request_id", "payment_id"), "unrecorded-requests")
    return A.gaps_by_run(recorded)


RUN_GAPS_SQL = """
WITH recorded AS (
  SELECT s.*, (SELECT max(l.sent_at) FROM delivery_ledger l
               WHERE l.run_id = s.run_id AND l.request_id = s.request_id AND l.payment_id = s.payment_id) AS recorded_at
  FROM staged_request s)
SELECT run_id, count(*) AS staged, count(*) FILTER (WHERE recorded_at IS NULL) AS missing,
       coalesce(CAST(sum(payment_amt) FILTER (WHERE recorded_at IS NULL) AS DECIMAL(28, 2)), 0) AS missing_amount,
       max(recorded_at) AS last_recorded_at
FROM recorded GROUP BY run_id HAVING count(*) FILTER (WHERE recorded_at IS NULL) > 0
"""


def request_file_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """The file and line that each replayed request in the ledger came from."""
    t = Tables(spark, folder)
    return A.request_sources(t.ledger, classified_requests(t.request_lines)).select(
        "ledger_id", "run_id", "sent_at", "status_code", "file_name", "line_no")


def shared_vendor_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Selected payments whose vendor payment id another payment also carries."""
    return A.shared_vendor_ids(selected_rule_payments(spark, folder), Tables(spark, folder).payment)


SHARED_VENDOR_IDS_SQL = f"""
WITH selected AS (SELECT DISTINCT vendor_payment_id, payment_id FROM ({ELIGIBLE_PAYMENTS_SQL}) s),
others AS (
  SELECT DISTINCT s.vendor_payment_id, s.payment_id, p.payment_id AS other
  FROM selected s JOIN payment p ON p.vendor_payment_id = s.vendor_payment_id AND p.payment_id <> s.payment_id)
SELECT vendor_payment_id, payment_id, count(*) AS other_payments,
       count(*) FILTER (WHERE other IN (SELECT payment_id FROM payment WHERE payment_status_cd = 'Settlement_Completed')) AS other_settled
FROM others GROUP BY vendor_payment_id, payment_id
"""


def paid_again(spark: SparkSession, folder: str) -> DataFrame:
    """Payments due for re-posting whose account has since settled another payment of the same amount."""
    t = Tables(spark, folder)
    candidates = S.with_vendor_id(S.failed_since_cutoff(t.payment, DEFAULT_SELECTION))
    return PA.paid_again(S.semi_join_rules(candidates, t.rules, DEFAULT_SELECTION.rule_name), t.payment)


PAID_AGAIN_SQL = """
SELECT f.payment_id, count(DISTINCT s.payment_id) AS later_payments, min(s.payment_create_dt) AS first_paid_at
FROM payment f JOIN payment s
  ON s.payment_id <> f.payment_id AND s.billing_application_cd = f.billing_application_cd
 AND s.billing_application_accnt_id = f.billing_application_accnt_id AND s.payment_amt = f.payment_amt
 AND s.payment_create_dt > f.payment_create_dt
WHERE s.payment_status_cd = 'Settlement_Completed' AND f.payment_status_cd = 'Posting_Error'
  AND f.payment_create_dt >= TIMESTAMP '2025-02-01 00:00:00' AND f.billing_application_cd = 'ENS' AND f.vendor_payment_id IS NOT NULL
  AND EXISTS (
    SELECT 1 FROM payment_process_rule_ref r
    WHERE r.rule_nm = 'VendorForPayment' AND r.source_application_cd = f.source_application_cd AND r.input_channel_cd = f.input_channel_cd)
GROUP BY f.payment_id
"""


def recovery_by_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Per cause of failed postings, how many payments settled next or failed again."""
    return TL.recovery_by_cause(Tables(spark, folder).status_events)


RECOVERY_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, payment_id, event_ts, status_cd, regexp_replace(detail, '[0-9]+', '#', 'g') AS cause
  FROM payment_status_event WHERE status_cd IN ('Posting_Error', 'Settlement_Completed')),
f AS (SELECT *, lead(status_cd) OVER (PARTITION BY payment_id ORDER BY event_ts, event_id) AS next_status FROM e)
SELECT cause, count(*) AS failures, count(*) FILTER (WHERE next_status = 'Settlement_Completed') AS settled,
       count(*) FILTER (WHERE next_status = 'Posting_Error') AS failed_again, count(*) FILTER (WHERE next_status IS NULL) AS open
FROM f WHERE status_cd = 'Posting_Error' GROUP BY cause
"""


def backlog_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Payments in failed posting at the end of every day, and how many joined or left them."""
    return SF.backlog_by_day(Tables(spark, folder).status_events)


DAILY_BACKLOG_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(min(event_ts)::DATE, max(event_ts)::DATE, INTERVAL 1 DAY)) AS DATE) AS day FROM payment_status_event),
spans AS (
  SELECT payment_id, status_cd, event_ts::DATE AS first_day,
         lead(event_ts::DATE) OVER (PARTITION BY payment_id ORDER BY event_ts, event_id) AS next_day
  FROM (SELECT DISTINCT event_id, payment_id, event_ts, status_cd FROM payment_status_event)),
failed AS (
  SELECT d.day, s.payment_id FROM days d JOIN spans s
  ON s.status_cd = 'Posting_Error' AND d.day >= s.first_day AND (s.next_day IS NULL OR d.day < s.next_day))
SELECT d.day, (SELECT count(*) FROM failed f WHERE f.day = d.day) AS failed,
       (SELECT count(*) FROM failed f ANTI JOIN failed y ON y.payment_id = f.payment_id AND y.day = f.day - 1 WHERE f.day = d.day) AS joined,
       (SELECT count(*) FROM failed f ANTI JOIN failed y ON y.payment_id = f.payment_id AND y.day = f.day + 1 WHERE f.day = d.day - 1) AS cleared
FROM days d
"""


def settle_replayed_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Replay results traced to their payments, and the payment rows that become settled.

    Writes the ledger with the payment ids filled in, the next payment snapshot, and the
    results without exactly one candidate.
    """
    t = Tables(spark, folder)
    traced = written(L.traced_replays(t.ledger, t.payment), "traced-replays")
    found = traced.where("payment_id is not null").select("ledger_id", F.col("payment_id").alias("found_id"))
    written(t.ledger.join(found, "ledger_id", "left").withColumn("payment_id", F.coalesce("payment_id", "found_id")).select(
        t.ledger.columns), "ledger-with-payments")
    written(traced.where("candidates != 1"), "untraced-replays")
    updated = L.apply_status_updates(t.payment, L.accepted_ids(traced))
    updated = written(updated, "payments-after-replays")
    written(updated.select(t.payment.columns), "payment-snapshot")
    changed = updated.where("changed").groupBy("payment_id").agg(F.count("*").alias("changed_rows"))
    rows = F.when(is_accepted("status_code"), F.col("changed_rows"))
    return traced.join(changed, "payment_id", "left").select(
        "ledger_id", "status_code", "vendor_payment_id", "candidates", "payment_id", F.coalesce(rows, F.lit(0)).alias("changed_rows"))


TRACED_REPLAYS_SQL = """
WITH replayed AS (
  SELECT DISTINCT ledger_id, status_code, CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END AS vendor_payment_id
  FROM (SELECT *, CASE WHEN json_valid(request) THEN request::JSON -> '$.requestInfo.paymentInfo.vendorPaymentId' END AS v
        FROM delivery_ledger WHERE payment_id IS NULL)),
traced AS (
  SELECT r.*, (SELECT count(DISTINCT p.payment_id) FROM payment p WHERE p.vendor_payment_id = r.vendor_payment_id) AS candidates,
         (SELECT min(p.payment_id) FROM payment p WHERE p.vendor_payment_id = r.vendor_payment_id) AS only_id
  FROM replayed r)
SELECT ledger_id, status_code, vendor_payment_id, candidates, CASE WHEN candidates = 1 THEN only_id END AS payment_id,
       CASE WHEN candidates = 1 AND status_code BETWEEN 200 AND 299 THEN (
         SELECT count(*) FROM payment p WHERE p.payment_id = only_id AND p.payment_status_cd IS DISTINCT FROM 'Settlement_Completed')
       ELSE 0 END AS changed_rows
FROM traced
"""


def refunds_due(spark: SparkSession, folder: str) -> DataFrame:
    """Payments charged more than they owe, written as a list; those without a known amount are written apart."""
    t = Tables(spark, folder)
    charged = written(L.charges(t.ledger, L.traced_replays(t.ledger, t.payment), t.payment), "charges")
    written(charged.where("owed is null"), "charges-without-amount")
    return written(charged.where("charged > owed").withColumn("refund", (F.col("charged") - F.col("owed")).cast("decimal(28,2)")), "refunds")


REFUNDS_SQL = f"""
WITH traced AS ({TRACED_REPLAYS_SQL}),
charges AS (
  SELECT coalesce(l.payment_id, t.payment_id) AS payment_id,
         coalesce(round(TRY_CAST(l.request::JSON ->> '$.requestInfo.paymentInfo.paymentAmount' AS DECIMAL(28, 6)), 2), 0) AS amount
  FROM (SELECT DISTINCT ledger_id, payment_id, request, status_code FROM delivery_ledger) l LEFT JOIN traced t USING (ledger_id)
  WHERE l.status_code BETWEEN 200 AND 299),
sums AS (SELECT payment_id, count(*) AS charges, CAST(sum(amount) AS DECIMAL(28, 2)) AS charged FROM charges GROUP BY payment_id)
SELECT s.payment_id, s.charges, s.charged, p.owed, s.charged - p.owed AS refund
FROM sums s JOIN (SELECT payment_id, max(payment_amt) AS owed FROM payment GROUP BY payment_id) p USING (payment_id)
WHERE s.charged > p.owed
"""


def redact_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """A copy of the ledger without names, emails and account digits, written as a table."""
    return written(L.redacted(Tables(spark, folder).ledger), "redacted-ledger")
