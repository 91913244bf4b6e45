"""Reading the job's tables from a folder of Parquet files.

Each table is one Parquet file or folder named ``<table>.parquet``.  Reads are
lazy: column pruning and filter pushdown reach the scan through Catalyst, so a
query that needs three columns of ``payment`` reads three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAYMENT = "payment"
RULES = "payment_process_rule_ref"
STATUS_EVENTS = "payment_status_event"
REQUEST_LINES = "request_line"
DECRYPT_REPLIES = "decrypt_reply"
POST_REPLIES = "post_reply"
DELIVERY_LEDGER = "delivery_ledger"
STAGED_REQUESTS = "staged_request"

_S = T.StringType()
_AMOUNT = T.DecimalType(18, 2)

PAYMENT_SCHEMA = T.StructType(
    [T.StructField(name, _S) for name in (
        "payment_id", "source_application_cd", "input_channel_cd",
        "masked_payment_accnt_no", "card_type_cd", "email_adrs")]
    + [T.StructField("payment_amt", _AMOUNT)]
    + [T.StructField(name, _S) for name in (
        "payment_method_cd", "payment_type_cd", "created_application_cd",
        "customer_type_cd", "payment_schedule_cd", "order_no", "business_nm",
        "first_nm", "last_nm", "billing_application_cd",
        "billing_application_accnt_id", "vendor_payment_id", "payer_first_nm",
        "payer_last_nm")]
    + [T.StructField("convenience_fee_amt", _AMOUNT),
       T.StructField("check_no", _S),
       T.StructField("payment_create_dt", T.TimestampNTZType()),
       T.StructField("payment_status_cd", _S)]
)

RULE_SCHEMA = T.StructType(
    [T.StructField(n, _S) for n in ("source_application_cd", "input_channel_cd", "rule_nm")]
)

STATUS_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("payment_id", _S),
    T.StructField("status_cd", _S),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("source_system", _S),
    T.StructField("detail", _S),
])

REQUEST_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", _S),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", _S),
])

DECRYPT_REPLY_SCHEMA = T.StructType([
    T.StructField("cipher_text", _S),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("reply_body", _S),
    T.StructField("replied_at", T.TimestampType()),
])

POST_REPLY_SCHEMA = T.StructType([
    T.StructField("vendor_payment_id", _S),
    T.StructField("attempt_no", T.IntegerType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("response_body", _S),
    T.StructField("latency_ms", T.IntegerType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("ledger_id", T.LongType()),
    T.StructField("run_id", _S),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("payment_id", _S),
    T.StructField("request_id", _S),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("response_body", _S),
    T.StructField("request", _S),
])

STAGED_REQUEST_SCHEMA = T.StructType([
    T.StructField("run_id", _S),
    T.StructField("request_id", _S),
    T.StructField("payment_id", _S),
    T.StructField("vendor_payment_id", _S),
    T.StructField("payment_amt", _AMOUNT),
    T.StructField("staged_at", T.TimestampType()),
])

SCHEMAS = {
    PAYMENT: PAYMENT_SCHEMA,
    RULES: RULE_SCHEMA,
    STATUS_EVENTS: STATUS_EVENT_SCHEMA,
    REQUEST_LINES: REQUEST_LINE_SCHEMA,
    DECRYPT_REPLIES: DECRYPT_REPLY_SCHEMA,
    POST_REPLIES: POST_REPLY_SCHEMA,
    DELIVERY_LEDGER: LEDGER_SCHEMA,
    STAGED_REQUESTS: STAGED_REQUEST_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder, by attribute."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def payment(self) -> DataFrame:
        return self._read(PAYMENT)

    @property
    def rules(self) -> DataFrame:
        return self._read(RULES)

    @property
    def status_events(self) -> DataFrame:
        return self._read(STATUS_EVENTS)

    @property
    def request_lines(self) -> DataFrame:
        return self._read(REQUEST_LINES)

    @property
    def decrypt_replies(self) -> DataFrame:
        return self._read(DECRYPT_REPLIES)

    @property
    def post_replies(self) -> DataFrame:
        return self._read(POST_REPLIES)

    @property
    def ledger(self) -> DataFrame:
        return self._read(DELIVERY_LEDGER)

    @property
    def staged_requests(self) -> DataFrame:
        return self._read(STAGED_REQUESTS)
