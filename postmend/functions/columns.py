"""Column expressions for the fields of a re-posting request.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never move rows into Python.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from postmend.config import SETTLEMENT_COMPLETED


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def business_name(business_nm: Column | str, first_nm: Column | str) -> Column:
    """Business name, else first name, else ``"."``; an empty string is a value."""
    return F.coalesce(_c(business_nm), _c(first_nm), F.lit("."))


def card_type_rule(card_type_cd: Column | str) -> Column:
    """Card type of the main job: upper-cased, with null giving ``""``."""
    return F.coalesce(F.upper(_c(card_type_cd)), F.lit(""))


def payment_amount(payment_amt: Column | str) -> Column:
    """The amount as the request's floating-point number; null stays null."""
    return _c(payment_amt).cast("double")


# Shape of padded standard Base64 text and of hex text.  ``\A`` and ``\z``
# anchor at the very ends, so a final line break is not accepted.
BASE64_SHAPE = r"\A[A-Za-z0-9+/]+={0,2}\z"
HEX_SHAPE = r"\A[0-9A-Fa-f]+\z"


def is_base64(value: Column | str) -> Column:
    """Non-empty, length a multiple of four, Base64 alphabet, at most two ``=``."""
    v = _c(value)
    return F.coalesce((F.length(v) % 4 == 0) & v.rlike(BASE64_SHAPE), F.lit(False))


def is_hex(value: Column | str) -> Column:
    """One or more hex digits, either case, any length."""
    v = _c(value)
    return F.coalesce(v.rlike(HEX_SHAPE), F.lit(False))


def looks_encrypted(value: Column | str) -> Column:
    """Whether a value has the shape of ciphertext and goes to decryption.

    The test is on shape only, so ordinary words such as ``test`` or ``abc``
    are flagged too; the decryption service answers for those.
    """
    return is_base64(value) | is_hex(value)


def update_statement(
    payment_id: Column | str,
    table: str = "payment",
    status: str = SETTLEMENT_COMPLETED,
) -> Column:
    """The SQL statement that marks one payment as settled.

    Single quotes in the id are doubled; a null id gives a null statement,
    which callers treat as a reject.
    """
    prefix = f"UPDATE {table} SET PAYMENT_STATUS_CD = '{status}' WHERE PAYMENT_ID = '"
    return F.concat(F.lit(prefix), F.replace(_c(payment_id), F.lit("'"), F.lit("''")), F.lit("';"))


def outcome(status_code: Column | str) -> Column:
    """``accepted`` for 2xx, ``transport_error`` for no status, else ``rejected``."""
    s = _c(status_code)
    return (
        F.when(s.isNull(), F.lit("transport_error"))
        .when(s.between(200, 299), F.lit("accepted"))
        .otherwise(F.lit("rejected"))
    )


def is_accepted(status_code: Column | str) -> Column:
    return F.coalesce(_c(status_code).between(200, 299), F.lit(False))


def instant(value: datetime) -> Column:
    """An aware ``datetime`` as a timestamp literal, independent of session zone."""
    if value.tzinfo is None:
        raise ValueError("the run clock must carry a time zone")
    return F.lit(value.isoformat()).cast("timestamp")


def wall_time(value: datetime) -> Column:
    """A naive ``datetime`` as a ``timestamp_ntz`` literal."""
    if value.tzinfo is not None:
        raise ValueError("a wall-clock time carries no zone")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _render_in_zone(ts: Column, zone: str, pattern: str) -> Column:
    # to_json formats timestamps in the zone given as an option, not in the
    # session zone, and picks the offset of each instant, across DST changes.
    opts = {"timeZone": zone, "timestampFormat": pattern}
    return F.get_json_object(F.to_json(F.struct(ts.alias("t")), opts), "$.t")


def send_timestamp(ts: Column | str, zone: str = "America/New_York") -> Column:
    """ISO-8601 local time with six fractional digits and the UTC offset."""
    return _render_in_zone(_c(ts), zone, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def process_date(ts: Column | str, zone: str = "America/New_York") -> Column:
    """Midnight of the local date, written without an offset."""
    return _render_in_zone(_c(ts), zone, "yyyy-MM-dd'T00:00:00'")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed seconds from ``start`` to ``end`` with microsecond precision."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(1_000_000.0)
