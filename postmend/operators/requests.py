"""Reshaping selected payments into nested re-posting requests.

A request has four header leaves and 24 payment leaves.  Columns missing from
the extract take a default (``""`` for most, ``"ENS"`` for the billing
application, ``0.0`` for the amount, null for the main job's email), while a
null in a present column stays null: defaults apply to absent columns only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmend.config import REQUEST_SOURCE_COLUMNS, RequestSettings
from postmend.functions.columns import (
    business_name,
    card_type_rule,
    instant,
    payment_amount,
    process_date,
    send_timestamp,
)
from postmend.operators.numbering import dense_numbers

HEADER_LEAVES = ("requestId", "sendTimeStamp", "srcApplicationCd", "inputChannelCd")

PAYMENT_LEAVES = (
    "maskedAccountNumber",
    "bankAccountType",
    "cardType",
    "customerEmail",
    "convenienceFeeAmount",
    "paymentAmount",
    "paymentProcessDate",
    "paymentMethodCd",
    "paymentTypeCd",
    "paymentSubmittedBy",
    "customerType",
    "paymentScheduleCd",
    "orderOrInvoiceNumber",
    "businessName",
    "customerFirstName",
    "customerLastName",
    "billingApplicationCd",
    "billingAccountNumber",
    "vendorPaymentId",
    "initiationIPAddress",
    "checkId",
    "payerFirstName",
    "payerLastName",
    "currencyCd",
)

REQUEST_LEAVES = HEADER_LEAVES + PAYMENT_LEAVES

# Leaves copied from one payment column, with the value used when the column
# is absent from the extract.
COPIED_LEAVES = {
    "srcApplicationCd": ("source_application_cd", ""),
    "inputChannelCd": ("input_channel_cd", ""),
    "maskedAccountNumber": ("masked_payment_accnt_no", ""),
    "convenienceFeeAmount": ("convenience_fee_amt", ""),
    "paymentMethodCd": ("payment_method_cd", ""),
    "paymentTypeCd": ("payment_type_cd", ""),
    "paymentSubmittedBy": ("created_application_cd", ""),
    "customerType": ("customer_type_cd", ""),
    "paymentScheduleCd": ("payment_schedule_cd", ""),
    "orderOrInvoiceNumber": ("order_no", ""),
    "customerFirstName": ("first_nm", ""),
    "customerLastName": ("last_nm", ""),
    "billingApplicationCd": ("billing_application_cd", "ENS"),
    "billingAccountNumber": ("billing_application_accnt_id", ""),
    "vendorPaymentId": ("vendor_payment_id", ""),
    "checkId": ("check_no", ""),
    "payerFirstName": ("payer_first_nm", ""),
    "payerLastName": ("payer_last_nm", ""),
}

REQUEST_ID = "request_id"
NULL_AMOUNT = "null_amount"


def number_requests(selected: DataFrame, base: int, order_by: Sequence[str] = REQUEST_SOURCE_COLUMNS) -> DataFrame:
    """Give each row a dense request id, as a string, in ``order_by`` order.

    The default order is by payment id, then the other request columns, so
    the ids do not depend on how the input happened to be partitioned.
    """
    present = [c for c in order_by if c in _present(selected)]
    numbered = dense_numbers(selected, present, "_request_number", base)
    return numbered.withColumn(REQUEST_ID, F.col("_request_number").cast("string")).drop("_request_number")


def _present(df: DataFrame) -> set[str]:
    return {c.lower() for c in df.columns}


def amount_rejects(numbered: DataFrame) -> DataFrame:
    """Numbered rows that cannot become a request, with the reason."""
    if "payment_amt" not in _present(numbered):
        return numbered.where(F.lit(False)).select(
            "payment_id", REQUEST_ID, F.lit(NULL_AMOUNT).alias("reason")
        )
    return numbered.where(F.col("payment_amt").isNull()).select(
        "payment_id", REQUEST_ID, F.lit(NULL_AMOUNT).alias("reason")
    )


def requestable(numbered: DataFrame) -> DataFrame:
    """Numbered rows that can become a request (their amount is not null)."""
    if "payment_amt" not in _present(numbered):
        return numbered
    return numbered.where(F.col("payment_amt").isNotNull())


def leaf_columns(
    df: DataFrame,
    settings: RequestSettings,
    customer_email: Column | None = None,
) -> dict[str, Column]:
    """The 28 leaves of the request of each row, as named columns.

    ``customer_email`` replaces the email column for the main job, where it
    holds the decrypted value.
    """
    present = _present(df)

    def source(name: str, default):
        return F.col(name) if name in present else F.lit(default)

    leaves: dict[str, Column] = {}
    for leaf, (column, default) in COPIED_LEAVES.items():
        leaves[leaf] = source(column, default)

    clock = instant(settings.as_of)
    leaves["requestId"] = F.col(REQUEST_ID)
    leaves["sendTimeStamp"] = send_timestamp(clock, settings.zone)
    leaves["paymentProcessDate"] = process_date(clock, settings.zone)
    leaves["bankAccountType"] = F.lit("")
    leaves["initiationIPAddress"] = F.lit(settings.initiation_ip)
    leaves["currencyCd"] = F.lit(settings.currency)
    leaves["paymentAmount"] = (
        payment_amount("payment_amt") if "payment_amt" in present else F.lit(0.0)
    )
    leaves["businessName"] = business_name(
        source("business_nm", None).cast("string"), source("first_nm", None).cast("string")
    )
    if settings.variant == "rule":
        leaves["cardType"] = card_type_rule("card_type_cd") if "card_type_cd" in present else F.lit("")
        if customer_email is not None:
            leaves["customerEmail"] = customer_email
        else:
            leaves["customerEmail"] = source("email_adrs", None).cast("string")
    elif settings.variant == "plain":
        leaves["cardType"] = source("card_type_cd", "")
        leaves["customerEmail"] = source("email_adrs", "")
    else:
        raise ValueError(f"unknown request variant {settings.variant!r}")
    return {name: leaves[name] for name in REQUEST_LEAVES}


def request_fields(df: DataFrame, settings: RequestSettings, customer_email: Column | None = None) -> DataFrame:
    """``payment_id`` and the 28 request leaves as flat columns."""
    leaves = leaf_columns(df, settings, customer_email)
    return df.select("payment_id", *[col.alias(name) for name, col in leaves.items()])


def nest_request(leaves: dict[str, Column] | None = None, prefix: str = "") -> Column:
    """The nested request struct built from flat leaf columns (or expressions)."""
    def leaf(name: str) -> Column:
        if leaves is not None:
            return leaves[name].alias(name)
        return F.col(prefix + name).alias(name)

    return F.struct(
        F.struct(*[leaf(n) for n in HEADER_LEAVES]).alias("headerInfo"),
        F.struct(F.struct(*[leaf(n) for n in PAYMENT_LEAVES]).alias("paymentInfo")).alias("requestInfo"),
    )


def request_json(request: Column) -> Column:
    """Compact JSON text of a request; nulls are written as JSON null."""
    return F.to_json(request, {"ignoreNullFields": "false"})
