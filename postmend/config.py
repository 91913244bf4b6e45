"""Names and default parameters shared by the jobs.

Every literal that decides which rows are selected or what a request carries
is a parameter with a default here, so a job for another status, cutoff or
billing application is a different argument, not a different code path.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

# The 25 columns of the payment table, in extract order.
PAYMENT_COLUMNS = (
    "payment_id",
    "source_application_cd",
    "input_channel_cd",
    "masked_payment_accnt_no",
    "card_type_cd",
    "email_adrs",
    "payment_amt",
    "payment_method_cd",
    "payment_type_cd",
    "created_application_cd",
    "customer_type_cd",
    "payment_schedule_cd",
    "order_no",
    "business_nm",
    "first_nm",
    "last_nm",
    "billing_application_cd",
    "billing_application_accnt_id",
    "vendor_payment_id",
    "payer_first_nm",
    "payer_last_nm",
    "convenience_fee_amt",
    "check_no",
    "payment_create_dt",
    "payment_status_cd",
)

# The 23 columns a request is built from: all but the creation time and the
# status, which are only filtered on.
REQUEST_SOURCE_COLUMNS = PAYMENT_COLUMNS[:23]

# Status names used by the payment service.
POSTING_ERROR = "Posting_Error"
SETTLEMENT_COMPLETED = "Settlement_Completed"

# First request id of a run; ids count up from here in a fixed order.
DEFAULT_ID_BASE = 134255678

# The fixed clock used by the example queries over the test tables.
EXAMPLE_CLOCK = datetime(2025, 3, 10, 2, 30, 0, 123456, tzinfo=timezone.utc)

# A documentation address (RFC 5737) used as the example initiation address.
EXAMPLE_INITIATION_IP = "192.0.2.1"


@dataclass(frozen=True)
class Selection:
    """Which payments qualify for re-posting.

    ``cutoff`` is a wall-clock time without zone, compared inclusively with
    ``payment_create_dt``.  ``rule_name`` applies only to the rule variant.
    """

    status: str = POSTING_ERROR
    cutoff: datetime = datetime(2025, 2, 1)
    billing_application: str = "ENS"
    rule_name: str = "VendorForPayment"


@dataclass(frozen=True)
class RequestSettings:
    """What every request of one run shares.

    ``as_of`` is the run clock, an aware instant; it fixes ``sendTimeStamp``
    and ``paymentProcessDate`` for the whole run.  ``variant`` is ``"rule"``
    for the main job (card type upper-cased, emails decrypted) or ``"plain"``
    for the export-only job (both passed through).
    """

    as_of: datetime = EXAMPLE_CLOCK
    id_base: int = DEFAULT_ID_BASE
    initiation_ip: str = EXAMPLE_INITIATION_IP
    zone: str = "America/New_York"
    currency: str = "USD"
    variant: str = "rule"
