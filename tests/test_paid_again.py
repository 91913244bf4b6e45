"""Later payments of one account and amount equal a comparison of all pairs, also on a busy account."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from postmend.operators.paid_again import CHARGE, paid_again

SETTLED = "Settlement_Completed"


@pytest.mark.parametrize("slices", [1, 13])
@pytest.mark.parametrize("seed", [1, 2])
def test_paid_again_equals_all_pairs(spark, slices, seed):
    """Payments made up for the test; many share their time, and some have rows with several amounts and statuses."""
    rng = random.Random(seed)
    rows = []
    for _ in range(400):
        account = "busy" if rng.random() < 0.5 else rng.choice(["a", "b", None])
        rows.append((f"p{rng.randrange(150)}", "ENS", account, rng.choice([5, 5, 7, None]), rng.choice([SETTLED, "Posting_Error"]),
                     rng.choice([None, *(datetime(2025, 3, 1) + timedelta(hours=h) for h in range(60))])))
    rows += rng.sample(rows, 40)
    table = spark.createDataFrame(
        rows, f"payment_id string, {CHARGE[0]} string, {CHARGE[1]} string, {CHARGE[2]} int, payment_status_cd string, payment_create_dt timestamp_ntz")
    expected = {}
    for failed in rows:
        for later in rows:
            if (failed[4] != SETTLED and later[4] == SETTLED and failed[0] != later[0] and failed[1:4] == later[1:4]
                    and None not in failed and None not in later and later[5] > failed[5]):
                expected.setdefault(failed[0], []).append((later[0], later[5]))
    got = {r.payment_id: (r.later_payments, r.first_paid_at)
           for r in paid_again(table.where(f"payment_status_cd != '{SETTLED}'"), table, slices=slices).collect()}
    assert got == {p: (len({q for q, _ in found}), min(at for _, at in found)) for p, found in expected.items()}
