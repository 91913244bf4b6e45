"""Payment histories cut into slices equal a plain walk, also for a payment with a third of all events."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from postmend.operators import timelines as TL
from postmend.sources.tables import LEDGER_SCHEMA, STAGED_REQUEST_SCHEMA, STATUS_EVENT_SCHEMA

START = datetime(2025, 1, 1, tzinfo=timezone.utc)
SETTLED = "Settlement_Completed"


def _at(minutes: int) -> datetime:
    return START + timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def tables(spark):
    """Events, staged requests and sends made up for the test, many of them at the same minute."""
    rng = random.Random(4)
    events, staged, sends = [], [], []
    for k in range(900):
        payment = "hot" if k % 3 == 0 else f"p{rng.randrange(60)}"
        at = rng.randrange(200)
        status = rng.choice([SETTLED, "Posting_Error", "posting_error", None])
        events.append((k, payment, status, _at(at), _at(at + rng.choice([0, 0, 90])), "GATEWAY", None))
    for k in range(200):
        payment = "hot" if k % 3 == 0 else f"p{rng.randrange(70)}"
        staged.append((f"run{k % 5}", str(k), payment, "v", None, _at(rng.randrange(200))))
        sends.append((k, f"run{k % 5}", _at(rng.randrange(200)), payment if k % 9 else None, str(k), rng.choice([200, 502, None]), "", "{}"))
    events += rng.sample(events, 100)                           # repeated rows
    sends += rng.sample(sends, 20)
    frames = [spark.createDataFrame(rows, schema) for rows, schema in (
        (events, STATUS_EVENT_SCHEMA), (staged, STAGED_REQUEST_SCHEMA), (sends, LEDGER_SCHEMA))]
    return events, staged, sends, *frames


def _by_payment(events):
    found = {}
    for event in sorted(set(events), key=lambda e: (e[3], e[0])):
        found.setdefault(event[1], []).append(event)
    return found


def _utc(value):
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _rows(df):
    return sorted((tuple(map(_utc, row)) for row in df.collect()), key=str)


@pytest.mark.parametrize("slices", [1, 11, 40])
def test_status_transitions(tables, slices):
    expected = Counter()
    for history in _by_payment(tables[0]).values():
        statuses = [event[2] for event in history]
        expected.update(zip([None, *statuses], statuses))
    got = TL.status_transitions(tables[3], slices).collect()
    assert len(got) == len(expected) and {(r.from_status, r.to_status): r.transitions for r in got} == expected


@pytest.mark.parametrize("slices", [1, 11, 40])
def test_status_periods(tables, slices):
    expected = []
    for payment, history in _by_payment(tables[0]).items():
        periods = []
        for event in history:
            if periods and periods[-1][0] == event[2]:
                periods[-1][2] += 1
            else:
                periods.append([event[2], event[3], 1])
        ends = [p[1] for p in periods[1:]] + [None]
        expected += [(payment, k + 1, p[0], p[1], end, p[2]) for k, (p, end) in enumerate(zip(periods, ends, strict=True))]
    assert _rows(TL.status_periods(tables[3], slices)) == sorted(expected, key=str)


@pytest.mark.parametrize("slices", [1, 11, 40])
def test_sent_while_settled(tables, slices):
    history, expected = _by_payment(tables[0]), []
    for send in set(tables[2]):
        before = [event for event in history.get(send[3], []) if event[3] <= send[2]]
        if before and before[-1][2] == SETTLED:
            expected.append((send[0], send[1], send[3], send[2], send[5], before[-1][3], before[-1][4] <= send[2]))
    got = _rows(TL.sent_while_settled(tables[5], tables[3], slices=slices))
    assert got == sorted(expected, key=str) and {row[-1] for row in got} == {True, False}


@pytest.mark.parametrize("slices", [1, 11, 40])
def test_audit_trail(tables, slices):
    events, staged, sends = tables[:3]
    entries = [(e[1], (e[3], 0, e[0]), "status", None, e[2]) for e in set(events)]
    entries += [(s[2], (s[5], 1, s[0], s[1]), "staged", s[0], s[1]) for s in staged]
    entries += [(s[3], (s[2], 2, s[0]), "sent", s[1], None if s[5] is None else str(s[5])) for s in set(sends) if s[3]]
    expected, seq = [], {}
    for payment, order, *rest in sorted(entries, key=lambda e: (e[0], e[1])):
        seq[payment] = seq.get(payment, 0) + 1
        expected.append((payment, seq[payment], order[0], *rest))
    assert _rows(TL.audit_trail(*tables[3:], slices=slices)) == sorted(expected, key=str)
