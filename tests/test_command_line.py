"""The command line finds every registered query by name."""

from __future__ import annotations

import pytest

from postmend.__main__ import find_query


def test_unknown_query_stops():
    with pytest.raises(SystemExit):
        find_query("no_such_query")


def test_command_line_writes_a_result(spark, sf0001, scratch):
    from postmend.__main__ import main

    out = f"{scratch}/backlog"
    assert main(["failed_payment_backlog", "--tables", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
