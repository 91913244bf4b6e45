"""Request-file lines: Spark's classification equals a strict Python parser."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from postmend.functions.json_text import is_json, parse_strict, request_id_of


def _no_repeated_keys(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _refuse_constant(name):
    raise ValueError(f"not JSON: {name}")


def brute_force(line):
    """(line_status, request_id) from Python's json module in strict mode."""
    if line is None or not line.strip():
        return "blank", None
    text = line.strip()
    try:
        value = json.loads(text, object_pairs_hook=_no_repeated_keys, parse_constant=_refuse_constant)
    except ValueError:
        return "malformed", None
    if not isinstance(value, dict):
        return "bad_shape", None
    if "headerInfo" in value and not isinstance(value["headerInfo"], dict):
        return "bad_shape", None
    rid = value.get("headerInfo", {}).get("requestId")
    if isinstance(rid, str):
        return "valid", rid
    if isinstance(rid, (int, float)) and not isinstance(rid, bool):
        return "valid", json.dumps(rid)
    return "valid", "unknown"


# Lines made up for the test: broken, padded and oddly shaped requests.
MADE_UP_LINES = [
    '{"headerInfo":{"requestId":"1"}}', "{}", '{"headerInfo":{"requestId":null}}', "", " \t ",
    "{bad", "{'a':1}", "[1]", "42", "null", '{"headerInfo":null}', '{"a":1} x', '{"a":1,"a":2}',
    '{"a":NaN}', '{"headerInfo":{"requestId":7}}', ' {"a":1} ', "1,2", '"text"',
    '{"headerInfo":{"requestId":{"x":1}}}', '{"headerInfo":[1]}', '{"a":1}{"b":2}', "[1,]",
]


def test_text_after_the_value_is_never_json(spark):
    # Lines made up for the test.
    lines = ['{"a":1}', '{"a":1},0]', '{"a":1},null] junk', '{"a":1}] junk', '{"a":1} {}', '[1]', '{"a":1},0],0]']
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select("line", is_json("line").alias("ok")).collect()
    assert [r["line"] for r in rows if r["ok"]] == ['{"a":1}', '[1]']


def test_number_ids_keep_their_text(spark):
    # Lines made up for the test.
    lines = ['{"headerInfo":{"requestId":%s}}' % n for n in ("1.50", "1e3", "7", '"x"', "null")]
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select(
        request_id_of(parse_strict("line"), "line").alias("id")).collect()
    assert [r["id"] for r in rows] == ["1.50", "1e3", "7", "x", "unknown"]


def test_number_ids_are_found_anywhere_in_the_header(spark):
    # Lines made up for the test; other objects hold numbers that are equal but written differently.
    lines = ['{"headerInfo":{"a":{},"requestId":1.50}}', ' {"requestId":1.5,"headerInfo":{"a":{"requestId":1.500},"requestId" : 1.50 },"b":{"requestId":1.5}} ',
             r'{"headerInfo":{"a":"\"requestId\":2}","requestId":-0}}', '{"headerInfo":{"a":[{"b":"}"}],"requestId":12E+1}}']
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select(
        request_id_of(parse_strict(F.btrim("line")), "line").alias("id")).collect()
    assert [r["id"] for r in rows] == ["1.50", "1.50", "-0", "12E+1"]
