"""Chat records of every layout, formatted and read back."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from postmend.llm import chat_format

# Chat turns made up for the test; they hold this format's control strings and parts of them.
USER = "<|turn|>system<|text|>do it<|end|> <||turn|> < |end|> <"
ANSWER = "|end|><|end|>\n<|||x é漢 <"

RECORDS = {
    "messages": {"messages": [{"role": "user", "content": USER}, {"content": ANSWER, "role": "assistant"}]},
    "conversations": {"conversations": [{"from": "human", "value": USER}, {"from": "gpt", "value": ANSWER}]},
    "prompt": {"completion": ANSWER, "prompt": USER},
    "question": {"question": USER, "answer": ANSWER},
    "instruction": {"instruction": USER, "output": ANSWER},
}


def _formatted(spark, records):
    rows = [(i, record, "x", "y") for i, record in enumerate(records)]
    table = spark.createDataFrame(rows, "conv_id long, record string, turns string, layout string")  # names the operator uses
    return chat_format.format_records(table)


def _read(formatted):
    text = chat_format.formatted_text(F.col("segments"))
    rows = formatted.select("conv_id", "layout", text.alias("text"), chat_format.read_turns(text).alias("turns"),
                            chat_format.trained_text(F.col("segments")).alias("trained")).collect()
    return {r.conv_id: (r.layout, r.turns and [tuple(t) for t in r.turns], r.trained, r.text) for r in rows}


def test_every_layout_gives_the_same_turns(spark):
    got = _read(_formatted(spark, [json.dumps(record) for record in RECORDS.values()]))
    for i, layout in enumerate(RECORDS):
        assert got[i][:3] == (layout, [("user", USER), ("assistant", ANSWER)], ANSWER)
    assert len({text for *_, text in got.values()}) == 1
    assert got[0][3].count(chat_format.TURN_START) == got[0][3].count(chat_format.TURN_END) == 2


def test_odd_records(spark):
    messages = [{"role": None, "content": "a"}, {"role": "assistant", "content": None}, {"role": "assistant", "content": "b<"},
                {"role": "assistant", "content": "||c"}, {"role": "to<|end|>ol\n", "content": 5}]
    long = {"messages": [{"role": "assistant", "content": f"<|{k}" * 20} for k in range(3000)]}
    system = {"system": None, "instruction": "", "output": "o"}
    got = _read(_formatted(spark, [
        json.dumps({"messages": messages}), json.dumps(long), json.dumps(system), json.dumps(system),
        '{"messages": []}', '{"messages": [{"role": "user", "text": "x"}]}', '{"prompt": ', None, "", "5"]))
    assert got[0][1] == [("", "a"), ("assistant", ""), ("assistant", "b<"), ("assistant", "||c"), ("to<|end|>ol\n", "5")]
    assert got[0][2] == "b<||c"
    assert got[1][2] == "".join(m["content"] for m in long["messages"])
    assert got[2] == got[3] and got[2][1] == [("system", ""), ("user", ""), ("assistant", "o")]
    assert all(got[i] == (None, None, None, None) for i in range(4, 10))


def test_unknown_layouts_are_told_apart(spark):
    found = _formatted(spark, ['{"a": {"b": 1}}', '{"a": {"b": "x"}}', '{"a": {"c": 1}}', '{"a": 1, "b": 2}']).orderBy("conv_id").collect()
    prints = [r.fingerprint for r in found]
    assert prints[0] == prints[1] and len(set(prints)) == 3


def test_no_records(spark):
    assert chat_format.turn_digests(_formatted(spark, [])).collect() == []
