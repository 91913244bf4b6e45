"""The pipeline's steps on rows made up for the test: odd texts, repeated rows and columns named like their own."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from postmend.llm import stages

COLUMNS = "doc_id long, text string, source string, n_chars long, row_id int, repeated string, readings int, kept_id int, n_words string, document int"
STEPS = [stages.keep_good_documents, stages.keep_one_of_each_group, stages.cut_repeated_passages, stages.mix_to_targets]


def _row(doc_id, text, source="a"):
    return (doc_id, text, source, len(text or ""), 1, "x", 2, 3, "y", 4)


def _text(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _run(spark, folder, tmp_path, step, rows):
    path = str(tmp_path / "documents")
    spark.createDataFrame(rows, COLUMNS).write.parquet(path)
    docs = spark.read.parquet(path)
    kept = step(spark, docs, folder)
    assert kept.columns == docs.columns
    return [tuple(row) for row in kept.collect()]


@pytest.mark.parametrize("step", STEPS)
def test_no_rows(spark, folder, tmp_path, step):
    assert _run(spark, folder, tmp_path, step, []) == []


def test_quality_rules(spark, folder, tmp_path):
    good = [_row(1, _text(1)), _row(1, _text(1)), _row(None, _text(2)), _row(3, _text(3, 20000))]
    bad = [_row(4, None), _row(5, ""), _row(6, "short text"), _row(7, "again and again " * 50)]
    assert Counter(_run(spark, folder, tmp_path, stages.keep_good_documents, good + bad)) == Counter(good)


def test_near_duplicates(spark, folder, tmp_path):
    kept = [_row(1, _text(1)), _row(1, _text(1)), _row(None, _text(1)), _row(4, None), _row(5, " "), _row(6, _text(2))]
    copies = [_row(2, _text(1)), _row(3, _text(1) + " end"), _row(7, _text(2).upper())]
    assert Counter(_run(spark, folder, tmp_path, stages.keep_one_of_each_group, kept + copies)) == Counter(kept)


def test_repeated_passages(spark, folder, tmp_path):
    passage = _text(9, 40)
    same = [_row(1, _text(1)), _row(None, "one\n two")]
    rows = [*same, _row(2, f"{passage} {_text(2)}"), _row(3, f"{_text(3)}\n{passage}"), _row(4, passage), _row(5, _text(5)), _row(5, _text(5)), _row(6, None)]
    expected = [*same, _row(2, _text(2)), _row(3, _text(3))]
    assert Counter(_run(spark, folder, tmp_path, stages.cut_repeated_passages, rows)) == Counter(expected)


def test_source_mix(spark, folder, tmp_path):
    rows = [_row(i // 2, _text(i, 50), "ab"[i % 2]) for i in range(400)]        # two rows for each id
    rows += [_row(None, _text(k, 50), None) for k in range(900, 1000)] + [_row(-1, None), _row(-2, " ", "b")]
    mixed = _run(spark, folder, tmp_path, stages.mix_to_targets, rows)
    assert set(mixed) <= set(rows[:-2]) and max(Counter(mixed).values()) == 2
    # 25,000 words; the weights 5, 2 and 1 share 37,500, and no source is read more than twice.
    share = {source: n / len(mixed) for source, n in Counter(row[2] for row in mixed).items()}
    assert len(mixed) == pytest.approx(750, abs=3)
    assert share == pytest.approx({"a": 400 / 750, "b": 700 / 3 / 750, None: 350 / 3 / 750}, abs=0.01)
    for at in range(0, len(mixed) - 100, 50):                   # every stretch is close to the shares of the whole
        stretch = Counter(row[2] for row in mixed[at:at + 100])
        assert all(abs(stretch[source] - 100 * share[source]) <= 6 for source in share)
