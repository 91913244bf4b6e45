"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import random
import re

import numpy as np

from postmend.llm import periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _every_run(words) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            shorter = any(words[start:start + length - p] == words[start + p:start + length] for p in range(1, period))
            if length >= max(6, 4 * period) and not shorter:
                found.append((start, length, period))
            at += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_random_words_equal_a_full_search():
    rng = random.Random(5)
    seen = 0
    for _ in range(1000):
        words = rng.choices(range(rng.choice([1, 2, 3, 6])), k=rng.randint(0, 70))
        if words and rng.random() < 0.5:
            start, period = rng.randrange(len(words)), rng.randint(1, 15)
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
        expected = _every_run(words)
        assert [tuple(run) for run in periodic_runs.find_runs(np.array(words, np.int64)).tolist()] == expected
        seen += len(expected)
    assert seen > 300


def test_wavelet_tree_counts_and_picks():
    rng = np.random.default_rng(2)
    values = rng.permutation(300)
    tree = periodic_runs.WaveletTree(values)
    low = rng.integers(0, 299, 200)
    high = rng.integers(low + 1, 301)
    bound = rng.integers(0, 301, 200)
    number = rng.integers(0, high - low)
    assert tree.smaller(low, high, bound).tolist() == [int((values[a:b] < c).sum()) for a, b, c in zip(low, high, bound, strict=True)]
    assert tree.pick(low, high, number).tolist() == [int(np.sort(values[a:b])[c]) for a, b, c in zip(low, high, number, strict=True)]


def test_documents(spark, monkeypatch):
    # Texts made up for the test, in several passes and with repeated rows and ids.
    texts = [None, "", " \t\n", "a", "a " * 9, "é 漢 x\n" * 5 + "end", "b a b a b a b a b c c c c c c", "a b c " * 4000, "x" * 5000, "go " * 6 + "on " * 6]
    rows = [(i % 12 or None, text, "r", 1) for i, text in enumerate(texts * 2)]
    monkeypatch.setattr(periodic_runs, "BYTES_PER_PASS", 40)
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int").coalesce(1)  # names the operator uses
    got = periodic_runs.periodic_runs(docs).collect()
    assert len(got) == len(rows)
    for (doc_id, text, *_), row in zip(rows, got, strict=True):
        words = WORD.findall(text or "")
        runs = _every_run(words) if len(words) < 1000 else [(0, 12000, 3)]
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert (row.doc_id, row.n_words, [tuple(run) for run in row.runs]) == (doc_id, len(words), runs)
        assert row.collapsed == " ".join(word for k, word in enumerate(words) if k not in gone)
    assert periodic_runs.periodic_runs(docs.limit(0)).collect() == []
