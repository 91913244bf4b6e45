"""Vector codes against codebooks computed from all distances."""

from __future__ import annotations

import numpy as np
import pytest

from postmend.llm import vector_codes


@pytest.mark.parametrize("values", [3, 2000])
def test_search_finds_the_nearest_entry(values):
    rng = np.random.default_rng(values)                         # few values give many ties
    points = rng.integers(-values, values, (700, 5))
    entries = points[rng.integers(0, 700, 256)]
    found, distance = vector_codes.Codebook(entries).nearest(points)
    every = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (found == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def _expected(vectors: list[list[float]]):
    parts = np.floor(np.array(vectors) * 1024).astype(np.int64).reshape(len(vectors), 4, -1).transpose(1, 0, 2)
    books = parts[:, :256].copy()
    for round_ in range(5):
        every = ((parts[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        nearest = every.argmin(axis=2)
        for part, entry in {(p, e) for p in range(4) for e in nearest[p]} if round_ < 4 else ():
            books[part, entry] = parts[part][nearest[part] == entry].sum(axis=0) // (nearest[part] == entry).sum()
    return [bytes(code) for code in nearest.T.astype(np.uint8)], every.min(axis=2).sum(axis=0).tolist(), books


def test_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(8)
    vectors = np.float32(rng.normal(0, 0.3, (400, 8))).tolist() + [[0.25] * 8] * 60 + [[20000.0] * 8, [0.5, 0.0, 0.0, 0.0, -1.0, 0.0, 0.0, 0.0]]
    given = [list(v) for v in vectors]
    given[-1] = given[-1][:5]                                   # counts as filled up with zeros
    odd = [None, [0.1] * 7 + [None], [0.1] * 7 + [float("nan")], [float("-inf")] * 8]
    rows = [(i, v, [None, 1, 2][i % 3], "x") for i, v in enumerate(given)]
    rows += [(-1, v, 1, "x") for v in odd] + [(-2, [1e9] * 8, None, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string").repartition(3)
    compressed = vector_codes.compress(table)
    codes, errors, books = _expected(vectors)
    assert (compressed.codebooks == books).all()
    got = {r.vec_id: r for r in vector_codes.with_label_errors(compressed.rows).collect()}
    assert set(got) == {*range(len(vectors)), -2} and got[-2].code is None and got[-2].error is None
    for i, (code, error) in enumerate(zip(codes, errors, strict=True)):
        assert (bytes(got[i].code), got[i].error, got[i].label_error) == (code, error, sum(errors[i % 3::3]))


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5], 1), (1, [0.5], 1), (2, [], None)], "vec_id long, embedding array<float>, label int")
    got = vector_codes.compress(table)
    assert got.codebooks.shape == (4, 3, 1)
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in got.rows.collect()) == [(1, b"\0" * 4, 0)] * 2 + [(2, b"\2\0\0\0", 0)]
    none = vector_codes.compress(table.limit(0))
    assert vector_codes.with_label_errors(none.rows).collect() == [] and none.codebooks.size == 0
