"""Every document operator against a plain computation, on rows made up for the tests.

The rows include null, empty and blank texts, ties, exact and near copies, a
repeated row and columns whose names the operators use themselves.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from postmend.llm import (
    byte_bpe, exact_topk, license_scan, mixing, near_duplicates, quality_rules, repeated_passages, sharding, suffix_blocks, url_filter,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    rng = random.Random(7)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "né", "Ru") for b in ("ta", "so", "x", "漢")]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(30, 200))) for _ in range(30)]
    passage = " ".join(rng.choices(words, k=60))
    texts += [texts[0], texts[0] + " end", f"{texts[3]} {passage} {texts[4]}", f"{passage}\n{texts[5]}", f"{passage} {passage}"]
    texts += [None, "", " \t\n", "one", "one", "ka " * 300, "A b C", "a B c", texts[1].upper(), "x" * 5000]
    return texts


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None, str | None]]:
    return [(i, text, [None, "a", "b", "Z"][i % 4]) for i, text in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents") / "t")
    extra = [(*row, 1, "x", 2) for row in rows]  # columns with names that the operators use
    spark.createDataFrame(extra, "doc_id long, text string, source string, bucket int, hub string, size long").repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def _words(text):
    return WORD.findall(text or "")


def test_repeated_passages(docs, rows):
    starts = Counter(tuple(w[i:i + 35]) for _, t, _ in rows for w in [_words(t)] for i in range(len(w) - 34))
    expected = {}
    for doc_id, text, _ in rows:
        words = _words(text)
        gone = {k for i in range(len(words) - 34) if starts[tuple(words[i:i + 35])] > 1 for k in range(i, i + 35)}
        expected[doc_id] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeated_passages.remove_repeats(docs).collect()}
    assert got == expected and sum(e[1] for e in expected.values()) > 0


def test_earlier_strings(docs, rows):
    seen, expected = set(), {}
    for doc_id, text, _ in rows:
        data = (text or "").encode()
        strings = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {k for i, s in enumerate(strings) if s in seen for k in range(i, i + 50)}
        seen.update(strings)
        expected[doc_id] = (len(data), len(gone), sum(k - 1 not in gone for k in gone), bytes(b for k, b in enumerate(data) if k not in gone))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_blocks.remove_earlier_strings(docs).collect()}
    assert got == expected


def test_earlier_strings_around_a_frequent_phrase(spark, tmp_path, monkeypatch):
    """A phrase in ever new surroundings, among them some that repeat, equals a plain search; ids may be negative."""
    monkeypatch.setattr(suffix_blocks, "LEAST_FREQUENT", 5)
    monkeypatch.setattr(suffix_blocks, "PIECES_PER_BATCH", 60)
    rng = random.Random(5)
    phrase = "all the usual conditions of sale apply"
    near = ["".join(rng.choices("abcdefgh ", k=40)) for _ in range(12)]
    texts = [(i - 3, f"{rng.choice(near)}{phrase}{rng.choice(near)}{'-' * rng.choice([0, 70, 5000])}{i % 40}") for i in range(150)]
    path = str(tmp_path / "t")
    spark.createDataFrame(texts, "doc_id long, text string").repartition(4).write.parquet(path)
    seen, expected = set(), {}
    for doc_id, text in texts:
        strings = [text[i:i + 50] for i in range(len(text) - 49)]
        gone = {k for i, s in enumerate(strings) if s in seen for k in range(i, i + 50)}
        seen.update(strings)
        expected[doc_id] = "".join(c for k, c in enumerate(text) if k not in gone)
    got = {r.doc_id: bytes(r.kept).decode() for r in suffix_blocks.remove_earlier_strings(spark.read.parquet(path)).collect()}
    assert got == expected


def test_cover_ranks_decide_long_ties():
    """Suffixes that differ only in the middle of their first 50 bytes are told apart."""
    rng = np.random.default_rng(3)
    same = b"0123456789abcdefghijklmnopqrstuvwxyz" * 4
    pieces = []
    for k in range(400):
        piece = bytearray(same[k % 7:k % 7 + 50 + k % 31])
        piece[rng.integers(12, 38)] = rng.integers(0, 3)
        pieces.append(bytes(piece))
    text = np.frombuffer(b"".join(pieces), np.uint8)
    starts, ids, at = [], [], 0
    for k, piece in enumerate(pieces):
        starts += range(at, at + len(piece) - 49)
        ids += [k % 90] * (len(piece) - 49)
        at += len(piece)
    suffixes = [text[s:s + 50].tobytes() for s in starts]
    expected: dict[bytes, int] = {}
    for suffix, owner in zip(suffixes, ids, strict=True):
        expected[suffix] = min(owner, expected.get(suffix, owner))
    got = suffix_blocks.earliest_partners(text, np.array(starts), np.array(ids))
    assert got.tolist() == [expected[suffix] for suffix in suffixes]


def test_near_duplicates(docs, rows):
    lower = {c: c + 32 for c in range(65, 91)}
    sets, group = {}, {}
    for doc_id, text, _ in rows:
        words = _words((text or "").translate(lower))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        group[doc_id] = doc_id
    for _ in rows:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def test_quality_statistics_and_learned_rules(spark, docs, rows):
    got = {r.doc_id: r for r in quality_rules.text_statistics(docs).collect()}
    for doc_id, text, _ in rows:
        words = _words(text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        assert (got[doc_id].n_words, got[doc_id].n_repeat_words) == (len(words), len(covered))
    # Labelled statistics made up for the test: bad documents hold many symbols.
    statistics = spark.createDataFrame(
        [(i, 100, 500, 80 if i % 4 == 0 else i % 3, 0, 0) for i in range(400)], ["doc_id", *quality_rules.COUNTS])
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(400)], "doc_id long, quality int")
    rules = quality_rules.learn_rules(statistics, labels)
    kept = {r.doc_id for r in quality_rules.judge(statistics, rules).where("kept").collect()}
    assert kept == {i for i in range(400) if i % 4}
    assert quality_rules.learn_rules(statistics, labels.limit(0)) == []


def test_sharding_moves_rows_only_into_the_new_shard(docs, rows):
    got = sharding.assign_shards(docs, sharding.even_tree(8), sharding.even_tree(8, grown_by=1)).collect()
    assert len(got) == len(rows) and all(r.grown_shard in (r.shard, 8) for r in got)
    for shard in range(8):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_mix_meets_its_targets(docs, rows):
    got = mixing.words_taken(*mixing.mix_sources(docs)).collect()
    size = Counter()
    for _, text, source in rows:
        size[source] += len(_words(text))
    weight = dict(zip(["Z", "a", "b", None], (5, 2, 1, 5), strict=True))
    target, left = {}, 1.5 * sum(size.values())
    while True:
        free = [s for s in weight if s not in target]
        level = left / sum(weight[s] for s in free)
        full = [s for s in free if level * weight[s] > 2 * size[s]]
        if not full:
            target |= {s: level * weight[s] for s in free}
            break
        target |= {s: 2.0 * size[s] for s in full}
        left -= sum(2.0 * size[s] for s in full)
    source_of = {doc_id: source for doc_id, _, source in rows}
    taken = Counter()
    for r in got:
        assert r.target == pytest.approx(target[source_of[r.doc_id]]) and r.taken <= 2 * r.size
        taken[source_of[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)


def test_url_verdicts(spark):
    urls = {  # addresses made up for the test
        "http://A.Example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.com/fr/casino": ("example.com", "/fr/casino", "com/fr/", "allow"),
        "http://casino-win.example.net/a": ("casino-win.example.net", "/a", None, "block"),
        "http://free.example.net/bets": ("free.example.net", "/bets", None, "block"),
        "http://free.example.net/free/loan-casings": ("free.example.net", "/free/loan-casings", None, "block"),
        "http://free.example.net/free/winter": ("free.example.net", "/free/winter", None, "allow"),
        "no address": ("", "", None, "allow"), None: ("", "", None, "allow"), "x://org": ("org", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert list(map(got.get, range(len(urls)))) == list(urls.values())


def test_url_topics(spark):
    # Addresses made up for the test.
    unwanted = ["spam-farm", "buy-backlinks", "adult-x", "camgirls", "sportsbook", "online-poker", "cialis", "no-prescription", "keygen", "ransomware",
                "bestcasinos", "buyviagra", "pornhub", "win-a-prize", "ransomware-protection-keygen"]
    clean = ["farm", "anti-spam", "adult-education", "essex", "alphabet", "pharmacy", "virus-research", "specialist", "x",
             "spam-scam-awareness", "pornic", "malware-removal", "bets-and-betting"]
    pages = spark.createDataFrame([(name, f"http://www.{name}.example.net/a") for name in unwanted + clean], "page_id string, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages).collect()}
    assert got == dict.fromkeys(unwanted, "block") | dict.fromkeys(clean, "allow")


def test_url_terms_equal_a_search_for_each(spark):
    rng = random.Random(5)
    pieces = [*(t.text for t in url_filter.TERMS), "news", "a", "7", "é"]
    urls = ["".join(rng.choice(pieces) + rng.choice(["", "-", "/", "."]) for _ in range(rng.randint(1, 4))) for _ in range(3000)]

    def blocked(url):
        found = []
        for term in url_filter.TERMS:
            whole = rf"(?<![^\W_]){re.escape(term.text)}(?![^\W_])"
            pattern = whole if term.place == "word" else rf"(?<![^\W_]){re.escape(term.text)}|{re.escape(term.text)}(?![^\W_])"
            found += [(at, at + len(term.text), term) for at in range(len(url)) if re.compile(pattern).match(url, at)]
        harmless = [(start, end) for start, end, term in found if term.weight == "harmless"]
        counted = {(t.weight, t.family) for start, end, t in found
                   if t.weight != "harmless" and not any(s <= start and end <= e for s, e in harmless)}
        return len(counted) > 1 or any(weight == "strict" for weight, _ in counted)

    rows = [(i, url.upper(), "x") for i, url in enumerate(urls)]
    pages = spark.createDataFrame([*rows, *rows[:5]], "page_id long, url string, verdict string")
    got = [(r.page_id, r.verdict) for r in url_filter.judge_urls(pages).collect()]
    expected = [(i, "block" if blocked(url) else "allow") for i, url in enumerate(urls)]
    assert sorted(got) == sorted([*expected, *expected[:5]])
    assert url_filter.judge_urls(pages.limit(0)).collect() == []


def test_unknown_weights_are_refused():
    with pytest.raises(ValueError, match="line 2"):
        url_filter.read_terms("soft word win\nhard word lose")


def test_bpe_equals_merging_and_round_trips(spark, docs, rows):
    rank_file = byte_bpe.read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ranks = {token.encode("latin-1"): rank for token, rank in byte_bpe.Vocabulary(rank_file).ranks.items()}
    merging = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = docs.select("doc_id", byte_bpe.encode_column(spark, docs.text, rank_file).alias("ids"))
    got = {r.doc_id: r for r in ids.withColumn("back", byte_bpe.decode_column(spark, ids.ids, rank_file)).collect()}
    for doc_id, text, _ in rows:
        assert np.frombuffer(got[doc_id].ids, "<u4").tolist() == merging.encode_ordinary(text or "")
        assert hashlib.sha256(got[doc_id].back).digest() == hashlib.sha256((text or "").encode()).digest()


def test_top_matches_equal_a_full_scan(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(0, 0.2, 8).tolist() for i in range(300)} | {i: [0.5] * 8 for i in range(300, 340)}
    odd = [(400, None), (401, [None] * 8), (402, [float("nan")] * 8), (403, [float("inf")] * 8)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, v in vectors.items()}
    expected = [(q, n + 1, i, s) for q in whole if q % 50 == 0 for n, (s, i) in enumerate(
        sorted(((int(v @ whole[q]), i) for i, v in whole.items() if i != q), key=lambda x: (-x[0], x[1]))[:5])]
    assert sorted(map(tuple, exact_topk.top_matches(table).collect())) == expected


def test_license_notices(spark):
    texts = ["some words before, licensed under the Apache License, version 2.0 and after", "Released under the MIT license", "MIT", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.license, r.first_word) for r in license_scan.find_notices(docs).collect()}
    assert got == {(0, "Apache-2.0", 3), (1, "MIT", 0)}


MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED"""

GNU_HEADER = """ * This {} is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {} as published by the Free Software
 * Foundation; either version {} of the License, or (at your option) any later version."""


def test_license_texts_inside_documents(spark):
    texts = {
        MIT_TEXT: "MIT",
        "Licensed under the MIT License": "MIT",
        GNU_HEADER.format("program", "General Public License", "2"): "GPL-2.0-or-later",
        GNU_HEADER.format("program", "General Public License", "3"): "GPL-3.0-or-later",
        GNU_HEADER.format("library", "Lesser General Public License", "2.1"): "LGPL-2.1-or-later",
        GNU_HEADER.format("program", "Affero General Public License", "3"): "AGPL-3.0-or-later",
        "GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991\n\n Copyright (C) 1989, 1991": "GPL-2.0-only",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": "ISC",
        "Creative Commons Legal Code\n\nCC0 1.0 Universal": "CC0-1.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
    }
    around = "ka lo mi ta so " * 60
    docs = spark.createDataFrame([(i, f"{around}{text}\n{around}") for i, text in enumerate(texts)], "doc_id long, text string")
    got = sorted((r.doc_id, r.license) for r in license_scan.find_notices(docs).collect())
    assert got == list(enumerate(texts.values()))


def test_license_windows_equal_a_full_scan(spark):
    rng = random.Random(9)
    notices = {"A": ["one two three four five six seven eight nine ten"], "B": ["red green blue cyan pink grey"], "C": ["stop here"]}
    words = " ".join(w for several in notices.values() for w in several).split()
    texts = []
    for _ in range(150):  # some words of each notice changed, so that it is held in part
        pieces = [" ".join(w if rng.random() < 0.96 else rng.choice(words) for w in rng.choice(list(notices.values()))[0].split())
                  for _ in range(rng.randint(0, 4))]
        texts.append(" ".join(x for piece in pieces for x in (*rng.choices(words, k=rng.randint(0, 9)), piece)))

    def shingles(text, size):
        found = text.split()
        return [tuple(found[i:i + size]) for i in range(len(found) - size + 1)]

    expected = set()
    for doc_id, text in enumerate(texts):
        for name, (notice,) in notices.items():
            size = min(5, len(notice.split()))
            wanted, inside = shingles(notice, size), shingles(text, size)
            shares = [(len(set(wanted) & set(inside[i:i + len(wanted)])) / len(wanted), -i)
                      for i in range(max(1, len(inside) - len(wanted) + 1))]
            if max(shares)[0] >= 0.75:
                expected.add((doc_id, name, -max(shares)[1], max(shares)[0]))
    found = license_scan.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), notices)
    assert len(expected) > 100 and set(map(tuple, found.collect())) == expected


def test_license_notices_of_few_words(spark):
    texts = ["ka lo mi ta so x. All rights reserved.", "All Rights Reserved", "all rights are reserved", "SPDX-License-Identifier: MIT"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.license, r.first_word) for r in license_scan.find_notices(docs).collect()}
    assert got == {(0, "LicenseRef-All-Rights-Reserved", 6), (1, "LicenseRef-All-Rights-Reserved", 0), (3, "MIT", 0)}


def test_the_longer_notice_counts_where_two_overlap(spark):
    texts = {
        "under the GNU General Public License, version 3 or later": ["GPL-3.0-or-later"],
        "under the GNU General Public License, version 3": ["GPL-3.0-only"],
        "SPDX-License-Identifier: MIT-0": ["MIT-0"],
        "SPDX-License-Identifier: BSD-2-Clause-Patent": ["BSD-2-Clause-Patent"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
        "SPDX-License-Identifier: MIT-0 and elsewhere SPDX-License-Identifier: MIT": ["MIT", "MIT-0"],
    }
    docs = spark.createDataFrame([(i, f"ka lo {text} mi ta") for i, text in enumerate(texts)], "doc_id long, text string")
    got = sorted((r.doc_id, r.license) for r in license_scan.find_notices(docs).collect())
    assert got == [(i, name) for i, names in enumerate(texts.values()) for name in names]


def test_empty_tables_give_no_rows(docs):
    none = docs.limit(0)
    results = [
        repeated_passages.remove_repeats(none), suffix_blocks.remove_earlier_strings(none), near_duplicates.near_duplicate_groups(none),
        quality_rules.text_statistics(none), mixing.words_taken(*mixing.mix_sources(none)), license_scan.find_notices(none),
        sharding.assign_shards(none, sharding.even_tree(8), sharding.even_tree(9)),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_one_large_group_of_near_copies(spark):
    """Copies made up for the test: all resemble one text, but many pairs of them are not similar enough."""
    rng = random.Random(11)
    original = [f"w{k}" for k in range(120)]
    texts = []
    for _ in range(500):
        words = list(original)
        for _ in range(rng.choice([1, 3, 5, 8])):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10 ** 6)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    sets = [set(near_duplicates.shingle_set(text).tolist()) for text in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if group[a] != group[b] and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == dict(enumerate(group)) and 1 < len(set(group)) < 400


def test_large_and_short_vectors_take_part(spark):
    rng = np.random.default_rng(6)
    vectors = {i: np.float32(rng.normal(0, 0.2, 4)).tolist() for i in range(120)}
    vectors |= {150: [20000.0] * 4, 200: [20000.5, -30000.0, 0.0, 1.0], 201: [-20000.0] * 4, 250: [0.5, 0.25]}
    table = spark.createDataFrame([*vectors.items(), (300, [1e30] * 4)], "vec_id long, embedding array<float>")
    whole = {i: np.floor(np.array(v + [0.0] * (4 - len(v))) * 256).astype(int) for i, v in vectors.items()}
    expected = [(q, n + 1, i, s) for q in whole if q % 50 == 0 for n, (s, i) in enumerate(
        sorted(((int(v @ whole[q]), i) for i, v in whole.items() if i != q), key=lambda x: (-x[0], x[1]))[:5])]
    assert sorted(map(tuple, exact_topk.top_matches(table).collect())) == expected
