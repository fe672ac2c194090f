"""Periodic runs against a plain search of every period; all texts are made up."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from cohortmine.llm import periodic_runs
from cohortmine.llm.periodic_runs import Extensions, collapse_runs, describe_runs, find_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                found.setdefault((start, end - start), q)
            start = end - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def made_up_sequences() -> list[list[int]]:
    rng = random.Random(2)
    out = [[], [1], [1] * 5, [1] * 6, [1] * 300, [1, 2] * 4, [1, 2] * 3 + [1], list(range(50))]
    for _ in range(300):
        words = []
        for _ in range(rng.randint(1, 6)):
            phrase = rng.choices(range(rng.choice([2, 3, 50])), k=rng.randint(1, 25))
            words += phrase * rng.choice([1, 1, 3, 4, 5, 9]) + phrase[:rng.randint(0, len(phrase))]
        out.append(words)
    return out


@pytest.mark.parametrize("pairs", [periodic_runs.PAIRS, 50])
def test_runs_match_a_plain_search(monkeypatch, pairs):
    monkeypatch.setattr(periodic_runs, "PAIRS", pairs)
    texts = made_up_sequences()
    words = np.array([w for t in texts for w in t], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    found = find_runs(words, np.array([len(t) for t in texts]))
    want = [(k, *run) for k, t in enumerate(texts) for run in plain_runs(t)]
    assert len(want) > 300
    assert [tuple(map(int, row)) for row in found] == want


def test_extensions_match_a_plain_count():
    rng = np.random.default_rng(1)
    for items in (np.repeat(3, 200), rng.integers(0, 2, 300), np.tile(rng.integers(0, 5, 40), 8)):
        items = np.append(items, 99).astype(np.uint64)
        i, j = np.array([(i, j) for i in range(0, len(items), 3) for j in range(len(items))
                         if i != j]).T
        found = Extensions(items)(i, j)
        for a, b, n in zip(i, j, found):
            top = len(items) - max(a, b)
            equal = items[a:a + top] == items[b:b + top]
            assert n == (top if equal.all() else equal.argmin())


def test_texts_collapse_to_one_period(spark):
    texts = [None, "", " \n", "a b", "ha ha  ha\nha ha ha ho", "so " + "buy it now " * 5 + "buy ok",
             "x" * 100_000, "é 🙂 " * 20_000, "a A a A a A a A"]
    table = spark.createDataFrame([(k, t, 7, "old") for k, t in enumerate(texts + texts)],
                                  "doc_id int, text string, length int, runs string").repartition(3)
    rows = collapse_runs(table).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        words = (texts[row["doc_id"] % len(texts)] or "").split()
        runs = plain_runs(words[:200])
        if len(words) <= 200:
            assert [tuple(r) for r in row["runs"]] == runs
        assert row["length"] == 7
    by_id = {r["doc_id"]: r["collapsed"] for r in rows}
    assert by_id[4] == "ha ho" and by_id[5] == "so buy it now ok" and by_id[7] == "é 🙂"
    assert by_id[0] == by_id[1] == by_id[2] == "" and by_id[8] == "a A"


def test_the_leading_run_repeats_most(spark):
    text = "p " + "a b " * 4 + "c " + "d e f " * 5 + "g h i " * 5 + "z"
    row = describe_runs(spark.createDataFrame([(3, text), (4, None)], "doc_id long, text string")
                        ).orderBy("doc_id").collect()
    runs = plain_runs(text.split())
    lead = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]))
    assert tuple(row[0])[1:6] == (len(runs), *lead, 1000 * lead[1] // lead[2])
    lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
    assert row[0]["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(row[1]) == (4, 0, None, None, None, None, empty, empty)
