"""The mix and its schedule against a plain version, on made-up sources."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from cohortmine.llm import mixing


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    names = ["a"] * 60 + ["b"] * 30 + ["c"] * 9 + [None]
    texts = [(k, "w " * rng.choice([1, 7, 40, 300]), rng.choice(names)) for k in range(600)]
    # A long text, repeated rows, rows without an id, and texts without words.
    return texts + [(700, "w " * 20_000, "b"), texts[0], texts[0], (None, "w w", "a"),
                    (None, "w w", "a"), (701, None, "a"), (702, " \n", None), (703, "", "d")]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame([(*r, 1) for r in rows],
                                 "doc_id long, text string, source string, row int").repartition(3)


def plain_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    full, left, open_ = {}, float(sum(sizes.values())), set(names)
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if share[s] > most * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]
            open_.remove(s)


def test_slots_hold_the_documents_they_should(table, rows):
    mix, docs = (x.collect() for x in mixing.schedule_mix(table))
    sizes = {r["row"]: r["size"] for r in docs}
    assert len(sizes) == len(rows)
    by_slot, covered = defaultdict(list), defaultdict(list)
    for part in mix:
        by_slot[part["slot"]].append(part)
        covered[part["row"]].append((part["slot"], part["first"], part["words"]))
    block = max(sum(p["words"] for p in parts) for parts in by_slot.values())
    assert all(len({p["source"] for p in parts}) == 1 for parts in by_slot.values())
    # Slots are full, but for the last one of a source.
    assert sum(sum(p["words"] for p in parts) < block for parts in by_slot.values()) <= 8
    for row, parts in covered.items():
        # Pass after pass, a document's words come in order and without a gap.
        at = 0
        for _, first, words in sorted(parts):
            assert first == at and words > 0
            at = (at + words) % sizes[row]
        assert sum(w for _, _, w in parts) <= 3 * sizes[row]
    # Any long stretch has each source near its share.
    total = sum(p["words"] for p in mix)
    share = Counter()
    for part in mix:
        share[part["source"]] += part["words"] / total
    slots = sorted(by_slot)
    for k in range(0, len(slots) - 500, 500):
        stretch = Counter()
        for slot in slots[k:k + 500]:
            stretch[by_slot[slot][0]["source"]] += 1 / 500
        assert all(stretch[s] == pytest.approx(share[s], abs=0.02) for s in share)


def test_taken_words_match_a_plain_mix(table, rows):
    found = mixing.mix_sources(table).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = plain_targets(sizes)
    source = {r[0]: r[2] for r in rows}
    taken = Counter()
    for r in found:
        name = source[r["doc_id"]] if r["doc_id"] is not None else "a"
        assert r["source_size"] == sizes[name]
        assert r["target"] == pytest.approx(targets[name])
        assert 0 <= r["taken"] <= 3 * r["size"]
        assert (r["first_slot"] is None) == (r["taken"] == 0)
        taken[name] += r["taken"]
    assert all(taken[s] == pytest.approx(t, abs=200) for s, t in targets.items())
    again = mixing.mix_sources(table.repartition(7)).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, found), key=str)
