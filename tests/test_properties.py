"""Properties checked against brute force on generated inputs."""

from __future__ import annotations

import itertools
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortmine.operators.histories import build_cohort_from_events
from cohortmine.operators.mining import mine_patterns
from cohortmine.operators.sequences import sequential_patterns

ITEMS = ["A", "B", "C", "D", "E", "a", "B_1"]
SLOW = settings(max_examples=8, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture,
                                       HealthCheck.too_slow])


def brute_itemsets(baskets, min_support):
    baskets = [set(b) for b in baskets]
    n = len(baskets)
    need = math.ceil(min_support * n)
    counts = {}
    for b in baskets:
        for k in range(1, len(b) + 1):
            for s in itertools.combinations(sorted(b), k):
                counts[s] = counts.get(s, 0) + 1
    return {s: c for s, c in counts.items() if c >= need}


baskets_strategy = st.lists(st.lists(st.sampled_from(ITEMS), min_size=1, max_size=4),
                            min_size=1, max_size=40)


@SLOW
@given(baskets=baskets_strategy, min_support=st.sampled_from([0.000015, 0.1, 0.3]),
       min_confidence=st.sampled_from([0.001, 0.5]))
def test_itemsets_and_rules_match_brute_force(spark, baskets, min_support, min_confidence):
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    patterns = mine_patterns(df, min_support)
    got = {tuple(r.items): r.freq for r in patterns.itemsets.collect()}
    want = brute_itemsets(baskets, min_support)
    assert got == want
    rules = {(tuple(r.antecedent), r.consequent[0]): (r.confidence, r.frequency)
             for r in patterns.rules(min_confidence).collect()}
    expected = {}
    for s, f in want.items():
        if len(s) < 2:
            continue
        for c in s:
            a = tuple(x for x in s if x != c)
            conf = f / want[a]
            if conf >= min_confidence:
                expected[(a, c)] = (conf, f)
    assert rules.keys() == expected.keys()
    for k, (conf, f) in expected.items():
        assert math.isclose(rules[k][0], conf) and rules[k][1] == f
    higher = {tuple(r.items) for r in mine_patterns(df, min_support * 10).itemsets.collect()}
    assert higher <= set(got)


def is_subsequence(pattern, history):
    it = iter(history)
    return all(any(x == y for y in it) for x in pattern)


@SLOW
@given(histories=st.lists(st.lists(st.sampled_from(["A", "B", "C"]), min_size=1, max_size=4),
                          min_size=1, max_size=25))
def test_sequential_patterns_match_brute_force(spark, histories):
    df = spark.createDataFrame([(h,) for h in histories], "categories array<string>")
    got = {tuple(r.pattern): r.freq for r in sequential_patterns(df).collect()}
    candidates = {tuple(h[i] for i in idx)
                  for h in histories for k in range(1, len(h) + 1)
                  for idx in itertools.combinations(range(len(h)), k)}
    want = {p: sum(1 for h in histories if is_subsequence(p, h)) for p in candidates}
    assert got == want


event = st.tuples(st.sampled_from(["e1", "e2", "e3", "        "]),
                  st.one_of(st.none(), st.integers(0, 4)),
                  st.sampled_from(["Lung", "Colon"]),
                  st.one_of(st.none(), st.integers(1999, 2001)),
                  st.one_of(st.none(), st.integers(1, 12)),
                  st.one_of(st.none(), st.integers(40, 42)),
                  st.sampled_from(["1", "2"]))


def brute_cohort(events):
    by_entity = {}
    for e in events:
        by_entity.setdefault(e[0], []).append(e)
    keep = {}
    for key, evs in by_entity.items():
        if not 2 <= len(evs) <= 4:
            continue
        if any(e[1] is None or e[3] is None or e[4] is None for e in evs):
            continue
        evs = sorted(evs, key=lambda e: (e[1], e[3], e[4], e[2],
                                         -1 if e[5] is None else e[5], e[6]))
        if any(b[1] <= a[1] for a, b in zip(evs, evs[1:])):
            continue
        if any(abs((12 * b[3] + b[4]) - (12 * a[3] + a[4])) < 3 for a, b in zip(evs, evs[1:])):
            continue
        keep[key] = (evs[0][6], [e[2] for e in evs], [e[5] for e in evs])
    return keep


@SLOW
@given(events=st.lists(event, min_size=1, max_size=30))
def test_cohort_matches_brute_force(spark, events):
    df = spark.createDataFrame(events, "entity_id string, seq int, category string, year int, "
                                       "month int, measure int, segment string")
    got = {r.entity_id: (r.segment, list(r.categories), list(r.measures))
           for r in build_cohort_from_events(df).collect()}
    assert got == brute_cohort(events)


def brute_spacing(events, min_gap):
    by_entity = {}
    for e in events:
        by_entity.setdefault(e[0], []).append(e)

    def key(e):
        return tuple((v is not None, v if v is not None else 0)
                     for v in (e[1], e[3], e[4], e[2], e[5], e[6]))

    out = {}
    for entity, evs in by_entity.items():
        evs = sorted(evs, key=key)
        ok = True
        for a, b in zip(evs, evs[1:]):
            if None in (a[3], a[4], b[3], b[4]):
                ok = False
            elif abs((12 * b[3] + b[4]) - (12 * a[3] + a[4])) < min_gap:
                ok = False
        out[entity] = (len(evs), ok)
    return out


@SLOW
@given(events=st.lists(event, min_size=1, max_size=30), min_gap=st.sampled_from([0, 3, 12]))
def test_spacing_summary_matches_brute_force(spark, events, min_gap):
    from cohortmine.operators.histories import spacing_summary

    df = spark.createDataFrame(events, "entity_id string, seq int, category string, year int, "
                                       "month int, measure int, segment string")
    got = {r.entity_id: (r.n_events, r.spaced) for r in spacing_summary(df, min_gap).collect()}
    assert got == brute_spacing(events, min_gap)


def test_fpgrowth_method_gives_the_same_itemsets(spark, small_dir):
    from cohortmine.plans.cohort import build_cohort, plain_baskets
    from cohortmine.plans.tagged import tagged_baskets
    from cohortmine.sources.tables import registry_lines, site_codes

    cohort = build_cohort(registry_lines(spark, small_dir), site_codes(spark, small_dir))
    for baskets in (plain_baskets(cohort), tagged_baskets(cohort)):
        for support in (0.000015, 0.02):
            exact = mine_patterns(baskets, support)
            tree = mine_patterns(baskets, support, method="fpgrowth")
            assert ({(tuple(r.items), r.freq) for r in exact.itemsets.collect()}
                    == {(tuple(r.items), r.freq) for r in tree.itemsets.collect()})
            assert ({(tuple(r.antecedent), r.consequent[0], r.frequency)
                     for r in exact.rules().collect()}
                    == {(tuple(r.antecedent), r.consequent[0], r.frequency)
                        for r in tree.rules().collect()})


def test_cohort_ignores_row_order_and_partitioning(spark, odd_dir):
    from pyspark.sql import functions as F

    from cohortmine.plans.cohort import build_cohort
    from cohortmine.sources.tables import registry_lines, site_codes

    lines = registry_lines(spark, odd_dir)
    lookup = site_codes(spark, odd_dir)
    base = sorted(map(tuple, build_cohort(lines, lookup).collect()), key=str)
    shuffled = lines.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=5))
    assert sorted(map(tuple, build_cohort(shuffled, lookup).collect()), key=str) == base
    single = lines.coalesce(1)
    assert sorted(map(tuple, build_cohort(single, lookup).collect()), key=str) == base


@SLOW
@given(events=st.lists(event, min_size=1, max_size=30), min_gap=st.sampled_from([0, 3]))
def test_gap_summary_matches_brute_force(spark, events, min_gap):
    from cohortmine.operators.histories import gap_summary_per_entity

    df = spark.createDataFrame(events, "entity_id string, seq int, category string, year int, "
                                       "month int, measure int, segment string")
    got = {r.entity_id: (r.n_events, r.pairs, r.spaced_pairs, r.unspaced_pairs, r.null_pairs)
           for r in gap_summary_per_entity(df, min_gap).collect()}

    def key(e):
        return tuple((v is not None, v if v is not None else 0)
                     for v in (e[1], e[3], e[4], e[2], e[5], e[6]))

    want = {}
    by_entity = {}
    for e in events:
        by_entity.setdefault(e[0], []).append(e)
    for entity, evs in by_entity.items():
        if len(evs) < 2:
            continue
        evs = sorted(evs, key=key)
        spaced = unspaced = null = 0
        for a, b in zip(evs, evs[1:]):
            if None in (a[3], a[4], b[3], b[4]):
                null += 1
            elif abs((12 * b[3] + b[4]) - (12 * a[3] + a[4])) >= min_gap:
                spaced += 1
            else:
                unspaced += 1
        want[entity] = (len(evs), len(evs) - 1, spaced, unspaced, null)
    assert got == want
