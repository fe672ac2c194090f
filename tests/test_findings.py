"""Risks, tested rules, adjusted steps and the backtest against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from cohortmine.operators.significance import chance_of_overlap
from cohortmine.operators.transitions import adjusted_transitions
from cohortmine.plans import findings
from cohortmine.plans.reference_sql import load_sql
from tests.conftest import assert_same_rows, duck_rows

FOLDERS = ("small_dir", "odd_dir")


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request):
    return request.getfixturevalue(request.param)


def cohort_rows(root: str) -> list[tuple]:
    """entity_id, segment, n_events, categories, measures of the cohort."""
    return duck_rows(root, load_sql("build_cohort"))


def subsets(items, smallest=1):
    return [c for k in range(smallest, len(items) + 1) for c in combinations(sorted(items), k)]


def mined(baskets: list[set]) -> tuple[Counter, dict]:
    """Counts of all itemsets, and (antecedent, consequent) -> confidence of the rules."""
    counts = Counter(s for b in baskets for s in subsets(b))
    least = math.ceil(0.000015 * len(baskets))
    rules = {}
    for items, n in counts.items():
        for c in items if len(items) > 1 and n >= least else ():
            rest = tuple(x for x in items if x != c)
            if n / counts[rest] >= 0.001:
                rules[rest, c] = n / counts[rest]
    return counts, rules


def test_risk_of_a_further_tumour(spark, tables):
    times = defaultdict(dict)
    for row in duck_rows(tables, f"SELECT entity_id, 12 * year + month, category "
                                 f"FROM ({load_sql('coded_events')}) "
                                 f"WHERE entity_id <> '        ' AND month BETWEEN 1 AND 12 "
                                 f"AND year IS NOT NULL"):
        times[row[0]].setdefault(row[1], set()).add(row[2])
    groups = defaultdict(list)
    for months in times.values():
        start = min(months)
        later = [m for m in months if m >= start + 3]
        for site in months[start]:
            groups[site].append(((min(later) if later else max(months)) - start, bool(later)))
    want = []
    for site, followed in groups.items():
        for years in (1, 5, 10, 20):
            stay = 1.0
            for t in sorted({t for t, _ in followed if t <= 12 * years}):
                stay *= 1 - followed.count((t, True)) / sum(x >= t for x, _ in followed)
            want.append((site, years, len(followed),
                         sum(more and t <= 12 * years for t, more in followed), 1 - stay))
    assert_same_rows(findings.run_second_tumour_risk(spark, tables), want)


def test_patients_without_a_second_tumour_are_censored(spark):
    rows = [("1", "Lung", 2000, 1), ("1", "Lung", 2000, 1), ("1", "Colon", 2001, 1),
            ("2", "Lung", 2000, 1), ("2", "Skin", 2000, 3), ("3", "Lung", 1999, 12),
            ("3", "Skin", 1999, 12), ("4", "Lung", 2000, 99), ("5", "Lung", None, 1)]
    events = spark.createDataFrame(rows, "entity_id string, category string, year int, month int")
    found = findings.follow_entities(events).collect()
    assert {r["entity_id"]: (r["start"], r["months"], r["further"], sorted(r["category"]))
            for r in found} == {"1": (24001, 12, True, ["Lung"]), "2": (24001, 2, False, ["Lung"]),
                                "3": (24000, 0, False, ["Lung", "Skin"])}


def test_steps_against_sex_and_age(spark, tables):
    strata = defaultdict(Counter)
    for _, segment, _, sites, ages in cohort_rows(tables):
        for a, b, age in zip(sites, sites[1:], ages):
            strata[segment, None if age in (None, 999) else age // 10][a, b] += 1
    starts, ends = ({pair[k] for cells in strata.values() for pair in cells} for k in (0, 1))
    want = []
    for x in starts:
        for y in ends:
            observed, expected, together, apart = 0, 0.0, 0.0, 0.0
            for cells in strata.values():
                n, a = cells.total(), cells[x, y]
                row = sum(c for (f, _), c in cells.items() if f == x)
                column = sum(c for (_, t), c in cells.items() if t == y)
                observed += a
                expected += row * column / n
                together += a * (n - row - column + a) / n
                apart += (row - a) * (column - a) / n
            want.append((x, y, observed, expected, together / apart if apart else None))
    found = findings.run_adjusted_site_transitions(spark, tables)
    assert_same_rows(found, want, digits=7)


def test_hand_worked_odds_ratio(spark):
    # Stratum u: a-x 4, a-y 1, b-x 2, b-y 3; stratum v: only a-x; stratum NULL: b-y.
    rows = ([("u", "a", "x")] * 4 + [("u", "a", "y")] + [("u", "b", "x")] * 2
            + [("u", "b", "y")] * 3 + [("v", "a", "x")] * 5 + [(None, "b", "y")] * 2
            + [("v", "c", "x")])
    steps = spark.createDataFrame(rows, "sex string, from_site string, to_site string")
    assert_same_rows(adjusted_transitions(steps, ("sex",)), [
        ("a", "x", 9, 3.0 + 5.0, 6.0), ("a", "y", 1, 2.0, 1 / 6),
        ("b", "x", 2, 3.0, 1 / 6), ("b", "y", 5, 2.0 + 2.0, 6.0),
        ("c", "x", 1, 1.0, None), ("c", "y", 0, 0.0, None)])


def exact_tail(total, left, right, both) -> Fraction:
    ways = sum(math.comb(right, x) * math.comb(total - right, left - x)
               for x in range(both, min(left, right) + 1))
    return Fraction(ways, math.comb(total, left))


def test_overlap_chances_are_exact():
    for total in (1, 2, 7, 40):
        for left in range(total + 1):
            for right in range(0, total + 1, 3):
                for both in range(max(0, left + right - total), min(left, right) + 1):
                    want = float(exact_tail(total, left, right, both))
                    assert chance_of_overlap(total, left, right, both) == pytest.approx(want, rel=1e-11)
    for counts in ((5000, 900, 1700, 330), (5000, 900, 1700, 250), (30000, 2500, 40, 39)):
        assert chance_of_overlap(*counts) == pytest.approx(float(exact_tail(*counts)), rel=1e-11)
    # Half the chance lies at or above the mean, however many baskets there are.
    assert chance_of_overlap(4 * 10 ** 10, 10 ** 10, 10 ** 10, 25 * 10 ** 8) == pytest.approx(
        0.5, abs=1e-4)


def test_rule_significance(spark, tables):
    baskets = [set(row[3]) for row in cohort_rows(tables)]
    counts, rules = mined(baskets)
    p = {r: float(exact_tail(len(baskets), counts[r[0]], counts[r[1],],
                             counts[tuple(sorted((*r[0], r[1])))])) for r in rules}
    ordered = sorted(p.values())
    q, best = {}, math.inf
    for rank in range(len(ordered), 0, -1):
        best = min(best, ordered[rank - 1] * len(ordered) / rank)
        q[ordered[rank - 1]] = best
    found = findings.run_test_rule_significance(spark, tables).collect()
    assert len(found) == len(rules) > 100
    for row in found:
        rule = tuple(row["antecedent"]), row["consequent"][0]
        assert row["confidence"] == rules[rule]
        assert row["p_value"] == pytest.approx(p[rule], rel=1e-9)
        assert row["q_value"] == pytest.approx(q[p[rule]], rel=1e-6)
        assert row["redundant"] == any(
            rules.get((s, rule[1]), 0) >= rules[rule] for s in subsets(rule[0]) if s != rule[0])
    by_rule = {(tuple(r["antecedent"]), tuple(r["consequent"])): r["p_value"] for r in found}
    assert all(v == by_rule.get((c, a), v) for (a, c), v in by_rule.items())


def test_backtest_mines_each_year_from_earlier_ones(spark, tables):
    years = dict(duck_rows(tables, f"SELECT entity_id, max(year) FROM ({load_sql('coded_events')})"
                                   " GROUP BY entity_id"))
    patients = [(years[row[0]], row[3]) for row in cohort_rows(tables)]
    want = []
    for year in {y for y, _ in patients}:
        earlier = [set(sites) for y, sites in patients if y < year]
        counts, rules = mined(earlier)
        tested = rule_hits = baseline_hits = 0
        for sites in (s for y, s in patients if y == year):
            known, target = set(sites[:-1]), sites[-1]
            if target in known:
                continue
            tested += 1
            scores = defaultdict(float)
            for (left, right), confidence in rules.items():
                if right not in known and known.issuperset(left):
                    scores[right] = max(scores[right], confidence)
            common = {s[0]: n for s, n in counts.items() if len(s) == 1 and s[0] not in known}
            rule_hits += target in sorted(scores, key=lambda s: (-scores[s], s))[:3]
            baseline_hits += target in sorted(common, key=lambda s: (-common[s], s))[:3]
        want.append((year, len(earlier), tested, rule_hits, baseline_hits))
    assert_same_rows(findings.run_backtest_next_sites(spark, tables), want)
