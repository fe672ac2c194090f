"""Hazard ratios and site profiles against the laws that define them, in plain numpy."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from cohortmine.operators.hazards import hazard_ratios
from cohortmine.operators.mixtures import fit_profiles
from cohortmine.plans import findings
from cohortmine.plans.cleaning import cleaned_cohort
from cohortmine.plans.reference_sql import load_sql
from cohortmine.session import output_path
from cohortmine.sources.tables import registry_lines, site_codes
from tests.conftest import duck_rows

FOLLOWED = "months int, further boolean, site array<string>, sex array<string>"


def penalised_slope(rows, traits, ratios) -> np.ndarray:
    """Slope of the penalised log partial likelihood; 0 only at its maximum.

    ``rows`` are (months, further, traits held).
    """
    b = np.log([ratios[t] for t in traits])
    x = np.array([[t in held for t in traits] for *_, held in rows], dtype=float)
    months, further = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=bool)
    weight = np.exp(x @ b)
    slope = x[further].sum(axis=0) - b
    for at in months[further]:
        risk = months >= at
        slope -= weight[risk] @ x[risk] / weight[risk].sum()
    return slope


@pytest.mark.parametrize("folder", ("small_dir", "odd_dir"))
def test_hazards_are_at_the_maximum(spark, request, folder):
    root = request.getfixturevalue(folder)
    patients = defaultdict(lambda: defaultdict(set))
    for name, year, month, site, sex, age in duck_rows(
            root, f"SELECT entity_id, year, month, category, segment, measure "
                  f"FROM ({load_sql('coded_events')}) WHERE entity_id <> '        ' "
                  f"AND month BETWEEN 1 AND 12 AND year IS NOT NULL"):
        band = "unknown" if age in (None, 999) else str(age // 10 * 10)
        patients[name][12 * year + month] |= {
            ("site", site), ("sex", sex), ("age", band), ("period", str(year // 10 * 10))}
    rows = []
    for months in patients.values():
        start = min(months)
        later = [m for m in months if m >= start + 3]
        rows.append(((min(later) if later else max(months)) - start, bool(later), months[start]))
    got = findings.run_second_tumour_hazards(spark, root).collect()
    counts = {(r.factor, r.value): (r.entities, r.further) for r in got}
    want = {t: (sum(t in held for *_, held in rows), sum(f and t in held for _, f, held in rows))
            for t in set().union(*(held for *_, held in rows))}
    assert counts == want and len(got) == len(want)
    ratios = {(r.factor, r.value): r.hazard_ratio for r in got}
    assert np.abs(penalised_slope(rows, sorted(ratios), ratios)).max() < 1e-6


def test_a_trait_of_early_events_raises_the_hazard(spark):
    rows = ([(k, True, ["Lung"], ["1"]) for k in range(1, 30)]
            + [(k, k % 5 == 0, ["Skin", "Skin"], ["1"]) for k in range(20, 60)]
            + [(70, False, ["Skin", "Lung"], [])])
    got = {r.value: r for r in hazard_ratios(spark.createDataFrame(rows, FOLLOWED),
                                             ("site", "sex")).collect()}
    assert (got["Skin"].entities, got["Lung"].entities, got["1"].entities) == (41, 30, 69)
    assert got["Lung"].hazard_ratio > 2 > 1 > got["Skin"].hazard_ratio
    held = [(m, f, {("site", s) for s in site} | {("sex", s) for s in sex})
            for m, f, site, sex in rows]
    ratios = {(r.factor, r.value): r.hazard_ratio for r in got.values()}
    assert np.abs(penalised_slope(held, sorted(ratios), ratios)).max() < 1e-6


def test_hazards_without_any_next_event(spark):
    rows = [(5, False, ["Lung"], ["1"]), (0, False, ["Skin"], ["2"])]
    got = hazard_ratios(spark.createDataFrame(rows, FOLLOWED), ("site", "sex")).collect()
    assert len(got) == 4 and {r.hazard_ratio for r in got} == {1.0}
    assert hazard_ratios(spark.createDataFrame([], FOLLOWED), ("site", "sex")).count() == 0


def memberships(x, shares, p):
    """Log-likelihood of the baskets and each one's probability of every profile."""
    joint = shares * np.prod(np.where(x[:, None, :] == 1, p, 1 - p), axis=2)
    return np.log(joint.sum(axis=1)).sum(), joint / joint.sum(axis=1, keepdims=True)


def best_of_many_fits(x, k, starts=40, steps=150) -> float:
    """Highest log-likelihood that fits from random memberships reach."""
    rng, best = np.random.default_rng(1), -np.inf
    for _ in range(starts):
        weight = rng.dirichlet(np.full(k, 0.3), len(x))
        for _ in range(steps):
            shares = weight.mean(axis=0)
            p = np.clip((weight.T @ x) / weight.sum(axis=0)[:, None], 1e-12, 1 - 1e-12)
            fit, weight = memberships(x, shares, p)
        best = max(best, fit)
    return best


def test_site_profiles_keep_the_laws_of_the_fit(spark, small_dir):
    got = findings.run_site_profiles(spark, small_dir).collect()
    cohort = cleaned_cohort(registry_lines(spark, small_dir), site_codes(spark, small_dir)).collect()
    items = sorted({c for r in cohort for c in r.categories})
    x = np.array([[c in r.categories for c in items] for r in cohort], dtype=float)
    assert len(got) == 5 * len(items)
    shares = np.array([next(r.share for r in got if r.profile == k) for k in range(1, 6)])
    cell = {(r.profile, r.category): r.probability for r in got}
    p = np.array([[cell[k, c] for c in items] for k in range(1, 6)])
    assert (shares > 0).all() and (np.diff(shares) <= 0).all() and abs(shares.sum() - 1) < 1e-9

    fit, weight = memberships(x, shares, p)
    assert np.abs(weight.mean(axis=0) - shares).max() < 0.001
    assert np.abs((weight.T @ x) / weight.sum(axis=0)[:, None] - p).max() < 0.001
    single, _ = memberships(x, np.ones(1), x.mean(axis=0)[None])
    assert fit - single >= 0.8 * (best_of_many_fits(x, 5) - single)

    members = {r.entity_id: r.profile for r in
               spark.read.parquet(output_path(spark, "site_profile_members")).collect()}
    assert len(members) == len(cohort)
    for row, chances in zip(cohort, weight):
        assert chances[members[row.entity_id] - 1] >= chances.max() - 1e-6


def test_profiles_of_separate_groups(spark):
    rows = [(["a", "b"],)] * 60 + [(["c", "d"],)] * 30 + [([],)] * 10
    fitted = fit_profiles(spark.createDataFrame(rows, "items array<string>"), k=3)
    assert fitted.items == ["a", "b", "c", "d"]
    assert np.abs(fitted.shares - [0.6, 0.3, 0.1]).max() < 0.01
    assert np.abs(fitted.probabilities - [[1, 1, 0, 0], [0, 0, 1, 1], [0, 0, 0, 0]]).max() < 0.01
    none = fit_profiles(spark.createDataFrame([], "items array<string>"), k=3)
    assert none.rows() == []
