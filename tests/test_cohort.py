"""The cohort and the flagship rules against their reference SQL."""

from __future__ import annotations

import pytest

from cohortmine.plans import cohort as plan
from cohortmine.plans.reference_sql import load_sql
from cohortmine.sources.tables import registry_lines, site_codes
from tests.conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_registry_events_match_reference(spark, request, which):
    root = request.getfixturevalue(which)
    got = plan.registry_events(registry_lines(spark, root))
    assert_same_rows(got, duck_rows(root, load_sql("registry_events")))


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_build_cohort_matches_reference(spark, request, which):
    root = request.getfixturevalue(which)
    got = plan.build_cohort(registry_lines(spark, root), site_codes(spark, root))
    assert got.columns == ["entity_id", "segment", "n_events", "categories", "measures"]
    assert_same_rows(got, duck_rows(root, load_sql("build_cohort")))


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_cohort_plain_rules_match_reference(spark, request, which):
    root = request.getfixturevalue(which)
    got = plan.cohort_plain_rules(registry_lines(spark, root), site_codes(spark, root))
    assert got.columns == ["antecedent", "consequent", "confidence", "frequency"]
    assert_same_rows(got, duck_rows(root, load_sql("cohort_plain_rules")))
