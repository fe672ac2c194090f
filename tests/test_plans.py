"""Physical plan shapes: pruned scans, one shuffle per cohort, no Python, no cartesian joins."""

from __future__ import annotations

import re

import pytest

from cohortmine.plans import cohort as plan
from cohortmine.plans import plain, profiles
from cohortmine.sources.tables import registry_lines, site_codes

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas")
NESTED_LOOPS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_cohort_is_one_shuffle_after_a_pruned_scan(spark, small_dir, capsys):
    df = plan.build_cohort(registry_lines(spark, small_dir), site_codes(spark, small_dir))
    text = plan_text(df, capsys)
    shuffles = re.findall(r"\((\d+)\) Exchange\nInput[^\n]*\nArguments: hashpartitioning\(([a-z_]+)", text)
    assert [key for _, key in shuffles] == ["entity_id"]
    partial = re.search(r"\((\d+)\) WindowGroupLimit\nInput[^\n]*\nArguments: [^\n]*Partial", text)
    assert partial is not None
    # Nodes are numbered from the scan upwards: the partial limit runs before the shuffle.
    assert int(partial.group(1)) < int(shuffles[0][0])
    assert "ReadSchema: struct<value:string>" in text
    assert not any(op in text for op in PYTHON_OPERATORS + NESTED_LOOPS)


@pytest.mark.parametrize("job", [plan.run_cohort_plain_rules, profiles.run_profile_cohort_levels,
                                 plain.run_support_threshold_sweep, plain.run_predict_next_sites,
                                 plain.run_site_pair_lift])
def test_jobs_stay_in_the_jvm_without_nested_loops(spark, small_dir, capsys, job):
    text = plan_text(job(spark, small_dir), capsys)
    assert not any(op in text for op in PYTHON_OPERATORS + NESTED_LOOPS)
