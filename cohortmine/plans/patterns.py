"""Ordered views of cohort histories: subsequences, transitions and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortmine.operators.histories import cohort_histories
from cohortmine.operators.mining import DEFAULT_MIN_SUPPORT
from cohortmine.operators.sequences import (
    sequential_patterns,
    site_pair_gaps,
    step_gaps,
    transitions,
)
from cohortmine.plans.cohort import build_cohort, coded_events
from cohortmine.sources.tables import registry_lines, site_codes


def run_sequential_site_patterns(spark: SparkSession, tables_dir: str,
                                 min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Ordered site sequences contained in enough cohort histories."""
    cohort = build_cohort(registry_lines(spark, tables_dir), site_codes(spark, tables_dir))
    return sequential_patterns(cohort, "categories", min_support)


def run_position_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often one site follows another at each step of cohort histories."""
    cohort = build_cohort(registry_lines(spark, tables_dir), site_codes(spark, tables_dir))
    return transitions(cohort, "categories")


def run_gap_months_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months between consecutive cohort diagnoses, summarised per step."""
    events = coded_events(registry_lines(spark, tables_dir), site_codes(spark, tables_dir))
    return step_gaps(cohort_histories(events), "history")


def run_transition_gap_by_site_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months between consecutive cohort diagnoses per (from site, to site) pair."""
    events = coded_events(registry_lines(spark, tables_dir), site_codes(spark, tables_dir))
    return site_pair_gaps(cohort_histories(events), "history")
