"""Approximate reports against exact answers computed by brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortmine.operators.stats import approx_distinct, approx_quantiles
from cohortmine.plans import profiles
from cohortmine.plans.cohort import coded_events
from cohortmine.sources.tables import registry_lines, site_codes


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_distinct_patients_within_five_percent(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r.category: r.patients
           for r in profiles.run_approx_distinct_patients_by_site(spark, root).collect()}
    events = coded_events(registry_lines(spark, root), site_codes(spark, root))
    exact = {r.category: r.n for r in
             events.groupBy("category").agg(F.countDistinct("entity_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for category, n in exact.items():
        assert abs(got[category] - n) <= 0.05 * n, category


def test_distinct_estimate_on_many_values(spark):
    df = spark.range(200_000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919).alias("v"))
    for row in approx_distinct(df, ["g"], "v", "n").collect():
        assert abs(row.n - 200_000 / 3) <= 0.05 * 200_000 / 3


def test_quartiles_are_observed_values_of_the_right_rank(spark):
    values = [5, 1, 4, 2, 3, None, 999, 2, 2]
    df = spark.createDataFrame([("g", v) for v in values], "k string, m int")
    row = approx_quantiles(df, ["k"], "m").first()
    known = sorted(v for v in values if v is not None)
    # The exact q-quantile is the k-th smallest with k = ceil(q * n).
    assert (row.rows, row.q25, row.q50, row.q75) == (9, known[1], known[3], known[5])
