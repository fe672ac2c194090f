"""Streams over landing files equal the batch jobs, across a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortmine.plans import cohort as plan
from cohortmine.sources.tables import registry_lines, site_codes
from cohortmine.streaming.registry import (
    CohortUpkeep,
    arrival_counts,
    read_cohort_table,
    start_arrival_counts,
    start_cohort_upkeep,
    start_event_ingest,
)
from tests.conftest import assert_same_rows

PARTS = 4


def land(lines, landing: str, parts: range) -> None:
    """Append the given arrival quarters of ``lines`` to the landing folder."""
    order = Window.orderBy("received_at", "source_path", "line_number")
    ranked = lines.withColumn("__q", F.ntile(PARTS).over(order))
    for p in parts:
        (ranked.filter(F.col("__q") == p + 1).drop("__q").coalesce(1)
         .write.mode("append").parquet(landing))


@pytest.fixture()
def run_dir(scratch):
    return tempfile.mkdtemp(prefix="stream-", dir=scratch)


def two_phases(spark, root, run_dir, start):
    lines = registry_lines(spark, root)
    landing = os.path.join(run_dir, "landing")
    checkpoint = os.path.join(run_dir, "checkpoint")
    land(lines, landing, range(0, 2))
    start(landing, checkpoint).awaitTermination()
    land(lines, landing, range(2, PARTS))
    start(landing, checkpoint).awaitTermination()


def test_ingest_stream_equals_batch_ingest(spark, small_dir, run_dir):
    out = os.path.join(run_dir, "events")
    two_phases(spark, small_dir, run_dir, lambda landing, cp: start_event_ingest(
        spark, landing, out, cp, max_files_per_trigger=1))
    want = plan.registry_events(registry_lines(spark, small_dir)).collect()
    assert_same_rows(spark.read.parquet(out), want)


def test_arrival_counts_stream_equals_batch_counts(spark, small_dir, run_dir):
    out = os.path.join(run_dir, "counts")
    two_phases(spark, small_dir, run_dir, lambda landing, cp: start_arrival_counts(
        spark, landing, out, cp, max_files_per_trigger=1))
    want = arrival_counts(registry_lines(spark, small_dir)).collect()
    assert_same_rows(spark.read.parquet(out), want)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_cohort_upkeep_equals_batch_cohort_and_rules(spark, request, which, run_dir):
    root = request.getfixturevalue(which)
    lookup = site_codes(spark, root)
    cohort_dir = os.path.join(run_dir, "cohort")
    rules_dir = os.path.join(run_dir, "rules")
    two_phases(spark, root, run_dir, lambda landing, cp: start_cohort_upkeep(
        spark, landing, lookup, os.path.join(run_dir, "state"), cohort_dir, cp,
        rules_dir=rules_dir, fold_every=3, max_files_per_trigger=1))
    lines = registry_lines(spark, root)
    assert_same_rows(read_cohort_table(spark, cohort_dir),
                     plan.build_cohort(lines, lookup).collect())
    assert_same_rows(spark.read.parquet(rules_dir),
                     plan.cohort_plain_rules(lines, lookup).collect())


def test_batches_add_only_what_they_change_and_can_be_replayed(spark, small_dir, run_dir):
    lookup = site_codes(spark, small_dir)
    cohort_dir, state_dir, rules_dir = (os.path.join(run_dir, x)
                                        for x in ("cohort", "state", "rules"))
    upkeep = CohortUpkeep(lookup, state_dir, cohort_dir, rules_dir)
    lines = registry_lines(spark, small_dir)
    small = F.substring("value", 1, 8).endswith("7") & (F.col("line_number") % 2 == 0)
    upkeep(lines.filter(~small), 0)
    for _ in range(2):
        upkeep(lines.filter(small), 1)
    state = spark.read.parquet(state_dir)
    changed = plan.coded_events(lines.filter(small), lookup).select("entity_id").distinct()
    assert 0 < changed.count() == state.filter("batch = 1").count()
    assert_same_rows(read_cohort_table(spark, cohort_dir),
                     plan.build_cohort(lines, lookup).collect())
    assert_same_rows(spark.read.parquet(rules_dir),
                     plan.cohort_plain_rules(lines, lookup).collect())


def test_a_batch_reads_its_lines_once(spark, small_dir, run_dir):
    lines = registry_lines(spark, small_dir)
    read = spark.sparkContext.accumulator(0)

    def count(tables):
        for table in tables:
            read.add(table.num_rows)
            yield table

    upkeep = CohortUpkeep(site_codes(spark, small_dir), os.path.join(run_dir, "state"),
                          os.path.join(run_dir, "cohort"))
    upkeep(lines.mapInArrow(count, lines.schema), 0)
    assert read.value == lines.count()


def test_unreadable_state_stops_the_stream(spark, small_dir, run_dir):
    state_dir = os.path.join(run_dir, "state")
    os.makedirs(os.path.join(state_dir, "batch=0"))
    with open(os.path.join(state_dir, "batch=0", "part-0.parquet"), "w") as broken:
        broken.write("deliberately corrupted, made up for this test")
    upkeep = CohortUpkeep(site_codes(spark, small_dir), state_dir, os.path.join(run_dir, "cohort"))
    with pytest.raises(Exception, match="part-0.parquet"):
        upkeep(registry_lines(spark, small_dir), 1)
    assert not os.path.exists(os.path.join(run_dir, "cohort"))
