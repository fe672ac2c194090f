"""Record operators: upsert laws, validation reasons and de-duplication."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortmine.operators.records import check_lines, dedupe_lines, merge_latest
from cohortmine.plans.intake import events_with_arrival
from cohortmine.sources.tables import registry_lines
from tests.conftest import assert_same_rows


def deliveries(spark, root):
    events = events_with_arrival(registry_lines(spark, root))
    release = F.regexp_extract("source_path", r"release_([0-9]+)/", 1)
    return [events.filter(release == r) for r in ("1", "2", "3", "4")], events


def test_merge_is_order_independent_and_idempotent(spark, odd_dir):
    parts, everything = deliveries(spark, odd_dir)
    empty = everything.limit(0)
    at_once = merge_latest(empty, everything).collect()
    forward = empty
    for part in parts:
        forward = merge_latest(forward, part)
    assert_same_rows(forward, at_once)
    backward = empty
    for part in reversed(parts):
        backward = merge_latest(backward, part)
    assert_same_rows(backward, at_once)
    twice = merge_latest(merge_latest(empty, parts[0]), parts[0])
    assert_same_rows(twice, merge_latest(empty, parts[0]).collect())


def test_validation_reasons_on_made_up_lines(spark):
    # Made-up registry lines, each broken in one or more known ways.
    good = "00000001" + " " * 15 + "1" + "050" + " " * 7 + "01" + "03" + "2001" \
        + " " * 181 + "3" + " " * 5 + "001" + " " + "5" + " " * 6
    assert len(good) == 240
    blank_id = " " * 8 + good[8:]
    bad_id = "0000A001" + good[8:]
    bad_status = good[:223] + "7" + good[224:]
    unknown = good[:229] + "777" + good[232:]
    short = good[:100]
    rows = [(good, "f", 1), (blank_id, "f", 2), (bad_id, "f", 3), (bad_status, "f", 4),
            (unknown, "f", 5), (short, "f", 6)]
    lines = spark.createDataFrame(rows, "value string, source_path string, line_number bigint")
    lookup = spark.createDataFrame([(1, "Breast")], "code int, description string")
    got = sorted((r.line_number, reason) for r in check_lines(lines, lookup).collect()
                 for reason in r.reasons)
    assert got == [(2, "blank_id"), (3, "bad_id"), (4, "bad_status"), (5, "unknown_code"),
                   (6, "bad_number"), (6, "bad_status"), (6, "short")]


def test_dedupe_keeps_the_first_received_copy(spark):
    rows = [("x", "b", 2, "2021-01-02"), ("x", "a", 9, "2021-01-02"), ("x", "c", 1, "2021-01-03"),
            ("y", "c", 4, "2020-05-05")]
    lines = (spark.createDataFrame(rows, "value string, source_path string, line_number bigint, t string")
             .select("value", "source_path", "line_number",
                     F.to_timestamp("t").alias("received_at")))
    got = {r.value: (r.source_path, r.line_number, r.copies) for r in dedupe_lines(lines).collect()}
    assert got == {"x": ("a", 9, 3), "y": ("c", 4, 1)}


def test_gap_summary_agrees_with_the_spacing_filter(spark, odd_dir):
    from cohortmine.plans import histories

    spaced = {r.entity_id: r.n_events
              for r in histories.run_filter_spaced_histories(spark, odd_dir).collect()}
    summary = histories.run_history_gap_summary(spark, odd_dir).collect()
    clean = {r.entity_id: r.n_events for r in summary
             if r.unspaced_pairs == 0 and r.null_pairs == 0}
    assert clean == spaced
    assert all(r.spaced_pairs + r.unspaced_pairs + r.null_pairs == r.pairs for r in summary)
