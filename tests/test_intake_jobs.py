"""Intake jobs run as a whole: stored deliveries, quarantine, and text and CSV input.

All registry lines are made up for the tests.
"""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest

from cohortmine.__main__ import main
from cohortmine.plans import cohort, intake, plain
from cohortmine.session import _shared_root, output_path
from cohortmine.sources.tables import table_path
from tests.conftest import assert_same_rows
from tests.test_golden_registry import EVENTS, LOOKUP, render

LINES = "value string, source_path string, line_number bigint, received_at timestamp"


def line(entity: str, seq: int | None, code: int = 1) -> str:
    return render(entity, seq, code, 2000, 1, 50, "2", "3")


def deliver(spark, tables_dir: str, rows: list[tuple]) -> None:
    (spark.createDataFrame([(v, path, n, datetime.datetime(2020, 1, day))
                            for v, path, n, day in rows], LINES)
     .coalesce(1).write.mode("overwrite").parquet(table_path(tables_dir, "registry_lines")))


def test_deliveries_update_the_stored_events(spark, scratch):
    first = [(line("00000001", 1, 1), "a", 1, 1), (line("00000001", 2, 1), "a", 2, 1),
             (line(" " * 8, 1), "a", 3, 1), (line(" " * 8, 1), "a", 4, 1),
             (line(" " * 8, 1), "a", 4, 1)]
    second = [(line("00000001", 2, 5), "b", 1, 2), (line("00000002", 1, 3), "b", 2, 2),
              (line(" " * 8, 1), "a", 3, 1)]
    stored = tempfile.mkdtemp(dir=scratch)
    deliver(spark, stored, first)
    intake.run_merge_event_deliveries(spark, stored)
    deliver(spark, stored, second)
    got = intake.run_merge_event_deliveries(spark, stored).collect()
    assert sorted((r.entity_id, r.seq, r.code, r.source_path, r.line_number) for r in got) == [
        (" " * 8, 1, 1, "a", 3), (" " * 8, 1, 1, "a", 4),
        ("00000001", 1, 1, "a", 1), ("00000001", 2, 5, "b", 1), ("00000002", 1, 3, "b", 2)]
    assert_same_rows(intake.run_merge_event_deliveries(spark, stored), got)

    at_once = tempfile.mkdtemp(dir=scratch)
    deliver(spark, at_once, second + first)
    assert_same_rows(intake.run_merge_event_deliveries(spark, at_once), got)


def test_an_unfinished_merge_leaves_the_stored_events_whole(spark, scratch):
    stored = tempfile.mkdtemp(dir=scratch)
    deliver(spark, stored, [(line("00000001", 1), "a", 1, 1)])
    before = intake.run_merge_event_deliveries(spark, stored).collect()
    table = intake.events_table_path(spark, stored)
    # A write that was cut off: a folder with a broken file and no completion mark.
    half = f"{table.removeprefix('file:')}/v0000000002-broken"
    os.makedirs(half)
    with open(f"{half}/part-0.parquet", "wb") as file:
        file.write(b"PAR1")
    assert_same_rows(intake.run_merge_event_deliveries(spark, stored), before)


@pytest.fixture(scope="module")
def imported(spark, scratch):
    """The hand-made registry as text and CSV files, imported from the command line."""
    folder = tempfile.mkdtemp(dir=scratch)
    half = len(EVENTS) // 2
    for name, events in (("a", EVENTS[:half]), ("b", EVENTS[half:])):
        with open(f"{folder}/{name}.TXT", "w", encoding="utf-8") as file:
            file.writelines(render(*event) + "\n" for event in events)
    with open(f"{folder}/codes.csv", "w", encoding="utf-8") as file:
        file.write("Code,Description\n" + "".join(f"{c},{label}\n" for c, label in LOOKUP))
    with open(f"{folder}/wide.csv", "w", encoding="utf-8") as file:
        file.write("Patient_ID,Sex,Level_1,Level_2,Level_3,Level_4,Age_1,Age_2,Age_3,Age_4\n"
                   "00000001,2,Breast,Lung,,,50,51,NA,\n")
    assert main(["import", f"{folder}/tables", "--lines", f"{folder}/a.TXT", f"{folder}/b.TXT",
                 "--lookup", f"{folder}/codes.csv", "--export", f"{folder}/wide.csv"]) == 0
    return f"{folder}/tables"


def test_text_and_csv_files_give_the_same_cohort(spark, scratch, imported):
    tables = tempfile.mkdtemp(dir=scratch)
    deliver(spark, tables, [(render(*event), "a", n, 1) for n, event in enumerate(EVENTS)])
    (spark.createDataFrame(LOOKUP, "code int, description string")
     .write.parquet(table_path(tables, "site_codes")))
    want = cohort.run_build_cohort(spark, tables).collect()
    assert len(want) >= 5
    assert_same_rows(cohort.run_build_cohort(spark, imported), want)
    baskets = plain.run_frequent_itemsets_plain(spark, imported).collect()
    assert ["Breast", "Lung"] in [sorted(row[0]) for row in baskets]


def test_clean_lines_pass_also_without_line_numbers(spark, imported):
    failures = intake.run_validate_registry_lines(spark, imported).collect()
    # One blank status, one unknown code, one blank month and one blank age.
    assert sorted(row.reason for row in failures) == [
        "bad_number", "bad_number", "bad_status", "unknown_code"]
    clean = spark.read.parquet(output_path(spark, "validated_lines"))
    bad = {render(*e) for e in EVENTS if None in e or e[2] == 99}
    assert sorted(r.value for r in clean.collect()) == sorted(
        render(*e) for e in EVENTS if render(*e) not in bad)


def test_predicted_sites_follow_from_the_rules(spark, imported):
    rules = cohort.run_cohort_plain_rules(spark, imported).collect()
    rows = plain.run_predict_next_sites(spark, imported).collect()
    assert any(row.predicted for row in rows)
    for row in rows:
        assert row.predicted == sorted({r.consequent[0] for r in rules
                                        if set(r.antecedent) <= set(row["items"])}
                                       - set(row["items"]))


def test_a_cluster_without_shared_storage_is_told_so():
    class Cluster:
        """A session of several machines that names no shared folder."""

        class conf:
            get = staticmethod(lambda key, default=None: default)

        class sparkContext:
            master = "spark://host:7077"
            getConf = staticmethod(dict)
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        _shared_root(Cluster)
