"""The study from text and CSV files that the test writes, with awkward labels."""

from __future__ import annotations

import csv
import os
import tempfile

from cohortmine import __main__ as command_line
from cohortmine.plans.cohort import cohort_plain_rules
from cohortmine.plans.findings import run_site_pair_findings
from cohortmine.plans.study import rules_from_cohort_csv, study_from_files
from tests.conftest import assert_same_rows
from tests.test_golden_registry import EVENTS, render

# Labels made up for the test: each is hard for some CSV reader or writer.
LABELS = {1: "Breast, left", 2: ' "Lung" ', 3: "Small_Intestine_2", 4: "Überraum \\ n", 5: "a\nb",
          6: ""}


def write_inputs(scratch: str) -> tuple[str, list[str], str]:
    folder = tempfile.mkdtemp(prefix="study-", dir=scratch)
    lines = [render(*event) for event in EVENTS]
    paths = [os.path.join(folder, name) for name in ("first.txt", "second.txt")]
    # Two extracts joined end to end leave a byte-order mark in the middle of a file.
    for path, part in zip(paths, (lines[:9], lines[9:])):
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("\ufeff" + part[0] + "\r\n\ufeff" + "\n".join(part[1:]) + "\n0000\n\n")
    lookup = os.path.join(folder, "codes.csv")
    with open(lookup, "w", encoding="utf-8", newline="") as out:
        writer = csv.writer(out)
        writer.writerow(["Description", "Code"])
        writer.writerows([text, f"{code:03d}"] for code, text in LABELS.items())
    return folder, paths, lookup


def expected_rules(spark):
    lines = spark.createDataFrame(
        [(render(*e), "x", k) for k, e in enumerate(EVENTS)],
        "value string, source_path string, line_number long")
    lookup = spark.createDataFrame([(c, t or None) for c, t in LABELS.items()],
                                   "code int, description string")
    return cohort_plain_rules(lines, lookup).collect()


def test_study_from_files_equals_the_study_in_memory(spark, scratch):
    folder, lines, lookup = write_inputs(scratch)
    want = expected_rules(spark)
    assert {x for row in want for x in row["antecedent"]} == {t for t in LABELS.values() if t}
    rules = study_from_files(spark, lines, lookup, f"{folder}/out")
    assert_same_rows(rules, want)
    again = rules_from_cohort_csv(spark, f"{folder}/out/cohort", f"{folder}/rules",
                                  line_breaks=True)
    assert_same_rows(again, want)
    assert any(name.endswith(".csv") for name in os.listdir(f"{folder}/out/rules"))


def test_study_from_the_command_line(spark, scratch, monkeypatch):
    folder, lines, lookup = write_inputs(scratch)
    monkeypatch.setattr(command_line, "drop_lineage", lambda spark: None)
    assert command_line.main(["study", f"{folder}/out", "--lines", *lines, "--lookup", lookup,
                              "--out", f"{folder}/table"]) == 0
    assert_same_rows(spark.read.parquet(f"{folder}/table"), expected_rules(spark))


def test_pair_report_lists_every_pairwise_rule(spark, small_dir):
    rows = run_site_pair_findings(spark, small_dir).collect()
    pairs = {(r["site"], r["other_site"]) for r in rows}
    assert len(pairs) == len(rows) > 50
    assert all((b, a) in pairs for a, b in pairs)
    assert all(r["significant"] == (r["q_value"] <= 0.05) for r in rows)
    assert any(r["odds_ratio"] is not None for r in rows)
    assert all(0 <= r["risk_in_ten_years"] <= 1 for r in rows if r["risk_in_ten_years"] is not None)
