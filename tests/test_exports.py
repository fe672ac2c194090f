"""Written rule files, and inputs on which results must not shrink silently."""

from __future__ import annotations

import csv
import glob
import json

import pytest
from pyspark.errors import PySparkException

from cohortmine.operators.mining import itemset_counts
from cohortmine.operators.sequences import sequential_patterns
from cohortmine.plans import plain, profiles, tagged
from cohortmine.session import output_path


def slice_rows(folder: str) -> list[dict]:
    """Rows of one slice's CSV files as Python's csv module reads them."""
    files = glob.glob(f"{folder}/*.csv")
    assert files
    rows = []
    for path in files:
        with open(path, encoding="utf-8", newline="") as text:
            reader = csv.DictReader(text)
            assert "antecedent" in reader.fieldnames
            rows += reader
    return rows


def folder_of(spark, name: str) -> str:
    return output_path(spark, name).removeprefix("file:")


@pytest.mark.parametrize("job, name, slices", [
    (tagged.run_mine_tagged_rules, "tagged_rule_families", 5),
    (plain.run_mine_plain_rules, "plain_rule_slices", 10),
    (plain.run_export_rule_slices, "rule_slices", 15),
])
def test_rule_files_are_standard_csv_with_json_arrays(spark, small_dir, job, name, slices):
    rules = job(spark, small_dir).collect()
    folders = glob.glob(f"{folder_of(spark, name)}/*=*")
    assert len(folders) == slices
    rows = [row for folder in folders for row in slice_rows(folder)]
    assert rows
    found = {(tuple(json.loads(r["antecedent"])), tuple(json.loads(r["consequent"])))
             for r in rows}
    if "antecedent" in rules[0]:
        assert found <= {(tuple(r["antecedent"]), tuple(r["consequent"])) for r in rules}
    else:
        assert sum(r["rows"] for r in rules) == len(rows)


@pytest.mark.parametrize("size", [21, 31, 32, 33, 40])
def test_wide_baskets_fail_clearly(spark, size):
    baskets = spark.createDataFrame([([f"i{k}" for k in range(size)],)], "items array<string>")
    with pytest.raises(PySparkException, match="fpgrowth"):
        itemset_counts(baskets).collect()
    histories = baskets.withColumnRenamed("items", "categories")
    with pytest.raises(PySparkException, match="too many subsets"):
        sequential_patterns(histories).collect()


def test_contrast_keeps_rules_of_one_segment(spark):
    rules = spark.createDataFrame(
        [("1", ["a"], ["b"], 0.5, 3), ("2", ["c"], ["d"], 0.25, 1)],
        "segment string, antecedent array<string>, consequent array<string>, "
        "confidence double, frequency long")
    rows = {r["antecedent"][0]: r for r in plain.segment_rule_contrast(rules).collect()}
    assert rows["a"]["confidence_a"] == 0.5 and rows["a"]["confidence_b"] is None
    assert rows["c"]["frequency_a"] is None and rows["c"]["frequency_b"] == 1


def test_unknown_ages_share_one_band(spark):
    ages = spark.createDataFrame([(61,), (999,), (None,)], "age int")
    bands = [r[0] for r in ages.select(plain.age_band(ages["age"])).collect()]
    assert bands == [60, None, None]


def test_export_counts_pool_late_levels_by_sex(spark, scratch):
    rows = [("1", "1", "Lung_1", "Colon_2", "Lung_3", "Lung_4"),
            ("2", "2", "Lung_1", "Colon_2", None, None),
            ("3", None, "Lung", " Colon_2", None, "Lung_4")]
    levels = [f"Level_{k} string" for k in range(1, 5)]
    table = spark.createDataFrame(rows, ", ".join(["Patient_ID string", "Sex string", *levels]))
    table = table.selectExpr("*", *(f"'60' AS Age_{k}" for k in range(1, 5)))
    folder = f"{scratch}/segment-counts"
    table.write.parquet(f"{folder}/cohort_export.parquet")
    found = {tuple(r) for r in profiles.run_export_counts_by_segment(spark, folder).collect()}
    assert found == {(1, "Lung", "1", 1), (1, "Lung", "2", 1), (1, "Lung", None, 1),
                     (2, "Colon", "1", 1), (2, "Colon", "2", 1), (2, " Colon", None, 1),
                     (3, "Lung", "1", 2), (3, "Lung", None, 1)}
