"""Round trips through the readers and writers, with odd values the test builds."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cohortmine.plans import cohort as plan
from cohortmine.sources import (
    decode_fixed_width,
    export_csv,
    read_cohort_csv,
    read_lookup_csv,
    read_registry_text,
)
from cohortmine.sources.csv import read_csv
from cohortmine.sources.tables import registry_lines, site_codes
from cohortmine.sources.tables_io import write_table
from tests.conftest import assert_same_rows


def fresh(scratch: str) -> str:
    return tempfile.mkdtemp(prefix="io-", dir=scratch)


def test_text_files_give_the_same_events_as_the_table(spark, small_dir, scratch):
    lines = registry_lines(spark, small_dir)
    folder = fresh(scratch)
    paths = []
    for i, source in enumerate(sorted(r[0] for r in lines.select("source_path").distinct()
                                      .collect())):
        paths.append(os.path.join(folder, f"file_{i}.TXT"))
        part = lines.filter(F.col("source_path") == source).orderBy("line_number")
        with open(paths[-1], "w", encoding="utf-8") as out:
            for row in part.collect():
                out.write(row.value + "\n")
    text = read_registry_text(spark, paths)
    assert text.count() == lines.count()
    assert text.select(F.countDistinct("source_path")).first()[0] == len(paths)
    # The line reader drops a byte-order mark that opens a file.
    expected = lines.withColumn("value", F.when(F.col("line_number") == 1,
                                                F.regexp_replace("value", "^\ufeff", ""))
                                .otherwise(F.col("value")))
    got = plan.registry_events(text).drop("source_path", "line_number")
    want = plan.registry_events(expected).drop("source_path", "line_number").collect()
    assert_same_rows(got, want)


def test_lookup_csv_keeps_every_row(spark, small_dir, scratch):
    lookup = site_codes(spark, small_dir)
    path = fresh(scratch)
    export_csv(lookup.select(F.col("code").alias("Code"), F.col("description").alias("Description")),
               path)
    inferred = read_lookup_csv(spark, path)
    assert dict(inferred.dtypes) == {"code": "int", "description": "string"}
    assert_same_rows(inferred, lookup.collect())
    typed = read_lookup_csv(spark, path, "Code int, Description string")
    assert_same_rows(typed, lookup.collect())


def test_csv_export_keeps_blanks_nulls_text_and_arrays(spark, scratch):
    # Made-up labels: blanks at both ends, an underscore, non-ASCII text, an empty string.
    rows = [(" Lung_2 ", ["a", "b"], 1.5, None), ("Glomus Tumour – Other", [], None, 3),
            ("", None, 2.0, 4), (None, ["x, y"], 0.0, 5)]
    df = spark.createDataFrame(rows, "label string, items array<string>, x double, n int")
    path = fresh(scratch)
    export_csv(df, path)
    back = read_csv(spark, path, "label string, items string, x double, n int")
    got = back.select("label", F.from_json("items", "array<string>").alias("items"), "x", "n")
    # An empty cell stands for NULL, so the empty label reads back as NULL.
    assert_same_rows(got, [(None, None, 2.0, 4) if r[0] == "" else r for r in rows])


def test_partitioned_export_writes_one_folder_per_value(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "slice string, n int")
    path = fresh(scratch)
    export_csv(df, path, partition_by=["slice"])
    assert sorted(p for p in os.listdir(path) if p.startswith("slice=")) == ["slice=a", "slice=b"]
    back = spark.read.option("header", True).csv(path)
    assert sorted((r.slice, int(r.n)) for r in back.collect()) == [("a", 1), ("a", 2), ("b", 3)]


def test_wide_cohort_csv_round_trip(spark, small_dir, scratch):
    raw = spark.read.parquet(os.path.join(small_dir, "cohort_export.parquet"))
    path = fresh(scratch)
    export_csv(raw, path)
    from cohortmine.sources.tables import cohort_export

    assert_same_rows(read_cohort_csv(spark, path), cohort_export(spark, small_dir).collect())


def test_decoding_keeps_every_line_and_cuts_short_fields(spark):
    # Made-up lines: a fragment, an empty line, a line with a byte-order mark.
    rows = [("0000", "f", 1), ("", "f", 2), ("\ufeff" + "1" * 239, "f", 3)]
    lines = spark.createDataFrame(rows, "value string, source_path string, line_number bigint")
    got = decode_fixed_width(lines).orderBy("line_number").collect()
    assert [r.entity_id for r in got] == ["0000", "", "\ufeff1111111"]
    assert [r.status for r in got] == ["", "", "1"]
    assert got[2].attribute == "1"


def test_write_table_replaces_earlier_output(spark, scratch):
    path = os.path.join(fresh(scratch), "t")
    write_table(spark.range(5), path)
    assert write_table(spark.range(2), path).count() == 2
