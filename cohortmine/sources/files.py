"""Turning registry text files and CSV files into the folder of tables that jobs read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from cohortmine.sources.csv import CSV_FORMAT, read_lookup_csv
from cohortmine.sources.registry import read_registry_text
from cohortmine.sources.tables import table_path


def import_files(spark: SparkSession, tables_dir: str, lines: Sequence[str] = (),
                 lookup: str | None = None, export: str | None = None) -> None:
    """Write the given files as Parquet tables into ``tables_dir``.

    ``lines`` are fixed-width registry text files, ``lookup`` a CSV file with the columns
    code and description, ``export`` a CSV file or folder of the wide cohort.  Only the
    tables whose files are given are written; one that exists already is an error.
    """
    if lines:
        read_registry_text(spark, lines).write.parquet(table_path(tables_dir, "registry_lines"))
    if lookup:
        codes = read_lookup_csv(spark, lookup, "code int, description string")
        codes.write.parquet(table_path(tables_dir, "site_codes"))
    if export:
        wide = spark.read.options(**CSV_FORMAT).csv(export)
        wide.write.parquet(table_path(tables_dir, "cohort_export"))
