"""Loading the registry tables from a folder of Parquet files.

A folder holds ``registry_lines.parquet``, ``site_codes.parquet`` and
``cohort_export.parquet``.  Each loader selects only the columns the jobs use,
so Spark prunes the Parquet scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.functions.columns import parse_decimal

WIDE_LEVELS = ("Level_1", "Level_2", "Level_3", "Level_4")
WIDE_AGES = ("Age_1", "Age_2", "Age_3", "Age_4")


def table_path(root: str, name: str) -> str:
    """Path of the named Parquet table in a tables folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def registry_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw registry lines: value, source_path, line_number, received_at."""
    return spark.read.parquet(table_path(root, "registry_lines"))


def site_codes(spark: SparkSession, root: str) -> DataFrame:
    """Primary-site lookup, every row as stored, ``code`` as an integer."""
    df = spark.read.parquet(table_path(root, "site_codes"))
    return df.select(F.col("code").cast("int").alias("code"),
                     F.col("description").cast("string").alias("description"))


def cohort_export_raw(spark: SparkSession, root: str) -> DataFrame:
    """The wide cohort export with every column as text."""
    return spark.read.parquet(table_path(root, "cohort_export"))


def type_cohort_export(wide: DataFrame) -> DataFrame:
    """Explicit types for the wide export: labels as stored, ages as numbers.

    An empty label cell is NULL; an age is the decimal its trimmed text
    denotes, NULL for NULL, empty or non-numeric text such as ``NA``.
    """
    def label(c: str):
        return F.when(F.col(c) != "", F.col(c))

    return wide.select(
        label("Patient_ID").alias("Patient_ID"),
        label("Sex").alias("Sex"),
        *[label(c).alias(c) for c in WIDE_LEVELS],
        *[parse_decimal(c).alias(c) for c in WIDE_AGES])


def cohort_export(spark: SparkSession, root: str) -> DataFrame:
    """The wide cohort export, typed by ``type_cohort_export``."""
    return type_cohort_export(cohort_export_raw(spark, root))
