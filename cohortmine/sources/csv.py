"""CSV readers for the lookup and the wide cohort file, and CSV export.

Array columns cannot go into CSV, so ``export_csv`` writes them as JSON text.
Exports are distributed writes (one part file per task), never a collection to
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from cohortmine.functions.columns import parse_int
from cohortmine.sources.tables import type_cohort_export


# A quote inside a cell is doubled, as standard CSV readers expect.
CSV_FORMAT = {"header": "true", "quote": '"', "escape": '"'}


def read_lookup_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Header CSV lookup; with no schema the types are inferred."""
    reader = spark.read.options(**CSV_FORMAT)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return df.select(*[F.col(c).alias(c.lower()) for c in df.columns])


def read_cohort_csv(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """Folder of header CSVs of the wide cohort, every column as text, typed.

    ``line_breaks`` allows them inside quoted cells; a file is then read by one task.
    """
    df = (spark.read.options(**CSV_FORMAT).option("inferSchema", False)
          .option("multiLine", line_breaks).csv(path))
    return type_cohort_export(df)


def read_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """Lookup CSV with the columns code and description, in any order and letter case.

    Labels keep their blanks, quotes and line breaks; an empty label is NULL, and so is a
    code that is no whole number.
    """
    cells = spark.read.options(**CSV_FORMAT).option("multiLine", True).csv(path)
    cells = cells.toDF(*[c.strip().lower() for c in cells.columns])
    return cells.select(parse_int("code").alias("code"),
                        F.when(F.col("description") != "", F.col("description"))
                        .alias("description"))


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Header CSV files under ``path`` with an explicit schema, blanks kept."""
    return (spark.read.options(**CSV_FORMAT).schema(schema)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def json_arrays(df: DataFrame) -> DataFrame:
    """Replace array, map and struct columns by their JSON text."""
    out = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            out.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def export_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (),
               mode: str = "overwrite", slices: Sequence[str] = ()) -> None:
    """Write ``df`` as header CSV files under ``path``, replacing earlier output.

    Arrays become JSON text; an empty cell stands for NULL (an empty string
    reads back as NULL too).  Leading and trailing blanks are kept (Spark's
    CSV writer trims them unless told not to).  With ``partition_by`` each
    value gets its own sub-folder in a single write job; those of ``slices``
    that have no rows get a file with the header alone.
    """
    writer = (json_arrays(df).write.mode(mode).options(**CSV_FORMAT)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    if slices:
        name, = partition_by
        filled = {row[0] for row in df.select(name).distinct().collect()}
        for empty in sorted(set(slices) - filled):
            (json_arrays(df).drop(name).limit(0).write.mode("overwrite").options(**CSV_FORMAT)
             .csv(f"{path}/{name}={empty}"))
