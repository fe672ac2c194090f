"""SQL over intermediate tables registered as temporary views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Register each frame as a temporary view under its keyword and run ``query``.

    The views are session-scoped names for lazy plans; Catalyst optimises the
    SQL together with the frames' own plans.
    """
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)
