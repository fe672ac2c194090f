"""Running totals over groups that may hold most of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each group is cut into as many ranges of its order key.
RANGE_BITS = 12


def hash_key(*columns: str) -> Column:
    """A non-negative 62-bit hash, for use as an order key."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 2)


def running_total(df: DataFrame, group: list[str], key: str, value: str, total: str,
                  ties: list[str]) -> DataFrame:
    """Add ``total``, the sum of ``value`` over earlier rows of the same group.

    Rows are ordered by ``key``, a non-negative long below 2**62 such as
    ``hash_key`` gives, then by ``ties``.  A group's rows are cut into ranges of
    the key; sums of whole ranges are added up in a small table, and only rows of
    one range meet in one task.  The small table goes to the tasks of its ranges and
    not through the driver.  ``group`` columns must not be null.
    """
    df = df.withColumn("_range", F.shiftright(key, 62 - RANGE_BITS))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    ranges = (df.groupBy(*group, "_range").agg(F.sum(value).alias("_sum"))
              .select(*group, "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0))
                      .alias("_before")))
    within = Window.partitionBy(*group, "_range").orderBy(key, *ties).rowsBetween(
        Window.unboundedPreceding, -1)
    return (df.join(ranges.hint("shuffle_hash"), [*group, "_range"])
            .withColumn(total, F.col("_before") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_range", "_before"))
