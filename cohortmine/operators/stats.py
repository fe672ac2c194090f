"""Grouped statistics and top-k reports.

Every report is one ``groupBy().agg()``: Spark computes partial aggregates
before the shuffle, so a group holding a third of all rows costs the same as
any other.  Medians and quantiles use ``percentile_approx``, a mergeable
sketch that returns an observed value; its accuracy defaults well above what
the reports need (rank error at most ``n / 100000``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVEL_KEYS: tuple[str, ...] = ("level", "category")
DEFAULT_ACCURACY = 100_000


def count_by_segment(levels: DataFrame,
                     keys: Sequence[str] = ("level", "category", "segment")) -> DataFrame:
    """Rows per group (level, site and sex by default)."""
    return levels.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def range_summary(levels: DataFrame, keys: Sequence[str] = LEVEL_KEYS,
                  measure: str = "measure") -> DataFrame:
    """Minimum, maximum, mean and count of the non-NULL measures per group."""
    return levels.groupBy(*keys).agg(
        F.min(measure).alias("min"), F.max(measure).alias("max"),
        F.avg(measure).alias("mean"), F.count(measure).alias("count"))


def grouped_quantile(levels: DataFrame, keys: Sequence[str] = LEVEL_KEYS,
                     measure: str = "measure", q: float = 0.95,
                     accuracy: int = DEFAULT_ACCURACY, name: str = "quantile") -> DataFrame:
    """Approximate q-quantile per group, an observed measure; NULL when none."""
    return levels.groupBy(*keys).agg(
        F.percentile_approx(measure, q, accuracy).alias(name))


def grouped_median(levels: DataFrame, keys: Sequence[str] = LEVEL_KEYS,
                   measure: str = "measure", accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate median per group: 1, 2, 3, 4 gives 2."""
    return grouped_quantile(levels, keys, measure, 0.5, accuracy, "median")


def dispersion_summary(levels: DataFrame, keys: Sequence[str] = LEVEL_KEYS,
                       measure: str = "measure") -> DataFrame:
    """Mean, count of non-NULL measures and sample standard deviation."""
    return levels.groupBy(*keys).agg(
        F.avg(measure).alias("mean"), F.count(measure).alias("count"),
        F.stddev_samp(measure).alias("stddev"))


def summary_with_median(levels: DataFrame, keys: Sequence[str] = LEVEL_KEYS,
                        measure: str = "measure",
                        accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Range, mean, count and median per group in one aggregation."""
    return levels.groupBy(*keys).agg(
        F.min(measure).alias("min"), F.max(measure).alias("max"),
        F.avg(measure).alias("mean"), F.count(measure).alias("count"),
        F.percentile_approx(measure, 0.5, accuracy).alias("median"))


def level_profile(levels: DataFrame, keys: Sequence[str] = LEVEL_KEYS,
                  measure: str = "measure", accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Rows, count, min, max, mean, median and sample deviation per group."""
    return levels.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.count(measure).alias("count"),
        F.min(measure).alias("min"), F.max(measure).alias("max"),
        F.avg(measure).alias("mean"),
        F.percentile_approx(measure, 0.5, accuracy).alias("median"),
        F.stddev_samp(measure).alias("stddev"))


def top_groups(report: DataFrame, by: str = "count", n: int = 150,
               per: Sequence[str] = ("level",),
               ties: Sequence[str] = ("category", "segment")) -> DataFrame:
    """The ``n`` largest groups of ``report`` within each ``per`` group.

    Ranked by ``by`` descending, then ``ties`` ascending; ``rank`` is 1-based.
    ``row_number() <= n`` runs as a window group limit before the shuffle.
    """
    w = Window.partitionBy(*per).orderBy(F.col(by).desc(), *[F.col(t).asc() for t in ties])
    ranked = report.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select(*per, "rank", *ties, by)


def approx_distinct(df: DataFrame, keys: Sequence[str], col: str,
                    name: str = "distinct", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``col`` values per group."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).alias(name))


def approx_quantiles(df: DataFrame, keys: Sequence[str], col: str,
                     qs: Sequence[float] = (0.25, 0.5, 0.75),
                     names: Sequence[str] = ("q25", "q50", "q75"),
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Row count and several approximate quantiles per group in one pass."""
    sketch = F.percentile_approx(col, list(qs), accuracy)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), sketch.alias("__q"))
    return agg.select(*keys, "rows", *[F.get("__q", i).alias(n) for i, n in enumerate(names)])
