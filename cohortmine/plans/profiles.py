"""Descriptive reports: statistics per position level and site.

Cohort reports explode each cohort history into level rows (positions 3 and 4
pooled as level 3) and aggregate once per report.  Export reports read the
wide cohort export, strip position tags and type the ages first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.functions.columns import distinct_basket, mask_repeats, strip_position_tag
from cohortmine.operators.reshape import classify_depth, cohort_levels, unpivot_levels, wide_cells
from cohortmine.operators.stats import (
    approx_distinct,
    approx_quantiles,
    count_by_segment,
    dispersion_summary,
    grouped_median,
    grouped_quantile,
    level_profile,
    range_summary,
    summary_with_median,
    top_groups,
)
from cohortmine.plans.cohort import build_cohort, coded_events
from cohortmine.sources.tables import WIDE_LEVELS, cohort_export, registry_lines, site_codes


def _levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    cohort = build_cohort(registry_lines(spark, tables_dir), site_codes(spark, tables_dir))
    return cohort_levels(cohort)


def profile_cohort(cohort: DataFrame, top_n: int = 150, q: float = 0.95) -> dict[str, DataFrame]:
    """All descriptive reports of a cohort, each one aggregation over its level rows."""
    levels = cohort_levels(cohort)
    counts = count_by_segment(levels)
    return {
        "profile": level_profile(levels),
        "count_by_segment": counts,
        "range_summary": range_summary(levels),
        "grouped_median": grouped_median(levels),
        "dispersion_summary": dispersion_summary(levels),
        "grouped_quantile": grouped_quantile(levels, q=q),
        "summary_with_median": summary_with_median(levels),
        "top_groups": top_groups(counts, "count", top_n),
    }


def run_profile_cohort_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, count, min, max, mean, median and stddev of age per level and site."""
    return level_profile(_levels(spark, tables_dir)).select(
        F.col("level").cast("int"), "category", "rows", "count", "min", "max", "mean",
        "median", "stddev")


def run_count_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort events per level, site and sex."""
    return count_by_segment(_levels(spark, tables_dir))


def run_range_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age range, mean and known-age count per level and site."""
    return range_summary(_levels(spark, tables_dir))


def run_grouped_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median age per level and site, an observed age."""
    return grouped_median(_levels(spark, tables_dir))


def run_dispersion_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, known-age count and sample deviation per level and site."""
    return dispersion_summary(_levels(spark, tables_dir))


def run_grouped_quantile(spark: SparkSession, tables_dir: str, q: float = 0.95) -> DataFrame:
    """Approximate ``q``-quantile of age per level and site."""
    return grouped_quantile(_levels(spark, tables_dir), q=q)


def run_level_summary_with_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range, mean, count and median of age per level and site, in one pass."""
    return summary_with_median(_levels(spark, tables_dir))


def run_top_groups(spark: SparkSession, tables_dir: str, n: int = 150) -> DataFrame:
    """The ``n`` largest site-and-sex groups at each level."""
    return top_groups(count_by_segment(_levels(spark, tables_dir)), "count", n)


def run_approx_distinct_patients_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct patients per site (HyperLogLog++, 1% standard error)."""
    events = coded_events(registry_lines(spark, tables_dir), site_codes(spark, tables_dir))
    return approx_distinct(events, ["category"], "entity_id", "patients")


def run_approx_age_quantiles_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate age quartiles per site over all coded malignant events."""
    events = coded_events(registry_lines(spark, tables_dir), site_codes(spark, tables_dir))
    return approx_quantiles(events, ["category"], "measure")


# Wide cohort export --------------------------------------------------------

def run_profile_export_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, count, mean and stddev of age per level and site of the export."""
    levels = unpivot_levels(cohort_export(spark, tables_dir))
    return levels.groupBy("level", "category").agg(
        F.count(F.lit(1)).alias("rows"), F.count("measure").alias("count"),
        F.avg("measure").alias("mean"), F.stddev_samp("measure").alias("stddev"))


def run_export_counts_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumours of the wide export per level, site and sex, levels 3 and 4 pooled."""
    return count_by_segment(unpivot_levels(cohort_export(spark, tables_dir)))


def run_unpivot_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide export as one row per patient and level, tags stripped."""
    return unpivot_levels(cohort_export(spark, tables_dir))


def run_classify_cohort_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth of each wide export row: its last set level."""
    return classify_depth(cohort_export(spark, tables_dir))


def run_strip_position_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per non-NULL level cell: its column number, raw text and label."""
    cells = wide_cells(cohort_export(spark, tables_dir))
    return cells.select("Patient_ID", F.col("position").cast("int").alias("level"), "raw",
                        strip_position_tag("raw").alias("label"))


def export_labels(wide: DataFrame) -> F.Column:
    """The four level labels of a wide row, tags removed, NULLs kept."""
    return F.array(*[strip_position_tag(c) for c in WIDE_LEVELS])


def run_mask_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each wide row's labels with later repeats blanked out."""
    wide = cohort_export(spark, tables_dir)
    return wide.select("Patient_ID", mask_repeats(export_labels(wide)).alias("items"))


def export_baskets(wide: DataFrame) -> DataFrame:
    """One order-free basket per wide row: distinct labels, sorted, with ``Size``."""
    items = distinct_basket(export_labels(wide))
    return wide.select("Patient_ID", items.alias("items"), F.size(items).alias("Size"))


def run_distinct_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sorted basket of distinct labels per wide row, with its size."""
    return export_baskets(cohort_export(spark, tables_dir))


def run_basket_size_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide export baskets per number of distinct sites."""
    baskets = export_baskets(cohort_export(spark, tables_dir))
    return baskets.groupBy("Size").agg(F.count(F.lit(1)).alias("baskets"))
