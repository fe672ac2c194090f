"""Registry lines to events, cohort and order-free rules.

The chain is: decode and type the lines, keep malignant records, replace site
codes by labels, gather each patient's first ``max_len + 1`` events, and keep
patients with two to four events whose sequence numbers rise strictly and
whose adjacent diagnoses lie at least three months apart.  From the cohort,
each patient gives one basket of distinct sites, and the baskets are mined for
rules.

The plan has one scan of the lines, a lookup join that Spark broadcasts when
the lookup is small, one shuffle on the patient key (with a window group limit
in front of it, so a patient with millions of lines sends only a few rows per
task), and the mining aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.functions.columns import distinct_basket
from cohortmine.operators.histories import build_cohort_from_events, cohort_histories
from cohortmine.operators.mining import (
    DEFAULT_MIN_CONFIDENCE,
    DEFAULT_MIN_SUPPORT,
    association_rules,
)
from cohortmine.operators.records import decode_lookup
from cohortmine.session import output_path
from cohortmine.sources.registry import MALIGNANT_STATUSES, filter_status, lines_to_events
from cohortmine.sources.tables import registry_lines, site_codes
from cohortmine.sources.tables_io import write_table

EVENT_COLUMNS = ("entity_id", "segment", "measure", "seq", "month", "year", "status",
                 "code", "attribute", "source_path", "line_number")
CODED_COLUMNS = ("entity_id", "segment", "measure", "seq", "month", "year", "status",
                 "category", "source_path", "line_number")
COHORT_COLUMNS = ("entity_id", "segment", "n_events", "categories", "measures")


def registry_events(lines: DataFrame) -> DataFrame:
    """Typed events of every line with a full key; nothing is de-duplicated."""
    return lines_to_events(lines).select(*EVENT_COLUMNS)


def coded_events(lines: DataFrame, lookup: DataFrame,
                 statuses: Sequence[str] = MALIGNANT_STATUSES) -> DataFrame:
    """Malignant events with the site code replaced by its label."""
    events = filter_status(registry_events(lines), "status", statuses)
    return decode_lookup(events, lookup).select(*CODED_COLUMNS)


def build_cohort(lines: DataFrame, lookup: DataFrame, min_len: int = 2, max_len: int = 4,
                 min_gap_months: int = 3,
                 statuses: Sequence[str] = MALIGNANT_STATUSES) -> DataFrame:
    """Cohort rows: entity_id, segment, n_events, categories, measures."""
    events = coded_events(lines, lookup, statuses)
    return build_cohort_from_events(events, min_len, max_len, min_gap_months)


def cohort_events(lines: DataFrame, lookup: DataFrame, min_len: int = 2, max_len: int = 4,
                  min_gap_months: int = 3,
                  statuses: Sequence[str] = MALIGNANT_STATUSES) -> DataFrame:
    """One row per cohort event with its 1-based ``position`` in seq order."""
    hist = cohort_histories(coded_events(lines, lookup, statuses), min_len, max_len,
                            min_gap_months)
    return hist.select("entity_id", F.posexplode("history").alias("__pos", "event")).select(
        "entity_id", (F.col("__pos") + 1).alias("position"), "event.*")


def plain_baskets(cohort: DataFrame) -> DataFrame:
    """One basket per cohort entity: its distinct categories, sorted."""
    return cohort.select("entity_id", distinct_basket("categories").alias("items"))


def cohort_plain_rules(lines: DataFrame, lookup: DataFrame,
                       min_support: float = DEFAULT_MIN_SUPPORT,
                       min_confidence: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Order-free rules with frequencies over the cohort's plain baskets."""
    baskets = plain_baskets(build_cohort(lines, lookup))
    rules = association_rules(baskets, min_support, min_confidence)
    return rules.select("antecedent", "consequent", "confidence", "frequency")


# Jobs over a folder of tables -------------------------------------------------

def run_ingest_registry_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode and type every keyed line and write the events table."""
    events = registry_events(registry_lines(spark, tables_dir))
    return write_table(events, output_path(spark, "registry_events"))


def run_decode_site_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malignant events with their site code replaced by its label."""
    return coded_events(registry_lines(spark, tables_dir), site_codes(spark, tables_dir))


def run_build_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the cohort from raw lines and write it as a table."""
    cohort = build_cohort(registry_lines(spark, tables_dir), site_codes(spark, tables_dir))
    return write_table(cohort, output_path(spark, "cohort"))


def run_cohort_plain_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines to order-free rules with frequencies, as one plan."""
    return cohort_plain_rules(registry_lines(spark, tables_dir), site_codes(spark, tables_dir))
