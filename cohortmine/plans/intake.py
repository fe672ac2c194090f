"""Intake jobs on raw registry lines: reading, decoding, checks and upkeep.

Each ``run_*`` job takes a session and the folder holding the tables.  Jobs
that produce a table write it under ``cohortmine.session.output_path`` and
return it read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.functions.columns import file_group, fractional_year, release_number
from cohortmine.operators.records import (
    check_lines,
    dedupe_lines,
    merge_latest,
    unmatched_codes,
)
from cohortmine.plans.cohort import EVENT_COLUMNS, registry_events
from cohortmine.session import cut_lineage, output_path
from cohortmine.sources.registry import (
    MALIGNANT_STATUSES,
    cast_record_fields,
    decode_fixed_width,
    filter_key_length,
    filter_status,
    lines_to_events,
)
from cohortmine.sources.tables import cohort_export, registry_lines, site_codes
from cohortmine.sources.tables_io import add_version, latest_version, write_table

BLANK_ID = " " * 8
BYTE_ORDER_MARK = "\ufeff"
FULL_RECORD_LENGTH = 234
RECORD_WIDTH = 240


def run_read_registry_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line as stored, repeats, blanks and byte-order marks kept."""
    return registry_lines(spark, tables_dir).select("value", "source_path", "line_number")


def run_decode_fixed_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine fields of every line as untrimmed text."""
    return decode_fixed_width(registry_lines(spark, tables_dir))


def run_filter_key_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded lines whose patient key has exactly eight characters."""
    return filter_key_length(decode_fixed_width(registry_lines(spark, tables_dir)))


def run_filter_malignant_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed decoded lines whose behaviour code is malignant (3, 4 or 6)."""
    records = filter_key_length(decode_fixed_width(registry_lines(spark, tables_dir)))
    return filter_status(records, "status", MALIGNANT_STATUSES)


def run_cast_record_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded line with its numeric fields typed; bad text becomes NULL."""
    return cast_record_fields(decode_fixed_width(registry_lines(spark, tables_dir)))


def run_load_site_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The site lookup with every row as stored."""
    return site_codes(spark, tables_dir)


def run_read_cohort_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide cohort export with labels as stored and ages as numbers."""
    return cohort_export(spark, tables_dir)


def run_fractional_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyed event's diagnosis date as year + month / 12."""
    events = registry_events(registry_lines(spark, tables_dir))
    return events.select("source_path", "line_number", "entity_id",
                         fractional_year("year", "month").alias("date"))


def run_unmatched_site_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malignant records lost at the lookup, per code: lines and patients."""
    events = filter_status(registry_events(registry_lines(spark, tables_dir)))
    return unmatched_codes(events, site_codes(spark, tables_dir))


def run_validate_registry_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route failing lines with reasons to a quarantine table; pass clean lines on.

    Writes ``quarantine`` (source_path, line_number, reason) and
    ``validated_lines`` (the lines without failures, unchanged).  Each line is
    judged by its own text, so lines need no number to be told apart.
    """
    lines = registry_lines(spark, tables_dir)
    checked = check_lines(lines, site_codes(spark, tables_dir))
    clean = checked.filter(F.size("reasons") == 0).select(lines.columns)
    write_table(clean, output_path(spark, "validated_lines"))
    failures = checked.select("source_path", "line_number", F.explode("reasons").alias("reason"))
    return write_table(failures, output_path(spark, "quarantine"))


def run_dedupe_registry_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct line text: first received copy and number of copies."""
    unique = dedupe_lines(registry_lines(spark, tables_dir))
    return write_table(unique, output_path(spark, "unique_lines"))


def run_merge_event_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the delivery in ``tables_dir`` into its stored events table.

    The delivery is all keyed lines with their arrival time.  Each registry folder
    has one events table, which later deliveries to that folder update.
    """
    delivery = events_with_arrival(registry_lines(spark, tables_dir))
    return merge_delivery(delivery, events_table_path(spark, tables_dir))


def events_table_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the merged events of a registry folder are stored."""
    registry = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return output_path(spark, f"merged_events/{registry}")


def merge_delivery(delivery: DataFrame, table: str) -> DataFrame:
    """Upsert ``delivery`` into the events table at ``table`` and return the new state.

    The result becomes a new version of the table, so a merge that fails midway leaves
    the last version whole.
    """
    stored = latest_version(delivery.sparkSession, table)
    current = delivery.limit(0) if stored is None else stored
    return add_version(merge_latest(current, delivery), table)


def events_with_arrival(lines: DataFrame) -> DataFrame:
    """Typed events of keyed lines with the arrival time of their line."""
    events = lines_to_events(lines, keep=("source_path", "line_number", "received_at"))
    return events.select(*EVENT_COLUMNS, "received_at")


def run_registry_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: line counts, repeats, malformed and blank-id lines, BOM, arrival span."""
    lines = registry_lines(spark, tables_dir)
    n = F.length("value")
    return lines.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("line_number").alias("distinct_lines"),
        F.count(F.when(n == 0, 1)).alias("empty"),
        F.count(F.when((n >= 1) & (n < FULL_RECORD_LENGTH), 1)).alias("short"),
        F.count(F.when(n > RECORD_WIDTH, 1)).alias("long"),
        F.count(F.when(F.substring("value", 1, 8) == BLANK_ID, 1)).alias("blank_id"),
        F.coalesce(F.bool_or((F.col("line_number") == 1)
                             & F.startswith("value", F.lit(BYTE_ORDER_MARK))),
                   F.lit(False)).alias("bom"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))


def cross_release_repeats(lines: DataFrame) -> DataFrame:
    """Full records that reappear unchanged in another release of the same group.

    Per file group: ``records`` distinct full records, ``repeated`` those found
    in files of two or more releases, and ``release_copies`` the releases
    beyond the first that hold them.  One shuffle on (group, record): the set of
    a record's releases is gathered within each task before it is sent.
    """
    full = lines.filter(F.length("value") >= FULL_RECORD_LENGTH)
    per_record = full.groupBy(file_group().alias("file_group"), "value").agg(
        F.size(F.collect_set(release_number())).alias("__releases"))
    return per_record.groupBy("file_group").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("__releases") >= 2, 1)).alias("repeated"),
        F.sum(F.greatest(F.col("__releases") - 1, F.lit(0))).cast("bigint")
        .alias("release_copies"))


def run_cross_release_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records repeated unchanged across releases, per file group."""
    return cross_release_repeats(registry_lines(spark, tables_dir))


def late_arrivals(lines: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per file: lines, lines landing more than ``late_after_days`` after the file's
    first line, and the largest delay in whole days.

    The first arrivals, one row per file, are written before the join, so Spark
    knows their real size and broadcasts them instead of shuffling every line.
    """
    first = cut_lineage(
        lines.groupBy("source_path").agg(F.min("received_at").alias("__first")), "arrivals")
    delay = (F.unix_micros("received_at") - F.unix_micros("__first"))
    days = F.floor(delay / F.lit(86_400_000_000)).cast("int")
    joined = lines.join(first, "source_path").select(
        "source_path", (delay > F.lit(late_after_days * 86_400_000_000)).alias("__late"),
        days.alias("__days"))
    return joined.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("__late"), 1)).alias("late_lines"),
        F.max("__days").alias("max_delay_days"))


def run_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines landing more than a day after the rest of their file, per file."""
    return late_arrivals(registry_lines(spark, tables_dir))
