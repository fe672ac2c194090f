"""Jobs on per-patient histories: gathering, tests, widening and sweeps.

Most jobs here need only a bounded part of each history (its first events,
its count, its distinct sequence numbers) and use the bounded operators, so a
patient with millions of lines never lands whole in one task.  The exceptions
are ``collect_histories`` and ``flag_event_gaps``, whose results are whole
histories by definition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.functions.columns import month_index, release_number, tag_positions
from cohortmine.operators.histories import (
    EVENT_PAYLOAD,
    KEY,
    adjacent_pairs,
    collect_histories,
    cohort_filter,
    cohort_rows,
    event_counts,
    first_events,
    gap_flags,
    gap_summary_per_entity,
    history_fields,
    no_missing,
    sequence_summary,
    spacing_summary,
    strictly_rising,
)
from cohortmine.operators.reshape import widen_cohort, widen_events
from cohortmine.operators.rules import slice_counts
from cohortmine.plans.cohort import build_cohort, coded_events, cohort_events
from cohortmine.session import cut_lineage, output_path
from cohortmine.sources.csv import export_csv, read_csv
from cohortmine.sources.registry import (
    KEY_LENGTH,
    MALIGNANT_STATUSES,
    cast_record_fields,
    decode_fixed_width,
)
from cohortmine.sources.tables import registry_lines, site_codes

BLANK_ID = " " * 8
WIDE_SCHEMA = ("Patient_ID string, Sex string, Level_1 string, Level_2 string, "
               "Level_3 string, Level_4 string, Age_1 int, Age_2 int, Age_3 int, Age_4 int")


def _coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coded_events(registry_lines(spark, tables_dir), site_codes(spark, tables_dir))


def _cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_cohort(registry_lines(spark, tables_dir), site_codes(spark, tables_dir))


def run_collect_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every patient's coded events as parallel arrays in history order.

    A patient's row is as large as the history.  Events that lost their patient id share
    the blank one and make one row, which grows with the table; for registries where that
    exceeds a task's memory use ``run_widen_histories`` (the first events only) or filter
    the blank id before ``collect_histories``.
    """
    hist = collect_histories(_coded(spark, tables_dir))
    return hist.select(KEY, F.size("history").alias("n_events"), *history_fields("history"))


def run_filter_history_length(spark: SparkSession, tables_dir: str,
                              min_len: int = 2, max_len: int = 4) -> DataFrame:
    """Entities with ``min_len``..``max_len`` coded events (counted, never collected)."""
    counts = event_counts(_coded(spark, tables_dir))
    return counts.filter(F.col("n_events").between(min_len, max_len))


def run_flag_event_gaps(spark: SparkSession, tables_dir: str,
                        min_gap_months: int = 3) -> DataFrame:
    """One spacing flag per adjacent pair, for histories of two or more events.

    The row of the blank patient id grows with the table, as in ``run_collect_histories``;
    ``run_history_gap_summary`` counts the same flags in one bounded row per patient.
    """
    hist = collect_histories(_coded(spark, tables_dir)).filter(F.size("history") >= 2)
    return hist.select(KEY, gap_flags("history", min_gap_months).alias("flags"))


def run_filter_spaced_histories(spark: SparkSession, tables_dir: str,
                                min_gap_months: int = 3) -> DataFrame:
    """Entities of two or more events whose adjacent diagnoses are all spaced."""
    summary = spacing_summary(_coded(spark, tables_dir), min_gap_months)
    return (summary.filter((F.col("n_events") >= 2) & F.col("spaced"))
            .select(KEY, "n_events"))


def run_filter_increasing_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities of two or more events whose sequence numbers rise strictly."""
    summary = sequence_summary(_coded(spark, tables_dir))
    return (summary.filter((F.col("n_events") >= 2) & F.col("rising"))
            .select(KEY, "n_events"))


def run_first_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sex on the first event of each history (a window group limit of 1)."""
    return first_events(_coded(spark, tables_dir), 1).select(KEY, "segment")


def run_widen_histories(spark: SparkSession, tables_dir: str, width: int = 4) -> DataFrame:
    """First ``width`` events of each history in numbered columns."""
    return widen_events(first_events(_coded(spark, tables_dir), width), width)


def run_renumber_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort events with positions 1..n in place of sequence numbers."""
    events = cohort_events(registry_lines(spark, tables_dir), site_codes(spark, tables_dir))
    return events.select(KEY, F.col("position").cast("int"), "seq", "category", "measure")


def run_tag_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cohort entity's basket of position-tagged sites."""
    return _cohort(spark, tables_dir).select(KEY, tag_positions("categories").alias("items"))


def run_history_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients per number of coded events, flagging the group holding the blank id."""
    counts = event_counts(_coded(spark, tables_dir))
    return counts.groupBy("n_events").agg(
        F.count(F.lit(1)).alias("entities"),
        F.bool_or(F.col(KEY) == F.lit(BLANK_ID)).alias("blank_id"))


def run_export_wide_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cohort as header CSV in the wide layout and read it back."""
    path = output_path(spark, "wide_cohort")
    export_csv(widen_cohort(_cohort(spark, tables_dir)), path)
    return read_csv(spark, path, WIDE_SCHEMA)


FUNNEL_STAGES = ("lines", "keyed", "malignant", "events", "entities", "length_ok",
                 "cohort", "cohort_len_2", "cohort_len_3", "cohort_len_4")


def cohort_funnel(lines: DataFrame, lookup: DataFrame, min_len: int = 2, max_len: int = 4,
                  min_gap_months: int = 3) -> DataFrame:
    """Rows surviving each stage from raw lines to the cohort.

    Two passes over the lines: one counts lines, keyed and malignant records and coded
    events (each record weighs as many events as its code has labels), the other counts
    bounded histories with the same single shuffle as the cohort.
    """
    labels = (lookup.filter("description IS NOT NULL").groupBy(F.col("code").alias("__code"))
              .agg(F.count(F.lit(1)).alias("__labels")))
    records = cast_record_fields(decode_fixed_width(lines, keep=()), ("code",))
    keyed = F.length(KEY) == KEY_LENGTH
    malignant = keyed & F.col("status").isin(list(MALIGNANT_STATUSES))
    raw = records.join(labels, F.col("code") == F.col("__code"), "left").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(keyed, 1)).alias("keyed"),
        F.count(F.when(malignant, 1)).alias("malignant"),
        F.coalesce(F.sum(F.when(malignant, F.col("__labels"))), F.lit(0)).alias("events"))
    coded = coded_events(lines, lookup)
    limited = collect_histories(first_events(coded, max_len + 1).drop("position"))
    n = F.size("history")
    in_cohort = cohort_filter(min_len, max_len, min_gap_months)
    hist = limited.agg(
        F.count(F.lit(1)).alias("entities"),
        F.count(F.when(n.between(min_len, max_len), 1)).alias("length_ok"),
        F.count(F.when(in_cohort, 1)).alias("cohort"),
        *[F.count(F.when(in_cohort & (n == k), 1)).alias(f"cohort_len_{k}")
          for k in range(min_len, max_len + 1)])

    def long(df: DataFrame) -> DataFrame:
        return df.select(F.explode(F.map_from_arrays(
            F.array(*[F.lit(c) for c in df.columns]),
            F.array(*[F.col(c).cast("bigint") for c in df.columns]))).alias("stage", "n"))

    stages = long(raw).unionByName(long(hist))
    names = [s for s in FUNNEL_STAGES if not s.startswith("cohort_len_")]
    names += [f"cohort_len_{k}" for k in range(min_len, max_len + 1)]
    return slice_counts(lines.sparkSession, names, stages, name="stage", value="n")


def run_cohort_funnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows surviving each stage from raw lines to the cohort."""
    return cohort_funnel(registry_lines(spark, tables_dir), site_codes(spark, tables_dir))


def gap_sweep(events: DataFrame, gaps: Sequence[int] = tuple(range(13)),
              min_len: int = 2, max_len: int = 4) -> DataFrame:
    """Cohort size and its split by length for each minimum gap in ``gaps``.

    Histories are gathered once; each keeps its smallest adjacent gap, and an
    entity counts for every threshold up to that gap.  One shuffle for all
    thresholds.
    """
    limited = collect_histories(first_events(events, max_len + 1).drop("position"))
    n = F.size("history")
    eligible = limited.filter(n.between(min_len, max_len) & no_missing("history")
                              & strictly_rising("history"))
    smallest = F.array_min(adjacent_pairs(
        "history",
        lambda a, b: F.abs(month_index(b["year"], b["month"]) - month_index(a["year"], a["month"]))))
    per_entity = eligible.select(n.alias("n_events"), smallest.alias("smallest"))
    thresholds = F.filter(F.array(*[F.lit(int(g)) for g in gaps]),
                          lambda g: g <= F.col("smallest"))
    passed = per_entity.select("n_events", F.explode(thresholds).alias("min_gap_months"))
    counts = passed.groupBy("min_gap_months").agg(
        F.count(F.lit(1)).alias("entities"),
        *[F.count(F.when(F.col("n_events") == k, 1)).alias(f"len_{k}") for k in range(min_len, max_len + 1)])
    lengths = [f"len_{k}" for k in range(min_len, max_len + 1)]
    listed = events.sparkSession.createDataFrame([(int(g),) for g in gaps], "min_gap_months int")
    out = listed.join(counts, "min_gap_months", "left")
    return out.select("min_gap_months",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("entities", *lengths)])


def run_gap_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort size by length for each minimum gap from 0 to 12 months."""
    return gap_sweep(_coded(spark, tables_dir))


def release_cohorts(lines: DataFrame, lookup: DataFrame, min_len: int = 2, max_len: int = 4,
                    min_gap_months: int = 3) -> tuple[DataFrame, F.Column, F.Column]:
    """Cohort rows over the lines of releases up to R, keyed by (release, entity).

    Each patient keeps the first ``max_len + 1`` events of every release, which hold the
    first ``max_len + 1`` events up to any cut-off.  They are gathered once and written;
    every cut-off is then tested inside the patient's row.  Returns the rows and the
    first and last release as scalar subqueries.
    """
    events = coded_events(lines, lookup).withColumn("release", release_number())
    first = first_events(events, max_len + 1, [KEY, "release"]).drop("position")
    gathered = cut_lineage(
        collect_histories(first, payload=(*EVENT_PAYLOAD, "release")), "release-histories")
    lo = gathered.select(F.min(F.array_min("history.release"))).scalar()
    hi = gathered.select(F.max(F.array_max("history.release"))).scalar()
    lo, hi = F.coalesce(lo, F.lit(1)), F.coalesce(hi, F.lit(1))
    cut = gathered.select(KEY, "history", F.explode(F.sequence(lo, hi)).alias("release"))
    # Lines of files outside any release count from the first one on.
    up_to = F.filter("history", lambda e: e["release"].isNull() | (e["release"] <= F.col("release")))
    kept = (cut.select("release", KEY, up_to.alias("history"))
            .filter(cohort_filter(min_len, max_len, min_gap_months)))
    rows = cohort_rows(kept, ["release", KEY]).withColumn("release", F.col("release").cast("int"))
    return rows, lo, hi


def cohort_by_release(lines: DataFrame, lookup: DataFrame, min_len: int = 2, max_len: int = 4,
                      min_gap_months: int = 3) -> DataFrame:
    """Cohort size per release cut-off, with patients joining and leaving it.

    ``joined`` counts patients in the cohort at R but not at R-1, ``left``
    those in it at R-1 but not at R (a late line can add an event, make a tie
    or break a gap).  Membership per patient is at most one row per release.
    """
    kept, lo, hi = release_cohorts(lines, lookup, min_len, max_len, min_gap_months)
    sizes = kept.groupBy("release").agg(
        F.count(F.lit(1)).alias("entities"),
        *[F.count(F.when(F.col("n_events") == k, 1)).alias(f"len_{k}") for k in range(min_len, max_len + 1)])
    member = kept.groupBy(KEY).agg(F.collect_set("release").alias("__in"))
    moves = (member.select(F.explode(F.sequence(lo, hi)).alias("release"), "__in")
             .select("release",
                     F.array_contains("__in", F.col("release")).alias("__now"),
                     F.array_contains("__in", F.col("release") - 1).alias("__before"))
             .groupBy("release").agg(
                 F.count(F.when(F.col("__now") & ~F.col("__before"), 1)).alias("joined"),
                 F.count(F.when(~F.col("__now") & F.col("__before"), 1)).alias("left")))
    lengths = [f"len_{k}" for k in range(min_len, max_len + 1)]
    releases = lines.sparkSession.range(1).select(F.explode(F.sequence(lo, hi)).alias("release"))
    out = releases.join(sizes, "release", "left").join(moves, "release", "left")
    return out.select(F.col("release").cast("int"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("entities", *lengths, "joined", "left")])


def run_cohort_by_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort size per release cut-off, with patients joining and leaving."""
    return cohort_by_release(registry_lines(spark, tables_dir), site_codes(spark, tables_dir))


def run_history_gap_summary(spark: SparkSession, tables_dir: str,
                            min_gap_months: int = 3) -> DataFrame:
    """Per patient of two or more coded events: adjacent pairs by spacing outcome."""
    return gap_summary_per_entity(_coded(spark, tables_dir), min_gap_months)
