"""Structured Streaming over registry lines landing as Parquet files.

Sources.  ``line_stream`` reads a landing folder with the file source; each
micro-batch takes the files that arrived since the last one, and the
checkpoint records which files were read, so a restart neither loses nor
repeats a file.

Ingest.  ``start_event_ingest`` decodes and types each line once and appends
to a Parquet table through the file sink, whose commit log makes the output
exactly-once across restarts.

Arrival counts.  ``start_arrival_counts`` keeps running counts per arrival day
and file group in Spark's state store (one small row per key, no watermark,
since late lines must still count) and republishes the whole count table
after each batch.

Cohort upkeep.  ``start_cohort_upkeep`` maintains the cohort as lines arrive.
Per entity it keeps a bounded summary: the number of events so far and the
first ``max_len + 1`` events in history order.  That is all the cohort test
needs, and it is bounded for every key, including one that receives a large
share of all lines.  A batch adds a folder ``batch=<id>`` with the new
summaries of the entities it changes and never rewrites the others; the last
row of an entity counts.  Every ``fold_every`` batches a folder holds all
entities, so readers start from there and older folders can be deleted.  A
batch reads only folders before its own, so a batch replayed after a failure
gives the same result.  The cohort table is kept the same way
(``read_cohort_table`` reads it).  Optionally the order-free rules of the
cohort are republished after each batch: it adds the itemset counts of new
baskets and takes off those of the baskets they replace.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortmine.functions.columns import distinct_basket, file_group
from cohortmine.operators.histories import (
    EVENT_ORDER,
    EVENT_PAYLOAD,
    cohort_filter,
    cohort_rows,
    event_counts,
    event_struct,
    first_events,
    history_window,
)
from cohortmine.operators.mining import (
    DEFAULT_MIN_CONFIDENCE,
    DEFAULT_MIN_SUPPORT,
    itemset_counts,
    patterns_from_counts,
)
from cohortmine.plans.cohort import coded_events, registry_events
from cohortmine.session import LineageScope
from cohortmine.sources.registry import MALIGNANT_STATUSES

REGISTRY_LINE_SCHEMA = ("value string, source_path string, line_number bigint, "
                        "received_at timestamp")
MICROS_PER_DAY = 86_400_000_000


def line_stream(spark: SparkSession, landing_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Registry lines as a stream of Parquet files landing in ``landing_dir``."""
    reader = spark.readStream.schema(REGISTRY_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_event_ingest(spark: SparkSession, landing_dir: str, events_dir: str,
                       checkpoint_dir: str, available_now: bool = True,
                       interval: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append decoded, typed events of every landed line to ``events_dir``."""
    events = registry_events(line_stream(spark, landing_dir, max_files_per_trigger))
    writer = (events.writeStream.format("parquet").outputMode("append")
              .option("path", events_dir).option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now, interval).start()


def arrival_day(ts: str = "received_at") -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.call_function("date_from_unix_date", days)


def arrival_counts(lines: DataFrame, statuses: Sequence[str] = MALIGNANT_STATUSES) -> DataFrame:
    """Lines and malignant lines per arrival day and file group."""
    malignant = F.substring("value", 224, 1).isin(list(statuses))
    return (lines.groupBy(arrival_day().alias("day"), file_group().alias("file_group"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(malignant, 1)).alias("malignant")))


def start_arrival_counts(spark: SparkSession, landing_dir: str, counts_dir: str,
                         checkpoint_dir: str, available_now: bool = True,
                         interval: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-day, per-group line counts current as lines land.

    Complete output mode: after each batch the whole count table (one row
    per day and group) replaces the published one.
    """
    counts = arrival_counts(line_stream(spark, landing_dir, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counts_dir)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now, interval).start()


# Cohort upkeep --------------------------------------------------------------

def current_folders(table: DataFrame) -> DataFrame:
    """Rows of a table of batches from the last batch on that holds all entities."""
    start = table.filter("whole").select(F.max("batch")).scalar()
    return table.filter(F.col("batch") >= F.coalesce(start, F.lit(0)))


def last_rows(table: DataFrame, key: str = "entity_id") -> DataFrame:
    """The last row of each key in a table of batches."""
    fields = [c for c in table.columns if c not in (key, "whole", "batch")]
    return (table.groupBy(key).agg(F.max_by(F.struct(*fields), "batch").alias("__last"))
            .select(key, "__last.*"))


def batch_summaries(events: DataFrame, limit: int, key: str = "entity_id") -> DataFrame:
    """Per entity of a batch: its event count and first ``limit`` events, sorted."""
    counts = event_counts(events, key).withColumnRenamed("n_events", "n")
    # The rows are sorted by now, so the first one of an entity looks ahead for the others.
    ahead = history_window(key).rowsBetween(0, limit - 1)
    first = (first_events(events, limit, key)
             .withColumn("events", F.collect_list(event_struct(EVENT_ORDER, EVENT_PAYLOAD))
                         .over(ahead))
             .filter(F.col("position") == 1).select(key, "events"))
    return counts.join(first, key).select(key, F.col("n").cast("long").alias("n"), "events")


def merge_summaries(old: DataFrame, new: DataFrame, limit: int, max_len: int,
                    key: str = "entity_id") -> DataFrame:
    """Add a batch's summaries to the stored ones; still bounded per entity.

    Counts add up; the events are the first ``limit`` of both, re-sorted.  An
    entity past ``max_len`` events can never re-enter the cohort, so only its
    count is kept.
    """
    o = old.select(key, F.col("n").alias("__n_old"), F.col("events").alias("__e_old"))
    b = new.select(key, F.col("n").alias("__n_new"), F.col("events").alias("__e_new"))
    joined = o.join(b, key, "full_outer")
    n = F.coalesce("__n_old", F.lit(0)) + F.coalesce("__n_new", F.lit(0))
    both = (F.when(F.col("__e_old").isNull(), F.col("__e_new"))
            .when(F.col("__e_new").isNull(), F.col("__e_old"))
            .otherwise(F.concat("__e_old", "__e_new")))
    ordered = F.sort_array(both)
    events = F.when(n <= max_len, F.slice(ordered, 1, limit)).otherwise(F.slice(ordered, 1, 0))
    return joined.select(key, n.alias("n"), events.alias("events"))


class CohortUpkeep:
    """``foreachBatch`` function that keeps the cohort (and optionally rules) current."""

    def __init__(self, lookup: DataFrame, state_dir: str, cohort_dir: str,
                 rules_dir: str | None = None, fold_every: int = 100, min_len: int = 2,
                 max_len: int = 4, min_gap_months: int = 3,
                 min_support: float = DEFAULT_MIN_SUPPORT,
                 min_confidence: float = DEFAULT_MIN_CONFIDENCE):
        self.lookup = lookup
        self.state_dir = state_dir
        self.cohort_dir = cohort_dir
        self.rules_dir = rules_dir
        self.counts_dir = f"{state_dir}_itemset_counts"
        self.fold_every = fold_every
        self.min_len = min_len
        self.max_len = max_len
        self.min_gap_months = min_gap_months
        self.min_support = min_support
        self.min_confidence = min_confidence

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        limit = self.max_len + 1
        whole = (batch_id + 1) % self.fold_every == 0

        def write(df: DataFrame, folder: str) -> DataFrame:
            path = f"{folder}/batch={batch_id}"
            df.withColumn("whole", F.lit(whole)).write.mode("overwrite").parquet(path)
            return spark.read.parquet(path).drop("whole")

        with LineageScope(spark) as scope:
            # The summaries read the events twice; the lines are decoded once.
            events = scope.cut(coded_events(batch, self.lookup)
                               .select("entity_id", *EVENT_ORDER, *EVENT_PAYLOAD), "batch-events")
            changed = scope.cut(batch_summaries(events, limit), "batch-summaries")
            stored = self._stored(spark, changed, batch_id)
            if not whole:
                stored = stored.join(changed.select("entity_id"), "entity_id", "left_semi")
            old = last_rows(stored)
            if self.rules_dir:
                old = scope.cut(old, "old-summaries")
            merged = write(merge_summaries(old, changed, limit, self.max_len), self.state_dir)
            cohort = write(self._cohort(merged), self.cohort_dir)
            if self.rules_dir:
                baskets = cohort.withColumn("sign", F.lit(1))
                if not whole:
                    baskets = baskets.unionByName(self._cohort(old).withColumn("sign", F.lit(-1)))
                write(self._count_changes(baskets), self.counts_dir)
                self._publish_rules(spark, scope)

    def _stored(self, spark: SparkSession, summaries: DataFrame, batch_id: int) -> DataFrame:
        """Summaries written by earlier batches; state that cannot be read is an error."""
        schema = (StructType(list(summaries.schema.fields))
                  .add("whole", "boolean").add("batch", "long"))
        try:
            state = spark.read.schema(schema).parquet(self.state_dir)
        except AnalysisException as problem:
            if problem.getCondition() != "PATH_NOT_FOUND":
                raise
            state = summaries.limit(0).select(
                "*", F.lit(False).alias("whole"), F.lit(0).cast("long").alias("batch"))
        return current_folders(state.filter(F.col("batch") < batch_id))

    def _cohort(self, summaries: DataFrame) -> DataFrame:
        """Cohort rows of entities; those outside the cohort have NULL in all fields.

        Entities with fewer than ``min_len`` events were never in it and are left out.
        """
        history = summaries.filter(F.col("n") >= self.min_len).select(
            "entity_id", F.col("events").alias("history"))
        test = cohort_filter(self.min_len, self.max_len, self.min_gap_months)
        return cohort_rows(history.withColumn("history", F.when(test, F.col("history"))))

    def _count_changes(self, cohort: DataFrame) -> DataFrame:
        """Itemset counts to add for cohort rows of ``sign`` 1 and to take off for -1."""
        baskets = cohort.filter("categories IS NOT NULL").select(
            "sign", distinct_basket("categories").alias("items"))
        counts = itemset_counts(baskets, by=("sign",)).groupBy("items").agg(
            F.sum(F.col("freq") * F.col("sign")).alias("freq"))
        # One row at least, so that a batch of all entities is known as such.
        none = cohort.sparkSession.range(1).select(
            F.array().cast("array<string>").alias("items"), F.lit(0).cast("long").alias("freq"))
        return counts.filter("freq <> 0").unionByName(none)

    def _publish_rules(self, spark: SparkSession, scope: LineageScope) -> None:
        """Rules from the sum of the count changes (no re-mining)."""
        counts = scope.cut(current_folders(spark.read.parquet(self.counts_dir)).groupBy("items")
                           .agg(F.sum("freq").alias("freq")).filter("freq > 0"), "itemset-counts")
        rules = patterns_from_counts(counts, self.min_support).rules(self.min_confidence)
        (rules.select("antecedent", "consequent", "confidence", "frequency")
         .write.mode("overwrite").parquet(self.rules_dir))


def read_cohort_table(spark: SparkSession, cohort_dir: str) -> DataFrame:
    """The maintained cohort: the last row of each entity, if that is in the cohort."""
    return (last_rows(current_folders(spark.read.parquet(cohort_dir)))
            .filter("categories IS NOT NULL")
            .select("entity_id", "segment", "n_events", "categories", "measures"))


def start_cohort_upkeep(spark: SparkSession, landing_dir: str, lookup: DataFrame,
                        state_dir: str, cohort_dir: str, checkpoint_dir: str,
                        rules_dir: str | None = None, fold_every: int = 100,
                        available_now: bool = True, interval: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain the cohort table (and rules, with ``rules_dir``) as lines land."""
    upkeep = CohortUpkeep(lookup, state_dir, cohort_dir, rules_dir, fold_every)
    lines = line_stream(spark, landing_dir, max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(upkeep).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()
