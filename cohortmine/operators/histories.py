"""Per-entity event histories and the cohort tests on them.

History order is by ``seq`` ascending, then year, month, category and measure,
NULLs first.  Two ways of building histories are offered:

* ``collect_histories`` gathers every event of every entity.  Its output row
  for an entity grows with that entity's events, so it suits exploration of
  entities of ordinary size.
* ``bounded_histories`` keeps at most ``max_len + 1`` events per entity with
  ``row_number() <= max_len + 1``.  Spark plans that filter as a window group
  limit that already runs before the shuffle, so a hot key (the blank id holds
  about a tenth of all lines) sends at most ``max_len + 1`` rows per map task
  and no task ever holds a long history.  An entity that comes back with
  ``max_len + 1`` events is known to be too long and is dropped whole.

The cohort tests (length, strictly rising ``seq``, spacing in months) are
array expressions on the bounded histories and need no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmine.functions.columns import month_index

KEY = "entity_id"
# Sort keys of the history order, most significant first.
EVENT_ORDER: tuple[str, ...] = ("seq", "year", "month", "category", "measure")
# Event fields carried in a history besides the sort keys.
EVENT_PAYLOAD: tuple[str, ...] = ("segment",)


def key_columns(key: str | Sequence[str]) -> list[str]:
    """A key given as one column name or several, as a list."""
    return [key] if isinstance(key, str) else list(key)


def event_struct(order: Sequence[str] = EVENT_ORDER,
                 payload: Sequence[str] = EVENT_PAYLOAD) -> Column:
    """Struct led by the sort keys, so sorting structs sorts events."""
    return F.struct(*[F.col(c) for c in (*order, *payload)])


def history_window(key: str | Sequence[str] = KEY, order: Sequence[str] = EVENT_ORDER,
                   payload: Sequence[str] = EVENT_PAYLOAD) -> Window:
    """Window over one entity's events in history order."""
    return Window.partitionBy(*key_columns(key)).orderBy(
        *[F.col(c).asc_nulls_first() for c in (*order, *payload)])


def collect_histories(events: DataFrame, key: str | Sequence[str] = KEY,
                      order: Sequence[str] = EVENT_ORDER,
                      payload: Sequence[str] = EVENT_PAYLOAD) -> DataFrame:
    """Every event of each entity as one sorted ``history`` array of structs."""
    return (events.groupBy(*key_columns(key))
            .agg(F.sort_array(F.collect_list(event_struct(order, payload))).alias("history")))


def first_events(events: DataFrame, n: int, key: str | Sequence[str] = KEY,
                 order: Sequence[str] = EVENT_ORDER,
                 payload: Sequence[str] = EVENT_PAYLOAD) -> DataFrame:
    """The first ``n`` events of each entity in history order, with ``position``.

    ``row_number() <= n`` becomes a window group limit that Spark applies
    before and after the shuffle, so no key sends more than ``n`` rows per
    map task.
    """
    w = history_window(key, order, payload)
    return (events.withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= n))


def bounded_histories(events: DataFrame, max_len: int, key: str | Sequence[str] = KEY,
                      order: Sequence[str] = EVENT_ORDER,
                      payload: Sequence[str] = EVENT_PAYLOAD) -> DataFrame:
    """Histories of at most ``max_len`` events; longer entities are dropped whole."""
    limited = first_events(events, max_len + 1, key, order, payload)
    hist = collect_histories(limited.drop("position"), key, order, payload)
    return hist.filter(F.size("history") <= max_len)


def adjacent_pairs(history: Column | str, fn) -> Column:
    """``fn(a, b)`` for each adjacent pair of a history, as an array."""
    h = F.col(history) if isinstance(history, str) else history
    n = F.size(h)
    return F.zip_with(F.slice(h, 1, n - 1), F.slice(h, 2, n - 1), fn)


def gap_flags(history: Column | str = "history", min_gap_months: int = 3) -> Column:
    """One flag per adjacent pair: absolute gap in whole months >= the minimum.

    NULL when any of the four date parts is NULL.  Dates running backwards
    pass, since the gap is taken absolutely.
    """
    return adjacent_pairs(
        history,
        lambda a, b: F.abs(month_index(b["year"], b["month"]) - month_index(a["year"], a["month"]))
        >= F.lit(min_gap_months))


def all_true(flags: Column) -> Column:
    """True when every flag is true; a NULL flag counts as false."""
    return F.forall(flags, lambda x: F.coalesce(x, F.lit(False)))


def strictly_rising(history: Column | str = "history", field: str = "seq") -> Column:
    """True when ``field`` rises strictly along the history; ties and NULLs fail."""
    return all_true(adjacent_pairs(history, lambda a, b: b[field] > a[field]))


def no_missing(history: Column | str = "history",
               fields: Sequence[str] = ("seq", "month", "year")) -> Column:
    """True when no event of the history lacks any of ``fields``."""
    h = F.col(history) if isinstance(history, str) else history
    return F.forall(h, lambda e: ~reduce(lambda a, b: a | b, [e[f].isNull() for f in fields]))


def cohort_filter(min_len: int = 2, max_len: int = 4, min_gap_months: int = 3,
                  history: str = "history") -> Column:
    """The cohort test on a sorted history column."""
    n = F.size(history)
    return ((n >= min_len) & (n <= max_len)
            & no_missing(history)
            & strictly_rising(history)
            & all_true(gap_flags(history, min_gap_months)))


# Names of the parallel arrays taken from a history, per event field.
HISTORY_ARRAYS: tuple[tuple[str, str], ...] = (
    ("seq", "seqs"), ("category", "categories"), ("measure", "measures"),
    ("month", "months"), ("year", "years"), ("segment", "segments"))


def history_fields(history: str = "history",
                   fields: Sequence[tuple[str, str]] = HISTORY_ARRAYS) -> list[Column]:
    """Parallel arrays (one per event field) from a history of structs."""
    def pick(f: str):
        return lambda e: e[f]
    return [F.transform(history, pick(f)).alias(name) for f, name in fields]


def cohort_rows(hist: DataFrame, key: str | Sequence[str] = KEY,
                history: str = "history") -> DataFrame:
    """Cohort schema from kept histories: segment of the first event, arrays in order."""
    return hist.select(
        *key_columns(key),
        F.get(F.col(history), 0)["segment"].alias("segment"),
        F.size(history).alias("n_events"),
        F.transform(history, lambda e: e["category"]).alias("categories"),
        F.transform(history, lambda e: e["measure"]).alias("measures"),
    )


def build_cohort_from_events(events: DataFrame, min_len: int = 2, max_len: int = 4,
                             min_gap_months: int = 3, key: str = KEY) -> DataFrame:
    """Entities with ``min_len``..``max_len`` events, rising ``seq`` and spaced dates.

    One shuffle on the entity key; see the module notes on the hot key.
    """
    hist = bounded_histories(events, max_len, key)
    kept = hist.filter(cohort_filter(min_len, max_len, min_gap_months))
    return cohort_rows(kept, key)


def cohort_histories(events: DataFrame, min_len: int = 2, max_len: int = 4,
                     min_gap_months: int = 3, key: str = KEY) -> DataFrame:
    """Like ``build_cohort_from_events`` but keeps the full ``history`` structs."""
    hist = bounded_histories(events, max_len, key)
    return hist.filter(cohort_filter(min_len, max_len, min_gap_months))


def event_counts(events: DataFrame, key: str = KEY) -> DataFrame:
    """Events per entity; partial aggregation makes a hot key cheap."""
    return events.groupBy(key).agg(F.count(F.lit(1)).cast("int").alias("n_events"))


def sequence_summary(events: DataFrame, key: str = KEY, seq: str = "seq") -> DataFrame:
    """Per entity: event count and whether ``seq`` rises strictly in history order.

    History order sorts by ``seq`` first, so the sequence rises strictly
    exactly when no ``seq`` is NULL and no two events share one.  That is two
    aggregation levels, (entity, seq) then entity, both reduced before the
    shuffle, so a hot entity never lands whole in one task.
    """
    per_seq = events.groupBy(key, seq).agg(F.count(F.lit(1)).alias("__c"))
    return (per_seq.groupBy(key)
            .agg(F.sum("__c").cast("int").alias("n_events"),
                 F.max(F.col(seq).isNull()).alias("__has_null"),
                 F.max("__c").alias("__max_tie"))
            .select(key, "n_events",
                    (~F.col("__has_null") & (F.col("__max_tie") == 1)).alias("rising")))


def spacing_summary(events: DataFrame, min_gap_months: int = 3, key: str = KEY) -> DataFrame:
    """Per entity: event count and whether every adjacent pair is spaced.

    History order sorts by ``seq``, ``year`` and ``month`` first, so events
    sharing those three values are adjacent and lie 0 months apart.  The test
    therefore needs only per-(entity, seq, year, month) counts, aggregated
    before the shuffle, and ``lag`` across those groups: a group of two or
    more events fails (unless the minimum gap is 0 or less), and so does a
    step between consecutive groups below the minimum.  A NULL year or month
    fails wherever it takes part in a pair.  The window sees one row per
    distinct (seq, year, month) of an entity, which the field widths bound,
    instead of every event of a hot entity.
    """
    groups = events.groupBy(key, "seq", "year", "month").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first()
                                         for c in ("seq", "year", "month")])
    mi = month_index("year", "month")
    inside_ok = (F.col("__c") == 1) | (F.lit(min_gap_months <= 0) & mi.isNotNull())
    prev = F.lag(mi).over(w)
    step_ok = F.when(F.row_number().over(w) == 1, F.lit(True)).otherwise(
        F.coalesce(F.abs(mi - prev) >= F.lit(min_gap_months), F.lit(False)))
    flagged = groups.select(key, "__c", (inside_ok & step_ok).alias("__ok"))
    return (flagged.groupBy(key)
            .agg(F.sum("__c").cast("int").alias("n_events"),
                 F.bool_and("__ok").alias("spaced")))


def gap_summary_per_entity(events: DataFrame, min_gap_months: int = 3,
                           key: str = KEY) -> DataFrame:
    """Per entity of two or more events: adjacent pairs by spacing outcome.

    The same decomposition as ``spacing_summary``: events tied on (seq, year,
    month) form ``c - 1`` pairs 0 months apart, and consecutive tie groups
    form one pair each.  Columns: n_events, pairs, spaced_pairs,
    unspaced_pairs, null_pairs (a missing year or month on either side).
    The result is bounded per entity, unlike the per-pair flag arrays.
    """
    groups = events.groupBy(key, "seq", "year", "month").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first()
                                         for c in ("seq", "year", "month")])
    mi = month_index("year", "month")
    prev = F.lag(mi).over(w)
    first = F.row_number().over(w) == 1
    inside = F.col("__c") - 1
    step_null = ~first & (mi.isNull() | prev.isNull())
    step_spaced = ~first & (F.abs(mi - prev) >= F.lit(min_gap_months))
    step_unspaced = ~first & (F.abs(mi - prev) < F.lit(min_gap_months))
    inside_null = F.when(mi.isNull(), inside).otherwise(F.lit(0))
    inside_spaced = F.when(mi.isNotNull() & F.lit(min_gap_months <= 0), inside).otherwise(F.lit(0))
    inside_unspaced = F.when(mi.isNotNull() & F.lit(min_gap_months > 0), inside).otherwise(F.lit(0))
    flagged = groups.select(
        key, "__c",
        (inside_null + F.coalesce(step_null.cast("long"), F.lit(0))).alias("__null"),
        (inside_spaced + F.coalesce(step_spaced.cast("long"), F.lit(0))).alias("__spaced"),
        (inside_unspaced + F.coalesce(step_unspaced.cast("long"), F.lit(0))).alias("__unspaced"))
    summary = flagged.groupBy(key).agg(
        F.sum("__c").cast("int").alias("n_events"),
        F.sum("__spaced").cast("bigint").alias("spaced_pairs"),
        F.sum("__unspaced").cast("bigint").alias("unspaced_pairs"),
        F.sum("__null").cast("bigint").alias("null_pairs"))
    return (summary.filter(F.col("n_events") >= 2)
            .select(key, "n_events", (F.col("n_events") - 1).cast("bigint").alias("pairs"),
                    "spaced_pairs", "unspaced_pairs", "null_pairs"))
