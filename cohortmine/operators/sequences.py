"""Ordered patterns in histories: subsequences, transitions and gaps.

Histories of the cohort hold at most ``max_len`` events, so every ordered
subsequence of a history can be enumerated inside its row (``2^k - 1`` index
subsets) and counted with one ``groupBy``, which Spark pre-aggregates before
the shuffle.  Transitions and gaps are adjacent pairs of a history array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmine.functions.columns import month_index
from cohortmine.operators.mining import DEFAULT_MIN_SUPPORT, min_count, subset_masks


def ordered_subsequences(items: Column | str) -> Column:
    """Every non-empty subsequence of an array, in order, repeats kept apart.

    Distinct subsequences only: ``[Bladder, Bladder]`` yields ``[Bladder]``
    once and ``[Bladder, Bladder]`` once.
    """
    arr = F.col(items) if isinstance(items, str) else items
    masks = subset_masks(arr, 1, "limit the length of the histories first")
    subs = F.transform(
        masks,
        lambda m: F.filter(
            arr, lambda x, i: F.call_function("shiftright", m, i).bitwiseAND(F.lit(1)) == 1))
    return F.when(F.size(arr) > 0, F.array_distinct(subs))


def sequential_patterns(histories: DataFrame, items: str = "categories",
                        min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Ordered patterns contained in at least ``ceil(min_support * N)`` histories.

    ``freq`` counts entities whose history contains the pattern as a
    subsequence (gaps allowed, each event used once), each entity once.
    """
    rows = histories.filter(F.col(items).isNotNull())
    n = rows.select(F.count(F.lit(1))).scalar()
    patterns = rows.select(F.explode(ordered_subsequences(items)).alias("pattern"))
    counts = patterns.groupBy("pattern").agg(F.count(F.lit(1)).alias("freq"))
    return counts.filter(F.col("freq") >= min_count(min_support, n))


def transitions(histories: DataFrame, items: str = "categories") -> DataFrame:
    """How often one item follows another, per 1-based step of the history."""
    arr = F.col(items)
    n = F.size(arr)
    steps = F.transform(
        F.sequence(F.lit(1), n - 1),
        lambda p: F.struct(p.alias("from_position"),
                           F.get(arr, p - 1).alias("from_category"),
                           F.get(arr, p).alias("to_category")))
    pairs = histories.filter(n >= 2).select(F.inline(steps))
    return (pairs.groupBy("from_position", "from_category", "to_category")
            .agg(F.count(F.lit(1)).alias("pairs")))


def adjacent_gaps(histories: DataFrame, history: str = "history") -> DataFrame:
    """One row per adjacent pair of a history of structs with year, month, category.

    Columns: from_position (1-based), from_category, to_category and gap, the
    later event's month index minus the earlier one's (may be negative).
    """
    h = F.col(history)
    steps = F.transform(
        F.sequence(F.lit(1), F.size(h) - 1),
        lambda p: F.struct(
            p.cast("int").alias("from_position"),
            F.get(h, p - 1)["category"].alias("from_category"),
            F.get(h, p)["category"].alias("to_category"),
            (month_index(F.get(h, p)["year"], F.get(h, p)["month"])
             - month_index(F.get(h, p - 1)["year"], F.get(h, p - 1)["month"])).alias("gap")))
    return histories.filter(F.size(history) >= 2).select(F.inline(steps))


def gap_summary(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pairs, backward pairs and min, max, mean absolute gap per ``keys``."""
    return pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(F.col("gap") < 0, F.lit(1))).alias("backward"),
        F.min(F.abs("gap")).cast("int").alias("min_gap"),
        F.max(F.abs("gap")).cast("int").alias("max_gap"),
        F.avg(F.abs("gap")).alias("mean_gap"))


def step_gaps(histories: DataFrame, history: str = "history") -> DataFrame:
    """Months between consecutive events per step: count, backward, min, max, mean.

    ``history`` is an array of structs with ``year`` and ``month``; min, max
    and mean are over absolute gaps.
    """
    return gap_summary(adjacent_gaps(histories, history), ["from_position"])


def site_pair_gaps(histories: DataFrame, history: str = "history") -> DataFrame:
    """The same gap summary per (from site, to site) pair of consecutive events."""
    return gap_summary(adjacent_gaps(histories, history), ["from_category", "to_category"])
