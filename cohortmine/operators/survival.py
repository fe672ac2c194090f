"""Time from an entity's first event to its next one, and the risk of a next one.

Entities are followed from their first month on.  Those without a next event are
censored: they count as being at risk up to their last known month and no longer.  All
that leaves the entities is a table of counts per group and time, which is small however
many entities there are; running totals over it give the Kaplan-Meier estimate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmine.functions.columns import month_index

RISK_YEARS = (1, 5, 10, 20)


def follow_entities(events: DataFrame, min_gap_months: int = 3, key: str = "entity_id",
                    payload: Sequence[str] = ("category",)) -> DataFrame:
    """Per entity: its first month, the time followed and whether a next event ended it.

    Columns: the key, ``start`` (12 * year + month), ``months`` followed, ``further`` and
    one array of distinct known values per ``payload`` column, taken from all events of the
    starting month.  The next event is the earliest one at least ``min_gap_months`` after
    the start; without one the time runs to the last event.  Events without a year or a
    month of 1 to 12 are left out.  Repeated events change nothing: they merge per month
    before the entity's months are gathered, so an entity is as large as its number of
    different months.
    """
    dated = events.filter(F.col("month").between(1, 12) & F.col("year").isNotNull())
    values = F.struct(*[F.collect_set(c).alias(c) for c in payload])
    monthly = (dated.groupBy(key, month_index("year", "month").alias("at"))
               .agg(values.alias("values")))
    followed = monthly.groupBy(key).agg(
        F.min("at").alias("start"), F.max("at").alias("last"), F.collect_list("at").alias("all"),
        F.min_by("values", "at").alias("values"))
    following = F.array_min(F.filter("all", lambda m: m >= F.col("start") + min_gap_months))
    return followed.select(
        key, "start", (F.coalesce(following, "last") - F.col("start")).alias("months"),
        following.isNotNull().alias("further"),
        *[F.col("values")[c].alias(c) for c in payload])


def further_event_risk(followed: DataFrame, group: str = "category",
                       years: Sequence[int] = RISK_YEARS) -> DataFrame:
    """Kaplan-Meier risk of a next event within each number of years, per group.

    ``followed`` has one row per entity and group with ``months`` and ``further``.
    Columns: the group, years, entities, further (those with a next event in time) and
    risk.
    """
    by_time = followed.groupBy(group, "months").agg(
        F.count(F.lit(1)).alias("leaving"), F.count_if("further").alias("next"))
    # Everybody whose time is at least as long is still at risk.
    later = Window.partitionBy(group).orderBy(F.desc("months"))
    stay = by_time.withColumn(
        "stay", 1 - F.col("next").cast("double") / F.sum("leaving").over(later))
    within = F.col("months") <= 12 * F.col("years")
    return (stay.withColumn("years", F.explode(F.array(*map(F.lit, years))))
            .groupBy(group, "years")
            .agg(F.sum("leaving").alias("entities"),
                 F.sum(F.when(within, F.col("next")).otherwise(0)).alias("further"),
                 (1 - F.product(F.when(within, F.col("stay")).otherwise(1.0))).alias("risk")))
