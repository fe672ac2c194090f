"""Reshaping: cohort to level rows, wide rows to long and back, depth.

All but ``widen_events`` are row-local projections and ``explode``s that
never shuffle; ``widen_events`` is one aggregation on the entity key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmine.functions.columns import strip_position_tag
from cohortmine.sources.tables import WIDE_AGES, WIDE_LEVELS

KEY = "entity_id"


def cohort_levels(cohort: DataFrame, pool_from: int = 3, key: str = KEY) -> DataFrame:
    """One row per cohort event: level = min(position, pool_from).

    Positions 3 and 4 share level 3 by default, so a four-event entity adds
    two rows there.  Columns: key, segment, level, position, category, measure.
    """
    events = cohort.select(key, "segment",
                           F.posexplode(F.arrays_zip("categories", "measures")).alias("__p", "__e"))
    return events.select(
        key, "segment",
        F.least(F.col("__p") + 1, F.lit(pool_from)).cast("int").alias("level"),
        (F.col("__p") + 1).cast("int").alias("position"),
        F.col("__e.categories").alias("category"),
        F.col("__e.measures").alias("measure"))


def wide_cells(wide: DataFrame, levels: Sequence[str] = WIDE_LEVELS,
               ages: Sequence[str] = WIDE_AGES, key: str = "Patient_ID") -> DataFrame:
    """One row per non-NULL level cell of a wide row: position, raw label, age."""
    cells = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.col(lv).alias("raw"), F.col(ag).alias("measure"))
        for i, (lv, ag) in enumerate(zip(levels, ages))])
    return (wide.select(key, "Sex", F.explode(cells).alias("__c"))
            .filter(F.col("__c.raw").isNotNull())
            .select(key, "Sex", "__c.position", "__c.raw", "__c.measure"))


def unpivot_levels(wide: DataFrame, pool_from: int = 3, key: str = "Patient_ID") -> DataFrame:
    """Wide export to long rows: Patient_ID, level, category, measure, segment.

    Level 3 pools positions 3 and 4; the category loses its position tag; a
    NULL age keeps its row and a NULL level drops it.
    """
    cells = wide_cells(wide, key=key)
    return cells.select(
        key,
        F.least(F.col("position"), F.lit(pool_from)).cast("int").alias("level"),
        strip_position_tag("raw").alias("category"),
        F.col("measure"),
        F.col("Sex").alias("segment"))


def classify_depth(wide: DataFrame, key: str = "Patient_ID") -> DataFrame:
    """Depth of each wide row: the last position whose level is set (2 to 4)."""
    depth = (F.when(F.col("Level_4").isNotNull(), 4)
             .when(F.col("Level_3").isNotNull(), 3)
             .otherwise(2))
    return wide.select(key, depth.cast("int").alias("depth"))


def widen_cohort(cohort: DataFrame, width: int = 4, sep: str = "_", key: str = KEY) -> DataFrame:
    """Cohort to the wide interchange layout with position-tagged levels.

    ``Level_i`` is the i-th category, an underscore and ``i``; ``Age_i`` the
    i-th measure; both NULL past the history's end.
    """
    levels = [F.concat(F.get("categories", i), F.lit(f"{sep}{i + 1}")).alias(f"Level_{i + 1}")
              for i in range(width)]
    ages = [F.get("measures", i).alias(f"Age_{i + 1}") for i in range(width)]
    return cohort.select(F.col(key).alias("Patient_ID"), F.col("segment").alias("Sex"),
                         *levels, *ages)


def widen_events(first: DataFrame, width: int = 4, key: str = KEY,
                 fields: Sequence[tuple[str, str]] = (("seq", "Seq"), ("month", "Month"),
                                                      ("year", "Year"), ("category", "Level"),
                                                      ("measure", "Age"))) -> DataFrame:
    """Numbered columns from rows carrying ``position`` (at most one per position).

    One aggregation on the key; each output cell is the value at that
    position, NULL when the position is absent or its value is NULL.
    """
    cells = []
    for i in range(1, width + 1):
        for col, name in fields:
            cells.append(F.max(F.when(F.col("position") == i, F.col(col))).alias(f"{name}_{i}"))
    return first.groupBy(key).agg(*cells)
