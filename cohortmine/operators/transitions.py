"""Steps from one category to the next, compared with what their strata explain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmine.operators.mining import join_null_safe


def adjusted_transitions(steps: DataFrame, strata: Sequence[str]) -> DataFrame:
    """How often each step occurs against its expected count within ``strata``.

    ``steps`` has one row per step with ``from_site`` and ``to_site``.  For each pair,
    ``expected`` adds up, over the strata, the count that independent margins give, and
    ``odds_ratio`` is the Mantel-Haenszel estimate, NULL when its divisor is 0.  Every
    site that starts a step meets every site that ends one, also in pairs never seen.

    The steps are counted once; all else works on counts per stratum and pair.  A stratum
    in which a site starts (or ends) no step adds 0 to all three sums of its pairs, so
    only the margins that meet in a stratum are joined.
    """
    strata = list(strata)
    cells = steps.groupBy(*strata, "from_site", "to_site").agg(F.count(F.lit(1)).alias("a"))
    starts = cells.groupBy(*strata, "from_site").agg(F.sum("a").alias("starting"))
    ends = cells.groupBy(*strata, "to_site").agg(F.sum("a").alias("ending"))
    sizes = cells.groupBy(*strata).agg(F.sum("a").cast("double").alias("n"))
    tables = join_null_safe(join_null_safe(starts, sizes, strata), ends, strata)
    tables = join_null_safe(tables, cells, [*strata, "from_site", "to_site"], "left")
    a = F.coalesce("a", F.lit(0)).cast("double")
    b, c = F.col("starting") - a, F.col("ending") - a
    d = F.col("n") - a - b - c
    sums = tables.groupBy("from_site", "to_site").agg(
        F.sum(F.coalesce("a", F.lit(0))).alias("observed"),
        F.sum(F.col("starting").cast("double") * F.col("ending") / F.col("n")).alias("expected"),
        F.sum(a * d / F.col("n")).alias("together"), F.sum(b * c / F.col("n")).alias("apart"))
    # One row per site holds all sites that end a step: as many as the lookup has labels.
    all_ends = cells.agg(F.collect_set("to_site")).scalar()
    pairs = cells.select("from_site").distinct().withColumn("to_site", F.explode(all_ends))
    return pairs.join(sums, ["from_site", "to_site"], "left").select(
        "from_site", "to_site", F.coalesce("observed", F.lit(0)).alias("observed"),
        F.coalesce("expected", F.lit(0.0)).alias("expected"),
        F.when(F.col("apart") > 0, F.try_divide("together", "apart")).alias("odds_ratio"))
