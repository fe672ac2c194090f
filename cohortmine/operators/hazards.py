"""Cox regression: which traits raise the hazard of a next event, all others held equal.

Entities with the same traits and time count as one row, and each step of the fit adds up
such rows in Spark.  What reaches the driver is one sum per time and trait and one per pair
of traits, whose number depends on the calendar and on the labels, not on the entities.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmine.functions.columns import positions_in
from cohortmine.session import cut_lineage

# Newton steps end once no coefficient moves by more than this.
PRECISION = 1e-8
HAZARD_SCHEMA = "factor string, value string, entities bigint, further bigint, hazard_ratio double"


def hazard_ratios(followed: DataFrame, factors: Sequence[str], penalty: float = 1.0) -> DataFrame:
    """Hazard ratio of every value of every factor, from one model of them all.

    ``followed`` has one row per entity with ``months``, ``further`` and an array of values
    per factor; an entity counts under each value it holds.  The coefficients maximise the
    log partial likelihood (Breslow's form for tied times) minus ``penalty`` times half
    their squared sum, which keeps them finite and unique although no value serves as a
    reference.  Without any next event every ratio is 1.

    Columns: factor, value, entities, further (those with a next event) and hazard_ratio.
    """
    traits = F.concat(*[F.transform(F.array_distinct(f), lambda v: F.struct(
        F.lit(f).alias("factor"), v.cast("string").alias("value"))) for f in factors])
    groups = cut_lineage(followed.groupBy(F.array_sort(traits).alias("traits"), "months").agg(
        F.count(F.lit(1)).alias("entities"), F.count_if("further").alias("further")), "traits")
    values = (groups.select(F.explode("traits").alias("trait"), "entities", "further")
              .groupBy("trait.factor", "trait.value")
              .agg(F.sum("entities").alias("entities"), F.sum("further").alias("further"))
              .orderBy("factor", "value").collect())
    spark = followed.sparkSession
    if not values:
        return spark.createDataFrame([], HAZARD_SCHEMA)
    names = [f"{v.factor}={v.value}" for v in values]
    held = F.transform("traits", lambda t: F.concat_ws("=", t["factor"], t["value"]))
    groups = cut_lineage(groups.select(positions_in(held, names).alias("held"), "months",
                                       "entities", "further"), "numbered-traits")
    ratios = np.exp(_fit(groups, np.array([float(v.further) for v in values]), penalty))
    return spark.createDataFrame([(*v, float(r)) for v, r in zip(values, ratios)], HAZARD_SCHEMA)


def _fit(groups: DataFrame, further: np.ndarray, penalty: float) -> np.ndarray:
    """Coefficients of the traits by Newton steps, halved where they overshoot."""
    ends = groups.groupBy("months").agg(F.sum("further").alias("next")).toPandas()
    ends = ends.sort_values("months")
    months, events = ends["months"].to_numpy(), ends["next"].to_numpy(dtype=float)
    at, step, best = np.zeros(len(further)), np.zeros(len(further)), -np.inf
    while True:
        weighted = _weigh(groups, at + step)
        risk = _at_risk(weighted, months, len(further))
        everybody, holding = risk[:, -1], risk[:, :-1]
        value = ((at + step) @ further - events @ np.log(everybody)
                 - penalty / 2 * np.sum((at + step) ** 2))
        if value < best - 1e-9 * abs(best):
            step = step / 2
            continue
        at, best = at + step, value
        hazard = events / everybody
        slope = further - holding.T @ hazard - penalty * at
        curve = (_together(weighted, months, np.cumsum(hazard), len(at))
                 - (holding * (hazard / everybody)[:, None]).T @ holding
                 + penalty * np.eye(len(at)))
        step = np.linalg.solve(curve, slope)
        if np.abs(step).max() < PRECISION:
            return at + step


def _weigh(groups: DataFrame, coefficients: np.ndarray) -> DataFrame:
    """Groups with their relative hazard times their number of entities."""
    b = F.lit(coefficients.tolist())
    score = F.aggregate("held", F.lit(0.0), lambda total, k: total + F.get(b, k))
    return groups.select("held", "months", (F.col("entities") * F.exp(score)).alias("weight"))


def _at_risk(weighted: DataFrame, months: np.ndarray, n_traits: int) -> np.ndarray:
    """Weight still at risk per time, under each trait and (last column) in all."""
    sums = (weighted.select("months", "weight", F.explode(
                F.array_append("held", F.lit(n_traits))).alias("trait"))
            .groupBy("months", "trait").agg(F.sum("weight").alias("weight")).toPandas())
    leaving = np.zeros((len(months), n_traits + 1))
    leaving[np.searchsorted(months, sums["months"]), sums["trait"]] = sums["weight"]
    return np.cumsum(leaving[::-1], axis=0)[::-1]


def _together(weighted: DataFrame, months: np.ndarray, hazard: np.ndarray,
              n_traits: int) -> np.ndarray:
    """Weight times the hazard lived through, per pair of traits held together."""
    lived = weighted.sparkSession.createDataFrame(
        list(zip(months.tolist(), hazard.tolist())), "months int, hazard double")
    # One row per month of the calendar that any entity's time ends at.
    sums = (weighted.join(F.broadcast(lived), "months")
            .select("held", F.explode("held").alias("one"),
                    (F.col("weight") * F.col("hazard")).alias("lived"))
            .select("one", F.explode("held").alias("other"), "lived")
            .groupBy("one", "other").agg(F.sum("lived").alias("lived")).toPandas())
    out = np.zeros((n_traits, n_traits))
    out[sums["one"], sums["other"]] = sums["lived"]
    return out
