"""Telling associations from chance: exact tests, many-test correction, redundancy.

A rule's test needs four counts: baskets in all, with the antecedent, with the
consequent, and with both.  The rules themselves are few whatever the number of baskets,
since each frequent itemset takes a fixed share of them; so the tail sums run as an Arrow
function over rules, never over baskets.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cohortmine.operators.mining import all_subsets

# Terms of a tail that are summed at a time.
TERMS = 1 << 14


def stirling_error(n: float) -> float:
    """log(n!) minus Stirling's approximation, (n + 1/2) log n - n + log(2 pi) / 2."""
    if n < 16:
        return math.lgamma(n + 1) - (n + 0.5) * math.log(n) + n - 0.5 * math.log(2 * math.pi)
    return (1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * n * n)) / (n * n)) / (n * n)) / n


def deviance(x: float, mean: float) -> float:
    """x log(x / mean) + mean - x, also accurate where x is close to the mean."""
    gap = (x - mean) / (x + mean)
    if abs(gap) > 0.1:
        return x * math.log(x / mean) + mean - x
    power, total, k = 2 * x * gap, (x - mean) * gap, 1
    while True:
        power *= gap * gap
        more = total + power / (2 * k + 1)
        if more == total:
            return total
        total, k = more, k + 1


def log_binomial(x: int, n: int, p: float) -> float:
    """Log probability of x successes in n trials; no large logarithms cancel in it."""
    if x == 0:
        return n * math.log1p(-p)
    if x == n:
        return n * math.log(p)
    return (stirling_error(n) - stirling_error(x) - stirling_error(n - x)
            - deviance(x, n * p) - deviance(n - x, n * (1 - p))
            - 0.5 * math.log(2 * math.pi * x * (n - x) / n))


def chance_of_overlap(total: int, left: int, right: int, both: int) -> float:
    """Probability that two random groups of ``total`` share ``both`` members or more.

    The upper tail of the hypergeometric distribution, exact but for rounding, and the
    same when ``left`` and ``right`` change places.  Values below about 1e-300 are 0.
    """
    few, many = sorted((left, right))
    lowest = max(0, few + many - total)
    if both <= lowest:
        return 1.0
    share = many / total
    upper = both > few * share
    start = both if upper else both - 1
    # All members of the small group are drawn, some of them from the large group.
    first = math.exp(log_binomial(start, few, share)
                     + log_binomial(many - start, total - few, share)
                     - log_binomial(many, total, share))
    tail, term, at = first, first, start
    while term > tail * 1e-17:
        if upper:
            x = np.arange(at, min(at + TERMS, few), dtype=float)
            ratio = (few - x) * (many - x) / ((x + 1) * (total - few - many + x + 1))
        else:
            x = np.arange(at, max(at - TERMS, lowest), -1, dtype=float)
            ratio = x * (total - few - many + x) / ((few - x + 1) * (many - x + 1))
        if not len(x):
            break
        terms = term * np.cumprod(ratio)
        tail, term = tail + float(terms.sum()), float(terms[-1])
        at += len(x) if upper else -len(x)
    return min(1.0, tail if upper else 1 - tail)


@F.pandas_udf(DoubleType())
def overlap_p_value(total: pd.Series, left: pd.Series, right: pd.Series,
                    both: pd.Series) -> pd.Series:
    """``chance_of_overlap`` of each row of counts."""
    return pd.Series([chance_of_overlap(*map(int, row)) for row in zip(total, left, right, both)],
                     dtype="float64")


def add_q_values(tests: DataFrame, p_value: str = "p_value") -> DataFrame:
    """Adds ``q_value``, the Benjamini-Hochberg correction over all rows.

    Ranks run over the different p-values with their counts.  That is one task, of a size
    that the minimum support bounds: a basket of four items has 11 sets of two or more,
    so there are at most 11 / min_support frequent ones.
    """
    counts = tests.groupBy(p_value).agg(F.count(F.lit(1)).alias("__tests"))
    up_to = Window.orderBy(p_value).rowsBetween(Window.unboundedPreceding, 0)
    onwards = Window.orderBy(F.desc(p_value)).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = counts.select(p_value, F.sum("__tests").over(up_to).alias("__rank"),
                           F.sum("__tests").over(everything).alias("__all"))
    scaled = F.col(p_value) * F.col("__all") / F.col("__rank")
    corrected = ranked.select(p_value, F.min(scaled).over(onwards).alias("q_value"))
    return tests.join(corrected, p_value)


def add_redundancy(rules: DataFrame) -> DataFrame:
    """Adds ``redundant``: whether a simpler rule is at least as confident.

    A simpler rule has the same consequent and fewer of the antecedent's items.  Each
    rule looks its antecedent's subsets up among the rules, an equi-join on the set.
    """
    sides = ["antecedent", "consequent"]
    subsets = (rules.filter(F.size("antecedent") > 1)
               .select(*sides, "confidence", F.explode(all_subsets("antecedent")).alias("simpler"))
               .filter((F.size("simpler") > 0) & (F.size("simpler") < F.size("antecedent"))))
    known = rules.select(F.col("antecedent").alias("simpler"), "consequent",
                         F.col("confidence").alias("simpler_confidence"))
    explained = (subsets.join(known, ["simpler", "consequent"])
                 .filter(F.col("simpler_confidence") >= F.col("confidence"))
                 .select(*sides, F.lit(True).alias("redundant")).distinct())
    return rules.join(explained, sides, "left").withColumn(
        "redundant", F.coalesce("redundant", F.lit(False)))


def add_p_values(rules: DataFrame, counts: DataFrame, total: Column) -> DataFrame:
    """Adds ``p_value`` to rules with ``frequency``, given the ``counts`` of itemsets.

    ``counts`` (items, freq) holds both sides of every rule and ``total`` is the number of
    baskets.  The test is Fisher's, one-sided: the chance of at least as many baskets with
    both sides if they had nothing to do with each other.
    """
    def side(name: str, count: str) -> DataFrame:
        return counts.select(F.col("items").alias(name), F.col("freq").alias(count))

    return (rules.join(side("antecedent", "__left"), "antecedent")
            .join(side("consequent", "__right"), "consequent")
            .withColumn("p_value", overlap_p_value(total, "__left", "__right", "frequency"))
            .drop("__left", "__right"))
