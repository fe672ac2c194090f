"""Frequent itemsets and single-consequent association rules.

Itemsets.  With ``N`` non-NULL baskets, a set ``S`` is frequent when
``freq(S) >= ceil(min_support * N)`` in double precision.  The default method
enumerates, inside each basket, every subset of its distinct sorted items
(``2^k`` of them; the baskets here hold at most four items, so at most 16)
with one higher-order array expression, and counts subsets with a
``groupBy``.  Spark aggregates partially before the shuffle, so only distinct
subsets per map task cross the network and a very common itemset costs no
more than a rare one.  The count is exact for any basket size.  For wide
baskets, ``method="fpgrowth"`` runs MLlib's parallel FP-Growth instead, which
returns the same itemsets.

The empty subset is counted too: its frequency is ``N``.  The count table is
therefore the only thing computed from the baskets; it is written once as a
Parquet table in the session's checkpoint folder (it survives lost
executors), and thresholds, ``N`` and rules all read it.

Rules.  For every frequent ``S`` of two or more items and every ``c`` in
``S``, the rule ``S - {c} -> {c}`` has confidence ``freq(S) / freq(S - {c})``;
support is ``freq(S) / N`` and lift ``confidence * N / freq({c})``.  Rules are
two equi-joins of candidate rows with the itemset table on array keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmine.session import cut_lineage

DEFAULT_MIN_SUPPORT = 0.000015
DEFAULT_MIN_CONFIDENCE = 0.001


def clean_baskets(baskets: DataFrame, items: str = "items",
                  by: Sequence[str] = ()) -> DataFrame:
    """Distinct items of each non-NULL basket, sorted ascending."""
    return (baskets.filter(F.col(items).isNotNull())
            .select(*by, F.sort_array(F.array_distinct(F.array_compact(F.col(items))))
                    .alias("basket")))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL group is a group).

    Spark plans ``<=>`` keys as an ordinary hash or sort-merge equi-join.
    """
    keys = list(keys)
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def min_count(min_support: float, n: Column) -> Column:
    """``ceil(min_support * N)`` computed in double precision."""
    return F.ceil(F.lit(float(min_support)).cast("double") * n.cast("double"))


# Larger baskets have over a million subsets each.
MOST_ENUMERATED = 20


def subset_masks(items: Column, first: int, advice: str) -> Column:
    """Bit masks of the subsets of an array, from ``first``; fails on arrays too long for it."""
    size = F.size(items)
    return F.when(size > MOST_ENUMERATED, F.raise_error(F.concat(
        size.cast("string"), F.lit(f" items have too many subsets to count: {advice}")))).otherwise(
        F.sequence(F.lit(first), F.call_function(
            "shiftleft", F.lit(1), F.least(size, F.lit(MOST_ENUMERATED))) - 1))


def all_subsets(basket: Column | str = "basket") -> Column:
    """Every subset of a sorted basket, the empty one included, in sorted order."""
    b = F.col(basket) if isinstance(basket, str) else basket
    masks = subset_masks(b, 0, 'mine wide baskets with method="fpgrowth"')
    return F.transform(
        masks,
        lambda m: F.filter(
            b, lambda x, i: F.call_function("shiftright", m, i).bitwiseAND(F.lit(1)) == 1))


def itemset_counts(baskets: DataFrame, items: str = "items",
                   by: Sequence[str] = ()) -> DataFrame:
    """``freq`` of every itemset occurring in some basket, per ``by`` group.

    The empty itemset ``[]`` is counted in every basket, so its ``freq`` is
    the group's number of baskets.
    """
    subsets = clean_baskets(baskets, items, by).select(
        *by, F.explode(all_subsets("basket")).alias("items"))
    return subsets.groupBy(*by, "items").agg(F.count(F.lit(1)).alias("freq"))


@dataclass
class Patterns:
    """Frequent itemsets with their basket counts, ready for rule generation.

    ``itemsets`` holds ``*by, items, freq`` (frequent, non-empty).  Without
    grouping ``n`` is the basket count as a scalar subquery; with grouping
    ``sizes`` holds ``*by, n``.
    """

    itemsets: DataFrame
    n: Column | None = None
    sizes: DataFrame | None = None
    by: tuple[str, ...] = ()

    def rules(self, min_confidence: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
        """Single-consequent rules of these itemsets at ``min_confidence``."""
        return rules_from_itemsets(self.itemsets, self.n, min_confidence, self.by, self.sizes)


def mine_patterns(baskets: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT,
                  items: str = "items", method: str = "enumerate",
                  by: Sequence[str] = ()) -> Patterns:
    """Frequent itemsets of ``baskets`` (per ``by`` group) and basket counts."""
    by = tuple(by)
    if method == "fpgrowth":
        if by:
            raise ValueError("grouped mining needs method='enumerate'")
        n = baskets.filter(F.col(items).isNotNull()).select(F.count(F.lit(1))).scalar()
        return Patterns(_fpgrowth_itemsets(baskets, min_support, items), n)
    if method != "enumerate":
        raise ValueError(f"unknown method {method!r}")
    return patterns_from_counts(cut_lineage(itemset_counts(baskets, items, by)),
                                min_support, by)


def patterns_from_counts(counts: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT,
                         by: Sequence[str] = ()) -> Patterns:
    """Frequent itemsets from a count table ``*by, items, freq`` holding ``[]``."""
    by = tuple(by)
    non_empty = counts.filter(F.size("items") > 0)
    if not by:
        n = (counts.filter(F.size("items") == 0)
             .select(F.coalesce(F.max("freq"), F.lit(0)).alias("n")).scalar())
        return Patterns(non_empty.filter(F.col("freq") >= min_count(min_support, n)), n)
    sizes = counts.filter(F.size("items") == 0).select(*by, F.col("freq").alias("n"))
    frequent = (join_null_safe(non_empty, sizes, by)
                .filter(F.col("freq") >= min_count(min_support, F.col("n"))).drop("n"))
    return Patterns(frequent, None, sizes, by)


def frequent_itemsets(baskets: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT,
                      items: str = "items", method: str = "enumerate") -> DataFrame:
    """Frequent itemsets ``items, freq`` with items sorted ascending."""
    return mine_patterns(baskets, min_support, items, method).itemsets


def _fpgrowth_itemsets(baskets: DataFrame, min_support: float, items: str) -> DataFrame:
    from pyspark.ml.fpm import FPGrowth

    clean = clean_baskets(baskets, items).withColumnRenamed("basket", "items")
    model = FPGrowth(itemsCol="items", minSupport=float(min_support),
                     minConfidence=1.0).fit(clean)
    return model.freqItemsets.select(F.sort_array("items").alias("items"),
                                     F.col("freq").cast("bigint").alias("freq"))


def rules_from_itemsets(itemsets: DataFrame, n: Column | None,
                        min_confidence: float = DEFAULT_MIN_CONFIDENCE,
                        by: Sequence[str] = (), sizes: DataFrame | None = None) -> DataFrame:
    """Single-consequent rules from a table of frequent itemsets.

    Columns: ``*by``, antecedent, consequent, confidence, support, lift,
    frequency.  Every subset of a frequent itemset is frequent, so both joins
    match.
    """
    by = list(by)
    candidates = (itemsets.filter(F.size("items") >= 2)
                  .select(*by, F.col("items").alias("__full"), F.col("freq").alias("frequency"),
                          F.explode("items").alias("__c"))
                  .select(*by, F.array_remove("__full", F.col("__c")).alias("antecedent"),
                          F.array("__c").alias("consequent"), "frequency"))
    antecedents = itemsets.select(*by, F.col("items").alias("antecedent"),
                                  F.col("freq").alias("__freq_ant"))
    consequents = (itemsets.filter(F.size("items") == 1)
                   .select(*by, F.col("items").alias("consequent"),
                           F.col("freq").alias("__freq_con")))
    confidence = F.col("frequency") / F.col("__freq_ant")
    if by:
        joined = join_null_safe(join_null_safe(candidates, antecedents, [*by, "antecedent"]),
                                consequents, [*by, "consequent"])
    else:
        joined = candidates.join(antecedents, "antecedent").join(consequents, "consequent")
    rules = (joined
             .withColumn("confidence", confidence)
             .filter(F.col("confidence") >= F.lit(float(min_confidence))))
    if by:
        rules = join_null_safe(rules, sizes.withColumnRenamed("n", "__n"), by)
        n_col = F.col("__n").cast("double")
    else:
        n_col = n.cast("double")
    return rules.select(
        *by, "antecedent", "consequent", "confidence",
        (F.col("frequency") / n_col).alias("support"),
        (F.col("confidence") * n_col / F.col("__freq_con")).alias("lift"),
        "frequency")


def association_rules(baskets: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT,
                      min_confidence: float = DEFAULT_MIN_CONFIDENCE,
                      items: str = "items", method: str = "enumerate",
                      by: Sequence[str] = ()) -> DataFrame:
    """Rules with confidence, support, lift and frequency over ``baskets``."""
    return mine_patterns(baskets, min_support, items, method, by).rules(min_confidence)


def rule_itemset(rules: DataFrame) -> DataFrame:
    """Adds ``items``: the sorted union of both sides of each rule."""
    return rules.withColumn("items", F.sort_array(F.concat("antecedent", "consequent")))


def attach_rule_frequency(rules: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Adds ``frequency``: the count of baskets holding both sides of the rule.

    A left join on the sorted union as an array key.  The union of a rule is a
    frequent itemset, so the frequency is never NULL.
    """
    keyed = rule_itemset(rules.drop("frequency"))
    freqs = itemsets.select("items", F.col("freq").alias("frequency"))
    return keyed.join(freqs, "items", "left").drop("items")
