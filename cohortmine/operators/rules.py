"""Slicing, flattening and labelling mined rules.

Rules tables are small next to the data they were mined from, but every
operator here is still a projection, ``explode`` or filter so it runs where
the rules are, and every slice family comes out as one table with its slice
columns instead of one action per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Focus sites of the order-free rule slices.
PLAIN_FOCUS: tuple[str, ...] = ("Prostate", "Breast", "Lung", "Colon", "Bladder")
# Focus sites of the position-tagged rule families.
TAGGED_FOCUS: tuple[str, ...] = ("Breast", "Prostate", "Lung", "Colon", "Lymphoma")
# Positions a tag may carry.
TAG_POSITIONS: tuple[int, ...] = (1, 2, 3, 4)


def flatten_rules(rules: DataFrame, width: int = 3) -> DataFrame:
    """Adds ``ant_1..ant_width`` (sorted antecedent items, NULL-padded) and ``con``."""
    ants = [F.get(F.sort_array("antecedent"), i).alias(f"ant_{i + 1}") for i in range(width)]
    return rules.select("*", *ants, F.get("consequent", 0).alias("con"))


def split_rules_by_arity(rules: DataFrame) -> DataFrame:
    """Adds ``kind``: ``pairwise`` for one antecedent item, ``higher`` otherwise."""
    kind = F.when(F.size("antecedent") == 1, F.lit("pairwise")).otherwise(F.lit("higher"))
    return rules.withColumn("kind", kind)


def higher_order_rules(rules: DataFrame, focus: Sequence[str] = PLAIN_FOCUS) -> DataFrame:
    """Higher-order rules naming a focus item on either side; one row per focus item."""
    wanted = F.array(*[F.lit(f) for f in focus])
    higher = rules.filter(F.size("antecedent") >= 2)
    return higher.withColumn(
        "focus", F.explode(F.array_intersect(F.concat("antecedent", "consequent"), wanted)))


def directional_rules(rules: DataFrame, focus: Sequence[str] = PLAIN_FOCUS) -> DataFrame:
    """Pairwise rules with a focus item as antecedent or consequent, with ``side``.

    A rule between two focus items appears once per side.
    """
    pairwise = rules.filter(F.size("antecedent") == 1)
    sides = F.array(
        F.struct(F.get("antecedent", 0).alias("focus"), F.lit("antecedent").alias("side")),
        F.struct(F.get("consequent", 0).alias("focus"), F.lit("consequent").alias("side")))
    exploded = pairwise.select("*", F.inline(sides))
    return exploded.filter(F.col("focus").isin(list(focus)))


def focus_rule_table(rules: DataFrame, focus: Sequence[str] = PLAIN_FOCUS) -> DataFrame:
    """Directional pairwise slices plus higher-order rules with side ``higher``."""
    directional = directional_rules(rules, focus)
    higher = higher_order_rules(rules, focus).withColumn("side", F.lit("higher"))
    return directional.unionByName(higher)


def tagged_family_rules(rules: DataFrame, focus: Sequence[str] = TAGGED_FOCUS,
                        positions: Sequence[int] = TAG_POSITIONS, distinct: bool = False,
                        sep: str = "_") -> DataFrame:
    """Rules naming ``<focus><sep><position>`` on either side, once per matching tag.

    With ``distinct`` one row per (rule, focus) remains, with the smallest
    matching position.
    """
    items = F.explode(F.concat("antecedent", "consequent")).alias("__item")
    tagged = rules.select("*", items)
    pattern = f"^(.*){sep}([0-9]+)$"
    site = F.regexp_extract("__item", pattern, 1)
    pos = F.regexp_extract("__item", pattern, 2)
    matched = (tagged
               .withColumn("focus", site)
               .withColumn("position", F.when(pos != "", pos.cast("int")))
               .filter(F.col("focus").isin(list(focus))
                       & F.col("position").isin(list(positions))
                       & (F.col("__item") == F.concat("focus", F.lit(sep),
                                                      F.col("position").cast("string"))))
               .drop("__item"))
    if distinct:
        keys = [c for c in rules.columns] + ["focus"]
        matched = matched.groupBy(*keys).agg(F.min("position").alias("position"))
    return matched.select("focus", "position", *rules.columns)


def limit_patterns(itemsets: DataFrame, n: int = 1363) -> DataFrame:
    """The first ``n`` itemsets in array order (element-wise, prefix first).

    ``orderBy().limit()`` is a distributed top-k: each task keeps its ``n``
    smallest, so only ``n`` rows per task reach the final merge.
    """
    top = itemsets.orderBy("items").limit(n)
    w = Window.orderBy("items")
    return top.select(F.row_number().over(w).alias("rank"), "items", "freq")


def slice_counts(spark: SparkSession, names: Sequence[str], counts: DataFrame,
                 name: str = "slice", value: str = "n") -> DataFrame:
    """Counts per slice name, with 0 for every listed slice that has no rows."""
    listed = spark.createDataFrame([(s,) for s in names], f"{name} string")
    return (listed.join(counts, name, "left")
            .select(name, F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value)))
