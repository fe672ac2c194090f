"""Position-aware mining: cohort histories as baskets of tagged sites.

A history [Breast, Lung] becomes the basket [Breast_1, Lung_2], so a site that
recurs stays two items and rules can relate positions, forwards or backwards
in time.  Rules are sliced into five focus-site families for export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.functions.columns import tag_positions
from cohortmine.operators.mining import (
    DEFAULT_MIN_CONFIDENCE,
    DEFAULT_MIN_SUPPORT,
    Patterns,
    mine_patterns,
)
from cohortmine.operators.rules import (
    TAGGED_FOCUS,
    flatten_rules,
    limit_patterns,
    tagged_family_rules,
)
from cohortmine.plans.cohort import build_cohort
from cohortmine.session import cut_lineage, output_path
from cohortmine.sources.csv import export_csv
from cohortmine.sources.tables import registry_lines, site_codes

RULE_COLUMNS = ("antecedent", "consequent", "confidence")


def tagged_baskets(cohort: DataFrame) -> DataFrame:
    """One basket per cohort entity: its categories tagged with positions."""
    return cohort.select("entity_id", tag_positions("categories").alias("items"))


def tagged_patterns(spark: SparkSession, tables_dir: str,
                    min_support: float = DEFAULT_MIN_SUPPORT) -> Patterns:
    """Frequent itemsets of the cohort's tagged baskets."""
    cohort = build_cohort(registry_lines(spark, tables_dir), site_codes(spark, tables_dir))
    return mine_patterns(tagged_baskets(cohort), min_support)


def tagged_rules(spark: SparkSession, tables_dir: str,
                 min_support: float = DEFAULT_MIN_SUPPORT,
                 min_confidence: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Rules of the cohort's tagged baskets with confidence, support and lift."""
    return tagged_patterns(spark, tables_dir, min_support).rules(min_confidence)


def run_frequent_itemsets_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent sets of position-tagged sites among cohort baskets."""
    return tagged_patterns(spark, tables_dir).itemsets


def run_association_rules_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules among tagged cohort baskets with confidence, support and lift."""
    return tagged_rules(spark, tables_dir).select(*RULE_COLUMNS, "support", "lift")


def run_flatten_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged rules with antecedent items and consequent as scalar columns."""
    return flatten_rules(tagged_rules(spark, tables_dir).select(*RULE_COLUMNS))


def run_tagged_family_rules(spark: SparkSession, tables_dir: str,
                            distinct: bool = False) -> DataFrame:
    """Tagged rules naming a focus site at any position, once per matching tag."""
    rules = tagged_rules(spark, tables_dir).select(*RULE_COLUMNS)
    return tagged_family_rules(rules, TAGGED_FOCUS, distinct=distinct)


def run_limit_patterns(spark: SparkSession, tables_dir: str, n: int = 1363) -> DataFrame:
    """The first ``n`` tagged itemsets in array order, ranked."""
    return limit_patterns(tagged_patterns(spark, tables_dir).itemsets, n)


def run_mine_tagged_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mine tagged rules and write the five focus families, one folder each.

    The rules are materialised once; the families are one table with a
    ``focus`` column, written in a single partitioned CSV job (arrays as JSON
    text), and the returned rules read the same materialised table.
    """
    rules = cut_lineage(tagged_rules(spark, tables_dir).select(*RULE_COLUMNS), "tagged-rules")
    families = tagged_family_rules(rules, TAGGED_FOCUS)
    export_csv(families, output_path(spark, "tagged_rule_families"), partition_by=["focus"],
               slices=TAGGED_FOCUS)
    return rules


def lift_by_position_pair(rules: DataFrame, sep: str = "_") -> DataFrame:
    """Pairwise tagged rules summarised by (antecedent position, consequent position).

    Positions are the trailing tags of the two items; per pair of positions:
    the number of rules, their mean and largest lift and mean confidence.
    """
    pattern = f"{sep}([0-9]+)$"
    pairwise = rules.filter(F.size("antecedent") == 1).select(
        F.regexp_extract(F.get("antecedent", 0), pattern, 1).try_cast("int").alias("from_position"),
        F.regexp_extract(F.get("consequent", 0), pattern, 1).try_cast("int").alias("to_position"),
        "lift", "confidence")
    return pairwise.groupBy("from_position", "to_position").agg(
        F.count(F.lit(1)).alias("rules"), F.avg("lift").alias("mean_lift"),
        F.max("lift").alias("max_lift"), F.avg("confidence").alias("mean_confidence"))


def run_rule_lift_by_position_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly sites at one position predict sites at another, from tagged rules."""
    return lift_by_position_pair(tagged_rules(spark, tables_dir))
