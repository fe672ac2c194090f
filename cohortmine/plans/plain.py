"""Order-free mining: baskets of distinct sites, with rule frequencies.

Baskets come either from the wide cohort export (one per row, tags stripped)
or from the registry cohort (one per patient).  Rules carry ``frequency``,
the number of baskets holding both sides, and are sliced by focus site.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.operators.mining import (
    DEFAULT_MIN_CONFIDENCE,
    DEFAULT_MIN_SUPPORT,
    Patterns,
    all_subsets,
    association_rules,
    attach_rule_frequency,
    itemset_counts,
    min_count,
    mine_patterns,
    rule_itemset,
    rules_from_itemsets,
)
from cohortmine.operators.rules import (
    PLAIN_FOCUS,
    TAGGED_FOCUS,
    directional_rules,
    focus_rule_table,
    higher_order_rules,
    slice_counts,
    split_rules_by_arity,
    tagged_family_rules,
)
from cohortmine.functions.columns import distinct_basket
from cohortmine.plans.cohort import build_cohort
from cohortmine.plans.histories import release_cohorts
from cohortmine.plans.profiles import export_baskets
from cohortmine.plans.tagged import tagged_baskets, tagged_rules
from cohortmine.session import cut_lineage, output_path
from cohortmine.sources.csv import CSV_FORMAT, export_csv
from cohortmine.sources.tables import cohort_export, registry_lines, site_codes

FREQ_RULE_COLUMNS = ("antecedent", "consequent", "confidence", "frequency")
SWEEP_SUPPORTS = (0.000015, 0.0001, 0.002, 0.01)


def export_patterns(spark: SparkSession, tables_dir: str,
                    min_support: float = DEFAULT_MIN_SUPPORT) -> Patterns:
    """Frequent itemsets of the wide export's order-free baskets."""
    return mine_patterns(export_baskets(cohort_export(spark, tables_dir)), min_support)


def export_rules(spark: SparkSession, tables_dir: str,
                 min_support: float = DEFAULT_MIN_SUPPORT,
                 min_confidence: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Plain rules of the export with confidence, support, lift and frequency."""
    return export_patterns(spark, tables_dir, min_support).rules(min_confidence)


def run_frequent_itemsets_plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent sets of sites among the export's baskets, with counts."""
    return export_patterns(spark, tables_dir).itemsets


def run_association_rules_plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules of the export's baskets with confidence, support and lift."""
    return export_rules(spark, tables_dir).select(
        "antecedent", "consequent", "confidence", "support", "lift")


def run_attach_rule_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules joined to their itemset's count on the sorted union of both sides."""
    patterns = export_patterns(spark, tables_dir)
    rules = patterns.rules().select("antecedent", "consequent", "confidence")
    return attach_rule_frequency(rules, patterns.itemsets).select(*FREQ_RULE_COLUMNS)


def run_rule_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plain rule with the sorted union of its two sides."""
    rules = export_rules(spark, tables_dir).select("antecedent", "consequent")
    return rule_itemset(rules)


def _freq_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_rules(spark, tables_dir).select(*FREQ_RULE_COLUMNS)


def run_split_rules_by_arity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain rules with frequency, labelled pairwise or higher."""
    return split_rules_by_arity(_freq_rules(spark, tables_dir))


def run_higher_order_focus_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Higher-order plain rules naming a focus site, once per focus site."""
    return higher_order_rules(_freq_rules(spark, tables_dir), PLAIN_FOCUS)


def run_directional_focus_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise plain rules with a focus site on one side, labelled by side."""
    return directional_rules(_freq_rules(spark, tables_dir), PLAIN_FOCUS)


def run_focus_rule_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All plain focus slices, pairwise by direction and higher-order, in one table."""
    rules = cut_lineage(_freq_rules(spark, tables_dir), "plain-rules")
    return focus_rule_table(rules, PLAIN_FOCUS)


def directional_slice_names(focus: Sequence[str] = PLAIN_FOCUS) -> list[str]:
    """Names of the directional slices, ``<focus>_<side>``."""
    return [f"{f}_{side}" for f in focus for side in ("antecedent", "consequent")]


def run_rule_slice_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of itemsets, rules and each directional slice; empty slices as 0."""
    patterns = export_patterns(spark, tables_dir)
    rules = cut_lineage(patterns.rules().select(*FREQ_RULE_COLUMNS), "plain-rules")
    directional = directional_rules(rules, PLAIN_FOCUS)
    per_slice = (directional.groupBy(F.concat_ws("_", "focus", "side").alias("slice"))
                 .agg(F.count(F.lit(1)).alias("n")))
    totals = (patterns.itemsets.agg(F.count(F.lit(1)).alias("n")).select(F.lit("itemsets").alias("slice"), "n")
              .unionByName(rules.agg(F.count(F.lit(1)).alias("n"))
                           .select(F.lit("rules").alias("slice"), "n")))
    names = ["itemsets", "rules", *directional_slice_names()]
    return slice_counts(spark, names, totals.unionByName(per_slice))


def run_mine_plain_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mine plain rules of the export and write the ten directional slices.

    The rules are materialised once, so the export and the returned rules
    read the same table instead of joining the itemsets twice.
    """
    rules = cut_lineage(_freq_rules(spark, tables_dir), "plain-rules")
    directional = directional_rules(rules, PLAIN_FOCUS).withColumn(
        "slice", F.concat_ws("_", "focus", "side"))
    export_csv(directional, output_path(spark, "plain_rule_slices"), partition_by=["slice"],
               slices=directional_slice_names())
    return rules


SLICE_SCHEMA_COLUMNS = ("antecedent", "consequent", "confidence")


def run_export_rule_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the five tagged families and ten directional slices under one folder.

    Two partitioned CSV writes (one per rule kind) into sub-folders ``slice=<name>``, each
    from rules that are mined once and stored; the returned sizes are counted from the
    written files.
    """
    path = output_path(spark, "rule_slices")
    tagged = cut_lineage(tagged_rules(spark, tables_dir).select(*SLICE_SCHEMA_COLUMNS),
                         "tagged-rules")
    families = tagged_family_rules(tagged, TAGGED_FOCUS)
    families = families.withColumn("slice", F.concat(F.lit("family_"), F.col("focus")))
    rules = cut_lineage(_freq_rules(spark, tables_dir), "plain-rules")
    directional = directional_rules(rules, PLAIN_FOCUS).withColumn(
        "slice", F.concat_ws("_", "focus", "side"))
    names = [f"family_{f}" for f in TAGGED_FOCUS] + directional_slice_names()
    export_csv(families, path, partition_by=["slice"], slices=names[:len(TAGGED_FOCUS)])
    export_csv(directional, path, partition_by=["slice"], mode="append",
               slices=names[len(TAGGED_FOCUS):])
    written = spark.read.options(**CSV_FORMAT).csv(path)
    counts = written.groupBy("slice").agg(F.count(F.lit(1)).alias("rows"))
    return slice_counts(spark, names, counts, value="rows")


# Sweeps and cohort-based plain mining -------------------------------------

def support_sweep(baskets: DataFrame, supports: Sequence[float] = SWEEP_SUPPORTS,
                  min_confidence: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Itemset and rule counts at each minimum support, from one count table.

    Rules are generated once at the lowest support; a rule survives a higher
    support exactly when its ``frequency`` reaches that support's count.
    """
    counts = cut_lineage(itemset_counts(baskets))
    n = (counts.filter(F.size("items") == 0)
         .select(F.coalesce(F.max("freq"), F.lit(0))).scalar())
    lowest = min(supports)
    itemsets = counts.filter((F.size("items") > 0) & (F.col("freq") >= min_count(lowest, n)))
    rules = rules_from_itemsets(itemsets, n, min_confidence)
    levels = F.array(*[F.struct(F.lit(float(s)).alias("min_support"),
                                min_count(s, n).cast("bigint").alias("min_count"))
                       for s in supports])

    def count_at(df: DataFrame, col: str, name: str) -> DataFrame:
        passed = (df.select(col, F.explode(levels).alias("t"))
                  .filter(F.col(col) >= F.col("t.min_count")))
        return passed.groupBy(F.col("t.min_support").alias("min_support")).agg(
            F.count(F.lit(1)).alias(name))

    listed = baskets.sparkSession.range(1).select(F.inline(levels))
    out = (listed.join(count_at(itemsets, "freq", "itemsets"), "min_support", "left")
           .join(count_at(rules, "frequency", "rules"), "min_support", "left"))
    return out.select("min_support", "min_count",
                      F.coalesce("itemsets", F.lit(0)).cast("bigint").alias("itemsets"),
                      F.coalesce("rules", F.lit(0)).cast("bigint").alias("rules"))


def run_support_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Itemset and rule counts in both modes at four minimum supports."""
    plain = export_baskets(cohort_export(spark, tables_dir))
    cohort = build_cohort(registry_lines(spark, tables_dir), site_codes(spark, tables_dir))
    tagged = tagged_baskets(cohort)
    return (support_sweep(plain).select(F.lit("plain").alias("mode"), "*")
            .unionByName(support_sweep(tagged).select(F.lit("tagged").alias("mode"), "*")))


def cohort_plain_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain baskets of the registry cohort with each patient's sex, materialised.

    The baskets are small next to the raw lines; later steps that use them
    twice read the checkpoint instead of rebuilding the cohort.
    """
    cohort = build_cohort(registry_lines(spark, tables_dir), site_codes(spark, tables_dir))
    return cut_lineage(cohort.select("entity_id", "segment",
                                     distinct_basket("categories").alias("items")))


def run_rules_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain cohort rules mined separately per sex, thresholds per group size."""
    cohort = build_cohort(registry_lines(spark, tables_dir), site_codes(spark, tables_dir))
    baskets = cohort.select("segment", distinct_basket("categories").alias("items"))
    rules = association_rules(baskets, by=("segment",))
    return rules.select(*FREQ_RULE_COLUMNS, "segment")


def run_predict_next_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites suggested for each cohort patient by rules that apply to the basket.

    Each basket's subsets are joined to rule antecedents (an equi-join on the array
    key), with one row per antecedent that lists all its consequents.
    """
    baskets = cohort_plain_baskets(spark, tables_dir).select("entity_id", "items")
    rules = (mine_patterns(baskets).rules().groupBy("antecedent")
             .agg(F.collect_set(F.get("consequent", 0)).alias("consequents")))
    subsets = baskets.select("entity_id", "items",
                             F.explode(all_subsets("items")).alias("antecedent"))
    suggested = F.flatten(F.collect_list("consequents"))
    return (subsets.join(rules, "antecedent", "left").groupBy("entity_id", "items")
            .agg(F.sort_array(F.array_except(suggested, "items")).alias("predicted")))


def run_site_pair_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every co-occurring pair of sites with its counts, support and lift."""
    baskets = cohort_plain_baskets(spark, tables_dir).select("items")
    counts = cut_lineage(itemset_counts(baskets))
    n = counts.filter(F.size("items") == 0).select(F.max("freq")).scalar()
    singles = counts.filter(F.size("items") == 1).select(F.get("items", 0).alias("site"),
                                                          F.col("freq").alias("n_site"))
    pairs = counts.filter(F.size("items") == 2).select(
        F.get("items", 0).alias("site_a"), F.get("items", 1).alias("site_b"),
        F.col("freq").alias("n_ab"))
    a = singles.withColumnRenamed("site", "site_a").withColumnRenamed("n_site", "n_a")
    b = singles.withColumnRenamed("site", "site_b").withColumnRenamed("n_site", "n_b")
    joined = pairs.join(a, "site_a").join(b, "site_b")
    nd = n.cast("double")
    return joined.select(
        "site_a", "site_b", "n_ab", "n_a", "n_b",
        (F.col("n_ab") / nd).alias("support"),
        (F.col("n_ab").cast("double") * nd / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


def segment_rule_contrast(rules: DataFrame, segment_a: str = "1",
                          segment_b: str = "2") -> DataFrame:
    """Rules mined in either of two segments, with each confidence and the difference.

    A rule that one segment lacks has NULL confidence and frequency there.
    """
    def side(seg: str, tag: str) -> DataFrame:
        return (rules.filter(F.col("segment") == seg)
                .select("antecedent", "consequent",
                        F.col("confidence").alias(f"confidence_{tag}"),
                        F.col("frequency").alias(f"frequency_{tag}")))
    both = side(segment_a, "a").join(side(segment_b, "b"), ["antecedent", "consequent"],
                                   "full_outer")
    return both.select(
        "antecedent", "consequent",
        F.lit(segment_a).alias("segment_a"), F.lit(segment_b).alias("segment_b"),
        "confidence_a", "confidence_b", "frequency_a", "frequency_b",
        (F.col("confidence_a") - F.col("confidence_b")).alias("difference"))


def run_segment_rule_contrast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain cohort rules of sexes 1 and 2, side by side."""
    return segment_rule_contrast(run_rules_by_segment(spark, tables_dir))


def rule_changes_by_release(lines: DataFrame, lookup: DataFrame,
                            min_support: float = DEFAULT_MIN_SUPPORT,
                            min_confidence: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Plain cohort rules per release cut-off and how they changed since the last one.

    Rules are mined for all cut-offs at once (itemsets counted per release);
    each release's rules meet the previous release's in one full outer join.
    ``status`` is ``appeared``, ``kept`` or ``vanished`` (a rule of R-1 that R
    no longer has, shown with NULL confidence and frequency).
    """
    rows, _, hi = release_cohorts(lines, lookup)
    baskets = rows.select("release", distinct_basket("categories").alias("items"))
    rules = (association_rules(baskets, min_support, min_confidence, by=("release",))
             .select("release", "antecedent", "consequent", "confidence", "frequency"))
    previous = rules.select((F.col("release") + 1).alias("release"), "antecedent", "consequent",
                            F.col("confidence").alias("previous_confidence"))
    joined = (rules.join(previous, ["release", "antecedent", "consequent"], "full_outer")
              .filter(F.col("release") <= hi))
    status = (F.when(F.col("confidence").isNull(), F.lit("vanished"))
              .when(F.col("previous_confidence").isNull(), F.lit("appeared"))
              .otherwise(F.lit("kept")))
    return joined.select(F.col("release").cast("int"), "antecedent", "consequent",
                         status.alias("status"), "confidence", "frequency",
                         "previous_confidence")


def run_rule_changes_by_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship rules per release cut-off, marked appeared, kept or vanished."""
    return rule_changes_by_release(registry_lines(spark, tables_dir),
                                   site_codes(spark, tables_dir))


# Age that stands for an unknown one in registry records.
UNKNOWN_AGE = 999


def age_band(measure: F.Column, width: int = 10) -> F.Column:
    """Lower bound of the ``width``-year band holding an age; NULL if it is unknown."""
    known = F.when(measure != UNKNOWN_AGE, measure)
    return (F.floor(known / F.lit(width)) * F.lit(width)).cast("int")


def run_age_band_rules(spark: SparkSession, tables_dir: str, width: int = 10) -> DataFrame:
    """Plain cohort rules mined per ten-year band of the age at the first tumour.

    Thresholds are relative to each band's number of baskets; patients whose
    first age is unknown form their own (NULL) band.
    """
    cohort = build_cohort(registry_lines(spark, tables_dir), site_codes(spark, tables_dir))
    baskets = cohort.select(age_band(F.get("measures", 0), width).alias("age_band"),
                            distinct_basket("categories").alias("items"))
    rules = association_rules(baskets, by=("age_band",))
    return rules.select(*FREQ_RULE_COLUMNS, "age_band")
