"""Findings about patients with several tumours: risks, tested rules, adjusted steps.

Each job starts from the raw lines and reduces them to a cohort or to counts in one pass;
tests, corrections and comparisons then work on tables whose size depends on the number
of sites, not of patients.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.functions.columns import distinct_basket
from cohortmine.operators.hazards import hazard_ratios
from cohortmine.operators.histories import cohort_histories
from cohortmine.operators.mining import (
    DEFAULT_MIN_CONFIDENCE,
    DEFAULT_MIN_SUPPORT,
    all_subsets,
    itemset_counts,
    patterns_from_counts,
)
from cohortmine.operators.mixtures import fit_profiles
from cohortmine.operators.significance import add_p_values, add_q_values, add_redundancy
from cohortmine.operators.survival import RISK_YEARS, follow_entities, further_event_risk
from cohortmine.operators.transitions import adjusted_transitions
from cohortmine.operators.views import sql_over_views
from cohortmine.plans.cleaning import cleaned_cohort
from cohortmine.plans.cohort import build_cohort, coded_events, plain_baskets
from cohortmine.plans.histories import BLANK_ID
from cohortmine.plans.plain import age_band
from cohortmine.session import cut_lineage, output_path
from cohortmine.sources.tables import registry_lines, site_codes
from cohortmine.sources.tables_io import write_table

SUGGESTIONS = 3
PROFILES = 5

# Pairs of sites with what the tested rules, the adjusted steps and the risks say of them.
SITE_PAIR_FINDINGS = """
    SELECT rules.antecedent[0] AS site, rules.consequent[0] AS other_site,
           rules.frequency, rules.confidence, rules.q_value, rules.q_value <= 0.05 AS significant,
           steps.odds_ratio, risks.risk AS risk_in_ten_years
    FROM rules
    LEFT JOIN steps ON steps.from_site = rules.antecedent[0] AND steps.to_site = rules.consequent[0]
    LEFT JOIN risks ON risks.category = rules.antecedent[0] AND risks.years = 10
    WHERE size(rules.antecedent) = 1
"""


def second_tumour_risk(lines: DataFrame, lookup: DataFrame, min_gap_months: int = 3,
                       years: Sequence[int] = RISK_YEARS) -> DataFrame:
    """Risk of a further tumour within some years of the first, by the first one's site.

    Patients who never had a second tumour count until their last known month.  One who
    starts with several sites in one month counts under each.  Lines without a patient id
    are left out.
    """
    events = coded_events(lines, lookup).filter(F.col("entity_id") != BLANK_ID)
    followed = follow_entities(events, min_gap_months)
    return further_event_risk(followed.withColumn("category", F.explode("category")), years=years)


def second_tumour_hazards(lines: DataFrame, lookup: DataFrame,
                          min_gap_months: int = 3) -> DataFrame:
    """Hazard of a further tumour by first site, sex, age and period, each beside the others.

    Patients and times are those of ``second_tumour_risk``.  One who starts with several
    tumours in one month counts under all their sites, sexes and ages.  Ages and years are
    in tens; unknown ages form a value of their own.
    """
    events = coded_events(lines, lookup).filter(F.col("entity_id") != BLANK_ID).select(
        "entity_id", "year", "month", F.col("category").alias("site"), F.col("segment").alias("sex"),
        F.coalesce(age_band(F.col("measure")).cast("string"), F.lit("unknown")).alias("age"),
        (F.floor(F.col("year") / 10) * 10).cast("string").alias("period"))
    factors = ("site", "sex", "age", "period")
    return hazard_ratios(follow_entities(events, min_gap_months, payload=factors), factors)


def adjusted_site_transitions(cohort: DataFrame) -> DataFrame:
    """Steps between sites in cohort histories against what sex and age explain.

    Strata are the patient's sex and the ten-year band of the age at the earlier tumour;
    unknown ages form a band of their own.
    """
    n = F.size("categories")
    pairs = F.arrays_zip(F.slice("categories", 1, n - 1).alias("from_site"),
                         F.slice("categories", 2, n - 1).alias("to_site"),
                         F.slice("measures", 1, n - 1).alias("age"))
    steps = cohort.select("segment", F.inline(pairs)).withColumn("age_band", age_band(F.col("age")))
    return adjusted_transitions(steps, ("segment", "age_band"))


def tested_rules(baskets: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT,
               min_confidence: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Order-free rules with an exact p-value, its q-value over all rules, and redundancy."""
    patterns = patterns_from_counts(cut_lineage(itemset_counts(baskets)), min_support)
    rules = patterns.rules(min_confidence).select(
        "antecedent", "consequent", "confidence", "frequency")
    tested = cut_lineage(add_p_values(rules, patterns.itemsets, patterns.n), "tested-rules")
    return add_redundancy(add_q_values(tested)).select(
        "antecedent", "consequent", "confidence", "frequency", "p_value", "q_value", "redundant")


def _best(scored: Column, k: int) -> Column:
    """Sites of the ``k`` highest scores in an array of (score, site); ties go by site."""
    order = F.transform(scored, lambda s: F.struct((-s["score"]).alias("low"), s["site"].alias("site")))
    return F.transform(F.slice(F.sort_array(order), 1, k), lambda s: s["site"])


def backtest_next_sites(histories: DataFrame, k: int = SUGGESTIONS,
                        min_support: float = DEFAULT_MIN_SUPPORT,
                        min_confidence: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """How often rules of earlier years foretell a patient's last site, year by year.

    ``histories`` are those of the cohort.  A patient belongs to the year of the latest
    diagnosis; the rules for a year come from all patients of earlier years, and suggest
    the ``k`` sites with the highest confidence that the patient does not have yet.  The
    baseline suggests the most common ones.  Patients whose last site is one they had are
    not tested.

    Itemsets are counted once per year and added up over the earlier years, so no year is
    mined by itself.  Patients with the same year, known sites and last site are tested as
    one row with a count.
    """
    categories = F.transform("history", lambda e: e["category"])
    patients = histories.select(
        F.array_max(F.transform("history", lambda e: e["year"])).alias("year"),
        distinct_basket(categories).alias("items"),
        distinct_basket(F.slice(categories, 1, F.size("history") - 1)).alias("known"),
        F.element_at(categories, -1).alias("target"))
    patients = cut_lineage(patients.groupBy("year", "items", "known", "target")
                           .agg(F.count(F.lit(1)).alias("patients")), "backtest-patients")

    years = patients.agg(F.collect_set("year")).scalar()
    by_year = (patients.select("year", "patients", F.explode(all_subsets("items")).alias("items"))
               .groupBy("year", "items").agg(F.sum("patients").alias("freq")))
    earlier = (by_year.withColumn("later", F.explode(years)).filter("later > year")
               .groupBy(F.col("later").alias("year"), "items").agg(F.sum("freq").alias("freq")))
    earlier = cut_lineage(earlier, "backtest-counts")
    rules = patterns_from_counts(earlier, min_support, ("year",)).rules(min_confidence).select(
        "year", "antecedent", F.get("consequent", 0).alias("site"), "confidence")

    tests = patients.filter(~F.array_contains("known", F.col("target")))
    questions = tests.select("year", "known").distinct()
    scores = (questions.withColumn("antecedent", F.explode(all_subsets("known")))
              .join(rules, ["year", "antecedent"])
              .filter(~F.array_contains("known", F.col("site")))
              .groupBy("year", "known", "site").agg(F.max("confidence").alias("score")))
    by_rules = scores.groupBy("year", "known").agg(
        _best(F.collect_list(F.struct("score", "site")), k).alias("by_rules"))
    common = (earlier.filter(F.size("items") == 1).groupBy("year").agg(
        F.collect_list(F.struct(F.col("freq").alias("score"), F.get("items", 0).alias("site")))
        .alias("common")))
    answers = (tests.join(by_rules, ["year", "known"], "left").join(common, "year", "left")
               .withColumn("by_count", _best(F.filter(
                   "common", lambda s: ~F.array_contains("known", s["site"])), k)))

    def hits(suggested: str) -> Column:
        hit = F.coalesce(F.array_contains(suggested, F.col("target")), F.lit(False))
        return F.sum(F.when(hit, F.col("patients")).otherwise(0))

    tested = answers.groupBy("year").agg(
        F.sum("patients").alias("tested"), hits("by_rules").alias("rule_hits"),
        hits("by_count").alias("baseline_hits"))
    trained = earlier.filter(F.size("items") == 0).select("year", F.col("freq").alias("trained"))
    return (patients.select("year").distinct().join(trained, "year", "left")
            .join(tested, "year", "left").select("year", *[
                F.coalesce(c, F.lit(0)).alias(c)
                for c in ("trained", "tested", "rule_hits", "baseline_hits")]))


# Jobs over a folder of tables -------------------------------------------------

def run_second_tumour_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk of a further malignant tumour within 1, 5, 10 and 20 years, by first site."""
    return second_tumour_risk(registry_lines(spark, tables_dir), site_codes(spark, tables_dir))


def run_second_tumour_hazards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which first sites raise the hazard of a further tumour, given sex, age and period."""
    return second_tumour_hazards(registry_lines(spark, tables_dir), site_codes(spark, tables_dir))


def run_site_profiles(spark: SparkSession, tables_dir: str, k: int = PROFILES) -> DataFrame:
    """Typical profiles of sites among cleaned cohort patients, and who belongs to which.

    Writes each patient's most likely profile to the table ``site_profile_members``.
    """
    cohort = cleaned_cohort(registry_lines(spark, tables_dir), site_codes(spark, tables_dir))
    baskets = cut_lineage(plain_baskets(cohort), "profile-baskets")
    profiles = fit_profiles(baskets, k)
    write_table(baskets.select("entity_id", profiles.most_likely(F.col("items")).alias("profile")),
                output_path(spark, "site_profile_members"))
    return spark.createDataFrame(
        profiles.rows(), "profile int, share double, category string, probability double")


def run_adjusted_site_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sites follow which more or less often than sex and age explain."""
    cohort = build_cohort(registry_lines(spark, tables_dir), site_codes(spark, tables_dir))
    return adjusted_site_transitions(cohort)


def run_test_rule_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cohort rule with its p-value, q-value and whether a simpler rule explains it."""
    cohort = build_cohort(registry_lines(spark, tables_dir), site_codes(spark, tables_dir))
    return tested_rules(plain_baskets(cohort))


def run_site_pair_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report per pair of sites: association, order in time, and risk after the first.

    A pair is listed in both directions.  The odds ratio is NULL where one site never
    directly follows the other in a comparable group, or always does.
    """
    lines, lookup = registry_lines(spark, tables_dir), site_codes(spark, tables_dir)
    cohort = cut_lineage(build_cohort(lines, lookup), "findings-cohort")
    return sql_over_views(spark, SITE_PAIR_FINDINGS, rules=tested_rules(plain_baskets(cohort)),
                          steps=adjusted_site_transitions(cohort),
                          risks=second_tumour_risk(lines, lookup))


def run_backtest_next_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules of earlier years against plain popularity at foretelling the last site."""
    events = coded_events(registry_lines(spark, tables_dir), site_codes(spark, tables_dir))
    return backtest_next_sites(cohort_histories(events))
