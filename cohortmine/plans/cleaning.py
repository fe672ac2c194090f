"""What dirty registry data does to the study: past states, contradictions, cleaned results.

All jobs group by patient and sequence number first, which bounds what one task holds for
a patient however often the lines were delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortmine.functions.columns import distinct_basket, month_index, strip_position_tag
from cohortmine.operators.histories import build_cohort_from_events
from cohortmine.operators.mining import association_rules, itemset_counts, join_null_safe
from cohortmine.operators.records import decode_lookup, merge_latest
from cohortmine.operators.significance import add_q_values, overlap_p_value
from cohortmine.plans.cohort import cohort_plain_rules, plain_baskets
from cohortmine.plans.histories import BLANK_ID
from cohortmine.plans.intake import events_with_arrival
from cohortmine.plans.plain import FREQ_RULE_COLUMNS, UNKNOWN_AGE
from cohortmine.session import cut_lineage, output_path
from cohortmine.sources.registry import MALIGNANT_STATUSES, drop_byte_order_marks, filter_status
from cohortmine.sources.tables import WIDE_LEVELS, cohort_export, registry_lines, site_codes
from cohortmine.sources.tables_io import write_table

# Sequence numbers and months that stand for unknown ones.
UNKNOWN_NUMBER = 99
EVENT_VALUES = ("segment", "measure", "month", "year", "status", "code", "attribute")
# What rows of the cohort export are grouped by, from most to least detail: number of sites
# (all of them if None), and whether the age band counts.
DETAIL = ((None, True), (None, False), (3, False), (2, False), (1, False))
FEWEST_PATIENTS = 5


def event_versions(events: DataFrame) -> DataFrame:
    """Every past state of each (entity_id, seq), with the time in which it held.

    ``events`` have arrival times.  The state at an instant is the last row received until
    then.  A version lasts while its values stay the same, so a record that is delivered
    again unchanged starts none.  ``valid_to`` is NULL for the state that still holds.
    Events without a patient id or sequence number have no identity and are left out.
    """
    keys = ["entity_id", "seq"]
    states = (events.filter((F.col("entity_id") != BLANK_ID) & F.col("seq").isNotNull())
              .groupBy(*keys, "received_at")
              .agg(F.max_by(F.struct(*EVENT_VALUES), F.struct("source_path", "line_number"))
                   .alias("state")))
    in_time = Window.partitionBy(*keys).orderBy("received_at")
    changed = (states.withColumn("before", F.lag("state").over(in_time))
               .filter(~F.col("state").eqNullSafe(F.col("before"))))
    return changed.select(
        *keys, F.row_number().over(in_time).alias("version"), "state.*",
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(in_time).alias("valid_to"))


def events_as_of(versions: DataFrame, instant: str) -> DataFrame:
    """The events as they stood at ``instant``, a timestamp such as '2022-06-30 12:00:00'."""
    at = F.lit(instant).cast("timestamp")
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return versions.filter(held).drop("version", "valid_from", "valid_to")


def patient_contradictions(events: DataFrame) -> DataFrame:
    """Patients whose events contradict each other, one row per patient and kind.

    ``sex``: both sexes occur.  ``birth``: ages and years give birth years more than one
    apart.  ``number``: malignant tumours under one sequence number differ in site or date.
    ``order``: a malignant tumour is dated before one with a smaller sequence number.
    ``evidence`` lists the sexes, the extreme birth years or the sequence numbers.  Unknown
    values (NULL, age 999, month or sequence number 99) are no evidence.
    """
    def known(name: str, unknown: int) -> F.Column:
        return F.when(F.col(name) != unknown, F.col(name))

    events = events.filter(F.col("entity_id").rlike(r"^[0-9]{8}\z")).withColumns({
        "seq": known("seq", UNKNOWN_NUMBER), "month": known("month", UNKNOWN_NUMBER),
        "measure": known("measure", UNKNOWN_AGE)})
    born = F.col("year") - F.col("measure")
    malignant = F.col("status").isin(*MALIGNANT_STATUSES) & F.col("seq").isNotNull()
    at = F.when(malignant, month_index("year", "month"))
    full = F.when(at.isNotNull() & F.col("code").isNotNull(), F.struct("code", at))
    numbers = events.groupBy("entity_id", "seq").agg(
        F.max(F.col("segment") == "1").alias("male"), F.max(F.col("segment") == "2").alias("female"),
        F.min(born).alias("first_born"), F.max(born).alias("last_born"),
        F.min(at).alias("earliest"), F.max(at).alias("latest"),
        (F.min(full) != F.max(full)).alias("differs"))
    smaller = Window.partitionBy("entity_id").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, -1)
    numbers = numbers.withColumn("back", F.col("earliest") < F.max("latest").over(smaller))
    patients = numbers.groupBy("entity_id").agg(
        (F.max("male") & F.max("female")).alias("both"),
        F.min("first_born").alias("low"), F.max("last_born").alias("high"),
        F.sort_array(F.collect_list(F.when(F.col("differs"), F.col("seq")))).alias("number"),
        F.sort_array(F.collect_list(F.when(F.col("back"), F.col("seq")))).alias("order"))
    none = F.array().cast("array<int>")
    found = {
        "sex": F.when(F.col("both"), F.array(F.lit(1), F.lit(2))),
        "birth": F.when(F.col("high") - F.col("low") > 1, F.array("low", "high")),
        "number": F.col("number"), "order": F.col("order")}
    rows = F.array(*[F.struct(F.lit(kind).alias("kind"), F.coalesce(seen, none).alias("evidence"))
                     for kind, seen in found.items()])
    return patients.select("entity_id", F.inline(rows)).filter(F.size("evidence") > 0)


def cleaned_cohort(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """The cohort without repeated deliveries, byte-order marks and doubled lookup codes.

    Of each patient's sequence number the last received record counts; unknown sequence
    numbers and months are NULL; a code has its smallest label; lines without a patient id
    are left out.
    """
    events = events_with_arrival(drop_byte_order_marks(lines)).withColumns({
        c: F.when(F.col(c) != UNKNOWN_NUMBER, F.col(c)) for c in ("seq", "month")})
    events = merge_latest(events, events.limit(0)).filter(F.col("entity_id") != BLANK_ID)
    labels = lookup.groupBy("code").agg(F.min("description").alias("description"))
    return build_cohort_from_events(decode_lookup(filter_status(events), labels))


def compare_rules(cleaned: DataFrame, raw: DataFrame) -> DataFrame:
    """Rules found in either table, with confidence and frequency in both."""
    raw = raw.select("antecedent", "consequent", F.col("confidence").alias("raw_confidence"),
                     F.col("frequency").alias("raw_frequency"))
    return cleaned.join(raw, ["antecedent", "consequent"], "full_outer")


def replicate_rules(earlier: DataFrame, baskets: DataFrame) -> DataFrame:
    """Rules of ``earlier`` baskets, tested on new ``baskets`` of other patients.

    Adds to each rule its frequency and confidence in the new baskets (0 and NULL where
    they lack it), a one-sided exact p-value there, and its q-value over these rules.
    """
    rules = association_rules(earlier).select(*FREQ_RULE_COLUMNS)
    counts = cut_lineage(itemset_counts(baskets), "new-counts")
    total = counts.filter(F.size("items") == 0).select(
        F.coalesce(F.max("freq"), F.lit(0))).scalar()
    rules = rules.withColumn("both", F.sort_array(F.concat("antecedent", "consequent")))
    for side, count in (("both", "new_frequency"), ("antecedent", "left"), ("consequent", "right")):
        rules = rules.join(counts.select(F.col("items").alias(side), F.col("freq").alias(count)),
                           side, "left").fillna(0, [count])
    tested = cut_lineage(rules.withColumn("p_value", F.when(F.col("new_frequency") == 0, 1.0).otherwise(
        overlap_p_value(total, "left", "right", "new_frequency"))), "replicated-rules")
    return add_q_values(tested).select(
        *FREQ_RULE_COLUMNS, F.try_divide("new_frequency", "left").alias("new_confidence"),
        "new_frequency", "p_value", "q_value")


def safe_counts(wide: DataFrame, fewest: int = FEWEST_PATIENTS) -> DataFrame:
    """Patients of a wide cohort per group, in as much detail as ``fewest`` patients allow.

    Groups are formed by sex, sites in order and ten-year band of the first age.  Those with
    fewer patients go on with less detail: without the age, then by their first three, two
    and one sites.  What is still too small then is withheld.  Columns: round, segment,
    sites, age_band (NULL after round 1) and patients.
    """
    sites = F.array_compact(F.array(*[strip_position_tag(c) for c in WIDE_LEVELS]))
    age = F.when(F.col("Age_1") != UNKNOWN_AGE, F.col("Age_1"))
    left = wide.select(F.regexp_replace("Patient_ID", "^0+", "").alias("patient"),
                       F.col("Sex").alias("segment"), sites.alias("all_sites"),
                       F.floor(age / 10).cast("int").alias("age")).distinct()
    published = []
    for number, (length, with_age) in enumerate(DETAIL, 1):
        keys = ["segment", "sites", "age_band"]
        grouped = left.withColumns({
            "sites": F.slice("all_sites", 1, length) if length else F.col("all_sites"),
            "age_band": F.col("age") if with_age else F.lit(None).cast("int")})
        groups = cut_lineage(grouped.groupBy(*keys).agg(F.countDistinct("patient").alias("patients")),
                             "groups")
        published.append(groups.filter(F.col("patients") >= fewest)
                         .select(F.lit(number).alias("round"), *keys, "patients"))
        left = cut_lineage(join_null_safe(grouped, groups.filter(F.col("patients") < fewest), keys)
                           .select("patient", "segment", "all_sites", "age"), "unpublished")
    out = published[0]
    for more in published[1:]:
        out = out.unionByName(more)
    return out


# Jobs over a folder of tables -------------------------------------------------

def run_event_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every past state of the registry's events; see ``events_as_of``."""
    versions = event_versions(events_with_arrival(registry_lines(spark, tables_dir)))
    return write_table(versions, output_path(spark, "event_versions"))


def run_patient_contradictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients whose registry lines contradict each other, for review."""
    return patient_contradictions(events_with_arrival(registry_lines(spark, tables_dir)))


def run_study_after_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-free site rules from cleaned data beside those from the data as delivered."""
    lines, lookup = registry_lines(spark, tables_dir), site_codes(spark, tables_dir)
    cohort = write_table(cleaned_cohort(lines, lookup), output_path(spark, "cleaned_cohort"))
    rules = association_rules(plain_baskets(cohort)).select(*FREQ_RULE_COLUMNS)
    return compare_rules(rules, cohort_plain_rules(lines, lookup))


def run_replicate_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules of the earlier cohort export, tested on the registry's own patients."""
    wide = cohort_export(spark, tables_dir)
    labels = F.array(*[F.lower(F.trim(strip_position_tag(F.trim(c)))) for c in WIDE_LEVELS])
    cohort = cleaned_cohort(registry_lines(spark, tables_dir), site_codes(spark, tables_dir))
    new = F.transform("categories", lambda c: F.lower(F.trim(c)))
    return replicate_rules(wide.select(distinct_basket(labels).alias("items")),
                           cohort.select(distinct_basket(new).alias("items")))


def run_publish_safe_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort export as counts that show no group of fewer than five patients."""
    return safe_counts(cohort_export(spark, tables_dir))
