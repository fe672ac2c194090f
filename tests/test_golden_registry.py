"""A small hand-made registry, one patient per edge case, rendered as text lines.

All rows are made up for the test.  Each patient exercises one rule of the
cohort: a gap of exactly three months, unordered input with holes in the
sequence, a repeated site, dates running backwards, events lost to the status
filter and the lookup, a missing age, and the drops (a two-month gap across a
year end, a blank status, five events, a tied sequence number, a blank month).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortmine.operators.mining import mine_patterns
from cohortmine.operators.reshape import cohort_levels
from cohortmine.operators.rules import tagged_family_rules
from cohortmine.operators.stats import level_profile
from cohortmine.plans import intake, plain
from cohortmine.plans.cohort import build_cohort, coded_events, plain_baskets
from cohortmine.plans.histories import cohort_by_release, cohort_funnel, gap_sweep
from cohortmine.plans.tagged import tagged_baskets

# entity_id, seq, code, year, month, measure, segment, status (None = blank field)
EVENTS = [
    ("00000001", 1, 1, 2000, 1, 50, "2", "3"),
    ("00000001", 2, 2, 2000, 4, 50, "2", "3"),
    ("00000002", 1, 1, 2000, 11, 60, "2", "3"),
    ("00000002", 2, 2, 2001, 1, 60, "2", "3"),
    ("00000003", 1, 4, 2001, 5, 70, "1", "3"),
    ("00000003", 2, 2, 2003, 5, 72, "1", None),
    ("00000004", 5, 2, 2006, 1, 66, "2", "6"),
    ("00000004", 1, 1, 2000, 1, 60, "2", "3"),
    ("00000004", 3, 3, 2003, 1, 63, "2", "4"),
    ("00000005", 1, 4, 2000, 1, 70, "1", "3"),
    ("00000005", 2, 5, 2002, 1, 72, "1", "3"),
    ("00000005", 3, 5, 2004, 1, 74, "1", "3"),
    ("00000005", 4, 2, 2006, 1, 76, "1", "3"),
    ("00000006", 1, 1, 2000, 1, 40, "2", "3"),
    ("00000006", 2, 2, 2001, 1, 41, "2", "3"),
    ("00000006", 3, 3, 2002, 1, 42, "2", "3"),
    ("00000006", 4, 5, 2003, 1, 43, "2", "3"),
    ("00000006", 5, 6, 2004, 1, 44, "2", "3"),
    ("00000007", 1, 3, 2000, 1, 65, "1", "3"),
    ("00000007", 1, 2, 2002, 1, 67, "1", "3"),
    ("00000008", 1, 1, 2005, 1, 45, "2", "3"),
    ("00000008", 2, 1, 2000, 1, 40, "1", "3"),
    ("00000009", 1, 3, 2000, 1, 55, "1", "1"),
    ("00000009", 2, 99, 2001, 1, 56, "1", "3"),
    ("00000009", 3, 4, 2002, 1, 57, "1", "3"),
    ("00000009", 4, 2, 2004, 1, 59, "1", "3"),
    ("00000010", 1, 4, 2000, None, 68, "1", "3"),
    ("00000010", 2, 5, 2003, 1, 71, "1", "3"),
    ("00000011", 1, 3, 2000, 1, None, "1", "3"),
    ("00000011", 2, 2, 2001, 1, 81, "1", "3"),
]
LOOKUP = [(1, "Breast"), (2, "Lung"), (3, "Colon"), (4, "Prostate"), (5, "Bladder"),
          (6, "Lymphoma")]


def render(entity, seq, code, year, month, measure, segment, status) -> str:
    """A 240-character record with the fields at their positions; NULL is blank."""
    line = [" "] * 240

    def put(start: int, text: str) -> None:
        line[start - 1:start - 1 + len(text)] = list(text)

    def num(v, width):
        return " " * width if v is None else str(v).zfill(width)

    put(1, entity)
    put(24, segment or " ")
    put(25, num(measure, 3))
    put(35, num(seq, 2))
    put(37, num(month, 2))
    put(39, num(year, 4))
    put(224, status or " ")
    put(230, num(code, 3))
    put(234, "5")
    return "".join(line)


@pytest.fixture(scope="module")
def registry(spark):
    rows = [(render(*e), "submission_000/release_1/OTHER.TXT", i + 1)
            for i, e in enumerate(EVENTS)]
    rows.append(("0000", "submission_000/release_1/OTHER.TXT", len(rows) + 1))
    lines = spark.createDataFrame(rows, "value string, source_path string, line_number bigint")
    lookup = spark.createDataFrame(LOOKUP, "code int, description string")
    return lines, lookup


@pytest.fixture(scope="module")
def cohort(registry):
    lines, lookup = registry
    return build_cohort(lines, lookup).cache()


def test_cohort_keeps_exactly_the_expected_entities(cohort):
    got = {r.entity_id: (r.segment, list(r.categories), list(r.measures))
           for r in cohort.collect()}
    assert got == {
        "00000001": ("2", ["Breast", "Lung"], [50, 50]),
        "00000004": ("2", ["Breast", "Colon", "Lung"], [60, 63, 66]),
        "00000005": ("1", ["Prostate", "Bladder", "Bladder", "Lung"], [70, 72, 74, 76]),
        "00000008": ("2", ["Breast", "Breast"], [45, 40]),
        "00000009": ("1", ["Prostate", "Lung"], [57, 59]),
        "00000011": ("1", ["Colon", "Lung"], [None, 81]),
    }


def test_level_profile(cohort):
    rows = {(r.level, r.category): r for r in level_profile(cohort_levels(cohort)).collect()}
    breast = rows[(1, "Breast")]
    assert (breast.rows, breast["count"], breast.min, breast.max, breast.median) == (3, 3, 45, 60, 50)
    assert breast.mean == pytest.approx(51.666667, abs=1e-6)
    assert breast.stddev == pytest.approx(7.637626, abs=1e-6)
    colon = rows[(1, "Colon")]
    assert (colon.rows, colon["count"], colon.min, colon.median, colon.stddev) == (1, 0, None, None, None)
    prostate = rows[(1, "Prostate")]
    assert (prostate["count"], prostate.median) == (2, 57)
    assert prostate.stddev == pytest.approx(9.192388, abs=1e-6)
    bladder = rows[(3, "Bladder")]
    assert (bladder.rows, bladder.mean, bladder.median, bladder.stddev) == (1, 74.0, 74, None)
    lung = rows[(3, "Lung")]
    assert (lung.rows, lung.min, lung.max, lung.mean, lung.median) == (2, 66, 76, 71.0, 66)


def test_plain_patterns(cohort):
    patterns = mine_patterns(plain_baskets(cohort))
    assert patterns.itemsets.count() == 13
    rules = {(tuple(r.antecedent), r.consequent[0]): r for r in patterns.rules().collect()}
    assert len(rules) == 18
    assert sum(1 for a, _ in rules if len(a) == 1) == 12
    assert rules[(("Breast",), "Lung")].confidence == pytest.approx(2 / 3)
    assert rules[(("Breast",), "Lung")].frequency == 2
    assert rules[(("Lung",), "Breast")].confidence == pytest.approx(2 / 5)
    assert rules[(("Breast", "Colon"), "Lung")].confidence == 1.0
    assert rules[(("Breast", "Colon"), "Lung")].frequency == 1


def test_tagged_patterns_and_families(cohort):
    patterns = mine_patterns(tagged_baskets(cohort))
    assert patterns.itemsets.count() == 29
    rules = patterns.rules().select("antecedent", "consequent", "confidence")
    assert rules.count() == 45
    families = tagged_family_rules(rules)
    assert families.filter(F.col("focus") == "Breast").count() == 13
    assert tagged_family_rules(rules, distinct=True).filter(F.col("focus") == "Breast").count() == 11
    assert families.filter(F.col("focus") == "Lymphoma").count() == 0


@pytest.fixture(scope="module")
def tables(spark, registry, scratch):
    """The registry as a folder of tables, for jobs that start from one."""
    lines, lookup = registry
    folder = f"{scratch}/golden"
    lines.withColumn("received_at", F.timestamp_seconds(F.lit(86_400) + F.col("line_number"))) \
        .write.parquet(f"{folder}/registry_lines.parquet")
    lookup.write.parquet(f"{folder}/site_codes.parquet")
    return folder


def test_funnel_counts(registry):
    lines, lookup = registry
    assert {r.stage: r.n for r in cohort_funnel(lines, lookup).collect()} == {
        "lines": 31, "keyed": 30,       # one line is shorter than a patient id
        "malignant": 28,                # a blank status and a status 1
        "events": 27,                   # code 99 has no label
        "entities": 11, "length_ok": 9,  # patient 3 has one event left, patient 6 has five
        "cohort": 6, "cohort_len_2": 4, "cohort_len_3": 1, "cohort_len_4": 1}


def test_funnel_counts_an_event_for_each_label_of_a_code(registry):
    lines, lookup = registry
    twice = lookup.union(lookup.filter("code = 6")).union(lookup.selectExpr("7", "NULL").limit(1))
    counts = {r.stage: r.n for r in cohort_funnel(lines, twice).collect()}
    assert (counts["malignant"], counts["events"]) == (28, 28)


def test_gap_sweep(registry):
    # Smallest gaps in months: patient 1 has 3, patient 2 has 2, the other five 12 or more.
    found = {r.min_gap_months: r.entities for r in gap_sweep(coded_events(*registry)).collect()}
    assert found == {g: 7 if g <= 2 else 6 if g == 3 else 5 for g in range(13)}


def test_predicted_sites(spark, tables):
    found = {r.entity_id: list(r.predicted)
             for r in plain.run_predict_next_sites(spark, tables).collect()}
    # Every site that shares a basket with one of the patient's sites is suggested.
    assert found == {
        "00000001": ["Bladder", "Colon", "Prostate"],
        "00000004": ["Bladder", "Prostate"],
        "00000005": ["Breast", "Colon"],
        "00000008": ["Colon", "Lung"],
        "00000009": ["Bladder", "Breast", "Colon"],
        "00000011": ["Bladder", "Breast", "Prostate"]}


def test_site_pair_lift(spark, tables):
    found = {(r.site_a, r.site_b): (r.n_ab, r.n_a, r.n_b, r.lift)
             for r in plain.run_site_pair_lift(spark, tables).collect()}
    assert found == {
        ("Bladder", "Lung"): (1, 1, 5, pytest.approx(6 / 5)),
        ("Bladder", "Prostate"): (1, 1, 2, pytest.approx(3)),
        ("Breast", "Colon"): (1, 3, 2, pytest.approx(1)),
        ("Breast", "Lung"): (2, 3, 5, pytest.approx(12 / 15)),
        ("Colon", "Lung"): (2, 2, 5, pytest.approx(12 / 10)),
        ("Lung", "Prostate"): (2, 5, 2, pytest.approx(12 / 10))}


def test_file_audit(spark, tables):
    row, = intake.run_registry_file_audit(spark, tables).collect()
    assert (row.lines, row.distinct_lines, row.empty, row.short, row.long, row.blank_id,
            row.bom) == (31, 31, 0, 1, 0, 0, False)


def test_cohort_by_release(registry):
    """Later releases add an event, break a cohort member and bring a new one."""
    lines, lookup = registry
    release = (F.when(F.col("line_number") == 9, 3)      # third event of patient 4 (seq 3)
               .when(F.col("line_number").isin(11, 12), 2)  # two events of patient 5
               .when(F.col("line_number").isin(1, 2), 0)    # patient 1 lies outside any release
               .otherwise(1))
    path = F.when(release == 0, "loose/OTHER.TXT").otherwise(
        F.concat(F.lit("release_"), release.cast("string"), F.lit("/OTHER.TXT")))
    found = cohort_by_release(lines.withColumn("source_path", path), lookup).collect()
    assert sorted(map(tuple, found)) == [
        # release, entities, of 2, 3 and 4 events, joined, left
        (1, 6, 6, 0, 0, 6, 0), (2, 6, 5, 0, 1, 0, 0), (3, 6, 4, 1, 1, 0, 0)]
