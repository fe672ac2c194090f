"""Past states, contradictions, cleaned and replicated rules against plain Python."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from cohortmine.operators.significance import chance_of_overlap
from cohortmine.plans import cleaning
from cohortmine.plans.intake import events_with_arrival
from cohortmine.plans.reference_sql import load_sql
from cohortmine.sources.tables import registry_lines
from tests.conftest import assert_same_rows, duck_rows, normalise
from tests.test_findings import mined

FIELDS = ("entity_id, seq, segment, measure, month, year, status, code, attribute, source_path, "
          "line_number, received_at")


@pytest.fixture(scope="module", params=("small_dir", "odd_dir"))
def tables(request):
    return request.getfixturevalue(request.param)


def arrived(root: str) -> list[tuple]:
    return duck_rows(root, f"SELECT {FIELDS} FROM ({load_sql('registry_events_arrival')})")


def test_versions_follow_deliveries(spark, tables):
    keyed = defaultdict(list)
    for row in arrived(tables):
        if row[0] != " " * 8 and row[1] is not None:
            keyed[row[:2]].append((row[11], row[9], row[10], row[2:9]))
    want = []
    for key, rows in keyed.items():
        state = {row[0]: row[3] for row in sorted(rows, key=lambda r: r[:3])}
        kept = []
        for at in sorted(state):
            if not kept or kept[-1][1] != state[at]:
                kept.append((at, state[at]))
        ends = [at for at, _ in kept[1:]] + [None]
        want += [(*key, k + 1, *values, at, end)
                 for k, ((at, values), end) in enumerate(zip(kept, ends))]
    versions = cleaning.run_event_versions(spark, tables)
    assert_same_rows(versions, want)
    assert any(row[2] > 1 for row in want)
    # At the end of time the states are those of the merged table.
    merged = duck_rows(tables, f"SELECT {FIELDS} FROM ({load_sql('merge_event_deliveries')})")
    last = [row[:9] for row in merged if row[0] != " " * 8 and row[1] is not None]
    assert_same_rows(cleaning.events_as_of(versions, "2030-01-01 00:00:00"), last)


def test_contradictions(spark, tables):
    patients = defaultdict(list)
    for row in arrived(tables):
        if re.fullmatch("[0-9]{8}", row[0]):
            patients[row[0]].append([None if (k, v) in ((1, 99), (3, 999), (4, 99)) else v
                                     for k, v in enumerate(row[:9])])
    want = []
    for name, rows in patients.items():
        if {"1", "2"} <= {r[2] for r in rows}:
            want.append((name, "sex", [1, 2]))
        born = {r[5] - r[3] for r in rows if None not in (r[5], r[3])}
        if born and max(born) - min(born) > 1:
            want.append((name, "birth", [min(born), max(born)]))
        ill = [r for r in rows if r[6] in ("3", "4", "6") and None not in (r[1], r[4], r[5])]
        sites = defaultdict(set)
        for r in ill:
            if r[7] is not None:
                sites[r[1]].add((r[7], r[5], r[4]))
        number = sorted(s for s, seen in sites.items() if len(seen) > 1)
        order = sorted({a[1] for a in ill for b in ill
                        if b[1] < a[1] and 12 * a[5] + a[4] < 12 * b[5] + b[4]})
        want += [(name, kind, seen) for kind, seen in (("number", number), ("order", order)) if seen]
    assert {row[1] for row in want} >= {"number", "order"}
    assert_same_rows(cleaning.run_patient_contradictions(spark, tables), want)


def test_hand_made_contradictions(spark):
    # Made-up patients: two sexes; birth years 1950 and 1952; both within one year; unknowns.
    rows = [("00000001", "1", 50, 1), ("00000001", "2", 50, 1), ("00000002", "1", 50, 1),
            ("00000002", "1", 48, 2), ("00000003", "1", 50, 1), ("00000003", "1", 49, 2),
            ("00000004", "1", 999, 99), ("00000004", "9", 50, 99), (" " * 8, "1", 1, 1),
            (" " * 8, "2", 90, 1)]
    events = spark.createDataFrame(
        [(*r, 6, 2000, "3", 7) for r in rows],
        "entity_id string, segment string, measure int, seq int, month int, year int, "
        "status string, code int")
    assert_same_rows(cleaning.patient_contradictions(events), [
        ("00000001", "sex", [1, 2]), ("00000002", "birth", [1950, 1952])])


def test_cleaned_rules_do_not_change_with_repeats(spark, small_dir):
    lines = registry_lines(spark, small_dir)
    lookup = spark.read.parquet(f"{small_dir}/site_codes.parquet")
    once = cleaning.cleaned_cohort(lines, lookup)
    twice = cleaning.cleaned_cohort(lines.union(lines), lookup.union(lookup))
    assert_same_rows(twice, once.collect())
    events = events_with_arrival(lines)
    assert once.count() > 0 and events.count() > once.count()


def test_study_after_cleaning_shows_both_sides(spark, tables):
    found = cleaning.run_study_after_cleaning(spark, tables).collect()
    raw = duck_rows(tables, load_sql("cohort_plain_rules"))
    assert normalise([(*r[:2], *r[4:]) for r in found if r["raw_frequency"] is not None]) == normalise(raw)
    cohort = spark.read.parquet(cleaning.output_path(spark, "cleaned_cohort")).collect()
    counts, rules = mined([set(r["categories"]) for r in cohort])
    clean = {(tuple(r["antecedent"]), r["consequent"][0]): r["confidence"]
             for r in found if r["frequency"] is not None}
    assert clean == rules


def test_replicated_rules(spark, tables):
    def label(text: str) -> str:
        return re.sub(r"_[0-9]+$", "", text.strip(" ")).strip(" ").lower()

    wide = duck_rows(tables, "SELECT Level_1, Level_2, Level_3, Level_4 FROM cohort_export")
    _, rules = mined([{label(c) for c in row if c} for row in wide])
    cohort = cleaning.cleaned_cohort(registry_lines(spark, tables),
                                     spark.read.parquet(f"{tables}/site_codes.parquet")).collect()
    baskets = [{c.strip(" ").lower() for c in r["categories"]} for r in cohort]
    found = cleaning.run_replicate_rules(spark, tables).collect()
    assert {(tuple(r["antecedent"]), r["consequent"][0]): r["confidence"] for r in found} == rules
    for row in found:
        left, right = set(row["antecedent"]), set(row["consequent"])
        n_left, both = sum(left <= b for b in baskets), sum(left | right <= b for b in baskets)
        assert row["new_frequency"] == both
        assert row["new_confidence"] == (both / n_left if n_left else None)
        assert row["p_value"] == (chance_of_overlap(
            len(baskets), n_left, sum(right <= b for b in baskets), both) if both else 1)
        assert row["p_value"] <= row["q_value"] + 1e-12


def test_safe_counts(spark, tables):
    typed = duck_rows(tables, load_sql("read_cohort_export"))
    names = [c[0] for c in duck_rows(tables, f"DESCRIBE {load_sql('read_cohort_export')}")]
    rows = set()
    for row in typed:
        r = dict(zip(names, row))
        sites = tuple(re.sub(r"_[0-9]+$", "", r[f"Level_{k}"]) for k in range(1, 5) if r[f"Level_{k}"])
        age = None if r["Age_1"] in (None, 999) else int(r["Age_1"] // 10)
        rows.add((r["Patient_ID"].lstrip("0"), r["Sex"], sites, age))
    want = []
    for number, (length, with_age) in enumerate(((9, True), (9, False), (3, False), (2, False), (1, False)), 1):
        groups = defaultdict(set)
        for row in rows:
            groups[row[1], row[2][:length], row[3] if with_age else None].add(row)
        for key, members in groups.items():
            patients = len({m[0] for m in members})
            if patients >= 5:
                want.append((number, *key, patients))
                rows -= members
    assert_same_rows(cleaning.run_publish_safe_counts(spark, tables), want)
