"""Column expressions on small hand-made values, odd ones included."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortmine.functions.columns import (
    distinct_basket,
    fractional_year,
    mask_repeats,
    month_index,
    parse_decimal,
    parse_int,
    strip_position_tag,
    tag_positions,
)


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_parse_int_never_fails(spark):
    values = ["  5", "+5", "-3", "007", "1.0", "", "   ", "5a", "999", None, "\ufeff12", "1 2"]
    got = [r[0] for r in one_column(spark, values).select(parse_int("v")).collect()]
    assert got == [5, 5, -3, 7, None, None, None, None, 999, None, None, None]


def test_parse_decimal(spark):
    values = ["61.0", " 999 ", "NA", "", None, ".5", "1e3", "NaN", "-2.25", "5."]
    got = [r[0] for r in one_column(spark, values).select(parse_decimal("v")).collect()]
    assert got == [61.0, 999.0, None, None, None, 0.5, None, None, -2.25, 5.0]


def test_strip_position_tag_removes_only_a_trailing_tag(spark):
    values = ["Small_Intestine_2", " Lung_2 ", "Lung", "Breast_1_2", "lung_12", "Rectum ",
              "_3", "A_b", None]
    got = [r[0] for r in one_column(spark, values).select(strip_position_tag("v")).collect()]
    assert got == ["Small_Intestine", " Lung_2 ", "Lung", "Breast_1", "lung", "Rectum ",
                   "", "A_b", None]


def test_tag_then_strip_gives_back_the_categories(spark):
    df = spark.createDataFrame([(["Bladder", "Bladder", "Small_Intestine", "Rectum "],)],
                               "c array<string>")
    tagged = df.select(tag_positions("c").alias("t")).first().t
    assert tagged == ["Bladder_1", "Bladder_2", "Small_Intestine_3", "Rectum _4"]
    back = df.select(F.transform(tag_positions("c"), strip_position_tag).alias("b")).first().b
    assert back == ["Bladder", "Bladder", "Small_Intestine", "Rectum "]


def test_mask_repeats_and_baskets(spark):
    df = spark.createDataFrame(
        [(["Prostate", "Bladder", "Bladder", "Lung"],), (["Breast", None, "Breast", None],),
         (["lung", "Lung", None, None],)], "c array<string>")
    masked = [r[0] for r in df.select(mask_repeats("c")).collect()]
    assert masked == [["Prostate", "Bladder", None, "Lung"], ["Breast", None, None, None],
                      ["lung", "Lung", None, None]]
    baskets = [r[0] for r in df.select(distinct_basket("c")).collect()]
    assert baskets == [["Bladder", "Lung", "Prostate"], ["Breast"], ["Lung", "lung"]]


def test_month_arithmetic(spark):
    df = spark.createDataFrame([(2000, 11, 2001, 1), (2000, 12, 2001, 1), (2000, 99, 2000, 1),
                                (2000, None, 2000, 1)], "y1 int, m1 int, y2 int, m2 int")
    gaps = [r[0] for r in df.select(F.abs(month_index("y2", "m2") - month_index("y1", "m1")))
            .collect()]
    assert gaps == [2, 1, 98, None]
    years = [r[0] for r in df.select(fractional_year("y1", "m1")).collect()]
    assert years == [2000 + 11 / 12, 2001.0, 2008.25, None]


def test_sql_over_views_joins_registered_frames(spark):
    from cohortmine.operators.views import sql_over_views

    events = spark.createDataFrame([("e1", 1), ("e1", 2), ("e2", 2)], "entity_id string, code int")
    lookup = spark.createDataFrame([(1, "Breast"), (2, "Lung")], "code int, description string")
    out = sql_over_views(
        spark,
        "SELECT description, count(*) AS n FROM events JOIN lookup USING (code) "
        "GROUP BY description ORDER BY description",
        events=events, lookup=lookup)
    assert [tuple(r) for r in out.collect()] == [("Breast", 1), ("Lung", 2)]


def test_command_line_lists_and_runs_jobs(spark, small_dir, scratch, capsys):
    import os

    from cohortmine.__main__ import jobs, main

    assert {"build_cohort", "cohort_plain_rules", "mine_tagged_rules"} <= set(jobs())
    assert main(["list"]) == 0
    assert "cohort_plain_rules" in capsys.readouterr().out
    out = os.path.join(scratch, "cli-baskets")
    assert main(["basket_size_counts", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() >= 1
