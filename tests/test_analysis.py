"""Analyses of the fact table on small made-up rows whose answer is known."""

import datetime as dt
from collections import defaultdict

import pytest

from spendlake.operators.file_dates import dates_by_file_order
from spendlake.operators.overlap import overlapping_loaded_files
from spendlake.operators.spelling import spelling_variants
from spendlake.plans.activity import distinct_counts, write_activity_summary
from spendlake.plans.explain import explain_kpi_change
from spendlake.plans.outliers import unusual_campaign_days
from spendlake.schema import FACT_SCHEMA

LOADED = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def facts(spark, rows, file="a.csv"):
    """Facts from (date, platform, campaign, spend, conversions), loaded from one file unless a row names its own last."""
    return spark.createDataFrame([(r[0], r[1], "acc", r[2], None, "", r[3], 1, 1, r[4], LOADED, *(r[5:] or (file,))) for r in rows], FACT_SCHEMA)


def day(n):
    return dt.date(2025, 1, 1) + dt.timedelta(days=n)


def test_planted_cause_comes_first_and_contributions_add_up(spark):
    rows = [(day(n), p, c, 100.0 + (300.0 if n >= 30 and (p, c) == ("Meta", "x") else 0.0), 10)
            for n in range(60) for p in ("Meta", "Google") for c in ("x", "y", None)]
    got = explain_kpi_change(facts(spark, rows), day(59), top=100).collect()
    by = defaultdict(list)
    for r in got:
        by[r["metric"], tuple(r["dimensions"])].append(r)
    first = [r for r in got if r["metric"] == "CAC" and r["rank"] == 1]
    assert {(tuple(r["dimensions"]), tuple(r["values"])) for r in first if len(r["dimensions"]) == 2} == {(("platform", "campaign"), ("Meta", "x"))}
    change = (60 * 300 * 1 / 2 + 6 * 30 * 100) / 1800 - 10   # spend over conversions now, less 10 before
    for dims in (("platform",), ("campaign",), ("platform", "campaign")):
        assert sum(r["contribution"] for r in by["CAC", dims]) == pytest.approx(change)
    # One account, no country and one device: these say nothing that fewer dimensions do not say.
    assert {d for _, d in by} == {("platform",), ("account",), ("campaign",), ("country",), ("device",), ("platform", "campaign")}
    assert explain_kpi_change(facts(spark, rows[:100]).limit(0), day(59)).count() == 0


def test_overlap_counts_repeated_rows_as_often_as_both_files_hold_them(spark):
    row = lambda n, file: (day(n), "p", "c", -0.0 if file == "b" else 0.0, n, file)
    rows = [row(n, "a") for n in range(20)] + [row(0, "a")] * 3
    rows += [row(n, "b") for n in range(10, 50)] + [row(0, "b")] * 2
    rows += [row(100 + n, "other") for n in range(19)] + [row(0, "other")]
    rows += [row(0, f"same{k}") for k in range(3)]
    got = {(r["file_name"], r["earlier_file_name"]): (r["shared_rows"], r["share"]) for r in overlapping_loaded_files(facts(spark, rows)).collect()}
    want = {("b", "a"): (12, 12 / 23)}
    for k in range(3):
        want |= {(f"same{k}", f): (1, 1.0) for f in ("a", "b", "other", *(f"same{j}" for j in range(k)))}
    assert got == want


def test_file_order_decides_dates_that_are_real_both_ways(spark):
    rows = [("eu", 1, "25/12/2024"), ("eu", 2, " 5/6/2025 "), ("eu", 3, "12/31/2024"), ("eu", 4, "13/05/2025"), ("eu", 5, "2025-06-07"),
            ("us", 1, "5/6/2025"), ("us", 2, "31/02/2025"), ("us", 3, None)]
    got = {(r["path"], r["line_no"]): (r["day_first"], str(r["date"])) for r in
           dates_by_file_order(spark.createDataFrame(rows, "path string, line_no int, date string")).collect()}
    assert got == {("eu", 1): (True, "2024-12-25"), ("eu", 2): (True, "2025-06-05"), ("eu", 3): (True, "2024-12-31"), ("eu", 4): (True, "2025-05-13"),
                   ("eu", 5): (True, "2025-06-07"), ("us", 1): (False, "2025-05-06"), ("us", 2): (False, "None"), ("us", 3): (False, "None")}


def test_planted_outlier_and_missing_day_are_found(spark):
    spend = lambda n: 1000.0 if n == 38 else 100.0 + n % 5
    rows = [(day(n), "p", "steady", spend(n), 1) for n in range(59) if n != 20]
    rows += [(day(n), "p", "flat", 50.0, 1) for n in range(59)] + [(day(n), "p", "short", spend(n), 1) for n in range(30, 45)]
    found = unusual_campaign_days(facts(spark, rows), least_days=7)
    assert {(r["campaign"], r["date"], r["spend"]) for r in found.collect()} == {("steady", day(38), 1000.0), ("steady", day(20), 0.0)}


def test_spelling_follows_the_commoner_variant(spark):
    rows = [("platform", "Meta", 9), ("platform", "meta", 2), ("platform", " META ", 9), ("country", "US", 5), ("country", "UK", 1), ("country", "us", 5),
            ("campaign", "spring_sale_1", 5), ("campaign", "sprnig_sale_1", 1), ("campaign", "spring_sale_2", 1), ("campaign", "pring_sale_1", 1),
            ("account", "spring_sale_1", 1), ("account", None, 3), ("account", "", 3), ("device", "abcde", 1), ("device", "abcd", 1)]
    got = {tuple(r) for r in spelling_variants(spark.createDataFrame(rows, "dimension string, value string, rows long")).collect()}
    assert got == {("platform", "meta", " META ", 2, 0), ("platform", "Meta", " META ", 9, 0), ("country", "us", "US", 5, 0),
                   ("campaign", "sprnig_sale_1", "spring_sale_1", 1, 2), ("campaign", "pring_sale_1", "spring_sale_1", 1, 1)}


def test_summaries_answer_every_range_of_a_table_with_gaps(spark, tmp_path):
    days = [0, 1, 2, 5, 9, 10, 11, 40]
    write_activity_summary(facts(spark, [(day(n), "p", f"c{n % 4}", 1.0, 1) for n in days] + [(None, "p", "undated", 1.0, 1)]), f"{tmp_path}/a")
    ranges = [(a, b) for a in range(-2, 44, 3) for b in range(a, 44, 4)]
    asked = spark.createDataFrame([(day(a), day(b)) for a, b in ranges], "range_start date, range_end date")
    got = {(r["range_start"], r["range_end"]): (r["campaigns"], r["accounts"]) for r in distinct_counts(asked, f"{tmp_path}/a").collect()}
    for a, b in ranges:
        inside = {n % 4 for n in days if a <= n <= b}
        assert got[day(a), day(b)] == (len(inside), min(1, len(inside)))
    write_activity_summary(facts(spark, [(None, "p", "undated", 1.0, 1)]), f"{tmp_path}/b")
    assert {r["campaigns"] for r in distinct_counts(asked, f"{tmp_path}/b").collect()} == {0}


def test_values_and_rows_are_read_once(spark):
    values = spark.range(1, 4).selectExpr("'country' AS dimension", "concat('c', id) AS value", "id AS rows")
    facts = spark.range(1, 4).selectExpr(*(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in FACT_SCHEMA.fields[:-1]),
                                         "concat(id, '.csv') AS source_file_name")
    for result in (spelling_variants(values), overlapping_loaded_files(facts)):
        assert "Range (" not in result._jdf.queryExecution().executedPlan().toString()
