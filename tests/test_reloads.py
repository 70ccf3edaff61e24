"""Late loads, files loaded twice, and files that changed after loading."""

import datetime as dt
import os

from spendlake.operators.profile import reconcile_files, split_reloaded_files
from spendlake.plans.reports import kpi_restatements
from spendlake.schema import FACT_SCHEMA, REQUIRED_COLUMNS


def _fact(day, spend, conversions, loaded, name, platform="Meta"):
    date = dt.date(2025, 6, day) if day else None
    return (date, platform, "a", "c", None, "Mobile", spend, 1, 1, conversions, dt.datetime(2025, 6, loaded, 12), name)


def test_restatements_compare_what_was_known_with_all_rows(spark):
    facts = spark.createDataFrame([
        _fact(1, 100.0, 2, 2, "one.csv"), _fact(1, 50.0, 1, 5, "late.csv"), _fact(1, 50.0, 1, 5, "late.csv"),
        _fact(4, 10.0, 0, 5, "late.csv"), _fact(None, 7.0, 7, 2, "one.csv"), _fact(20, 1.0, 1, 2, "one.csv")], FACT_SCHEMA)
    rows = {(r.report_date.day, r.metric): r for r in kpi_restatements(facts).collect()}
    assert len(rows) == 10
    first = rows[2, "spend"]
    assert (first.anchor_date.day, first.reported_value, first.restated_value, first.late_rows) == (2, 100.0, 200.0, 2)
    assert (rows[2, "CAC"].reported_value, rows[2, "CAC"].restated_value) == (50.0, 50.0)
    assert (rows[2, "ROAS"].reported_value, rows[2, "conversions"].restated_value) == (2.0, 4.0)
    last = rows[5, "spend"]
    assert (last.anchor_date.day, last.reported_value, last.restated_value, last.late_rows) == (5, 210.0, 210.0, 0)


def test_restatements_of_days_without_spend_are_null(spark):
    rows = kpi_restatements(spark.createDataFrame([_fact(None, 1.0, 1, 3, "x.csv")], FACT_SCHEMA)).collect()
    assert len(rows) == 5 and all(r.reported_value is None and r.anchor_date == dt.date(2025, 6, 3) and r.late_rows == 0 for r in rows)


def test_reloaded_files_are_split_off_whole(spark):
    once = [_fact(1, 1.0, 1, 2, "first.csv"), _fact(1, 1.0, 1, 2, "first.csv"), _fact(None, None, None, 2, "first.csv")]
    again = [r[:10] + (dt.datetime(2025, 6, 3), "again.csv") for r in once]
    other = [_fact(1, 1.0, 1, 4, "other.csv")]
    facts = spark.createDataFrame(once + again + other, FACT_SCHEMA)
    kept, removed = split_reloaded_files(facts)
    assert kept.columns == facts.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame(once + other, FACT_SCHEMA).collect()))
    assert [r.source_file_name for r in removed.collect()] == ["again.csv"] * 3
    assert split_reloaded_files(kept)[1].count() == 0


def test_splitting_off_reloaded_files_does_not_shuffle_the_facts(spark):
    facts = spark.createDataFrame([_fact(1, 1.0, 1, 2, "first.csv"), _fact(1, 1.0, 1, 3, "again.csv")], FACT_SCHEMA)
    for part in split_reloaded_files(facts):
        plan = part._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_changed_files_are_told_from_unchanged_ones(spark):
    same = [_fact(1, 0.0, 1, 2, "same.csv"), _fact(None, None, 1, 2, "same.csv")]
    loaded = same + [_fact(1, 5.0, 1, 2, "more.csv"), _fact(2, 5.0, 1, 2, "more.csv"), _fact(3, 1.0, 1, 2, "bad.csv"), _fact(3, 1.0, 1, 2, "gone.csv")]
    in_files = [_fact(1, -0.0, 1, 2, "same.csv"), same[1], *[_fact(1, 5.0, 1, 2, "more.csv")] * 3]
    checks = spark.createDataFrame([("same.csv", "accepted"), ("more.csv", "accepted"), ("bad.csv", "rejected")], "file_name string, status string")
    file_rows = spark.createDataFrame(in_files, FACT_SCHEMA).withColumnRenamed("source_file_name", "file_name").select("file_name", *REQUIRED_COLUMNS)
    found = {tuple(r) for r in reconcile_files(checks, file_rows, spark.createDataFrame(loaded, FACT_SCHEMA)).collect()}
    assert found == {("same.csv", "same", 2, 2, 0, 0), ("more.csv", "changed", 3, 2, 2, 1), ("bad.csv", "unreadable", None, 1, None, None)}


def _contents(df):
    return sorted(map(repr, df.collect()))
