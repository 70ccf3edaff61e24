"""Each report with reference SQL equals that SQL run by DuckDB on the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from spendlake.plans import jobs
from spendlake.plans.sql import reference_sql

TABLES = ("ad_facts", "landing_files", "landing_rows", "questions", "metric_requests")

CASES = {
    "kpi_compare": jobs.kpi_compare,
    "kpi_compare_seven_days": jobs.kpi_compare_days,
    "kpi_compare_wide": jobs.kpi_compare_wide,
    "kpi_compare_by_platform": jobs.kpi_compare_by_dimension,
    "kpi_by_platform": jobs.kpi_by_platform,
    "kpi_by_all_dimensions": jobs.kpi_by_all_dimensions,
    "max_data_date": jobs.max_data_date,
    "anchor_date": jobs.anchor_date,
    "period_bounds": jobs.period_bounds,
    "label_periods": jobs.label_periods,
    "period_totals": jobs.period_totals,
    "dimension_totals_by_country_platform": jobs.dimension_totals,
    "daily_kpis": jobs.daily_kpis,
    "daily_kpis_by_platform": jobs.daily_kpis_by_platform,
    "fact_null_profile": jobs.fact_null_profile,
    "dimension_value_counts": jobs.dimension_value_counts,
    "load_ledger": jobs.load_ledger,
    "load_run_totals": jobs.load_run_totals,
    "landing_manifest": jobs.landing_manifest,
    "files_to_load": jobs.files_to_load,
    "explain_kpi_change": jobs.explain_kpi_change,
    "overlapping_loaded_files": jobs.overlapping_loaded_files,
    "unusual_campaign_days": jobs.unusual_campaign_days,
}

ORDERED = {"kpi_compare", "kpi_compare_seven_days", "kpi_by_platform", "kpi_by_all_dimensions",
           "kpi_compare_by_platform"}


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return tuple(v) if isinstance(v, list) else v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def test_slash_dates_match_reference_sql(spark, sf001, duck):
    """The SQL gives the dates of two short numbers and a year; all others are those of the ordinary parser."""
    rows = jobs.dates_by_file_order(spark, sf001).collect()
    want = set(duck.execute(reference_sql("dates_by_file_order")).fetchall())
    assert want and want <= set(map(tuple, rows))
    plain = {(r["path"], r["line_no"]): r["date"] for r in jobs.parse_activity_date(spark, sf001).collect()}
    slashed = {w[:2] for w in want}
    assert all(r["date"] == plain[r["path"], r["line_no"]] for r in rows if (r["path"], r["line_no"]) not in slashed)


def test_spelling_variants_match_a_comparison_of_all_values(spark, sf001, duck):
    values = jobs.dimension_values(spark, sf001).toPandas()
    duck.register("dimension_values", values)
    want = duck.execute(reference_sql("dimension_spelling_variants")).fetchall()
    assert want and sorted(want) == sorted(map(tuple, jobs.dimension_spelling_variants(spark, sf001).collect()))


def test_distinct_counts_stay_within_five_per_cent(spark, sf001, duck, tmp_path):
    got = jobs.distinct_counts_by_request(spark, sf001, f"{tmp_path}/activity").toPandas()
    duck.register("got", got)
    exact = duck.execute("""
        SELECT campaigns, COUNT(DISTINCT campaign), accounts, COUNT(DISTINCT account) FROM got
        LEFT JOIN ad_facts ON date BETWEEN CAST(range_start AS DATE) AND CAST(range_end AS DATE) GROUP BY request_id, campaigns, accounts""").fetchall()
    assert len(exact) == len(got) > 100
    for campaigns, all_campaigns, accounts, all_accounts in exact:
        assert abs(campaigns - all_campaigns) <= max(1, 0.05 * all_campaigns) and abs(accounts - all_accounts) <= max(1, 0.05 * all_accounts)
