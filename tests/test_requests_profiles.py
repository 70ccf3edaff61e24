import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendlake.operators import profile
from spendlake.schema import FACT_SCHEMA

REQUEST_SCHEMA = "request_id long, requested_at timestamp, mode string, start_date string, end_date string, group_by string"
AT = dt.datetime(2025, 7, 1)

# Requests made up for the test.
REQUESTS = [
    (1, AT, "compare", None, None, None),
    (2, AT, "Single", "2025-06-01", "2025-6-30", " platform,,platform"),
    (3, AT, "single", "", "", ""),
    (4, AT, "single", "2025-07-01", "2025-06-01", "platform"),
    (5, AT, "single", "2025-02-30", None, "platform"),
    (6, AT, "single", "06/01/2025", None, None),
    (7, AT, "single", None, None, "Platform"),
    (8, AT, "range", "x", "y", "date"),
    (9, AT, "single", "2020-01-01", "2020-01-31", "platform"),
    (10, AT, "single", "2020-01-01", "2020-01-31", None),
    (11, AT, "single", "2025-05-01", "2025-06-30", "country,platform"),
]
STATUS = {1: "ok", 2: "ok", 3: "ok", 4: "bad_request", 5: "error", 6: "error", 7: "bad_request",
          8: "ok", 9: "ok", 10: "ok", 11: "ok"}


def test_duplicate_files_brute_force(spark):
    base = [(dt.date(2025, 6, d), "Meta", "a", "c", "US", "Mobile", float(d), 1, 2, 3) for d in range(1, 4)]
    at = [dt.datetime(2025, 6, i) for i in range(1, 6)]
    rows = ([r + (at[0], "orig.csv") for r in base]
            + [r + (at[1], "copy1.csv") for r in reversed(base)]
            + [r + (at[2], "copy2.csv") for r in base]
            + [r + (at[3], "other.csv") for r in base[:2]]
            + [(None, None, "a", "c", "US", "Mobile", None, 1, 2, 3, at[4], "nulls_a.csv"),
               (None, "a", None, "c", "US", "Mobile", None, 1, 2, 3, at[4], "nulls_b.csv")])
    df = spark.createDataFrame(rows, FACT_SCHEMA)
    got = {r.file_name: (r.original_file_name, r.rows) for r in profile.duplicate_loaded_files(df).collect()}
    assert got == {"copy1.csv": ("orig.csv", 3), "copy2.csv": ("orig.csv", 3)}


@pytest.fixture(scope="module")
def facts_pd(sf001):
    return pd.read_parquet(os.path.join(sf001, "ad_facts.parquet"))


def test_approx_distinct_within_bounds(spark, sf001, facts_pd):
    df = spark.read.parquet(os.path.join(sf001, "ad_facts.parquet"))
    got = {(r.platform, r.month): r.campaigns for r in profile.approx_distinct_campaigns(df).collect()}
    exact = (df.where(F.col("date").isNotNull()).groupBy("platform", F.trunc("date", "month").alias("m"))
             .agg(F.countDistinct("campaign").alias("n")).collect())
    assert len(got) == len(exact)
    for r in exact:
        est = got[(r.platform, r.m)]
        assert abs(est - r.n) <= (1 if r.n < 20 else 0.05 * r.n)


def test_approx_quantiles_rank_error(spark, sf001, facts_pd):
    df = spark.read.parquet(os.path.join(sf001, "ad_facts.parquet"))
    got = {r.platform: r for r in profile.approx_spend_quantiles(df).collect()}
    pdf = facts_pd[facts_pd.spend.notna()]
    keys = pdf.platform.astype(object).where(pdf.platform.notna(), "<no platform>")
    for platform, group in pdf.groupby(keys):
        key = None if platform == "<no platform>" else platform
        values = group.spend.sort_values().to_numpy()
        r = got[key]
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            rank = (values <= v).sum() / len(values)
            assert abs(rank - q) <= 0.01 or len(values) < 100
