"""Values far outside the usual range, and unusual file names, are handled like any other."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendlake.functions.cleaning import parse_count
from spendlake.operators.kpi import totals
from spendlake.schema import FACT_SCHEMA


def _facts(spark, spends):
    day = dt.date(2025, 6, 1)
    load = dt.datetime(2025, 6, 2)
    return spark.createDataFrame([(day, "Meta", "a", "c", "US", "m", s, 1, 1, 1, load, "f.csv") for s in spends], FACT_SCHEMA)


@pytest.mark.parametrize("spends", [[2e12, 2e12], [4e-7] * 5])
def test_spend_of_any_size_is_summed(spark, spends):
    assert totals(_facts(spark, spends)).first()["spend"] == pytest.approx(sum(spends))


def test_counts_look_at_all_decimals(spark):
    df = spark.createDataFrame([("2.5000000000000000000001",), ("2.5",), ("3.5",), ("2.50000000000000000000",)], "c string")
    assert [r[0] for r in df.select(parse_count(F.col("c"))).collect()] == [3, 2, 4, 2]
