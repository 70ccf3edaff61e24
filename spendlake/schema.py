"""Column names, types and fixed vocabularies shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The five groupable dimensions, in fact-table order.
DIMENSIONS = ("platform", "account", "campaign", "country", "device")

# The ten columns every landing CSV must carry (matched by exact, trimmed name).
REQUIRED_COLUMNS = (
    "date", "platform", "account", "campaign", "country", "device",
    "spend", "clicks", "impressions", "conversions",
)

COUNT_COLUMNS = ("clicks", "impressions", "conversions")

# Columns whose text is parsed into a non-string type during cleaning.
TYPED_COLUMNS = ("date", "spend", "clicks", "impressions", "conversions")

FACT_COLUMNS = REQUIRED_COLUMNS + ("load_date", "source_file_name")

FACT_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("platform", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("campaign", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("spend", T.DoubleType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("conversions", T.LongType()),
    T.StructField("load_date", T.TimestampType()),
    T.StructField("source_file_name", T.StringType()),
])

# Metric labels in display order and exact case.
METRICS = ("spend", "conversions", "revenue", "CAC", "ROAS")

# pandas' default missing-value tokens: a CSV field equal to one of these
# (before any trimming) is read as NULL.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

REVENUE_PER_CONVERSION = 100.0
DEFAULT_DAYS = 30

COMPARE_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("current_value", T.DoubleType()),
    T.StructField("previous_value", T.DoubleType()),
    T.StructField("pct_change", T.DoubleType()),
])
