"""Report jobs over a warehouse folder, each a function of (spark, folder).

The folder holds the stored tables as Parquet (``ad_facts.parquet``,
``questions.parquet``, ``metric_requests.parquet``).  A job reads what it
needs and returns the report DataFrame without running it.  Reports are
computed as of the fact table's last load (its snapshot date), so a stored
snapshot gives the same answer whenever it is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions import cleaning as C
from spendlake.operators import landing as L
from spendlake.operators import file_dates, overlap, periods, profile, spelling
from spendlake.plans import activity, explain, outliers
from spendlake.plans import questions as Q
from spendlake.plans import reports as R
from spendlake.plans import requests as MR
from spendlake.schema import COUNT_COLUMNS, DIMENSIONS
from spendlake.sources.facts import read_facts

ALL_DIMENSIONS = "platform,account,campaign,country,device"


def facts_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_facts(spark, f"{folder.rstrip('/')}/ad_facts.parquet")


def questions_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/questions.parquet")


def requests_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/metric_requests.parquet")


def _facts_and_day(spark: SparkSession, folder: str):
    facts = facts_table(spark, folder)
    return facts, periods.snapshot_date(facts)


def kpi_compare(spark: SparkSession, folder: str) -> DataFrame:
    facts, today = _facts_and_day(spark, folder)
    return R.kpi_compare(facts, today)


def kpi_compare_days(spark: SparkSession, folder: str, days: int = 7,
                     revenue_per_conversion: float = 120.0) -> DataFrame:
    facts, today = _facts_and_day(spark, folder)
    return R.kpi_compare(facts, today, days=days, revenue_per_conversion=revenue_per_conversion)


def kpi_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return R.kpi_restatements(facts_table(spark, folder))


def kpi_compare_wide(spark: SparkSession, folder: str) -> DataFrame:
    facts, today = _facts_and_day(spark, folder)
    return R.kpi_compare_wide(facts, today)


def kpi_compare_by_dimension(spark: SparkSession, folder: str, group_by: str = "platform") -> DataFrame:
    facts, today = _facts_and_day(spark, folder)
    return R.kpi_compare_by_dimension(facts, group_by, today)


def kpi_compare_history(spark: SparkSession, folder: str) -> DataFrame:
    facts, today = _facts_and_day(spark, folder)
    return R.kpi_compare_history(facts, today)


def kpi_single(spark: SparkSession, folder: str, start=None, end=None,
               group_by: str | None = "platform") -> DataFrame:
    facts, today = _facts_and_day(spark, folder)
    return R.kpi_single(facts, start, end, group_by, today)


def kpi_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_single(spark, folder, group_by="platform")


def kpi_by_all_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_single(spark, folder, group_by=ALL_DIMENSIONS)


def max_data_date(spark: SparkSession, folder: str) -> DataFrame:
    return periods.max_data_date(facts_table(spark, folder))


def anchor_date(spark: SparkSession, folder: str) -> DataFrame:
    facts, today = _facts_and_day(spark, folder)
    return periods.anchor_date(facts, today)


def period_bounds(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    facts, today = _facts_and_day(spark, folder)
    return periods.period_bounds(facts, days, today)


def label_periods(spark: SparkSession, folder: str) -> DataFrame:
    facts, today = _facts_and_day(spark, folder)
    return periods.label_periods(facts, today)


def period_totals(spark: SparkSession, folder: str) -> DataFrame:
    facts, today = _facts_and_day(spark, folder)
    return R.period_totals(facts, today)


def dimension_totals(spark: SparkSession, folder: str, group_by: str = "country,platform") -> DataFrame:
    return R.dimension_totals(facts_table(spark, folder), group_by)


def daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_kpis(facts_table(spark, folder))


def daily_kpis_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_kpis(facts_table(spark, folder), ("platform",))


def fact_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.null_profile(facts_table(spark, folder))


def dimension_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.dimension_value_counts(facts_table(spark, folder))


def load_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return profile.load_ledger(facts_table(spark, folder))


def load_run_totals(spark: SparkSession, folder: str) -> DataFrame:
    return profile.load_run_totals(facts_table(spark, folder))


def duplicate_loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    return profile.duplicate_loaded_files(facts_table(spark, folder))


def remove_reloaded_files(spark: SparkSession, folder: str, quarantine: str) -> DataFrame:
    """The facts without files loaded again under a new name, whose rows are written to ``quarantine``."""
    kept, removed = profile.split_reloaded_files(facts_table(spark, folder))
    removed.write.parquet(quarantine)
    return kept


def approx_distinct_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_distinct_campaigns(facts_table(spark, folder))


def approx_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_spend_quantiles(facts_table(spark, folder))


def kpi_markdown_report(spark: SparkSession, folder: str) -> DataFrame:
    facts, today = _facts_and_day(spark, folder)
    return Q.kpi_markdown_report(facts, today)


def kpi_table_cells(spark: SparkSession, folder: str) -> DataFrame:
    facts, today = _facts_and_day(spark, folder)
    return Q.kpi_table_cells(R.kpi_compare(facts, today))


def classify_questions(spark: SparkSession, folder: str) -> DataFrame:
    return Q.classify_questions(questions_table(spark, folder))


def question_intent_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.question_intent_counts(questions_table(spark, folder))


def answer_questions(spark: SparkSession, folder: str) -> DataFrame:
    facts, today = _facts_and_day(spark, folder)
    return Q.answer_questions(questions_table(spark, folder), facts, today)


def validate_metric_requests(spark: SparkSession, folder: str) -> DataFrame:
    facts, today = _facts_and_day(spark, folder)
    return MR.validate_metric_requests(requests_table(spark, folder), facts, today)


def answer_metric_requests(spark: SparkSession, folder: str) -> DataFrame:
    facts, today = _facts_and_day(spark, folder)
    return MR.answer_metric_requests(requests_table(spark, folder), facts, today)


def landing_files_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/landing_files.parquet")


def landing_rows_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/landing_rows.parquet")


def landing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return L.landing_manifest(landing_files_table(spark, folder)).select("file_name", "path")


def files_to_load(spark: SparkSession, folder: str) -> DataFrame:
    manifest = L.landing_manifest(landing_files_table(spark, folder))
    return L.files_to_load(manifest, facts_table(spark, folder)).select("file_name")


def _files_to_check(spark: SparkSession, folder: str) -> DataFrame:
    return L.files_to_load(L.landing_manifest(landing_files_table(spark, folder)), facts_table(spark, folder))


def _checked_files(spark: SparkSession, folder: str) -> DataFrame:
    return L.check_stored_files(_files_to_check(spark, folder), landing_rows_table(spark, folder))


def check_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return _checked_files(spark, folder).drop("path")


def read_landing_rows(spark: SparkSession, folder: str) -> DataFrame:
    return L.stored_text_rows(landing_rows_table(spark, folder), _checked_files(spark, folder))


def conform_landing_rows(spark: SparkSession, folder: str) -> DataFrame:
    return L.conform(read_landing_rows(spark, folder))


def stamp_provenance(spark: SparkSession, folder: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Fact rows of the accepted files, by default as if loaded when the newest of the files arrived."""
    load_time = load_time or _files_to_check(spark, folder).agg(F.max("modified_at")).first()[0]
    return L.stamp_provenance(conform_landing_rows(spark, folder), load_time)


def cleaning_failures(spark: SparkSession, folder: str) -> DataFrame:
    return L.cleaning_failures(read_landing_rows(spark, folder))


def cleaning_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return L.cleaning_quality(read_landing_rows(spark, folder), _checked_files(spark, folder))


def skipped_landing_files(spark: SparkSession, folder: str, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landing files that loading skips because ``facts`` has their name: their checks, and the typed rows of the accepted ones."""
    lines, manifest = landing_rows_table(spark, folder), L.landing_manifest(landing_files_table(spark, folder))
    known = L.already_loaded(manifest, facts).withColumnRenamed("source_file_name", "file_name")
    checks = L.check_stored_files(manifest.join(known, "file_name", "left_semi"), lines)
    return checks, L.conform(L.stored_text_rows(lines, checks))


def reconcile_loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files that are skipped because their name is known, compared with what was loaded under it."""
    facts = facts_table(spark, folder)
    return profile.reconcile_files(*skipped_landing_files(spark, folder, facts), facts)


def parse_spend(spark: SparkSession, folder: str) -> DataFrame:
    rows = landing_rows_table(spark, folder)
    return rows.select("path", "line_no", F.col("spend").alias("spend_text"), C.parse_money("spend").alias("spend"))


def parse_activity_date(spark: SparkSession, folder: str) -> DataFrame:
    rows = landing_rows_table(spark, folder)
    return rows.select("path", "line_no", F.col("date").alias("date_text"), C.parse_date("date").alias("date"))


def parse_counts(spark: SparkSession, folder: str) -> DataFrame:
    rows = landing_rows_table(spark, folder)
    return rows.select("path", "line_no", *[C.parse_count(c).alias(c) for c in COUNT_COLUMNS])


def trim_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    rows = landing_rows_table(spark, folder)
    return rows.select("path", "line_no", *[C.trim_dimension(C.null_if_token(c)).alias(c) for c in DIMENSIONS])


def export_kpi_compare_json(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write the comparison as JSON lines to ``output`` and read the records back."""
    from spendlake.schema import COMPARE_SCHEMA
    from spendlake.sources.export import export_json, read_json
    export_json(kpi_compare(spark, folder), output)
    return read_json(spark, output, COMPARE_SCHEMA)


def export_kpi_single_csv(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write the by-platform range report as CSV to ``output`` and read it back."""
    from pyspark.sql import types as T
    from spendlake.sources.export import export_csv, read_csv
    export_csv(kpi_by_platform(spark, folder), output)
    schema = T.StructType([T.StructField("platform", T.StringType()), T.StructField("metric", T.StringType()),
                           T.StructField("value", T.DoubleType())])
    return read_csv(spark, output, schema)


def explain_kpi_change(spark: SparkSession, folder: str) -> DataFrame:
    facts, today = _facts_and_day(spark, folder)
    return explain.explain_kpi_change(facts, today)


def overlapping_loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    return overlap.overlapping_loaded_files(facts_table(spark, folder))


def dates_by_file_order(spark: SparkSession, folder: str) -> DataFrame:
    rows = landing_rows_table(spark, folder).select("path", "line_no", "date")
    return file_dates.dates_by_file_order(rows).select("path", "line_no", "date_text", "day_first", "date")


def unusual_campaign_days(spark: SparkSession, folder: str) -> DataFrame:
    return outliers.unusual_campaign_days(facts_table(spark, folder))


def dimension_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every value of each dimension, with its rows in the fact table and in the landing files to load together."""
    rows = facts_table(spark, folder).select("spend", *DIMENSIONS).unionByName(conform_landing_rows(spark, folder).select("spend", *DIMENSIONS))
    return profile.dimension_value_counts(rows).drop("spend")


def dimension_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return spelling.spelling_variants(dimension_values(spark, folder))


def distinct_counts_by_request(spark: SparkSession, folder: str, summary: str) -> DataFrame:
    """Active campaigns and accounts in the range of each valid range request, from daily summaries written to ``summary``."""
    requests = validate_metric_requests(spark, folder).where("mode = 'single' AND status = 'ok'")
    activity.write_activity_summary(facts_table(spark, folder), summary)
    return (activity.distinct_counts(requests.select("request_id", "range_start", "range_end"), summary)
            .select("request_id", "range_start", "range_end", "campaigns", "accounts"))


def semantic_question_match(spark: SparkSession, folder: str) -> DataFrame:
    """The report that each question of both logs asks for; what words mean is learned from the same logs."""
    from spendlake.functions.intent import question_text
    from spendlake.plans.semantic import learn_meanings, match_questions
    logged = questions_table(spark, folder).dropDuplicates(["question_id"]).select(F.lit("questions").alias("log"), "question_id", question_text(F.col("body")).alias("question"))
    typed = spark.read.parquet(f"{folder.rstrip('/')}/free_questions.parquet").select(F.lit("free_questions").alias("log"), "question_id", F.col("text").alias("question"))
    both = typed.unionByName(logged)
    return match_questions(both, *learn_meanings(typed, "question"), "question")
