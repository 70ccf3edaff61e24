"""KPI reports over the fact table: comparisons, ranges, daily views.

Every report takes the fact DataFrame and plain parameters and returns a
DataFrame; nothing but the one anchor date is brought to the driver.  Each is
a single aggregation pass: a pruned, filtered Parquet scan, partial
aggregation in every task, one shuffle on the grouping keys (none for an
ungrouped total) and a final aggregate.  Skewed keys such as one campaign
holding a tenth of the rows are absorbed by the map-side partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.operators import kpi as K
from spendlake.operators.periods import (
    DateLike, PeriodBounds, filter_range, label_periods, parse_group_by, resolve_anchor,
    resolve_range, utc_date,
)
from spendlake.schema import DEFAULT_DAYS, REVENUE_PER_CONVERSION


def _windows(bounds: PeriodBounds):
    date = F.col("date")
    return (date >= F.lit(bounds.cur_start)), (date <= F.lit(bounds.prev_end))


def _window_sums(facts: DataFrame, bounds: PeriodBounds, dims: Sequence[str] = ()) -> DataFrame:
    in_cur, in_prev = _windows(bounds)
    rows = facts.where(F.col("date").between(F.lit(bounds.prev_start), F.lit(bounds.anchor_date)))
    grouped = rows.groupBy(*dims) if dims else rows.groupBy()
    return grouped.agg(*K.compare_columns(in_cur, in_prev))


def kpi_compare(facts: DataFrame, today: DateLike = None, days: int = DEFAULT_DAYS,
                revenue_per_conversion: float = REVENUE_PER_CONVERSION,
                bounds: PeriodBounds | None = None) -> DataFrame:
    """Five metrics of the last ``days`` days against the ``days`` before.

    Exactly five rows (spend, conversions, revenue, CAC, ROAS), also for an
    empty table; a window without rows gives NULL values.
    """
    b = bounds or PeriodBounds.ending_at(resolve_anchor(facts, today), days)
    cur, prev = K.compare_metrics(revenue_per_conversion)
    long = K.unpivot_pairs(_window_sums(facts, b), cur, prev)
    return K.order_metrics(long)


def kpi_compare_wide(facts: DataFrame, today: DateLike = None, days: int = DEFAULT_DAYS,
                     revenue_per_conversion: float = REVENUE_PER_CONVERSION) -> DataFrame:
    """Both windows' metrics side by side in one row, also for an empty table."""
    b = PeriodBounds.ending_at(resolve_anchor(facts, today), days)
    cur, prev = K.compare_metrics(revenue_per_conversion)
    names = {"spend": "spend", "conversions": "conv", "revenue": "revenue", "CAC": "cac", "ROAS": "roas"}
    cols = []
    for metric, short in names.items():
        cols.append(cur[metric].cast("double").alias(f"{short}_last_30"))
        cols.append(prev[metric].cast("double").alias(f"{short}_prior_30"))
    return _window_sums(facts, b).select(*cols)


def period_totals(facts: DataFrame, today: DateLike = None, days: int = DEFAULT_DAYS) -> DataFrame:
    """Spend and conversions per window that has at least one row."""
    labelled = label_periods(facts, today, days)
    return labelled.groupBy("win").agg(K.spend_sum().alias("spend"), K.conversions_sum().alias("conversions"))


def kpi_compare_by_dimension(facts: DataFrame, group_by: str | Sequence[str] | None,
                             today: DateLike = None, days: int = DEFAULT_DAYS,
                             revenue_per_conversion: float = REVENUE_PER_CONVERSION) -> DataFrame:
    """The comparison per combination of the chosen dimensions.

    The anchor and windows come from the whole table, never per group.  Only
    groups with a row in either window appear; with no dimensions the result
    equals ``kpi_compare``.
    """
    dims = parse_group_by(group_by)
    b = PeriodBounds.ending_at(resolve_anchor(facts, today), days)
    cur, prev = K.compare_metrics(revenue_per_conversion)
    long = K.unpivot_pairs(_window_sums(facts, b, dims), cur, prev, dims)
    return K.order_metrics(long, dims)


def kpi_single(facts: DataFrame, start: DateLike = None, end: DateLike = None,
               group_by: str | Sequence[str] | None = None, today: DateLike = None,
               revenue_per_conversion: float = REVENUE_PER_CONVERSION) -> DataFrame:
    """Five metrics per group over an inclusive date range, in long form.

    Ungrouped, there are always five rows (NULL values for an empty range);
    grouped, an empty range gives no rows.  Bad arguments raise ValueError.
    """
    dims = parse_group_by(group_by)
    s, e = resolve_range(facts, start, end, today)
    sums = K.totals(filter_range(facts, s, e), dims)
    m = K.derived(F.col("spend"), F.col("conversions"), revenue_per_conversion)
    return K.order_metrics(K.unpivot_values(sums, m, dims), dims)


def dimension_totals(facts: DataFrame, group_by: str | Sequence[str] | None = None) -> DataFrame:
    """Spend and conversions over all rows by an ordered subset of dimensions."""
    return K.totals(facts, parse_group_by(group_by))


def daily_kpis(facts: DataFrame, keys: Sequence[str] = (),
               revenue_per_conversion: float = REVENUE_PER_CONVERSION) -> DataFrame:
    """Metrics per activity day (and optional keys); days without rows are absent."""
    sums = K.totals(facts.where(F.col("date").isNotNull()), ("date", *keys))
    return K.with_kpis(sums, revenue_per_conversion).select(
        "date", *keys, "spend", F.col("conversions").cast("double").alias("conversions"),
        "revenue", "cac", "roas")


def kpi_compare_history(facts: DataFrame, today: DateLike = None, days: int = DEFAULT_DAYS,
                        revenue_per_conversion: float = REVENUE_PER_CONVERSION) -> DataFrame:
    """The comparison evaluated with every calendar day as the anchor.

    Anchors run from the earliest activity date to the report's anchor,
    days without rows included.  Rows are first summed per day; each daily
    total then contributes to the ``2 x days`` anchors whose windows contain
    it, so the work grows with the number of days, not with the rows.
    """
    anchor = resolve_anchor(facts, today)
    dated = facts.where(F.col("date") <= F.lit(anchor))
    daily = dated.groupBy("date").agg(
        F.sum("spend").alias("spend"),
        F.sum("conversions").alias("conversions"))
    fan = (daily
           .select("*", F.explode(F.sequence(F.lit(0), F.lit(2 * days - 1))).alias("lag"))
           .withColumn("anchor_date", F.date_add("date", F.col("lag")))
           .where(F.col("anchor_date") <= F.lit(anchor)))
    cur = F.col("lag") < days
    prev = F.col("lag") >= days
    sums = fan.groupBy("anchor_date").agg(
        F.sum(F.when(cur, F.col("spend"))).cast("double").alias("spend_cur"),
        F.sum(F.when(cur, F.col("conversions"))).alias("conv_cur"),
        F.sum(F.when(prev, F.col("spend"))).cast("double").alias("spend_prev"),
        F.sum(F.when(prev, F.col("conversions"))).alias("conv_prev"))
    calendar = (dated.agg(F.min("date").alias("first"))
                .where(F.col("first").isNotNull())
                .select(F.explode(F.sequence(F.col("first"), F.lit(anchor))).alias("anchor_date")))
    cur_m, prev_m = K.compare_metrics(revenue_per_conversion)
    long = K.unpivot_pairs(calendar.join(sums, "anchor_date", "left"), cur_m, prev_m, ["anchor_date"])
    return long.orderBy("anchor_date", K.metric_rank(F.col("metric")))


def kpi_restatements(facts: DataFrame, days: int = DEFAULT_DAYS,
                     revenue_per_conversion: float = REVENUE_PER_CONVERSION) -> DataFrame:
    """How far data loaded later has changed the report of each day on which something was loaded.

    A report covers the ``days`` days up to its anchor, which is found from the rows loaded by then.  Five rows per
    report: each metric as reported and over all rows of the same days, and how many of those rows came later.
    Facts are summed by activity and load day first; all that follows has a few rows for each pair of days.
    """
    daily = facts.groupBy("date", utc_date(F.col("load_date")).alias("loaded_on")).agg(
        K.spend_sum().alias("spend"), K.conversions_sum().alias("conversions"), F.count("*").alias("rows"))
    by_then = Window.orderBy("report_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reports = (daily.where(F.col("loaded_on").isNotNull()).groupBy(F.col("loaded_on").alias("report_date")).agg(F.max("date").alias("latest"))
               .select("report_date", F.least("report_date", F.max("latest").over(by_then)).alias("anchor_date")))
    covered = reports.withColumn("date", F.explode(F.sequence(F.date_sub("anchor_date", days - 1), F.col("anchor_date"))))
    known = F.col("loaded_on") <= F.col("report_date")
    late = F.coalesce(F.sum(F.when(~known, F.col("rows"))), F.lit(0))
    sums = (covered.join(daily, "date", "left").groupBy("report_date", "anchor_date")
            .agg(*K.compare_columns(known, F.lit(True)), late.alias("late_rows")))
    reported, restated = K.compare_metrics(revenue_per_conversion)
    return K.unpivot_pairs(sums, reported, restated, ("report_date", "anchor_date", "late_rows")).select(
        "report_date", "anchor_date", "metric", F.col("current_value").alias("reported_value"),
        F.col("previous_value").alias("restated_value"), "late_rows")
