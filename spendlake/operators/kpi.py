"""Sums, derived metrics and the long (one row per metric) result shapes.

Metrics are ratios of sums, never means of ratios:

* revenue = conversions x revenue_per_conversion
* CAC = spend / conversions, only when conversions > 0
* ROAS = revenue / spend, only when spend > 0

and the relative change is ``(current - previous) / previous``, NULL when
either side is NULL or the previous value is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.schema import METRICS, REVENUE_PER_CONVERSION


def spend_sum(condition: Column | None = None) -> Column:
    """Sum of non-NULL spend; NULL when there is none."""
    spend = F.col("spend")
    if condition is not None:
        spend = F.when(condition, spend)
    return F.sum(spend)


def conversions_sum(condition: Column | None = None) -> Column:
    conv = F.col("conversions")
    if condition is not None:
        conv = F.when(condition, conv)
    return F.sum(conv)


def totals(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Spend and conversions summed per key combination (or overall).

    NULL and '' are ordinary key values.  With no keys the result has exactly
    one row, also for empty input.
    """
    aggs = [spend_sum().alias("spend"), conversions_sum().alias("conversions")]
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    return grouped.agg(*aggs)


def derived(spend: Column, conversions: Column,
            revenue_per_conversion: float = REVENUE_PER_CONVERSION) -> dict[str, Column]:
    """The five metric expressions from a spend and a conversions sum."""
    conv = conversions.cast("double")
    revenue = conv * F.lit(float(revenue_per_conversion))
    return {
        "spend": spend,
        "conversions": conv,
        "revenue": revenue,
        "CAC": F.when(conv > 0, spend / conv),
        "ROAS": F.when(spend > 0, revenue / spend),
    }


def with_kpis(df: DataFrame, revenue_per_conversion: float = REVENUE_PER_CONVERSION,
              spend: str = "spend", conversions: str = "conversions",
              names: dict[str, str] | None = None) -> DataFrame:
    """Add revenue, CAC and ROAS columns (lower-case names by default)."""
    names = names or {"revenue": "revenue", "CAC": "cac", "ROAS": "roas"}
    m = derived(F.col(spend), F.col(conversions), revenue_per_conversion)
    return df.select("*", *[m[k].alias(v) for k, v in names.items()])


def pct_change(current: Column, previous: Column) -> Column:
    """Relative change as a fraction; the denominator keeps its sign."""
    return F.when(previous != 0, (current - previous) / previous)


def metric_rank(metric: Column) -> Column:
    """Display position of a metric label; unknown labels sort last."""
    rank = F.lit(len(METRICS) + 1)
    for i, name in reversed(list(enumerate(METRICS, start=1))):
        rank = F.when(metric == name, F.lit(i)).otherwise(rank)
    return rank


def unpivot_values(df: DataFrame, metric_cols: dict[str, Column], dims: Sequence[str] = ()) -> DataFrame:
    """Wide metric columns to rows of (dims..., metric, value), NULLs kept."""
    rows = F.array(*[F.struct(F.lit(name).alias("metric"), metric_cols[name].cast("double").alias("value"))
                     for name in METRICS])
    return df.select(*dims, F.inline(rows))


def unpivot_pairs(df: DataFrame, current: dict[str, Column], previous: dict[str, Column],
                  dims: Sequence[str] = ()) -> DataFrame:
    """Two sets of metric columns to rows of (dims..., metric, current_value,
    previous_value, pct_change), NULLs kept."""
    rows = F.array(*[
        F.struct(F.lit(name).alias("metric"),
                 current[name].cast("double").alias("current_value"),
                 previous[name].cast("double").alias("previous_value"),
                 pct_change(current[name].cast("double"), previous[name].cast("double")).alias("pct_change"))
        for name in METRICS])
    return df.select(*dims, F.inline(rows))


def order_metrics(df: DataFrame, dims: Sequence[str] = ()) -> DataFrame:
    """Sort by the dimensions ascending with NULLs last, then metric order."""
    return df.orderBy(*[F.col(d).asc_nulls_last() for d in dims], metric_rank(F.col("metric")))


def compare_columns(in_current: Column, in_previous: Column) -> list[Column]:
    """Conditional sums of both windows in one aggregation pass."""
    return [
        spend_sum(in_current).alias("spend_cur"),
        conversions_sum(in_current).alias("conv_cur"),
        spend_sum(in_previous).alias("spend_prev"),
        conversions_sum(in_previous).alias("conv_prev"),
    ]


def compare_metrics(revenue_per_conversion: float = REVENUE_PER_CONVERSION) -> tuple[dict[str, Column], dict[str, Column]]:
    """Metric expressions over the ``*_cur`` and ``*_prev`` sum columns."""
    cur = derived(F.col("spend_cur"), F.col("conv_cur"), revenue_per_conversion)
    prev = derived(F.col("spend_prev"), F.col("conv_prev"), revenue_per_conversion)
    return cur, prev


COMPARE_STRUCT = "struct<metric:string,current_value:double,previous_value:double,pct_change:double>"


def compare_literal(rows) -> Column:
    """The (exactly five) collected comparison rows as one array literal.

    Attaching this fixed-size literal to another table replaces a join.
    """
    structs = [F.struct(F.lit(r["metric"]).alias("metric"),
                        F.lit(r["current_value"]).cast("double").alias("current_value"),
                        F.lit(r["previous_value"]).cast("double").alias("previous_value"),
                        F.lit(r["pct_change"]).cast("double").alias("pct_change")) for r in rows]
    return F.array(*structs).cast(f"array<{COMPARE_STRUCT}>")
