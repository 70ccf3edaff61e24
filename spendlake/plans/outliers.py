"""Days on which a campaign's spend was far from what is usual for that weekday."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.operators.periods import utc_date


def _median(values: Column) -> Column:
    """The median of a sorted array: the middle value, or the mean of the middle two."""
    n = F.size(values)
    return (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / 2


def unusual_campaign_days(facts: DataFrame, least_days: int = 8, deviations: float = 5.0, least_deviation: float = 0.001) -> DataFrame:
    """Days whose spend differs from the campaign's usual one by more than ``deviations`` times the typical deviation.

    The usual spend is the median over the days of the same weekday that have rows, the typical deviation the median of
    their differences from it, so that the outliers themselves hardly count.  Days without rows, between a campaign's
    first and last, spent 0 and are judged too.  Weekdays with fewer than ``least_days`` days, or hardly any deviation,
    are not judged.  Rows without date or campaign, or dated after they were loaded, are ignored.

    Facts are summed by campaign and day first; what is grouped afterwards has at most one value per week of history.
    """
    daily = (facts.where(F.col("campaign").isNotNull() & (F.col("date") <= utc_date(F.col("load_date"))))
             .groupBy("campaign", "date").agg(F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend")))
    span = daily.groupBy("campaign").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    weekdays = (daily.groupBy("campaign", F.weekday("date").alias("weekday")).agg(F.collect_list(F.struct("date", "spend")).alias("days"))
                .where(F.size("days") >= least_days)
                .withColumn("usual_spend", _median(F.array_sort("days.spend")))
                .withColumn("typical_deviation", _median(F.array_sort(F.transform("days.spend", lambda s: F.abs(s - F.col("usual_spend"))))))
                .where(F.col("typical_deviation") >= least_deviation))
    # All days of this weekday from the campaign's first date to its last, less those that have rows.
    start = F.date_add("first", F.pmod(F.col("weekday") - F.weekday("first"), F.lit(7)).cast("int"))
    every = F.when(start <= F.col("last"), F.sequence(start, F.col("last"), F.expr("interval 7 days"))).otherwise(F.array().cast("array<date>"))
    missing = F.transform(F.array_except(every, "days.date"), lambda d: F.struct(d.alias("date"), F.lit(0.0).alias("spend")))
    far = lambda day: F.abs(day["spend"] - F.col("usual_spend")) > deviations * F.col("typical_deviation")
    return (weekdays.join(span, "campaign").withColumn("day", F.explode(F.filter(F.concat("days", missing), far)))
            .select("campaign", "day.date", "day.spend", "usual_spend", "typical_deviation"))
