"""Alerts for campaigns that start to cost more than they earn, from the stream of fact rows.

Every campaign keeps its daily sums of the current window in the stream's
state.  It is judged when a day is over, that is, when a load of a later day
has arrived, and again on days without loads if rows leave or enter the window
then.  Each change from profitable to unprofitable appends one alert; state and
output share the stream's checkpoint, so a restart neither repeats nor loses one.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spendlake.schema import DEFAULT_DAYS, REVENUE_PER_CONVERSION
from spendlake.streaming.facts_stream import fact_stream, run_to_end

ALERT_SCHEMA = "alert_date date, campaign string, spend double, revenue double"

#: By how much spend must exceed both nothing and revenue, so that rounding raises no alert.
MARGIN = 0.005

DAY_MS = 86_400_000


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums by campaign, load day and day within each batch, so that a campaign with very many rows sends few to its task."""
    keys = ["campaign", "loaded", "day"]
    for batch in batches:
        sums = pa.Table.from_batches([batch]).group_by(keys).aggregate([("spend", "sum"), ("conversions", "sum")])
        yield from sums.rename_columns([*keys, "spend", "conversions"]).select([*keys, "spend", "conversions"]).to_batches()


def judge(seen: dict, until: int, days: int, revenue_per_conversion: float) -> tuple[list[tuple[int, float, float]], int | None]:
    """Judge one campaign on every day up to ``until``: its alerts, and the next day on which its sums will change.

    Days are numbers since 1970.  ``seen`` is what is known of the campaign, and is brought up to date: ``sums`` (spend and
    conversions by day of activity), ``waiting`` (the same, by day of loading, for loads not judged yet), ``bad`` (whether
    it was unprofitable when last judged) and ``judged`` (when that was).  Days between changes need no look.
    """
    sums, waiting, alerts = seen["sums"], seen["waiting"], []
    while True:
        # Rows enter the window on their own day, if that is still to come, and leave it ``days`` later.
        day = min([*waiting, *(d if d > seen["judged"] else d + days for d in sums)], default=None)
        if day is None or day > until:
            return alerts, day
        for d, (spend, conversions) in waiting.pop(day, {}).items():
            old = sums.get(d, (0.0, 0))
            sums[d] = (old[0] + spend, old[1] + conversions)
        for d in [d for d in sums if d <= day - days]:
            del sums[d]
        spend = math.fsum(s for d, (s, _) in sums.items() if d <= day)
        revenue = revenue_per_conversion * sum(n for d, (_, n) in sums.items() if d <= day)
        bad = spend > max(0.0, revenue) + MARGIN
        if bad and not seen["bad"]:
            alerts.append((day, spend, revenue))
        seen["bad"], seen["judged"] = bad, day


def _load(state: GroupState) -> dict:
    if not state.exists:
        return {"sums": {}, "waiting": {}, "bad": False, "judged": None}
    seen = json.loads(state.get[0])
    # JSON has text keys only.
    numbered = lambda sums: {int(d): tuple(v) for d, v in sums.items()}
    return seen | {"sums": numbered(seen["sums"]), "waiting": {int(d): numbered(v) for d, v in seen["waiting"].items()}}


def _judging(days: int, revenue_per_conversion: float):
    def update(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = _load(state)
        if not state.hasTimedOut:
            for part in parts:
                for loaded, day, spend, conversions in part[["loaded", "day", "spend", "conversions"]].fillna(0).itertuples(index=False):
                    load = seen["waiting"].setdefault(int(loaded), {})
                    old = load.get(int(day), (0.0, 0))
                    load[int(day)] = (old[0] + float(spend), old[1] + int(conversions))
        if seen["judged"] is None:
            seen["judged"] = min(seen["waiting"]) - 1
        over = (state.getCurrentWatermarkMs() + 1) // DAY_MS - 1
        alerts, change = judge(seen, over, days, revenue_per_conversion)
        if change is None:
            state.remove()
        else:
            state.update((json.dumps(seen),))
            # The watermark stands one millisecond before the latest load's day, and has to pass this time.
            state.setTimeoutTimestamp((change + 1) * DAY_MS - 2)
        if alerts:
            yield pd.DataFrame([(dt.date(1970, 1, 1) + dt.timedelta(days=day), key[0], spend, revenue) for day, spend, revenue in alerts],
                               columns=["alert_date", "campaign", "spend", "revenue"])
    return update


def alert_stream(spark: SparkSession, source: str, output: str, checkpoint: str, days: int = DEFAULT_DAYS,
                 revenue_per_conversion: float = REVENUE_PER_CONVERSION, late_days: int = 0, files_per_batch: int | None = None) -> None:
    """Append an alert to the Parquet folder ``output`` for each campaign and day on which it becomes unprofitable.

    Runs over everything available, then stops.  A campaign is unprofitable on a day if the spend of the ``days`` days up to
    it, as loaded by its end, exceeds both nothing and revenue.  The source delivers loads in the order of their days; with
    ``late_days`` a day is judged that much later, and loads may arrive out of order by as much.  Loads later than that are
    left out, and no alert is ever withdrawn.  Rows without a date count for nothing; no campaign is a campaign too.
    """
    rows = fact_stream(spark, source, files_per_batch).where("date IS NOT NULL AND load_date IS NOT NULL").select(
        "campaign", F.floor(F.unix_millis("load_date") / DAY_MS).cast("bigint").alias("loaded"), F.unix_date("date").cast("bigint").alias("day"), "spend", "conversions")
    sums = rows.mapInArrow(_summed, "campaign string, loaded bigint, day bigint, spend double, conversions bigint")
    timed = sums.withColumn("at", F.timestamp_millis(F.col("loaded") * DAY_MS)).withWatermark("at", f"{late_days * DAY_MS + 1} milliseconds")
    alerts = timed.groupBy("campaign").applyInPandasWithState(
        _judging(days, revenue_per_conversion), ALERT_SCHEMA, "seen string", "append", GroupStateTimeout.EventTimeTimeout)
    run_to_end(alerts.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
               .outputMode("append").trigger(availableNow=True).start())


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """All alerts that :func:`alert_stream` has raised."""
    return spark.read.schema(ALERT_SCHEMA).parquet(output)
