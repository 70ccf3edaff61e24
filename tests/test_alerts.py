"""Alerts for unprofitable campaigns against a day-by-day computation."""

import datetime as dt
import random

from spendlake.schema import FACT_SCHEMA
from spendlake.streaming.alerts_stream import alert_stream, read_alerts

START = dt.date(2025, 1, 1)


def plainly(rows, last):
    """(day, campaign, spend, revenue) of each day that turns bad, from (loaded, day, campaign, spend, conversions)."""
    out = set()
    for campaign in {r[2] for r in rows}:
        bad = False
        for day in range(last):
            known = [r for r in rows if r[2] == campaign and r[0] <= day and r[1] is not None and day - 30 < r[1] <= day]
            spend, revenue = sum(r[3] or 0 for r in known), 100.0 * sum(r[4] or 0 for r in known)
            before, bad = bad, spend > max(revenue, 0) + 0.005
            if bad and not before:
                out.add((day, campaign, spend, revenue))
    return out


def test_each_turn_to_a_loss_alerts_once_across_restarts(spark, tmp_path):
    rng = random.Random(8)
    loads = sorted(rng.sample(range(120), 25))
    rows = [(at, rng.choice([None, at, at - rng.randint(0, 40), at + rng.randint(0, 20)]), rng.choice(["a", "A", "", None]),
             rng.choice([None, -50.0, 100.0, 150.0]), rng.choice([None, 0, 1, 2, -1])) for at in loads for _ in range(8)]
    rows += [(loads[0], loads[0], "once", 10.0, 0), (loads[0], loads[0] + 40, "later", 10.0, 0)]
    source, output, checkpoint = (f"{tmp_path}/{name}" for name in ("source", "alerts", "checkpoint"))
    # The second run starts in the middle of a load's day.
    for part in (loads[:9], loads[8:17], loads[16:]):
        day = lambda n: n if n is None else START + dt.timedelta(days=n)
        half = lambda i: i % 2 == 0
        given = [(day(r[1]), "p", "acc", r[2], None, "", r[3], 1, 1, r[4], dt.datetime(2025, 1, 1, 9, tzinfo=dt.timezone.utc) + dt.timedelta(days=r[0]), "f.csv")
                 for i, r in enumerate(rows) if r[0] in part and (r[0] not in (loads[8], loads[16]) or half(i) == (r[0] == part[-1]))]
        spark.createDataFrame(given, FACT_SCHEMA).repartition(3).write.mode("append").parquet(source)
        alert_stream(spark, source, output, checkpoint)
    got = [((r.alert_date - START).days, r.campaign, r.spend, r.revenue) for r in read_alerts(spark, output).collect()]
    assert len(got) == len(set(got)) > 5
    assert set(got) == plainly(rows, loads[-1])
