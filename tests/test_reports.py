import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendlake.operators.periods import parse_group_by, resolve_anchor
from spendlake.plans import reports as R
from spendlake.schema import FACT_SCHEMA

TODAY = dt.date(2025, 7, 15)


def facts(spark, rows):
    """Fact rows from (date, platform, spend, conversions[, country]) tuples."""
    full = []
    for r in rows:
        d, platform, spend, conv = r[:4]
        country = r[4] if len(r) > 4 else "US"
        full.append((d, platform, "acct", "camp", country, "Mobile", spend, 1, 10, conv,
                     dt.datetime(2025, 7, 1), "f.csv"))
    return spark.createDataFrame(full, FACT_SCHEMA)


# Invented rows whose totals equal the saved example outputs; the first four
# sit on the window edges and the fifth is one day too old.
GOLDEN = [
    (dt.date(2025, 6, 30), "Meta", 139093.31, 4854),
    (dt.date(2025, 6, 1), "Google", 145942.84, 4708),
    (dt.date(2025, 5, 31), "Meta", 135411.33, 4196),
    (dt.date(2025, 5, 2), "Google", 135411.33, 4196),
    (dt.date(2025, 5, 1), "Meta", 999.00, 9),
]

GOLDEN_COMPARE = [
    ("spend", 285036.15, 270822.66, 0.0524826468),
    ("conversions", 9562.0, 8392.0, 0.1394184938),
    ("revenue", 956200.0, 839200.0, 0.1394184938),
    ("CAC", 29.8092606149, 32.2715276454, -0.0762984343),
    ("ROAS", 3.3546622069, 3.098706733, 0.0826007415),
]


def test_golden_compare(spark):
    rows = R.kpi_compare(facts(spark, GOLDEN), TODAY).collect()
    assert [r.metric for r in rows] == [g[0] for g in GOLDEN_COMPARE]
    for r, (_, cur, prev, pct) in zip(rows, GOLDEN_COMPARE):
        assert r.current_value == pytest.approx(cur, abs=1e-9)
        assert r.previous_value == pytest.approx(prev, abs=1e-9)
        assert r.pct_change == pytest.approx(pct, abs=1e-9)


def test_golden_single_by_platform(spark):
    rows = R.kpi_single(facts(spark, GOLDEN), group_by="platform", today=TODAY).collect()
    got = {(r.platform, r.metric): r.value for r in rows}
    assert [(r.platform, r.metric) for r in rows][:5] == [("Google", m) for m in
                                                          ("spend", "conversions", "revenue", "CAC", "ROAS")]
    assert got[("Google", "CAC")] == pytest.approx(30.9989039932, abs=1e-9)
    assert got[("Meta", "ROAS")] == pytest.approx(3.4897436836, abs=1e-9)
    assert got[("Meta", "spend")] == pytest.approx(139093.31)


GOLDEN_REPORT = """| metric | current_value | previous_value | pct_change |
| --- | --- | --- | --- |
| spend | 285,036.15 | 270,822.66 | +5.25% |
| conversions | 9,562.00 | 8,392.00 | +13.94% |
| revenue | 956,200.00 | 839,200.00 | +13.94% |
| CAC | 29.81 | 32.27 | -7.63% |
| ROAS | 3.35 | 3.10 | +8.26% |"""


def test_empty_table_gives_five_null_rows(spark):
    empty = facts(spark, [])
    rows = R.kpi_compare(empty, TODAY).collect()
    assert [r.metric for r in rows] == ["spend", "conversions", "revenue", "CAC", "ROAS"]
    assert all(r.current_value is None and r.previous_value is None and r.pct_change is None for r in rows)
    assert resolve_anchor(empty, TODAY) == TODAY
    wide = R.kpi_compare_wide(empty, TODAY).collect()
    assert len(wide) == 1 and all(v is None for v in wide[0])


def test_edge_denominators(spark):
    rows = [(dt.date(2025, 6, 30), "Meta", 50.0, 0), (dt.date(2025, 5, 20), "Meta", -100.0, 4)]
    got = {r.metric: r for r in R.kpi_compare(facts(spark, rows), TODAY).collect()}
    assert got["CAC"].current_value is None          # no conversions
    assert got["ROAS"].current_value == 0.0          # spend positive, revenue 0
    assert got["ROAS"].previous_value is None        # spend negative
    assert got["CAC"].previous_value == -25.0
    assert got["spend"].pct_change == pytest.approx(-1.5)
    assert got["conversions"].pct_change == -1.0


def test_negative_base_keeps_sign(spark):
    rows = [(dt.date(2025, 6, 30), "Meta", -50.0, 1), (dt.date(2025, 5, 20), "Meta", -100.0, 1)]
    got = {r.metric: r for r in R.kpi_compare(facts(spark, rows), TODAY).collect()}
    assert got["spend"].pct_change == pytest.approx(-0.5)


def test_future_rows_do_not_move_anchor(spark):
    rows = GOLDEN + [(dt.date(2051, 1, 1), "Meta", 5.0, 5)]
    assert resolve_anchor(facts(spark, rows), dt.date(2025, 6, 30)) == dt.date(2025, 6, 30)
    got = R.kpi_compare(facts(spark, rows), dt.date(2025, 6, 30)).collect()
    assert got[0].current_value == pytest.approx(285036.15)


def test_range_rules(spark):
    f = facts(spark, GOLDEN)
    with pytest.raises(ValueError):
        R.kpi_single(f, start="2025-07-01", end="2025-06-01")
    with pytest.raises(ValueError):
        R.kpi_single(f, start="2025-07-01", today=TODAY)
    empty_ungrouped = R.kpi_single(f, start="2020-01-01", end="2020-01-31").collect()
    assert len(empty_ungrouped) == 5 and all(r.value is None for r in empty_ungrouped)
    assert R.kpi_single(f, start="2020-01-01", end="2020-01-31", group_by="platform").count() == 0


def test_group_by_parsing():
    assert parse_group_by(" country,,platform,country") == ["country", "platform"]
    assert parse_group_by(None) == [] and parse_group_by("") == []
    for bad in ("Platform", "date", "platform,xyz"):
        with pytest.raises(ValueError):
            parse_group_by(bad)


def test_group_totals_add_up(spark):
    rows = GOLDEN + [(dt.date(2025, 6, 10), None, 10.0, 1, None), (dt.date(2025, 6, 11), "", 5.0, 2, "")]
    f = facts(spark, rows)
    total = R.dimension_totals(f).collect()[0]
    by = R.dimension_totals(f, "country,platform").agg(F.sum("spend"), F.sum("conversions")).collect()[0]
    assert by[0] == pytest.approx(total.spend) and by[1] == total.conversions


def test_compare_current_equals_default_single(spark):
    f = facts(spark, GOLDEN)
    cur = {r.metric: r.current_value for r in R.kpi_compare(f, TODAY).collect()}
    single = {r.metric: r.value for r in R.kpi_single(f, today=TODAY).collect()}
    assert cur == single


def test_by_dimension_without_dims_equals_compare(spark):
    f = facts(spark, GOLDEN)
    assert R.kpi_compare_by_dimension(f, None, TODAY).collect() == R.kpi_compare(f, TODAY).collect()


def test_days_parameter(spark):
    f = facts(spark, GOLDEN)
    assert R.kpi_compare(f, TODAY, days=30, revenue_per_conversion=100.0).collect() == \
        R.kpi_compare(f, TODAY).collect()
    with pytest.raises(ValueError):
        R.kpi_compare(f, TODAY, days=0)


def test_history_matches_direct_compare(spark):
    f = facts(spark, GOLDEN)
    hist = R.kpi_compare_history(f, TODAY)
    for anchor in (dt.date(2025, 6, 30), dt.date(2025, 6, 1), dt.date(2025, 5, 15)):
        got = [tuple(r)[1:] for r in hist.where(F.col("anchor_date") == anchor).collect()]
        want = [tuple(r) for r in R.kpi_compare(f, anchor).collect()]
        assert got == want
    days = hist.select("anchor_date").distinct().count()
    assert days == (dt.date(2025, 6, 30) - dt.date(2025, 5, 1)).days + 1


def test_results_do_not_depend_on_partitioning(spark):
    f = facts(spark, GOLDEN * 7)
    a = R.kpi_compare(f, TODAY).collect()
    b = R.kpi_compare(f.repartition(5), TODAY).collect()
    assert [r.metric for r in a] == [r.metric for r in b]
    for x, y in zip(a, b):
        assert tuple(x)[1:] == pytest.approx(tuple(y)[1:])
