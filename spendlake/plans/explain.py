"""Why a ratio such as CAC or ROAS moved: what each part of the business contributed.

A ratio of sums A/B is not the sum of its parts' ratios, but its change is a
sum over parts.  With R the former ratio, a part adds ``a - R * b`` to what A
would be had nothing changed, so ``(a1 - R*b1) / B1 - (a0 - R*b0) / B0`` adds
up to the change over the parts of any split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.operators import kpi as K
from spendlake.operators.periods import DateLike, PeriodBounds, label_periods, resolve_anchor
from spendlake.schema import DEFAULT_DAYS, DIMENSIONS, REVENUE_PER_CONVERSION

SUMS = ("spend_cur", "conv_cur", "spend_prev", "conv_prev")


def _hash(dimension: str) -> Column:
    """A value's hash, for grouping by numbers alone; NULL and '' are different values."""
    return F.xxhash64(F.col(dimension).isNull(), dimension)


def _bit(dimension: str) -> int:
    """The dimension's bit in a grouping id, set where it is left out."""
    return 1 << (len(DIMENSIONS) - 1 - DIMENSIONS.index(dimension))


def _segments(cells: DataFrame) -> DataFrame:
    """Sums for every combination of dimension values (as hashes), except those that say the same with more words.

    Adding a dimension that has one value within a segment gives a segment of the same rows.  Each segment therefore
    marks those larger descriptions of itself, and marked ones are dropped.  One shuffle does this for all of them.
    """
    hashed = cells.select(*SUMS, *(_hash(d).alias(d) for d in DIMENSIONS), *(_hash(d).alias(f"own_{d}") for d in DIMENSIONS))
    ends = [end(f"own_{d}").alias(f"{name}_{d}") for d in DIMENSIONS for name, end in (("least", F.min), ("most", F.max))]
    cube = hashed.cube(*DIMENSIONS).agg(F.grouping_id().cast("int").alias("left_out"), *(F.sum(c).alias(c) for c in SUMS), *ends)
    nothing = {c: F.lit(None).cast(cube.schema[c].dataType) for c in SUMS}

    def description(added: str | None) -> Column:
        fields = [F.col(f"least_{d}") if d == added else F.col(d) for d in DIMENSIONS]
        left_out = F.col("left_out") - (_bit(added) if added else 0)
        return F.struct(left_out.alias("left_out"), *(f.alias(d) for f, d in zip(fields, DIMENSIONS)), F.lit(int(added is not None)).alias("marked"),
                        *((nothing[c] if added else F.col(c)).alias(c) for c in SUMS))

    # The whole business is no segment: it is not given, and marks none.
    segments = cube.where(F.col("left_out") != 2 ** len(DIMENSIONS) - 1)
    same = [F.when((F.col("left_out").bitwiseAND(_bit(d)) != 0) & (F.col(f"least_{d}") == F.col(f"most_{d}")), description(d)) for d in DIMENSIONS]
    return (segments.select(F.inline(F.array_compact(F.array(description(None), *same)))).groupBy("left_out", *DIMENSIONS)
            .agg(F.max("marked").alias("marked"), *(F.max(c).alias(c) for c in SUMS)).where("marked = 0"))


def explain_kpi_change(facts: DataFrame, today: DateLike = None, days: int = DEFAULT_DAYS, top: int = 10,
                       revenue_per_conversion: float = REVENUE_PER_CONVERSION) -> DataFrame:
    """The segments that moved CAC and ROAS most between the last ``days`` days and the ``days`` before.

    A segment is all rows with given values of one to five dimensions.  Per metric and number of dimensions, those ranked
    up to ``top`` by the size of their ``contribution`` are given, ties included; over all values of the same dimensions,
    contributions add up to the metric's change.  Of segments with the same rows, only those with fewest dimensions count.
    NULL and '' are values.  A metric that either period leaves undefined has no rows.
    """
    bounds = PeriodBounds.ending_at(resolve_anchor(facts, today), days)
    rows = label_periods(facts, days=days, bounds=bounds)
    current = F.col("win") == "last_30"
    cells = rows.groupBy(*DIMENSIONS).agg(*K.compare_columns(current, ~current))
    total = cells.agg(*(F.sum(c).alias(c) for c in SUMS)).first()

    def sums(metric: str, period: str) -> tuple[str, str, float]:
        """Columns of numerator and denominator, and the numerator's factor."""
        return (f"spend_{period}", f"conv_{period}", 1.0) if metric == "CAC" else (f"conv_{period}", f"spend_{period}", revenue_per_conversion)

    found = []
    for metric in ("CAC", "ROAS"):
        whole = {p: [total[c] for c in sums(metric, p)[:2]] for p in ("cur", "prev")}
        if any(a is None or b is None or b <= 0 for a, b in whole.values()):
            continue
        before = whole["prev"][0] * sums(metric, "prev")[2] / whole["prev"][1]

        def share(period: str) -> Column:
            over, under, factor = sums(metric, period)
            a, b = (F.coalesce(F.col(c), F.lit(0)).cast("double") for c in (over, under))
            return (a * factor - before * b) / float(whole[period][1])

        found.append(F.struct(F.lit(metric).alias("metric"), (share("cur") - share("prev")).alias("contribution")))
    none = F.array().cast("array<struct<metric: string, contribution: double>>")
    parts = _segments(cells).select("left_out", *DIMENSIONS, F.inline(F.array(*found) if found else none))
    by_size = Window.partitionBy("metric", F.bit_count("left_out")).orderBy(F.desc(F.round(F.abs("contribution"), 9)))
    best = parts.withColumn("rank", F.rank().over(by_size)).where(F.col("rank") <= top)

    words = cells.select(F.inline(F.array(*(F.struct(F.lit(k).alias("place"), _hash(d).alias("hash"), F.col(d).alias("value")) for k, d in enumerate(DIMENSIONS))))).distinct()
    used = F.array_compact(F.array(*(F.when(F.col("left_out").bitwiseAND(_bit(d)) == 0, F.struct(F.lit(k).alias("place"), F.col(d).alias("hash")))
                                     for k, d in enumerate(DIMENSIONS))))
    spelled = (best.select("*", F.inline(used)).join(words, ["place", "hash"]).groupBy("metric", "left_out", *DIMENSIONS, "contribution", "rank")
               .agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("used")))
    names = F.array(*map(F.lit, DIMENSIONS))
    return spelled.select("metric", F.transform("used.place", lambda k: F.get(names, k)).alias("dimensions"), F.col("used.value").alias("values"), "contribution", "rank")
