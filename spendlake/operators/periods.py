"""Anchor dates, comparison windows and date-range filters.

The anchor is a single date resolved once per report: the earlier of the
latest activity date and today.  Resolving it to a literal before the fact
scan lets Catalyst push the window bounds into the Parquet reader (row-group
skipping) and prune date partitions of a partitioned fact table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.schema import DEFAULT_DAYS, DIMENSIONS

DateLike = dt.date | str | None


def as_date(value: DateLike) -> dt.date | None:
    """A ``datetime.date`` from a date, an ISO ``yyyy-mm-dd`` string or None."""
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip())


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _today_col(today: DateLike) -> Column:
    d = as_date(today)
    return F.current_date() if d is None else F.lit(d)


def max_data_date(facts: DataFrame) -> DataFrame:
    """One row: the greatest non-NULL activity date, future dates included."""
    return facts.agg(F.max("date").alias("max_date"))


def anchor_date(facts: DataFrame, today: DateLike = None) -> DataFrame:
    """One row: the earlier of the latest activity date and today.

    With no dated row the anchor is today (``least`` skips NULL).
    """
    return facts.agg(F.least(F.max("date"), _today_col(today)).alias("anchor_date"))


def resolve_anchor(facts: DataFrame, today: DateLike = None) -> dt.date:
    """The anchor as a Python date: one scalar brought to the driver."""
    return anchor_date(facts, today).head()[0]


def snapshot_date(facts: DataFrame) -> dt.date | None:
    """UTC day of the latest load recorded in the fact table.

    Reports over a stored snapshot use it as their "today", so that they
    read the table as of its last load and give the same answer every day.
    """
    return facts.agg(utc_date(F.max("load_date"))).head()[0]


@dataclass(frozen=True)
class PeriodBounds:
    """Two adjacent inclusive windows of ``days`` days ending at the anchor."""

    anchor_date: dt.date
    cur_start: dt.date
    prev_start: dt.date
    prev_end: dt.date

    @classmethod
    def ending_at(cls, anchor: dt.date, days: int = DEFAULT_DAYS) -> "PeriodBounds":
        if int(days) != days or days < 1:
            raise ValueError(f"days must be a positive whole number, got {days!r}")
        one = dt.timedelta(days=1)
        return cls(anchor, anchor - (days - 1) * one, anchor - (2 * days - 1) * one, anchor - days * one)


def period_bounds(facts: DataFrame, days: int = DEFAULT_DAYS, today: DateLike = None) -> DataFrame:
    """One row: anchor_date, cur_start, prev_start, prev_end."""
    if int(days) != days or days < 1:
        raise ValueError(f"days must be a positive whole number, got {days!r}")
    a = anchor_date(facts, today)
    return a.select(
        "anchor_date",
        F.date_sub("anchor_date", days - 1).alias("cur_start"),
        F.date_sub("anchor_date", 2 * days - 1).alias("prev_start"),
        F.date_sub("anchor_date", days).alias("prev_end"),
    )


def label_periods(facts: DataFrame, today: DateLike = None, days: int = DEFAULT_DAYS,
                  bounds: PeriodBounds | None = None) -> DataFrame:
    """Rows dated within both windows, labelled ``last_30`` or ``prior_30``.

    Repeated rows are kept; NULL dates and rows outside the windows drop out.
    """
    b = bounds or PeriodBounds.ending_at(resolve_anchor(facts, today), days)
    return (facts
            .where(F.col("date").between(F.lit(b.prev_start), F.lit(b.anchor_date)))
            .withColumn("win", F.when(F.col("date") >= F.lit(b.cur_start), F.lit("last_30"))
                        .otherwise(F.lit("prior_30"))))


def resolve_range(facts: DataFrame, start: DateLike = None, end: DateLike = None,
                  today: DateLike = None, days: int = DEFAULT_DAYS) -> tuple[dt.date, dt.date]:
    """The inclusive (start, end) of a range report.

    A missing end is the anchor; a missing start is ``end - (days - 1)``.  An
    explicit end is not capped at today.  ``start > end`` raises ValueError.
    """
    e = as_date(end) if end not in (None, "") else resolve_anchor(facts, today)
    s = as_date(start) if start not in (None, "") else e - dt.timedelta(days=days - 1)
    if s > e:
        raise ValueError(f"the range begins on {s}, after its end on {e}")
    return s, e


def filter_range(facts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows with ``start <= date <= end``; NULL dates never qualify."""
    return facts.where(F.col("date").between(F.lit(start), F.lit(end)))


def parse_group_by(group_by: str | Sequence[str] | None) -> list[str]:
    """Dimensions to group by, from a comma list or a sequence, in order of first mention.

    Spaces around a name and empty names do not count.  A name must match a dimension exactly.
    """
    names = group_by.split(",") if isinstance(group_by, str) else group_by or ()
    wanted = dict.fromkeys(name.strip() for name in names)
    wanted.pop("", None)
    if strangers := [name for name in wanted if name not in DIMENSIONS]:
        raise ValueError(f"cannot group by {strangers}; the dimensions are {list(DIMENSIONS)}")
    return list(wanted)
