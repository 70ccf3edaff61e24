"""Dates such as 05/06/2025, read in the order that the same file's other dates prove."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions import cleaning as C

SLASH_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def dates_by_file_order(rows: DataFrame, file_col: str = "path", date_col: str = "date") -> DataFrame:
    """``rows`` with ``day_first``, true where more of the file's dates prove day/month/year than month/day/year, and ``date``.

    A date of two short numbers and a year proves an order if it is a real date in that order only, and is read so; one
    that is real in both is read in the file's order.  Other layouts are read as everywhere.  ``date_text`` keeps the
    text.  A file is counted before its rows are joined, so its size does not matter.
    """
    text = C.strip_ws(date_col)
    month_first, day_first = (C.make_date(F.regexp_extract(text, SLASH_DATE, 3), F.regexp_extract(text, SLASH_DATE, m), F.regexp_extract(text, SLASH_DATE, 3 - m))
                              for m in (1, 2))
    others = [c for c in rows.columns if c != date_col]
    read = rows.select(*others, F.col(date_col).alias("date_text"), F.when(text.rlike(SLASH_DATE), month_first).alias("_month_first"),
                       F.when(text.rlike(SLASH_DATE), day_first).alias("_day_first"))
    proof = F.col("_day_first").isNotNull().cast("int") - F.col("_month_first").isNotNull().cast("int")
    orders = read.groupBy(file_col).agg((F.sum(proof) > 0).alias("day_first"))
    in_order = F.when(F.col("day_first"), F.coalesce("_day_first", "_month_first")).otherwise(F.coalesce("_month_first", "_day_first"))
    date = F.when(C.strip_ws("date_text").rlike(SLASH_DATE), in_order).otherwise(C.parse_date("date_text"))
    return read.join(orders, file_col).withColumn("date", date).drop("_month_first", "_day_first")
