"""Number-to-text cell formats for KPI reports, as column expressions.

``format_number`` rounds the exact binary value half-to-even, which agrees
with Python's float formatting; ``format_string`` does not, so it is avoided.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _signed(text: Column) -> Column:
    return F.when(text.startswith("-"), text).otherwise(F.concat(F.lit("+"), text))


def format_pct(c: Column, null_text: str | None) -> Column:
    """A fraction as a signed percentage with two decimals: 0.0524 -> +5.24%."""
    digits = F.regexp_replace(F.format_number(c * 100.0, 2), ",", "")
    text = F.concat(_signed(digits), F.lit("%"))
    return text if null_text is None else F.coalesce(text, F.lit(null_text))


def format_grouped(c: Column, decimals: int, null_text: str) -> Column:
    """Thousands commas and a fixed number of decimals; NULL as ``null_text``."""
    return F.coalesce(F.format_number(c, decimals), F.lit(null_text))


def format_report_cell(c: Column) -> Column:
    """Markdown report style: grouped, two decimals, NULL as ``nan``."""
    return format_grouped(c, 2, "nan")


def format_table_cell(c: Column) -> Column:
    """Plain table style: four decimals below 1000 in magnitude, else two; NULL as ''."""
    return F.when(c.isNull(), F.lit("")).when(
        F.abs(c) < 1000, F.format_number(c, 4)).otherwise(F.format_number(c, 2))
