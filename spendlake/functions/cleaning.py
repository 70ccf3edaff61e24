"""Column expressions that turn raw CSV text into typed fact values.

Every function maps a string ``Column`` to a typed ``Column`` and runs inside
Spark's generated code: no Python executes per row.  The parsers look at a text
several times; pass ``stripped`` with a column that :func:`strip_ws` made in an
earlier projection, so that its white space is removed only once.  A value that cannot be
parsed becomes NULL; the row itself is always kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlake.schema import NULL_TOKENS

# White space of every Unicode kind (as Python's str.strip sees it): Java's
# Unicode \s plus the four ASCII information separators.
_WS = r"[\s\x{1c}-\x{1f}]"
_TRIM = rf"(?U)\A{_WS}+|{_WS}+\z"

# Money: what survives after deleting everything but digits, '.' and '-'
# must be an optionally signed decimal with at most one point.
_MONEY_SHAPE = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Counts: a plain decimal number with optional sign, fraction and exponent.
_COUNT_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# One with an exponent: sign, digits before and after the point, power of ten.
_COUNT_POWER = r"^([+-]?)([0-9]*)\.?([0-9]*)[eE]([+-]?0*[0-9]{1,3})$"

# Date layouts; the groups hold year, month and day of each in turn.
_DATE = (r"\A(?:([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?: (?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9])?"
         r"|([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})"
         r"|([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
         r"|([0-9]{4})([0-9]{2})([0-9]{2}))\z")
_DATE_PARTS = "$1$4$9$10-$2$5$7$11-$3$6$8$12"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    c = _col(c)
    # Most texts begin and end with a visible ASCII character, which is cheap to see from the first and last byte.
    visible = lambda at: F.substring(c.cast("binary"), at, 1).between(F.lit(b"!"), F.lit(b"~"))
    return F.when(visible(1) & visible(-1), c).otherwise(F.regexp_replace(c, _TRIM, ""))


def null_if_token(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL when the untrimmed text equals one of the missing-value tokens."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def parse_money(c: Column | str, stripped: bool = False) -> Column:
    """Lenient, lossy money parser.

    Trim; note whether the text is wrapped in parentheses and unwrap it;
    delete every character except digits, '.' and '-'; read the rest as a
    decimal.  Parentheses negate a value that is zero or positive.  The rule
    is lossy on purpose, matching the loader it replaces: ``1e3`` reads as
    13 and ``1.234,56`` as 1.23456.
    """
    s = _col(c) if stripped else strip_ws(c)
    wrapped = s.startswith("(") & s.endswith(")")
    inner = F.when(wrapped, s.substr(F.lit(2), F.length(s) - 2)).otherwise(s)
    digits = F.regexp_replace(inner, r"[^0-9.\-]", "")
    value = F.when(digits.rlike(_MONEY_SHAPE), digits.try_cast("double"))
    return F.when(wrapped & (value >= 0), -value).otherwise(value)


def parse_count(c: Column | str, stripped: bool = False) -> Column:
    """Whole number from decimal text, rounding halves to even.

    Thousands separators, currency, suffixes, words, hex, NaN, infinity and a
    lone sign give NULL, as does a value outside the 64-bit range.
    """
    s = _col(c) if stripped else strip_ws(c)
    part = lambda n: F.regexp_extract(s, _COUNT_POWER, n)
    # Move the point by the power of ten first, so that the digits around it are those of the value.
    zeros = F.lit("0" * 999)
    digits = F.concat(zeros, part(2), part(3), zeros)
    point = F.length(part(2)) + part(4).try_cast("int") + 999
    plain = F.when(s.rlike(_COUNT_POWER), F.concat(part(1), F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(digits)))).otherwise(s)
    # Past 17 decimals it only matters whether anything is left; one digit says so.
    short = F.regexp_replace(plain, r"(\.[0-9]{17})[0-9]*[1-9][0-9]*", "$11")
    short = F.regexp_replace(short, r"(\.[0-9]{18})0+$", "$1")
    exact = F.when(s.rlike(_COUNT_SHAPE), short.try_cast("decimal(38,18)"))
    # Most counts are plain digits and need none of this.
    return F.when(s.rlike(r"\A[0-9]{1,18}\z"), s.try_cast("bigint")).otherwise(F.bround(exact, 0).try_cast("bigint"))


def make_date(y: Column, m: Column, d: Column) -> Column:
    text = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_date(c: Column | str, stripped: bool = False) -> Column:
    """Calendar date from one of the supported layouts, row by row.

    Layouts: ``yyyy-m-d``, ``yyyy/m/d``, ``m/d/yyyy``,
    ``yyyymmdd`` and ``yyyy-m-d h:m:s`` (the time is dropped).  Impossible
    dates and anything else give NULL.
    """
    s = _col(c) if stripped else strip_ws(c)
    # One pattern for all layouts: with one for each, the generated code gets too long for Java to compile.
    return F.when(s.rlike(_DATE), F.regexp_replace(s, _DATE, _DATE_PARTS)).try_cast("date")


def trim_dimension(c: Column | str) -> Column:
    """Strip surrounding white space; case is kept and a blank becomes ''."""
    return strip_ws(c)
