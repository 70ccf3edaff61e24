import datetime as dt
import random
import re
from decimal import ROUND_HALF_EVEN, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from spendlake.functions import cleaning as C
from spendlake.operators.landing import bind_fields, conform
from spendlake.schema import REQUIRED_COLUMNS


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


MONEY = [
    ("$1,234.50", 1234.5), ("(45.10)", -45.1), ("($1,000)", -1000.0), ("(-5)", -5.0), ("-$7", -7.0),
    ("USD 9.99", 9.99), ("  12 ", 12.0), ("1.234,56", 1.23456), ("1e3", 13.0), ("$(5)", 5.0),
    ("(0)", -0.0), (".5", 0.5), ("5.", 5.0), ("\t 7.25 ", 7.25),
    ("1.2.3", None), ("5-", None), ("-", None), (".", None), ("-.", None), ("()", None),
    ("abc", None), ("N/A", None), (None, None), ("--5", None),
]


def test_parse_money(spark):
    got = _apply(spark, C.parse_money, [v for v, _ in MONEY])
    for (text, want), value in zip(MONEY, got):
        assert value == want, text
    assert str(got[10]) == "-0.0"


COUNTS = [("7", 7), ("3.0", 3), ("1e3", 1000), ("4e+03", 4000), ("-2", -2), ("2.6", 3), ("2.5", 2),
          ("3.5", 4), (" 12 ", 12), (".5", 0), ("1,000", None), ("$5", None), ("1d", None), ("abc", None),
          ("0x10", None), ("NaN", None), ("inf", None), ("-", None), ("1e30", None), (None, None),
          ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None),
          ("25000000000000000000001e-22", 3), ("25000000000000000000000e-22", 2), ("-9223372036854775808", -9223372036854775808),
          ("9223372036854775807.5", None), ("1e999", None), ("1e-1000", 0), ("+0.5e1", 5), ("5e-1", 0), ("15e-1", 2),
          ("0.00000000000000000000000000012e28", 1), ("000000000000000000000000000000000000000007", 7), ("0.49999999999999999999999999", 0), (".05e1", 0)]


def test_parse_count(spark):
    got = _apply(spark, C.parse_count, [v for v, _ in COUNTS])
    assert got == [w for _, w in COUNTS]


def test_counts_match_decimal_arithmetic(spark):
    rng = random.Random(4)
    digits = lambda most: "".join(rng.choice("0059") for _ in range(rng.randint(0, most)))
    texts = [f"{rng.choice(['', '-', '+'])}{digits(22)}{rng.choice('0157')}.{digits(22)}e{rng.randint(-25, 5)}" for _ in range(500)]
    with localcontext(prec=200):
        whole = [int(Decimal(t).to_integral_value(ROUND_HALF_EVEN)) for t in texts]
    assert _apply(spark, C.parse_count, texts) == [n if -2**63 <= n < 2**63 else None for n in whole]


DATES = [("2025-06-01", dt.date(2025, 6, 1)), ("2025-6-1", dt.date(2025, 6, 1)),
         ("2025/06/01", dt.date(2025, 6, 1)), ("06/01/2025", dt.date(2025, 6, 1)),
         ("20250601", dt.date(2025, 6, 1)), ("2025-06-01 10:30:00", dt.date(2025, 6, 1)),
         (" 2025-06-01 ", dt.date(2025, 6, 1)), ("2025-02-30", None), ("soon", None), ("TBD", None),
         ("2025-06-01 25:00:00", None), ("2025-06-01junk", None), ("2025", None), (None, None),
         ("2024-02-29", dt.date(2024, 2, 29)), ("12/31/2024", dt.date(2024, 12, 31))]


def test_parse_date(spark):
    assert _apply(spark, C.parse_date, [v for v, _ in DATES]) == [w for _, w in DATES]


def test_trim_and_tokens(spark):
    values = [" Meta ", "\tmeta ", "   ", "", "NA", " N/A ", "nan", "<NA>", "a b", None, "Ümlaut\n"]
    got = _apply(spark, lambda c: C.trim_dimension(C.null_if_token(c)), values)
    assert got == ["Meta", "meta", "", None, None, "N/A", None, None, "a b", None, "Ümlaut"]


@pytest.mark.parametrize("token", ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                                   "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
                                   "nan", "null"])
def test_every_missing_token_is_null(spark, token):
    assert _apply(spark, C.null_if_token, [token]) == [None]


def test_each_header_name_is_looked_up_once_a_line(spark):
    records = spark.range(1).selectExpr("'u' AS uri", "'f' AS file_name", "1 AS line_no", "id > 0 AS is_header",
                                        "array(string(id)) AS fields", "array(string(id)) AS header")
    plan = conform(bind_fields(records))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("array_position") == len(REQUIRED_COLUMNS)


def test_cleaning_code_is_short_enough_for_java_to_compile(spark, capsys):
    text = spark.createDataFrame([], ", ".join(f"{c} string" for c in ("file_name", "line_no", *REQUIRED_COLUMNS))).repartition(2)
    conform(text).explain(mode="codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:([0-9]+)", capsys.readouterr().out)]
    assert max(sizes, default=0) < 8000                      # bytes; longer methods are interpreted
