import datetime as dt
import random

from pyspark.sql import functions as F

from spendlake.operators import landing as L
from spendlake.schema import REQUIRED_COLUMNS

# Files and lines made up for the test.
NAMES = ",".join(REQUIRED_COLUMNS)
FILES = [
    ("a.csv", NAMES),
    ("quoted.csv", "﻿\"date\", platform ,account,campaign,country,device,spend,clicks,impressions,conversions,\"notes, \"\"own\"\"\""),
    ("upper.csv", NAMES.replace("date", "Date")),
    ("long.csv", NAMES),
    ("header only.csv", NAMES),
    ("nothing.csv", None),
]
LINE = ["2025-6-1", " Meta ", "NA", "", "US", "Mobile", "$1,234.5", "3.0", "x", None]
LINES = [("a.csv", 2, 9, *LINE), ("a.csv", 3, 9, *LINE), ("quoted.csv", 2, 11, *LINE), ("upper.csv", 2, 10, *LINE),
         ("long.csv", 2, 10, *LINE), ("long.csv", 3, 11, *LINE)]


def test_files_kept_as_tables(spark):
    files = spark.createDataFrame([(name, name, header) for name, header in FILES], "path string, file_name string, header_line string")
    lines = spark.createDataFrame(LINES, "path string, line_no int, n_fields int, " + ", ".join(f"{c} string" for c in REQUIRED_COLUMNS))
    checks = L.check_stored_files(files, lines)
    assert {r.file_name: (r.status, r.missing, r.data_lines) for r in checks.collect()} == {
        "a.csv": ("accepted", [], 2), "quoted.csv": ("accepted", [], 1), "upper.csv": ("rejected", ["date"], 1),
        "long.csv": ("rejected", [], 2), "header only.csv": ("accepted", [], 0), "nothing.csv": ("rejected", list(REQUIRED_COLUMNS), None)}
    rows = L.stored_text_rows(lines, checks)
    text = ("2025-6-1", " Meta ", None, None, "US", "Mobile", "$1,234.5", "3.0", "x", None)
    assert sorted(map(tuple, rows.collect())) == [("a.csv", 2, *text), ("a.csv", 3, *text), ("quoted.csv", 2, *text)]
    typed = (dt.date(2025, 6, 1), "Meta", None, None, "US", "Mobile", 1234.5, 3, None, None)
    assert sorted(map(tuple, L.conform(rows).collect())) == [("a.csv", 2, *typed), ("a.csv", 3, *typed), ("quoted.csv", 2, *typed)]
    assert sorted(map(tuple, L.cleaning_failures(rows).collect())) == [
        ("a.csv", 2, "impressions", "x"), ("a.csv", 3, "impressions", "x"), ("quoted.csv", 2, "impressions", "x")]
    quality = {(r.file_name, r.column_name): (r.present, r.failed) for r in L.cleaning_quality(rows, checks).collect()}
    assert len(quality) == 15 and quality["a.csv", "impressions"] == (2, 2) and quality["a.csv", "conversions"] == (0, 0)
    assert quality["quoted.csv", "spend"] == (1, 0) and quality["header only.csv", "date"] == (0, 0)


def test_names_in_a_header(spark):
    lines = [(",a, b ,",), ("",), ('"x, y","say ""hi""",z',)]
    got = spark.createDataFrame(lines, "line string").select(L.header_fields(F.col("line"))).collect()
    assert [r[0] for r in got] == [["", "a", "b", ""], [""], ["x, y", 'say "hi"', "z"]]
