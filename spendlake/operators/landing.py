"""Landing-file operators: manifest, skip check, validation, binding, cleaning.

They work on two shapes: a listing of directory entries (``path``,
``file_name`` ...) and the CSV records produced by
``spendlake.sources.landing.read_landing_records`` (one row per record with
its raw ``fields`` and the file's ``header``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake.functions.cleaning import (
    null_if_token, parse_count, parse_date, parse_money, strip_ws, trim_dimension,
)
from spendlake.schema import COUNT_COLUMNS, DIMENSIONS, NULL_TOKENS, REQUIRED_COLUMNS, TYPED_COLUMNS


def landing_manifest(entries: DataFrame) -> DataFrame:
    """Entries the loader considers: top-level names ending in .csv, any case.

    Zero-byte and header-only files and names with ``_``, spaces or ``+``
    are included; sub-folder entries and names like ``x.csv.bak`` are not.
    """
    return entries.where(~F.col("path").contains("/") & F.lower(F.col("file_name")).endswith(".csv"))


def already_loaded(manifest: DataFrame, loaded: DataFrame) -> DataFrame:
    """Distinct names in ``loaded`` (the ledger or the facts themselves) among the manifest's names.

    The name column is semi-joined to the (small) manifest first, so only
    matching names reach the distinct.
    """
    names = manifest.select(F.col("file_name").alias("source_file_name"))
    return loaded.select("source_file_name").join(names, "source_file_name", "left_semi").distinct()


def files_to_load(manifest: DataFrame, loaded: DataFrame) -> DataFrame:
    """Manifest entries whose exact, case-sensitive name is not in ``loaded``, the ledger or the facts themselves.

    Content is never compared: a copy under a new name is loaded again.
    """
    known = already_loaded(manifest, loaded)
    return manifest.join(known, manifest["file_name"] == known["source_file_name"], "left_anti")


def _missing(header: Column) -> Column:
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return F.filter(required, lambda c: ~F.coalesce(F.array_contains(header, c), F.lit(False)))


def check_files(records: DataFrame) -> DataFrame:
    """Accept or reject each read file as a whole.

    A file is rejected when it has no header (zero bytes), cannot be parsed,
    lacks a required column (``missing`` lists them in order), or has a line
    with more fields than its header.  Extra columns and short lines are
    fine.  ``data_lines`` counts the data records (NULL without a header).
    One aggregation per file; other files are unaffected by a rejection.
    """
    width = F.size("header")
    per_file = records.groupBy("uri", "file_name").agg(
        F.max(F.when(F.col("is_header"), F.col("header"))).alias("header"),
        F.max("error").alias("error"),
        F.count(F.when(~F.col("is_header"), F.lit(1))).alias("data_lines"),
        F.min(F.when(~F.col("is_header") & (F.size("fields") > width), F.col("line_no"))).alias("first_long_line"))
    missing = _missing(F.col("header"))
    status = (F.when(F.col("header").isNull() | F.col("error").isNotNull(), F.lit("rejected"))
              .when(F.size(missing) > 0, F.lit("rejected"))
              .when(F.col("first_long_line").isNotNull(), F.lit("rejected"))
              .otherwise(F.lit("accepted")))
    detail = (F.when(F.col("error").isNotNull(), F.concat(F.lit("unreadable: "), F.col("error")))
              .when(F.col("header").isNull(), F.lit("empty file: no header"))
              .when(F.size(missing) > 0, F.concat(F.lit("missing required columns: "), F.array_join(missing, ", ")))
              .when(F.col("first_long_line").isNotNull(),
                    F.concat(F.lit("line "), F.col("first_long_line").cast("string"),
                             F.lit(" has more fields than the header"))))
    return per_file.select(
        "uri", "file_name", status.alias("status"), missing.alias("missing"),
        F.when(F.col("header").isNotNull(), F.col("data_lines")).cast("bigint").alias("data_lines"),
        detail.alias("detail"))


def header_fields(line: Column) -> Column:
    """Names in a CSV header line: quotes and a leading byte-order mark removed, white space at the ends stripped."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.regexp_replace(line, "^\ufeff", "")), F.lit(r',("(?:[^"]|"")*"|[^,]*)'), 1)
    return F.transform(fields, lambda f: strip_ws(F.when(
        f.startswith('"'), F.replace(F.regexp_replace(f, '^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(f)))


def check_stored_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """:func:`check_files` for files kept as tables: ``path``, ``file_name``, ``status``, ``missing``, ``data_lines``.

    ``files`` has each file's ``header_line``; ``lines`` has the number of fields of every data line, ``n_fields``.
    """
    per_file = lines.groupBy("path").agg(F.count("*").alias("lines"), F.max("n_fields").alias("widest"))
    header = F.col("header")
    missing = _missing(header)
    accepted = header.isNotNull() & (F.size(missing) == 0) & (F.coalesce("widest", F.lit(0)) <= F.size(header))
    return (files.select("path", "file_name", header_fields(F.col("header_line")).alias("header")).distinct().join(per_file, "path", "left")
            .select("path", "file_name", F.when(accepted, "accepted").otherwise("rejected").alias("status"), missing.alias("missing"),
                    F.when(header.isNotNull(), F.coalesce("lines", F.lit(0))).cast("bigint").alias("data_lines")))


def stored_text_rows(lines: DataFrame, checks: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """:func:`bind_fields` for accepted files kept as tables, whose lines are stored under their columns' names."""
    accepted = checks.where(F.col("status") == "accepted").select("path", "file_name")
    return lines.drop("file_name").join(accepted, "path").select(
        "file_name", "line_no", *[null_if_token(F.col(c), tokens).alias(c) for c in REQUIRED_COLUMNS])


def bind_fields(records: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Data records as the ten required text columns, bound by header name.

    A field is taken from the position of its exact (trimmed) name in the
    file's header, whatever the column order; fields a short line lacks are
    NULL; extra columns are dropped.  A field equal to a missing-value token
    becomes NULL; all other text is kept byte for byte.
    """
    def field(name: str) -> Column:
        return F.try_element_at("fields", F.nullif(F.array_position("header", name).cast("int"), F.lit(0))).alias(name)

    # Two steps, so that each name is looked up once a line however often the text is used.
    raw = records.where(~F.col("is_header")).select("uri", "file_name", "line_no", *[field(c) for c in REQUIRED_COLUMNS])
    return raw.select("uri", "file_name", "line_no", *[null_if_token(F.col(c), tokens).alias(c) for c in REQUIRED_COLUMNS])


def accepted_records(records: DataFrame, checks: DataFrame) -> DataFrame:
    """Records of the files that ``check_files`` accepted.

    The check has one row per file, so its names are sent to every executor
    and the records stay where they were read.
    """
    ok = F.broadcast(checks.where(F.col("status") == "accepted").select("uri"))
    return records.join(ok, "uri", "left_semi")


def conform(text_rows: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Type the ten text columns with the cleaning rules; never drops a row."""
    trimmed = text_rows.select(*keep, *[trim_dimension(F.col(c)).alias(c) for c in REQUIRED_COLUMNS])
    # One expression reads all three counts: written out for each, the generated code gets too long for Java to compile.
    counts = F.transform(F.array(*COUNT_COLUMNS), lambda c: parse_count(c, stripped=True))
    typed = {
        "date": parse_date("date", stripped=True),
        "spend": parse_money("spend", stripped=True),
        **{c: F.get("counts", F.lit(i)) for i, c in enumerate(COUNT_COLUMNS)},
        **{c: F.col(c) for c in DIMENSIONS},
    }
    return trimmed.withColumn("counts", counts).select(*keep, *[typed[c].alias(c) for c in REQUIRED_COLUMNS])


def stamp_provenance(conformed: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Fact rows: the typed columns plus the run's load time and the file's base name."""
    return conformed.select(
        *REQUIRED_COLUMNS,
        F.lit(load_time).cast(T.TimestampType()).alias("load_date"),
        F.col("file_name").alias("source_file_name"))


def cleaning_failures(text_rows: DataFrame) -> DataFrame:
    """Present text values of the typed columns that the cleaning turned into NULL.

    Missing-value tokens are already NULL and so are not failures; values
    that parse, even lossily, are not failures either.
    """
    checks = text_rows.select(
        "file_name", "line_no",
        F.inline(F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
            (F.col(c).isNotNull() & _parsed(c).isNull()).alias("failed")) for c in TYPED_COLUMNS])))
    return checks.where("failed").select("file_name", "line_no", "column_name", "raw_value")


def _parsed(column: str) -> Column:
    if column == "date":
        return parse_date(F.col(column))
    if column == "spend":
        return parse_money(F.col(column))
    return parse_count(F.col(column))


def cleaning_quality(text_rows: DataFrame, checks: DataFrame) -> DataFrame:
    """Per accepted file and typed column: present values and how many failed.

    Header-only files appear with zeros.
    """
    per_value = text_rows.select(
        "file_name",
        F.inline(F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.col(c).isNotNull().alias("present"),
            (F.col(c).isNotNull() & _parsed(c).isNull()).alias("failed")) for c in TYPED_COLUMNS])))
    counts = per_value.groupBy("file_name", "column_name").agg(
        F.count(F.when(F.col("present"), F.lit(1))).alias("present"),
        F.count(F.when(F.col("failed"), F.lit(1))).alias("failed"))
    files = (checks.where(F.col("status") == "accepted").select("file_name")
             .select("file_name", F.explode(F.array(*[F.lit(c) for c in TYPED_COLUMNS])).alias("column_name")))
    return (files.join(counts, ["file_name", "column_name"], "left")
            .select("file_name", "column_name",
                    F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
                    F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed")))
