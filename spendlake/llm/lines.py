"""Removal of lines that repeat across documents.

Line hashes are range-partitioned and sorted by document and position, so that
each task streams over the occurrences of a line in order.  A line of any
frequency may span several tasks: each reports the runs at its edges, and a
small aggregate settles them.  Only positions travel; the result is one
compressed bitmap of kept lines for each document that loses any.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake.llm.common import checkpointed, slices, version

WHITE_SPACE = b" \t\n\r\x0b\x0c"

DROPPED, OPEN, FIRST, EDGE = range(4)


def _line_keys(least_chars: int):
    def keys(batches):
        for batch in slices(batches):
            rows, places, hashes = [], [], []
            for at, text in enumerate(batch.column(2).to_pylist()):
                for place, line in enumerate((text or b"").lower().split(b"\n")):
                    line = line.strip(WHITE_SPACE)
                    if len(line) >= least_chars and (len(line) >= 4 * least_chars or len(line.decode(errors="replace")) >= least_chars):
                        rows.append(at)
                        places.append(place)
                        hashes.append(hashlib.md5(line, usedforsecurity=False).digest())
            owners = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes, pa.binary()), batch.column(0).take(owners), batch.column(1).take(owners), pa.array(places, pa.int32())],
                names=["line", "id", "version", "place"])
    return keys


def _repeats(least_documents: int, keep_first: bool):
    """Streams sorted occurrences; what a task cannot settle alone, at its first and last line, stays open."""
    def mark(batches):
        task = TaskContext.get().partitionId()
        out: list[tuple] = []
        line = owner = None
        documents, held, first_run = 0, [], True

        def close(edge: bool) -> None:
            if edge and line is not None:
                out.append((EDGE, line, task, documents, None, None, None))
                out.extend((kind, line, task, None, *row) for kind, row in held)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != line:
                    close(first_run)
                    first_run = line is None
                    line, owner, documents, held = row[0], None, 0, []
                    start = True
                if row[1:3] != owner:
                    owner = row[1:3]
                    documents += 1
                if start and keep_first:        # whether an earlier task has the line is not known at an edge
                    held.append((FIRST, row[1:]))
                    start = False
                elif documents < least_documents:
                    held.append((OPEN, row[1:]))
                else:
                    if held and held[-1][0] == OPEN:
                        out.extend((DROPPED, None, task, None, *r) for kind, r in held if kind == OPEN)
                        held = [x for x in held if x[0] == FIRST]
                    out.append((DROPPED, None, task, None, *row[1:]))
            if len(out) > 10_000:
                yield _marks(out, batch.schema)
                out = []
            schema = batch.schema
        close(True)
        if out:
            yield _marks(out, schema)
    return mark


def _marks(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.binary(), pa.int32(), pa.int64(), schema.field(1).type, pa.int64(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      names=["kind", "line", "task", "documents", "id", "version", "place"])


@F.pandas_udf(T.BinaryType())
def _bitmap(places: pd.Series) -> pd.Series:
    def pack(dropped) -> bytes:
        keep = np.ones((int(max(dropped)) // 8 + 1) * 8, dtype=bool)
        keep[dropped] = False
        return zlib.compress(np.packbits(keep).tobytes())
    return places.map(pack)


@F.pandas_udf(T.StringType())
def _kept_lines(texts: pd.Series, bitmaps: pd.Series) -> pd.Series:
    def cut(text, bitmap):
        if text is None or bitmap is None:
            return None
        keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), dtype=np.uint8))
        return "\n".join(x for at, x in enumerate(text.split("\n")) if at >= len(keep) or keep[at])
    return pd.Series([cut(t, b) for t, b in zip(texts, bitmaps)], dtype=object)


def repeated_line_bitmaps(documents: DataFrame, least_documents: int = 2, least_chars: int = 1, keep_first: bool = True,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which lines to keep, for each document that loses any: ``id``, ``version``, ``keep`` and ``n_dropped``.

    A line is compared without white space at its ends and with A-Z in lower case.  If at least ``least_documents``
    documents hold it, all its occurrences go, but for the first (by id, then position) with ``keep_first``.  Lines
    under ``least_chars`` characters stay.  ``keep`` is a zlib-compressed bitmap, most significant bit first; lines
    past its end stay.  Rows repeated with the same id and text are one document.
    """
    rows = documents.select(F.col(id_col).alias("id"), version(F.col(text_col)).alias("version"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    lines = rows.mapInArrow(_line_keys(least_chars), f"line binary, id {kind}, version bigint, place int")
    in_order = lines.repartitionByRange("line", "id", "version").sortWithinPartitions("line", "id", "version", "place")
    marks = checkpointed(in_order.mapInArrow(
        _repeats(least_documents, keep_first),
        f"kind int, line binary, task int, documents bigint, id {kind}, version bigint, place int"))
    edges = marks.where(F.col("kind") == EDGE).groupBy("line").agg(F.sum("documents").alias("in_all"), F.min("task").alias("first_task"))
    settled = (marks.where(F.col("kind").isin(OPEN, FIRST)).drop("documents").join(edges, "line")
               .where((F.col("in_all") >= least_documents) & ~((F.col("kind") == FIRST) & (F.col("task") == F.col("first_task")))))
    dropped = marks.where(F.col("kind") == DROPPED).select("id", "version", "place").unionByName(settled.select("id", "version", "place"))
    return (dropped.groupBy("id", "version").agg(F.collect_set("place").alias("places"))
            .select("id", "version", _bitmap("places").alias("keep"), F.size("places").cast("long").alias("n_dropped")))


def drop_repeated_lines(documents: DataFrame, least_documents: int = 2, least_chars: int = 1, keep_first: bool = True,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` without repeated lines, as ``documents`` (all columns, in a struct), ``text`` and ``n_dropped``.

    See :func:`repeated_line_bitmaps` for the rule.  Every row stays; a text all of whose lines go becomes empty,
    and a null text stays null.
    """
    bitmaps = repeated_line_bitmaps(documents, least_documents, least_chars, keep_first, id_col, text_col)
    rows = documents.select(F.struct("*").alias("document"), F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
                            version(F.col(text_col)).alias("_version"))
    joined = rows.join(bitmaps, F.col("_id").eqNullSafe(F.col("id")) & (F.col("_version") == F.col("version")), "left")
    cut = _kept_lines(F.when(F.col("keep").isNotNull(), F.col("_text")), F.col("keep"))
    return joined.select("document", F.coalesce(cut, F.col("_text")).alias("text"),
                         F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what is left when lines found in ten or more documents are taken out everywhere."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    cut = drop_repeated_lines(documents, least_documents=10, least_chars=1, keep_first=False)
    text = F.coalesce(F.col("document.text"), F.lit(""))
    return cut.select(F.col("document.doc_id").alias("doc_id"),
                      (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
                      "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
