"""Web archives (WARC): writing pages as records, and reading records back.

Archives are read as text cut at each record's opening words, so that a large
plain file is read by many tasks.  The words may also stand inside a payload:
each cut is only a candidate, with the offset at which its record says the next
one starts.  Candidates that follow each other that way form runs, and pointer
jumping over the runs, from the start of each file, keeps what the chain of
records really reaches.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.common import broadcast_if_small, checkpointed, shared_folder

MAGIC = b"WARC/1."
LENGTH = re.compile(rb"^content-length:[ \t]*([0-9]+)[ \t]*\r?$", re.I | re.M)


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base 32, as archives give it: five hexadecimal digits make four of base 32."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> None:
    """Write one record for each page to gzip-compressed archives in a new ``folder``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest id is stored as a
    response; the others become revisits that refer to it and hold no payload.  A null page is an empty payload.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    rows = rows.select("*", F.octet_length("html").alias("bytes"), base32_sha1(F.col("html").cast("binary")).alias("digest"))
    repeated = checkpointed(rows.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                            .where("n > 1").drop("n"))
    joined = rows.join(broadcast_if_small(repeated), "digest", "left")
    revisit = F.coalesce((F.col("bytes") >= least_bytes) & (F.col("id") != F.col("first")), F.lit(False))

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(name + ": "), F.regexp_replace(value.cast("string"), r"[\r\n]", " "), F.lit("\r\n")), F.lit(""))

    record = F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")), header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), "id", F.lit(">"))),
        header("WARC-Target-URI", F.col("url")), header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), "first", F.lit(">")))), header("Payload-Length", F.col("bytes")),
        F.lit("Content-Type: text/html\r\n"), header("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes"))), F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.col("html")), F.lit("\r\n"))
    joined.select(record.alias("value")).write.option("lineSep", "\r\n").option("compression", "gzip").text(folder)


def _candidates(with_content: bool):
    """Candidates of each file part, in order: offsets count from where the part's first cut begins."""
    def scan(batches):
        part, at, run, follows, open_records, out = None, 0, 0, None, [], []

        def emit(record):
            out.append(record[:-1] + (b"".join(record[-1]),) if with_content else record[:-1])

        def flush():
            columns = list(zip(*out)) if out else [[]] * (8 if with_content else 7)
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            names = ["file", "part", "run", "start", "next", "end", "head", "content"]
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names[:len(columns)])

        for batch in batches:
            size = 0
            for file, begin, value in zip(*(c.to_pylist() for c in batch.columns)):
                if (file, begin) != part:
                    for record in open_records:
                        emit(record)
                    part, at, run, follows, open_records = (file, begin), 0, 0, None, []
                start, at = at - len(MAGIC), at + len(value) + len(MAGIC)
                still_open = []
                for record in open_records:                # payloads that hold the opening words go on here
                    missing = record[4] - 4 - start
                    record[-1].append((MAGIC + value)[:max(0, missing)])
                    if missing > len(MAGIC) + len(value):
                        still_open.append(record)
                    else:
                        emit(record)
                open_records = still_open
                body = value.find(b"\r\n\r\n")
                length = LENGTH.search(value, 0, body + 2) if body >= 0 and start >= (0 if begin == 0 else -len(MAGIC)) else None
                if length:
                    if start != follows:
                        run += 1
                    ends = start + len(MAGIC) + body + 4 + int(length[1])
                    follows = ends + 4
                    content = value[body + 4:body + 4 + int(length[1])] if with_content else b""
                    record = (file, begin, run, start, follows, at, value[:body] if with_content else b"", [content])
                    if with_content and ends > start + len(MAGIC) + len(value):
                        open_records.append(record)
                    else:
                        emit(record)
                size += len(value)
                if size > 8_000_000:
                    yield flush()
                    size = 0
            yield flush()
        for record in open_records:
            emit(record)
        yield flush()
    return scan


def _reached(links: DataFrame) -> DataFrame:
    """Runs that the chain from each file's start enters, and where: ``file``, ``part``, ``run``, ``entry`` (in the part)."""
    sizes = links.groupBy("file", "part").agg(F.max("end").alias("size"))
    before = sizes.alias("a").join(sizes.alias("b"), (F.col("a.file") == F.col("b.file")) & (F.col("b.part") < F.col("a.part")), "left")
    bases = before.groupBy("a.file", "a.part").agg(F.coalesce(F.sum("b.size"), F.lit(0)).alias("base"))
    placed = checkpointed(links.join(F.broadcast(bases), ["file", "part"]).select(
        "file", F.struct("part", "run").alias("run"), "base", (F.col("start") + F.col("base")).alias("start"), (F.col("next") + F.col("base")).alias("next")))
    exits = placed.groupBy("file", "run").agg(F.max("next").alias("start"))
    jumps = checkpointed(exits.join(placed.select("file", "start", F.col("run").alias("to")), ["file", "start"]).select("file", "run", "to", F.col("start").alias("entry")))
    reached = placed.where(F.col("start") == 0).select("file", "run", F.col("start").alias("entry"))
    while True:
        steps = jumps.select("file", "run", "to", F.col("entry").alias("at"))
        more = checkpointed(reached.join(steps, ["file", "run"]).select("file", F.col("to").alias("run"), F.col("at").alias("entry")))
        if more.isEmpty():
            break
        reached = checkpointed(reached.unionByName(more).distinct())
        jumps = checkpointed(jumps.select("file", F.col("run").alias("from"), F.col("to").alias("run")).join(steps, ["file", "run"])
                             .select("file", F.col("from").alias("run"), "to", F.col("at").alias("entry")))
    bases = placed.select("file", "run", "base").distinct()
    return reached.join(bases, ["file", "run"]).select("file", "run.part", "run.run", (F.col("entry") - F.col("base")).alias("entry"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the archives in ``folder``: ``file``, ``head`` (the header lines) and ``content`` (bytes).

    Compressed archives are read by one task each, record by record.  Plain ones may be split; a record whose payload
    holds a record's opening words across a split stops the job, which then needs a larger
    ``spark.sql.files.maxPartitionBytes``.  An empty folder gives no records.
    """
    parts = (spark.read.option("lineSep", MAGIC.decode()).text(folder)
             .select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary").alias("value")))
    columns = "file string, part bigint, run bigint, start bigint, next bigint, `end` bigint, head binary"
    reached = checkpointed(_reached(checkpointed(parts.mapInArrow(_candidates(False), columns))))
    records = parts.mapInArrow(_candidates(True), columns + ", content binary")
    found = records.join(broadcast_if_small(reached), ["file", "part", "run"]).where(F.col("start") >= F.col("entry"))
    head = F.col("head").cast("string")
    length = F.regexp_extract(head, r"(?im)^content-length:[ \t]*([0-9]+)", 1).cast("long")
    whole = F.when(F.octet_length("content") == length, F.col("content")).otherwise(F.raise_error(F.lit("a record goes on in another split: raise spark.sql.files.maxPartitionBytes")).cast("binary"))
    return found.select("file", head.alias("head"), whole.alias("content"))


def header_value(name: str) -> Column:
    """The value of a header line in ``head``; null if there is none."""
    value = F.regexp_extract("head", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives, read them back, and list the records found."""
    archives = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    number = lambda name: F.regexp_extract(header_value(name), "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    kind = header_value("WARC-Type")
    stored = kind == "response"
    return read_archives(spark, archives).select(
        number("WARC-Record-ID").alias("page_id"),
        F.when(stored, F.octet_length("content")).otherwise(header_value("Payload-Length")).cast("long").alias("payload_bytes"),
        F.when(stored, base32_sha1(F.col("content"))).otherwise(F.substring_index(header_value("WARC-Payload-Digest"), ":", -1)).alias("payload_digest"),
        kind.alias("record_type"), number("WARC-Refers-To").alias("refers_to"))
