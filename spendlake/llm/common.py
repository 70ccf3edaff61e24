"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows up to which a table of short rows is small enough to send to every executor.
BROADCAST_ROWS = 200_000


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share.

    A local session without that setting gets a temporary folder; a cluster must name a shared one.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for broadcast if a count shows at most ``rows`` rows; a shuffled join otherwise.

    Pass a checkpointed table: it is counted here and read again by the join.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def joined_to_classes(rows: DataFrame, classes: DataFrame, key: str, size: str, largest: int = 10_000) -> DataFrame:
    """``rows`` with the columns of ``classes`` (unique by ``key``, null where there is none), however unequal the classes.

    ``size`` tells how many rows a class has.  The ``largest`` classes are sent to every executor; each of the others has
    at most one in ``largest`` of the rows, so no task of the shuffled join gets many.  Pass checkpointed tables.
    """
    if classes.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(classes), key, "left")
    hot = checkpointed(classes.orderBy(F.desc(size), key).limit(largest))
    names = F.broadcast(hot.select(key))
    return (rows.join(F.broadcast(hot), key)
            .unionByName(rows.join(names, key, "left_anti").join(classes.join(names, key, "left_anti"), key, "left")))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet in the shared checkpoint folder and read again: compact, and safe from lost executors."""
    place = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(place)
    return df.sparkSession.read.schema(df.schema).parquet(place)


def sampled_ids(labels: DataFrame, per_label: int) -> DataFrame | None:
    """About ``per_label`` rows of each label in ``labels`` (``id``, ``label``), marked for broadcast; None without labels.

    Ids are picked by their hash, at a rate set by each label's count, so the sample is bounded whatever the size of
    the table and the same on every run.
    """
    labels = labels.where(F.col("id").isNotNull() & F.col("label").isNotNull())
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if not counts:
        return None
    steps = 1 << 30
    rate = F.lit(0)
    for label, count in counts.items():
        rate = F.when(F.col("label") == F.lit(label), F.lit(int(min(1.0, per_label / count) * steps))).otherwise(rate)
    picked = labels.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(steps)) < rate)
    return F.broadcast(picked.limit(2 * per_label * len(counts)))


def labelled_sample(documents: DataFrame, labels: DataFrame, per_label: int,
                    id_col: str = "doc_id", text_col: str = "text") -> list[tuple[str, object]]:
    """The texts of :func:`sampled_ids` with their labels, for fitting a model on the Spark driver."""
    picked = sampled_ids(labels, per_label)
    if picked is None:
        return []
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    rows = texts.join(picked, "id").select("text", "label").collect()
    return sorted(((r["text"], r["label"]) for r in rows), key=lambda r: (str(r[1]), r[0]))


def in_blocks(texts: Iterable[bytes], limit: int = 250_000) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about ``limit`` bytes together, each block with the place of its first text."""
    block, size, first = [], 0, 0
    for at, text in enumerate(texts):
        if block and size + len(text) > limit:
            yield first, block
            block, size, first = [], 0, at
        block.append(text)
        size += len(text)
    if block:
        yield first, block


def slices(batches: Iterable, rows: int = 1000) -> Iterator:
    """Arrow batches in pieces of at most ``rows`` rows, so that a task holds few texts twice."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def id_bucket(id_col: str, buckets: int) -> Column:
    """The id's bucket by the CRC-32 of its decimal text: a stable split into folds."""
    return F.crc32(F.col(id_col).cast("string")) % buckets


def version(text: Column) -> Column:
    """Tells apart rows that share an id but not the text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))
