"""Passages that repeat across documents, by sorting truncated suffixes.

A passage of ``least_words`` words or more repeats if each of its windows of that length does.  A window is the start
of a suffix; suffixes with the same window are neighbours once sorted.  To sort few of them, windows in a row that
share a minimiser (their run of words with the smallest hash) are taken together as a stretch: equal windows have the
same minimiser, so they stand in stretches with the same key.  A stretch that another document holds as a whole is
settled at once.  Only where stretches of one key differ are their windows sorted one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.llm.common import checkpointed, in_blocks, slices
from spendlake.llm.shingles import mix, run_hashes, word_hashes

#: Words whose joint hash selects a position.
RUN = 10


def minimisers(runs: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` runs in a row, the place of the smallest, the first of equals, by doubling."""
    least, done = np.arange(len(runs)), 1
    while done < width:
        step = min(done, width - done)
        one, other = least[:-step], least[step:]
        least = np.where(runs[one] <= runs[other], one, other)
        done += step
    return least


def stretches(texts: list[bytes], least_words: int) -> tuple[np.ndarray, ...]:
    """Windows in a row with one minimiser: its hash, the hash of all their words, the text, the first window's place, their number."""
    hashes, first = word_hashes(texts)
    if len(hashes) < least_words:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    run = min(RUN, least_words)
    runs = mix(run_hashes(hashes, np.arange(len(hashes) - run + 1), run))
    least = minimisers(runs, least_words - run + 1)
    text = np.searchsorted(first, np.arange(len(least)), side="right") - 1
    inside = np.flatnonzero(np.arange(len(least)) + least_words <= first[text + 1])
    least, text = least[inside], text[inside]
    begins = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (text[1:] != text[:-1])))) if len(inside) else inside
    sizes = np.diff(np.append(begins, len(inside)))
    at = inside[begins]
    whole = mix(run_hashes(hashes, at, sizes + least_words - 1) + sizes.astype(np.uint64))
    return runs[least[begins]].view(np.int64), whole.view(np.int64), text[begins], at - first[text[begins]], sizes


def _stretches(least_words: int):
    def found(batches):
        for batch in slices(batches):
            parts = [np.zeros((5, 0), np.int64)]
            for offset, block in in_blocks(t or b"" for t in batch.column(1).to_pylist()):
                key, whole, text, start, size = stretches(block, least_words)
                parts.append(np.stack((key, whole, text + offset, start, size)))
            key, whole, text, start, size = np.concatenate(parts, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(whole), batch.column(0).take(pa.array(text)), pa.array(start), pa.array(size)],
                                             names=["key", "whole", "id", "start", "size"])
    return found


def _windows(least_words: int):
    """Each window of the wanted stretches, as a stretch of its own."""
    def windows(batches):
        for batch in slices(batches, 200):
            wanted = batch.column(2).to_pylist()
            for offset, block in in_blocks(t or b"" for t in batch.column(1).to_pylist()):
                hashes, first = word_hashes(block)
                places = [np.unique(np.concatenate([np.arange(w["start"], w["start"] + w["size"]) for w in wanted[offset + k]])) for k in range(len(block))]
                places = [p[p + least_words <= first[k + 1] - first[k]] for k, p in enumerate(places)]
                owner = np.repeat(np.arange(len(block)), [len(p) for p in places])
                place = np.concatenate(places)
                key = pa.array(mix(run_hashes(hashes, place + first[owner], least_words)).view(np.int64))
                yield pa.RecordBatch.from_arrays([key, key, batch.column(0).take(pa.array(owner + offset)), pa.array(place), pa.array(np.ones_like(place))],
                                                 names=["key", "whole", "id", "start", "size"])
    return windows


def compared(batches):
    """Of stretches sorted by ``key``, ``whole`` and ``id``: those another document holds (``shared``), and those to compare further (``open``).

    What differs from others of its key is open, and so is what may continue in another batch.  Of equal stretches
    the first and the last are enough to stand for all, as they are of two documents.
    """
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        differ = lambda column: np.concatenate(([True], column[1:] != column[:-1]))
        new_key = differ(batch.column(0).to_numpy())
        new_whole = new_key | differ(batch.column(1).to_numpy())
        new_id = new_whole | differ(np.asarray(batch.column(2).dictionary_encode().indices))
        key, whole = np.cumsum(new_key) - 1, np.cumsum(new_whole) - 1
        shared = np.bincount(whole, new_id)[whole] > 1
        among = (np.bincount(key, new_whole)[key] > 1) | (key == 0) | (key == key[-1])
        open_ = among & (~shared | new_whole | np.append(new_whole[1:], True))
        out = pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared), pa.array(open_)], names=[*batch.schema.names, "shared", "open"])
        yield out.filter(pa.array(shared | open_))


def repeated_passages(documents: DataFrame, least_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of ``least_words`` or more words that another document holds too: the id, ``start_word``, ``end_word``.

    Words are runs without ASCII white space, A-Z in lower case, counted from 0; ``end_word`` is the first after the
    passage.  Overlapping passages of a document are joined.  Documents without one, null and empty texts among them,
    give no row.  Rows that share an id are one document; rows with a null id are left out.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).where("id is not null and text is not null")
    columns = f"key bigint, whole bigint, id {texts.schema['id'].dataType.simpleString()}, start bigint, size bigint"
    order = ["key", "whole", "id"]

    def sorted_and_compared(rows: DataFrame) -> DataFrame:
        return checkpointed(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compared, columns + ", shared boolean, open boolean"))

    long = sorted_and_compared(texts.mapInArrow(_stretches(least_words), columns))
    wanted = long.where("open").groupBy("id").agg(F.collect_list(F.struct("start", "size")).alias("wanted"))
    single = sorted_and_compared(texts.join(wanted, "id").select("id", "text", "wanted").mapInArrow(_windows(least_words), columns))
    of_key = Window.partitionBy("key")
    late = single.where("open").withColumn("shared", F.min("id").over(of_key) != F.max("id").over(of_key))
    spans = (long.unionByName(single).unionByName(late).where("shared")
             .select("id", "start", (F.col("start") + F.col("size") - 1 + least_words).alias("stop")))
    before = Window.partitionBy("id").orderBy("start", "stop")
    new = F.coalesce((F.col("start") > F.max("stop").over(before.rowsBetween(Window.unboundedPreceding, -1))).cast("int"), F.lit(1))
    return (spans.withColumn("new", new).withColumn("passage", F.sum("new").over(before)).groupBy("id", "passage")
            .agg(F.min("start").alias("start_word"), F.max("stop").alias("end_word")).select(F.col("id").alias(id_col), "start_word", "end_word"))


def passages_shared_by_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words or more that occur in more than one document."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
