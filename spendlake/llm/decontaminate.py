"""Benchmark passages in documents, found with column expressions only.

A window as long as a benchmark item can only be similar to it if it holds one
of a few of the item's shingles that together outweigh what may be missing.
Where such a shingle stands, every window that holds it is laid, as parts of an
item may stand in another order.  Windows with too few of the item's shingles
are left out by a sum; the others are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.common import broadcast_if_small, checkpointed

WIDTH = 5


def words(text: Column) -> Column:
    """Runs of letters and digits, in lower case; an empty one follows other characters at the end, and stands for no run."""
    return F.split(F.regexp_replace(F.lower(text), r"^[^\p{L}\p{N}]+", ""), r"[^\p{L}\p{N}]+")


def shingles(items: Column, width: int = WIDTH) -> Column:
    """Runs of ``width`` words; of all words, if there are fewer."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(items) - (width - 1)))
    return F.transform(starts, lambda at: F.array_join(F.slice(items, at, width), " "))


def weight(runs: Column) -> Column:
    """Characters of the shingles: long, rare words count for more than function words."""
    return F.aggregate(runs, F.lit(0), lambda total, run: total + F.length(run))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once for all places where it is used."""
    return F.transform(F.array(value), use)[0]


def _guards(items: DataFrame, similarity: float) -> DataFrame:
    """For each item, shingles of which any similar window holds one, and the word to look each up by."""
    spots = F.transform("runs", lambda run: bound(F.split(run, " "), lambda own: F.struct((-F.length(own[0])).alias("rank"), own[0].alias("word"), run.alias("run"))))
    empty = F.struct(F.lit(0).alias("weight"), F.slice(spots, 1, 0).alias("spots"))
    enough = F.aggregate(F.array_sort(spots), empty, lambda have, spot: F.when(
        have["weight"] > (1 - similarity) * F.col("weight"), have).otherwise(F.struct(
            (have["weight"] + F.length(spot["run"])).alias("weight"), F.concat(have["spots"], F.array(spot)).alias("spots"))))
    return items.select("key", "width", F.explode(enough["spots"]).alias("spot")).select("spot.word", "spot.run", "key", "width")


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Passages of ``documents`` similar to a benchmark item: the id, the item, ``start_word``, ``n_words`` and ``similarity``.

    Words are runs of letters and digits, case ignored; ``start_word`` counts from 0.  The similarity is the weight of
    shared five-word shingles over that of all, a shingle weighing as much as it has characters.  Of a document and an
    item, the best passage is given, the first of equals; one cut by the text's start or end only if no full one is
    similar.  Texts and items that are null or have no word match nothing;
    an item of fewer than five words is one shingle.  Repeated rows give one passage.
    """
    items = checkpointed(
        benchmark.select(F.col(item_col).alias("item"), F.filter(words(F.col(item_text_col)), lambda w: w != "").alias("words"))
        .where(F.size("words") > 0).distinct()
        .select("item", F.xxhash64("item", "words").alias("key"), F.size("words").alias("n_words"), F.least(F.lit(WIDTH), F.size("words")).alias("width"),
                F.array_distinct(shingles(F.col("words"))).alias("runs")).withColumn("weight", weight(F.col("runs"))))
    guards = checkpointed(_guards(items, similarity))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())

    spots = (texts.select("id", F.posexplode(words(F.col("text"))).alias("place", "word"))
             .join(broadcast_if_small(guards), "word")
             .groupBy("id").agg(F.collect_set(F.struct("place", "run", "key", "width")).alias("spots")))
    own = texts.join(spots, "id").select("id", "spots", words(F.col("text")).alias("words"))
    run_at = lambda place, width: F.array_join(F.slice("words", place + 1, width), " ")
    standing = own.select("id", "words", F.filter("spots", lambda s: run_at(s["place"], s["width"]) == s["run"]).alias("spots"))
    met = (standing.select("id", "words", "spots", F.explode(F.array_distinct("spots.key")).alias("key")).join(broadcast_if_small(items), "key")
           .withColumn("places", F.transform(F.filter("spots", lambda s: s["key"] == F.col("key")), lambda s: s["place"])))

    reach = F.col("n_words") - F.col("width")
    around = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(F.greatest(p - reach, F.lit(0)), F.least(p + reach, F.size("words") - F.col("width"))))))
    held = F.filter(F.transform(around, lambda p: F.struct(p.alias("place"), run_at(p, F.col("width")).alias("run"))),
                    lambda h: F.array_contains("runs", h["run"]))
    starts = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p - reach, p))))
    laid = bound(held, lambda hits: F.filter(starts, lambda start: F.aggregate(hits, F.lit(0), lambda total, h: total + F.when(
        h["place"].between(start, start + reach), F.length(h["run"])).otherwise(0)) >= similarity * F.col("weight")))
    windows = met.select("id", "item", "n_words", "runs", F.explode(F.transform(laid, lambda start: F.struct(
        F.greatest(start, F.lit(0)).alias("start"),
        F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("n_words") + F.least(start, F.lit(0))).alias("words")))).alias("w"))
    a, b = shingles(F.col("w.words")), F.col("runs")
    compared = windows.select("id", "item", "w.start", "n_words", (F.size("w.words") == F.col("n_words")).alias("full"), (weight(F.array_intersect(a, b)) / weight(F.array_union(a, b))).alias("similarity"))
    best = F.max_by(F.struct("start", "n_words", "similarity"), F.struct("full", "similarity", -F.col("start")))
    return (compared.where(F.col("similarity") >= similarity).groupBy("id", "item").agg(best.alias("best"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), F.col("best.start").alias("start_word"),
                    F.col("best.n_words").alias("n_words"), F.col("best.similarity").alias("similarity")))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and where it stands."""
    return benchmark_passages(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
