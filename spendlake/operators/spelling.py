"""Dimension values that differ only by case or a typing slip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.cleaning import strip_ws
from spendlake.llm.common import checkpointed

#: Characters that allow one edit, and the most edits allowed.
CHARACTERS_PER_EDIT, MOST_EDITS = 5, 2


def _edits_allowed(length: Column) -> Column:
    return F.least(F.lit(MOST_EDITS), F.floor(length / CHARACTERS_PER_EDIT).cast("int"))


def _part(text: Column, shift: Column | int) -> Column:
    """The ``part``-th of ``edits`` + 1 even parts of a text of ``length`` characters, or what stands ``shift`` characters on."""
    begin, end = (F.floor((F.col("part") + k) * F.col("length") / (F.col("edits") + 1)).cast("int") for k in (0, 1))
    return F.when(begin + shift >= 0, F.substring(text, begin + shift + 1, end - begin))


def similar_texts(texts: DataFrame) -> DataFrame:
    """Pairs of different ``text`` within the edits that the shorter allows, both ways round: ``key``, ``text``, ``other``, ``edits``.

    Only texts with the same ``key`` are compared.  A text cut into one part more than the edits allowed keeps a part
    whole in every similar text, moved by no more than the edits, so texts meet by an equal part instead of all with all.
    """
    sized = texts.select("key", "text", F.length("text").alias("size"))
    kept = (sized.withColumn("length", F.col("size")).withColumn("edits", _edits_allowed(F.col("length"))).where("edits > 0")
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("edits")))).select("key", "length", "part", _part(F.col("text"), 0).alias("piece"), F.col("text").alias("other")))
    sought = (sized.withColumn("length", F.explode(F.sequence(F.col("size") - MOST_EDITS, F.col("size")))).withColumn("edits", _edits_allowed(F.col("length")))
              .where((F.col("edits") > 0) & (F.col("size") - F.col("length") <= F.col("edits")))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("edits")))).withColumn("shift", F.explode(F.sequence(-F.col("edits"), F.col("edits"))))
              .select("key", "length", "part", "edits", _part(F.col("text"), F.col("shift")).alias("piece"), "text").distinct())
    met = sought.join(kept, ["key", "length", "part", "piece"]).where(F.col("text") != F.col("other")).select("key", "text", "other", "edits").distinct()
    near = met.withColumn("changes", F.levenshtein("text", "other")).where(F.col("changes") <= F.col("edits")).select("key", "text", "other", F.col("changes").alias("edits"))
    return near.unionByName(near.select("key", F.col("other").alias("text"), F.col("text").alias("other"), "edits")).distinct()


def spelling_variants(values: DataFrame) -> DataFrame:
    """A better spelling for each value of ``values`` (``dimension``, ``value``, ``rows``) that has one.

    Two values of a dimension are variants if they have the same digits in order and, in lower case and without
    surrounding white space, differ by at most one edit per five characters of the shorter, two at most.  ``suggested``
    is the variant with the most rows, of equals the smallest text, if it comes before the value itself in that order;
    ``edits`` tells how far apart they are.  NULL and blank values take no part.
    """
    text = F.lower(strip_ws("value"))
    # Used three times below: counting the values reads every row, so it is done once.
    values = checkpointed(values).select("dimension", "value", "rows", text.alias("text")).where(F.col("text") != "")
    values = values.withColumn("key", F.concat("dimension", F.lit(":"), F.regexp_replace("text", "[^0-9]", "")))
    best = values.groupBy("key", "text").agg(F.min(F.struct((-F.col("rows")).alias("order"), "value")).alias("best"))
    near = similar_texts(best.select("key", "text"))
    known = best.select("key", F.col("text").alias("other"), "best")
    choices = near.join(known, ["key", "other"]).select("key", "text", "best", "edits").unionByName(best.withColumn("edits", F.lit(0)))
    chosen = choices.groupBy("key", "text").agg(F.min(F.struct("best.order", "best.value", "edits")).alias("best"))
    return (values.join(chosen, ["key", "text"]).where(F.col("value") != F.col("best.value"))
            .select("dimension", "value", F.col("best.value").alias("suggested"), "rows", "best.edits"))
