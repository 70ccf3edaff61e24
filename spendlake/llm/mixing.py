"""Mixing documents to target weights per domain, with column expressions only.

A classifier learned from a labelled table gives every document a share in
each domain.  Projected gradient descent then finds a nonnegative rate for each
document, so that the expected tokens of every domain come closest to their
targets.  One pass over the documents gives a step's domain totals; only these
few numbers leave the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.common import checkpointed, sampled_ids

#: Labelled documents per domain, and features, that the classifier is fitted to.
TRAINING_DOCUMENTS = 3000
FEATURES = 20_000

#: Standard deviations from its expected count from which a feature tells something.
SIGNIFICANT = 5.0

#: Least log of a telling feature's ratio; common words differ a little between any two sets of texts.
LEAST_LOG = 0.7

#: A feature counts only if it tells this much for or against some domain.
TELLING_LOG = 1.8

#: Shares of all tokens aimed at when mixing by quality.
QUALITY_TARGETS = {"clean": 0.97, "low quality": 0.02, "toxic": 0.01}


def features(text: Column) -> Column:
    """Distinct features of a text: the beginnings of its words, and the ends of tokens that close with a symbol."""
    return F.array_distinct(F.transform(F.split(F.lower(text), r"\s+"), lambda t: F.when(
        F.right(t, F.lit(1)) < "0", F.right(t, F.lit(2))).otherwise(F.left(t, F.lit(5)))))


def domain_evidence(documents: DataFrame, labels: DataFrame, domains: list[str], per_domain: int = TRAINING_DOCUMENTS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame | None:
    """What features tell for and against each domain: ``feature`` and an array of logs in the order of ``domains``."""
    picked = sampled_ids(labels.where(F.col("label").isin(domains)), per_domain)
    if picked is None:
        return None
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(picked, "id")
    counts = checkpointed(texts.select("label", F.explode(features(F.col("text"))).alias("feature"))
                          .groupBy("feature").pivot("label", domains).count().na.fill(0))
    totals = counts.agg(*(F.sum(f"`{d}`").alias(d) for d in domains)).first()
    everything, seen = float(sum(x or 0 for x in totals)) or 1.0, sum((F.col(f"`{d}`") for d in domains), F.lit(0))

    def told(domain: str) -> Column:
        """Log of how much more common the feature is in the domain than overall; 0 if that may be chance."""
        expected = seen * ((totals[domain] or 0) / everything)
        beyond = F.abs(F.col(f"`{domain}`") - expected) / F.sqrt(F.greatest(expected, F.lit(0.2)))
        log = F.log((F.col(f"`{domain}`") + 0.5) / (expected + 0.5))
        return F.when((beyond >= SIGNIFICANT) & (F.abs(log) >= LEAST_LOG), log).otherwise(0.0)

    counts = counts.select("feature", seen.alias("seen"), F.array(*map(told, domains)).alias("evidence"))
    most = F.array_max(F.transform("evidence", F.abs))
    telling = (counts.where((F.col("seen") >= 3) & (most >= TELLING_LOG)).orderBy(F.desc(most * F.sqrt("seen")), "feature")
               .limit(FEATURES).select("feature", "evidence"))
    # What it tells that a text has none of these features goes to every text, as the evidence of a feature called null.
    marked = {r["label"]: r["n"] for r in texts.select("id", "label", F.explode(features(F.col("text"))).alias("feature"))
              .join(F.broadcast(telling), "feature").groupBy("label").agg(F.count_distinct("id").alias("n")).collect()}
    size = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    plain = [F.log(F.lit((size.get(d, 0) - marked.get(d, 0) + 0.5) / (size.get(d, 0) + 1.0))) for d in domains]
    none = counts.sparkSession.range(1).select(F.lit(None).cast("string").alias("feature"), F.array(*plain).alias("evidence"))
    return F.broadcast(telling.unionByName(none))


def domain_shares(documents: DataFrame, labels: DataFrame, domains: list[str], per_domain: int = TRAINING_DOCUMENTS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's tokens and its probabilities for ``domains``: ``id``, ``tokens``, ``shares``.

    Naive Bayes on the features present; domains count by their frequency among the labels.  Without labels all
    domains are equally likely.
    """
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    prior = F.array(*(F.log(F.lit(counts.get(d, 0) + 1.0)) for d in domains))
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    tokens = F.when(F.trim("text") == "", 0).otherwise(F.size(F.split(F.trim("text"), r"\s+"))).cast("long")
    evidence = domain_evidence(documents, labels, domains, per_domain, id_col, text_col)
    zeros = F.array(*[F.lit(0.0)] * len(domains))
    if evidence is None:
        scored = rows.select("id", tokens.alias("tokens"), zeros.alias("total"))
    else:
        sums = [F.coalesce(F.sum(F.col("evidence")[k]), F.lit(0.0)) for k in range(len(domains))]
        listed = rows.select("id", tokens.alias("tokens"), F.xxhash64("text").alias("version"), 
                             F.concat(features(F.col("text")), F.array(F.lit(None).cast("string"))).alias("features"))
        scored = (listed.select("id", "tokens", "version", F.explode("features").alias("feature"))
                  .join(evidence.withColumnRenamed("feature", "known"), F.col("feature").eqNullSafe(F.col("known"))).groupBy("id", "tokens", "version").agg(F.array(*sums).alias("total")))
    logs = F.zip_with("total", prior, lambda a, b: a + b)
    powers = scored.select("id", "tokens", logs.alias("logs")).select(
        "id", "tokens", F.transform("logs", lambda x: F.exp(x - F.array_max("logs"))).alias("powers"))
    total = F.aggregate("powers", F.lit(0.0), lambda a, b: a + b)
    return powers.select("id", "tokens", F.transform("powers", lambda x: x / total).alias("shares"))


def mix_to_targets(documents: DataFrame, labels: DataFrame, targets: dict[str, float], steps: int = 12, tolerance: float = 2e-3,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rates that bring the domains' expected tokens to ``targets``: the id, ``tokens``, ``shares``, ``rate`` and ``copies``.

    ``labels`` has ``id`` and ``label``, the domain; ``targets`` the wanted share of all tokens for each domain.  The
    rates minimise the squared distance from the targets, from a start of 1 for all.  Distances are weighted by the
    inverse of the domains' overlap, with which a gradient step of length 1 would be the last but for rates held at 0.
    A domain that no document belongs to stays below its target.  ``copies`` rounds the rate up or down by the id's
    hash, so that it is right on average.  Null and empty texts have no tokens, and a rate like any other.  Rows
    repeated with the same id and text give one row.
    """
    domains = sorted(targets)
    shares = checkpointed(domain_shares(documents, labels, domains, id_col=id_col, text_col=text_col))
    wanted = [targets[d] / sum(targets.values()) for d in domains]
    taken: list[list[float]] = []

    def rate() -> Column:
        if not taken:
            return F.lit(1.0)
        path = F.array(*(F.array(*map(F.lit, step)) for step in taken))
        return F.aggregate(path, F.lit(1.0), lambda r, step: F.greatest(F.lit(0.0), r - F.aggregate(
            F.zip_with("shares", step, lambda p, g: p * g), F.lit(0.0), lambda a, b: a + b)))

    n = range(len(domains))
    pairs = [F.sum(F.col("tokens") * F.col("shares")[a] * F.col("shares")[b]) for a in n for b in n]
    tokens, *overlap = shares.agg(F.sum("tokens"), *pairs).first()
    for _ in range(steps if tokens else 0):
        weight = F.col("tokens") * F.col("rate")
        have = shares.withColumn("rate", rate()).agg(*(F.sum(weight * F.col("shares")[k]) for k in n)).first()
        apart = np.array(have) / tokens - wanted
        if np.abs(apart).max() < tolerance:
            break
        taken.append((np.linalg.pinv(np.reshape(overlap, (len(n), len(n))) / tokens, rcond=1e-6) @ apart).tolist())
    chance = F.pmod(F.xxhash64("id", F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    return (shares.withColumn("rate", rate())
            .select(F.col("id").alias(id_col), "tokens", F.map_from_arrays(F.array(*map(F.lit, domains)), "shares").alias("shares"), "rate",
                    F.floor(F.col("rate") + chance).cast("int").alias("copies")))


def quality_labels(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: toxic, low quality or clean."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low quality").when(F.col("quality") == 1, "clean")
    return labels.select(F.col("doc_id").alias("id"), domain.alias("label")).where("label is not null")


def documents_mixed_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How often to take each document so that nearly all tokens are clean prose."""
    labels = quality_labels(spark.read.parquet(f"{folder}/labels.parquet"))
    return mix_to_targets(spark.read.parquet(f"{folder}/documents.parquet"), labels, QUALITY_TARGETS)
