"""Approximate nearest neighbours by inner product, over a neighbour graph.

The graph is built by NN-descent: in every round a join brings together the
neighbours of each vector, and pairs of them that are closer than what they
have become neighbours.  Vectors are dealt by length over shards of bounded size, each
with a graph of its own; a query is searched greedily in all of them.
"""

from __future__ import annotations

import sys


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.llm.common import checkpointed, joined_to_classes

#: Vectors of one shard, and queries searched in it by one task.
SHARD_VECTORS = 16_000
TASK_QUERIES = 20_000

#: Neighbours of a vector in the graph, those that take part in a round, and rounds.
DEGREE, SAMPLE, ROUNDS = 24, 12, 4

#: Vectors of a block in which the first neighbours are sought, and divisions into blocks.
BLOCK, DIVISIONS = 128, 4

#: Vectors that a search keeps to go on from.
BEAM = 256


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Distinct vectors with the smallest ids that have them; zero, null and non-finite ones are left out."""
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("id"), vector.alias("vector")).where(F.col("id").isNotNull())
    return rows.where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("vector", lambda x: x != 0))


def _numbers(column: pa.ListArray) -> np.ndarray:
    values = column.flatten().to_numpy()
    return values.reshape(len(column), -1)


def _first_graph(table: pa.Table) -> pa.Table:
    """The nearest neighbours within a small block of vectors."""
    table = table.combine_chunks()
    vectors = _numbers(table.column("code").chunk(0)).astype(np.float32)
    near = vectors @ vectors.T
    np.fill_diagonal(near, -np.inf)
    k = min(DEGREE, len(vectors) - 1)
    best = np.argpartition(-near, k - 1, axis=1)[:, :k] if k > 0 else np.zeros((len(vectors), 0), int)
    owner = np.repeat(np.arange(len(vectors)), k)
    ids = table.column("node")
    return pa.table({"node": ids.take(pa.array(owner)), "other": ids.take(pa.array(best.ravel())), "score": near[owner, best.ravel()].astype(np.float64)})


def _introduce(batches):
    """Pairs among the neighbours of one vector, each member's best few that beat its worst neighbour."""
    for batch in batches:
        members = batch.column(0)
        offsets, flat = np.asarray(members.offsets), members.values
        codes, worst, nodes = _numbers(flat.field("code")).astype(np.float32), flat.field("worst").to_numpy(), flat.field("node").to_numpy()
        one, two, scores = [], [], []
        for a, b in zip(offsets[:-1], offsets[1:]):
            own = codes[a:b]
            near = own @ own.T
            np.fill_diagonal(near, -np.inf)
            best = np.argsort(-near, axis=1)[:, :6]
            i = np.repeat(np.arange(b - a), best.shape[1])
            s = near[i, best.ravel()]
            fits = s > worst[a:b][i]
            one.append(nodes[a + i[fits]])
            two.append(nodes[a + best.ravel()[fits]])
            scores.append(s[fits])
        join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
        yield pa.RecordBatch.from_arrays([pa.array(join(one, np.int64)), pa.array(join(two, np.int64)), pa.array(join(scores, np.float64))], names=["node", "other", "score"])


def neighbour_graph(codes: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Neighbours of every vector within its shard: ``node``, ``other``, ``score``; ``codes`` has node, shard and code."""
    def nearest(edges: DataFrame) -> DataFrame:
        best = Window.partitionBy("node").orderBy(F.desc("score"), "other")
        return checkpointed(edges.dropDuplicates(["node", "other"]).withColumn("place", F.row_number().over(best)).where(F.col("place") <= DEGREE))

    # Blocks lie on one side of a few axes; each division takes other axes, so that blocks overlap and connect.
    largest = codes.groupBy("shard").count().agg(F.max("count")).first()[0] or 1
    axes = max(0, round(np.log2(largest / BLOCK)))
    sides = [F.concat_ws(":", F.lit(d), F.array_join(F.transform(F.slice("code", 1 + d * axes, axes), lambda x: (x > 0).cast("int").cast("string")), ""))
             for d in range(DIVISIONS)]
    blocked = codes.select("node", "code", "shard", F.explode(F.array(*sides)).alias("side"))
    edges = nearest(blocked.groupBy("shard", "side").applyInArrow(_first_graph, "node bigint, other bigint, score double"))
    for step in range(rounds):
        chance = F.xxhash64("node", "other", F.lit(step))
        some = Window.partitionBy("centre").orderBy("chance")
        ahead = edges.select(F.col("node").alias("centre"), F.col("other").alias("node"), chance.alias("chance"))
        back = edges.select(F.col("other").alias("centre"), "node", chance.alias("chance"))
        picked = [x.withColumn("n", F.row_number().over(some)).where(F.col("n") <= SAMPLE).select("centre", "node") for x in (ahead, back)]
        worst = edges.groupBy("node").agg(F.when(F.count("*") >= DEGREE, F.min("score")).otherwise(-1e300).alias("worst"))
        known = codes.join(worst, "node", "left").select("node", "code", F.coalesce("worst", F.lit(-1e300)).alias("worst"))
        met = (picked[0].unionByName(picked[1]).distinct().join(known, "node")
               .groupBy("centre").agg(F.collect_list(F.struct("node", "code", "worst")).alias("members")))
        edges = nearest(edges.select("node", "other", "score").unionByName(met.select("members").mapInArrow(_introduce, "node bigint, other bigint, score double")))
    return edges


def greedy_search(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, k: int, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best rows of ``vectors`` found for each query: places (-1 for none) and inner products.

    ``graph``: neighbours of each row, -1 for none.  From a spread of rows on, the neighbours of the best rows not yet
    looked at are scored, until all rows in the beam have been.
    """
    n, beam = len(vectors), min(max(beam, k), len(vectors))
    start = np.linspace(0, n - 1, beam).astype(np.int64)
    count = len(queries)
    rows = np.arange(count)[:, None]
    places = np.broadcast_to(start, (count, beam)).copy()
    scores = queries @ vectors[start].T
    seen = np.zeros((count, n + 1), dtype=bool)
    seen[:, start] = seen[:, n] = True
    done = np.zeros((count, beam), dtype=bool)
    while not done.all():
        rank = np.where(done, -np.inf, scores)
        pick = np.argpartition(-rank, min(4, beam) - 1, axis=1)[:, :4]
        fresh = ~done[rows, pick]
        done[rows, pick] = True
        near = np.where(fresh[:, :, None], graph[places[rows, pick]], -1).reshape(count, -1)
        near[near < 0] = n
        near.sort(axis=1)
        new = ~seen[rows, near]
        new[:, 1:] &= near[:, 1:] != near[:, :-1]
        near[~new] = n
        seen[rows, near] = True
        found = np.where(new, np.einsum("qkd,qd->qk", vectors[np.minimum(near, n - 1)], queries, optimize=False), -np.inf)
        scores, places, done = np.hstack((scores, found)), np.hstack((places, near)), np.hstack((done, ~new))
        best = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
        scores, places, done = scores[rows, best], places[rows, best], done[rows, best]
    best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return places[rows, best], scores[rows, best]


def _search(k: int):
    def search(key, shard: pa.Table, queries: pa.Table) -> pa.Table:
        shard, queries = shard.combine_chunks(), queries.combine_chunks()
        query, node, score = [], [], []
        if shard.num_rows and queries.num_rows:
            exact, asked = _numbers(shard.column("vector").chunk(0)), _numbers(queries.column("vector").chunk(0))
            nodes = shard.column("node").to_numpy()
            order = np.argsort(nodes)
            links = shard.column("others").chunk(0)
            sizes, flat = np.diff(np.asarray(links.offsets)), links.flatten().to_numpy()
            graph = np.full((len(nodes), max(1, sizes.max(initial=0))), -1)
            graph[np.repeat(np.arange(len(nodes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = order[np.searchsorted(nodes, flat, sorter=order)]
            # The search only compares, so both sides may be scaled to what single precision holds.
            single = (exact / np.abs(exact).max()).astype(np.float32)
            for at in range(0, len(asked), 256):
                part = asked[at:at + 256]
                places, _ = greedy_search(single, graph, (part / np.abs(part).max(axis=1, keepdims=True)).astype(np.float32), k)
                score.append(np.einsum("qkd,qd->qk", exact[places], part).ravel())
                node.append(nodes[places].ravel())
                query.append(np.repeat(queries.column("query").to_numpy()[at:at + 256], places.shape[1]))
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        return pa.table({"query": join(query, np.int64), "node": join(node, np.int64), "score": join(score, np.float64)})
    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product found for each query, but the query itself.

    ``queries`` has the same columns.  Gives ``query_id``, ``rank`` from 1, the id and ``score``, exact on the original
    vectors; of equal scores the smaller id comes first.  Equal vectors are one node of the graph, so copies crowd
    nothing out.  Vectors that are null, zero or hold null or non-finite numbers take no part; vectors are compared with
    queries of their own length.  Rows repeated with the same id and vector are one row.
    """
    rows = _usable(vectors, id_col, vector_col).withColumn("digest", F.md5(F.array_join("vector", ",")))
    by_id = Window.partitionBy("digest").orderBy("id")
    members = checkpointed(rows.select("digest", "id").distinct().withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1))
    firsts = members.where("n = 1").select("id", "digest")
    distinct = rows.join(firsts, ["id", "digest"]).select(F.col("id").cast("bigint").alias("node"), "vector", "digest").dropDuplicates(["digest"])
    # Divided by the greatest number first, so that no square is out of range.
    top = F.array_max(F.transform("vector", F.abs))
    parts = F.aggregate("vector", F.lit(0.0), lambda total, x: total + (x / F.col("top")) * (x / F.col("top")))
    distinct = distinct.withColumn("top", top).withColumn("length", F.least(F.lit(sys.float_info.max), F.col("top") * F.sqrt(parts)))
    # Vectors of one kind differ in length by a factor of two at most: far longer ones would leave no room for the others.
    distinct = checkpointed(distinct.withColumn("kind", F.concat_ws(":", F.size("vector"), F.round(F.log2("length")).cast("int"))))
    kinds = checkpointed(distinct.groupBy("kind").agg(F.count("*").alias("vectors"), F.max("length").alias("longest"), F.first(F.size("vector")).alias("numbers"))
                         .withColumn("shards", F.ceil(F.col("vectors") / SHARD_VECTORS).cast("int")))
    distinct = joined_to_classes(distinct, kinds, "kind", "vectors").withColumn("shard", F.concat_ws(":", "kind", F.pmod(F.xxhash64("node"), F.col("shards"))))
    # One more number makes all vectors of a kind equally long, so that near vectors have near inner products with any query.
    share = F.col("length") / F.col("longest")
    rest = F.sqrt(F.greatest(F.lit(0.0), 1 - share * share))
    code = F.transform(F.concat(F.transform("vector", lambda x: x / F.col("longest")), F.array(rest)), lambda x: F.round(x * 127 * 2).cast("smallint"))
    codes = checkpointed(distinct.select("node", "shard", code.alias("code")))
    edges = neighbour_graph(codes)
    both = edges.select("node", "other", "score").unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other"), "score")).distinct()
    near = Window.partitionBy("node").orderBy(F.desc("score"), "other")
    links = both.withColumn("n", F.row_number().over(near)).where(F.col("n") <= 2 * DEGREE).groupBy("node").agg(F.collect_list("other").alias("others"))
    graph = distinct.join(links, "node", "left").select("shard", "node", "vector", F.coalesce("others", F.array().cast("array<bigint>")).alias("others"))

    asked = _usable(queries, id_col, vector_col).select("id", F.md5(F.array_join("vector", ",")).alias("digest"), "vector").distinct()
    pieces = max(1, -(-asked.count() // TASK_QUERIES))
    places = kinds.groupBy("numbers").agg(F.flatten(F.collect_list(F.transform(F.sequence(F.lit(0), F.col("shards") - 1), lambda n: F.concat_ws(":", "kind", n)))).alias("shards"))
    spread = (asked.withColumn("numbers", F.size("vector")).join(F.broadcast(places), "numbers")
              .select(F.col("id").cast("bigint").alias("query"), "vector", F.pmod(F.xxhash64("id"), F.lit(pieces)).alias("piece"), F.explode("shards").alias("shard")))
    placed = graph.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1)).cast("array<bigint>")))
    found = placed.groupBy("shard", "piece").cogroup(spread.groupBy("shard", "piece")).applyInArrow(_search(k + 1), "query bigint, node bigint, score double")

    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    classes = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).drop("n")
    copies = members.join(firsts.select(F.col("id").alias("node"), "digest"), "digest").select("node", "id")
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (classes.join(copies, "node").where(F.col("id") != F.col("query")).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score"))


def neighbours_of_every_twentieth_vector(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of each vector whose id is divisible by twenty."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
