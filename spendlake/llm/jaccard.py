"""Exact similarity join of documents on word shingles, by T-occurrence search.

Documents are compared only within neighbourhoods: sets that reach the
similarity must share one of their rarest shingles, so documents connected by
such shingles form a neighbourhood and no link leaves it.  Inside one, each
document's inverted lists are searched for documents that occur often enough:
short lists are merged, long ones only probed for what the merge found
(DivideSkip).
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.common import broadcast_if_small, checkpointed, in_blocks, slices
from spendlake.llm.components import connected_components
from spendlake.llm.shingles import rows_with_shared_key, shingle_sets

#: Documents of a neighbourhood that one task holds at a time, twice; a larger one is searched block against block.
BLOCK_DOCUMENTS = 4000


def _spare(n, percent: int):
    """How many of a set's ``n`` shingles a document at ``percent`` similarity may lack."""
    return n - (n * percent + 99) // 100


def _sketch(width: int, percent: int):
    """Set size, digest and smallest hashes of each text: enough to see whether it can have a partner at all."""
    def sketch(batches):
        for batch in slices(batches):
            sizes, digests, firsts = [], [], []
            for _, block in in_blocks(t or b"" for t in batch.column(1).to_pylist()):
                for own in shingle_sets(block, width):
                    n = len(own)
                    sizes.append(n)
                    digests.append(hashlib.md5(own.tobytes(), usedforsecurity=False).digest() if n else None)
                    firsts.append(own[:_spare(n, percent) + max(1, n // 10)])
            offsets = np.cumsum([0] + [len(f) for f in firsts], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(firsts) if firsts else np.zeros(0, np.int64)))],
                names=["id", "n_shingles", "digest", "firsts"])
    return sketch


def _sets(width: int):
    """The whole set of each text, and how many rows it stands for: none, if the text is not the one its id was picked for."""
    def full(batches):
        for batch in slices(batches):
            sets = [s for _, block in in_blocks(batch.column(1).to_pylist()) for s in shingle_sets(block, width)]
            digests = [hashlib.md5(s.tobytes(), usedforsecurity=False).digest() for s in sets]
            copies = [n if own == wanted else 0 for own, wanted, n in zip(digests, batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            offsets = np.cumsum([0] + [len(s) for s in sets], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()), pa.array(copies, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets) if sets else np.zeros(0, np.int64)))],
                names=["id", "digest", "copies", "shingles"])
    return full


def similar_sets(sets: list[np.ndarray], own_block: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sorted sets that reach ``percent`` Jaccard similarity, as many as connect what is connected."""
    return counted_links(sets, own_block, percent, np.ones(len(sets), np.int64))[0]


def counted_links(sets: list[np.ndarray], own_block: np.ndarray, percent: int, copies: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray]:
    """The links of :func:`similar_sets`, and for each set the ``copies`` of all sets that reach the similarity with it.

    T-occurrence search: a set's partner must occur in at least T of the inverted lists of its shingles.  The longest
    lists are left out of the merge, which then asks for that many occurrences less, and are probed by binary search.
    ``own_block``: with two blocks, only sets of different blocks are compared; else every two sets.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    values = np.concatenate([sets[i] for i in order])
    places = np.repeat(np.arange(len(order)), sizes)
    by_value = np.argsort(values, kind="stable")
    places = places[by_value]
    _, inverse, lengths = np.unique(values, return_inverse=True, return_counts=True)
    begins = np.cumsum(lengths) - lengths
    mine = np.split(inverse, np.cumsum(sizes)[:-1])
    two = len(np.unique(own_block)) > 1
    block = own_block[order]
    copies = copies[order]
    counts = np.zeros(len(order), np.int64)
    top = list(range(len(order)))

    def root(x: int) -> int:
        while top[x] != x:
            top[x] = x = top[top[x]]
        return x

    links = []
    for at in range(1, len(order)):
        n = int(sizes[at])
        lists = mine[at]
        lists = lists[lengths[lists] > 1]
        needed = -(-n * percent // 100)                      # sets before this one are no larger
        if len(lists) < needed:
            continue
        lists = lists[np.argsort(lengths[lists], kind="stable")]
        longest = int(lengths[lists[-1]])
        n_long = min(needed - 1, int(needed / (np.log2(longest) + 1)))
        short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
        merged = np.concatenate([places[begins[x]:begins[x] + lengths[x]] for x in short])
        found = np.bincount(merged[merged < at], minlength=1)
        near = np.flatnonzero(found >= needed - n_long)
        near = near[sizes[near] >= needed]
        if two:
            near = near[block[near] != block[at]]
        if not len(near):
            continue
        both = found[near]
        for x in long:
            members = places[begins[x]:begins[x] + lengths[x]]
            spot = np.searchsorted(members, near)
            both += members[np.minimum(spot, len(members) - 1)] == near
        near = near[100 * both >= percent * (n + sizes[near] - both)]
        counts[at] += copies[near].sum()
        counts[near] += copies[at]
        for other in near.tolist():
            a, b = root(at), root(other)
            if a != b:
                top[a] = b
                links.append((int(order[at]), int(order[other])))
    return links, counts[np.argsort(order)]


def _links(percent: int):
    """Links between ids (``a``, ``b``), and rows with a set's ``digest`` and the ``n_links`` found for it in this block or pair of blocks."""
    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        flat = table.column("shingles").combine_chunks()
        sets = np.split(flat.values.to_numpy()[flat.offsets[0].as_py():], np.asarray(flat.offsets)[1:-1] - flat.offsets[0].as_py())
        own_block, copies, digests = table.column("own_block").to_numpy(), table.column("copies").to_numpy().copy(), table.column("digest")
        seen = set()
        for at, digest in enumerate(digests.to_pylist()):
            if copies[at] and digest in seen:                # a repeated row
                copies[at] = 0
            elif copies[at]:
                seen.add(digest)
        apart = table.column("first")[0] != table.column("second")[0]
        pairs, counts = [], np.zeros(len(sets), np.int64)
        if len(np.unique(own_block)) == 2 if apart else len(sets) > 1:
            pairs, counts = counted_links(sets, own_block, percent, copies)
        ids = table.column("id")
        counted = np.flatnonzero((copies > 0) & (counts > 0))
        ends = [pa.concat_arrays([ids.take(pa.array([p[i] for p in pairs], pa.int64())).combine_chunks(), pa.nulls(len(counted), ids.type)]) for i in (0, 1)]
        return pa.table({"a": ends[0], "b": ends[1],
                         "digest": pa.concat_arrays([pa.nulls(len(pairs), digests.type), digests.take(pa.array(counted)).combine_chunks()]),
                         "n_links": pa.concat_arrays([pa.nulls(len(pairs), pa.int64()), pa.array(counts[counted])])})
    return search


def _neighbourhoods(classes: DataFrame, percent: int) -> DataFrame:
    """Each distinct set that shares one of its rarest shingles, with the smallest id of its neighbourhood."""
    postings = classes.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = postings.groupBy("shingle").agg(F.count("*").alias("documents"))
    spare = F.col("n") - F.ceil(F.col("n") * percent / 100).cast("int") + 1
    rarest = (postings.join(counts, "shingle").groupBy("id", "n")
              .agg(F.slice(F.array_sort(F.collect_set(F.struct("documents", "shingle"))), F.lit(1), spare.cast("int")).alias("rarest"))
              .select("id", F.explode("rarest").alias("r")).where(F.col("r.documents") > 1)
              .select("id", F.col("r.shingle").alias("shingle")))
    rarest = checkpointed(rarest)
    hubs = rarest.groupBy("shingle").agg(F.min("id").alias("b"))
    return connected_components(rarest.join(hubs, "shingle").select(F.col("id").alias("a"), "b"))


def similar_document_groups(documents: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """Groups of documents connected by similarity: the id, ``n_shingles``, ``component_id`` and ``n_links``.

    A document's set holds its distinct runs of ``width`` words (its whole word sequence, if shorter).  Two documents
    link when 100 * shared >= ``percent`` * all of their shingles; the component is the smallest id reachable.  A
    text that is null or has no word has an empty set and is its own component, as is a row with a null id.  Rows
    that share an id count as linked.  ``n_links`` counts the other rows whose text links with the row's own, exact
    copies among them; rows with an empty set or a null id have none.  The result has one row for each row of ``documents``.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    sketches = checkpointed(rows.mapInArrow(_sketch(width, percent), f"id {kind}, n_shingles bigint, digest binary, firsts array<bigint>"))

    # A partner shares most of the smallest hashes too; documents that share few with anyone are done.
    postings = sketches.where(F.col("id").isNotNull()).select(F.explode("firsts").alias("shingle"), "id", "n_shingles")
    in_order = postings.repartitionByRange("shingle", "id").sortWithinPartitions("shingle", "id")
    shared = in_order.mapInArrow(rows_with_shared_key, f"id {kind}, n_shingles bigint").groupBy("id", "n_shingles").count()
    least = F.greatest(F.lit(1), F.floor(F.floor(F.col("n_shingles") * percent / 100) / 10))
    possible = shared.where(F.col("count") >= least).select("id")

    copies = sketches.where(F.col("id").isNotNull()).groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    searched = checkpointed(copies.where(F.col("digest").isNotNull()).join(possible, "id", "left_semi").select("id", "digest", "copies"))
    texts = rows.join(broadcast_if_small(searched), "id")
    classes = checkpointed(texts.mapInArrow(_sets(width), f"id {kind}, digest binary, copies bigint, shingles array<bigint>"))

    near = checkpointed(_neighbourhoods(classes, percent))
    sizes = near.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    placed = (near.join(sizes, "component").withColumn("own_block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    work = (classes.join(placed, F.col("id") == F.col("node"))
            .select("component", F.least("own_block", "other").alias("first"), F.greatest("own_block", "other").alias("second"), "own_block", "id", "digest", "copies", "shingles"))
    found = checkpointed(work.groupBy("component", "first", "second").applyInArrow(_links(percent), f"a {kind}, b {kind}, digest binary, n_links bigint"))
    linked = connected_components(found.where("digest is null").select("a", "b"))
    counts = found.where("digest is not null").groupBy("digest").agg(F.sum("n_links").alias("others"))

    members = (copies.where(F.col("digest").isNotNull()).join(linked, F.col("id") == F.col("node"), "left").join(counts, "digest", "left")
               .select("digest", F.coalesce("component", "id").alias("class_component"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("class_links")))
    return (sketches.drop("firsts").join(members, "digest", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("class_component", "id")).alias("component_id"),
                    F.when(F.col("id").isNotNull(), F.coalesce("class_links", F.lit(0))).otherwise(0).alias("n_links")))


def groups_of_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by an 85 per cent overlap of their four-word shingles."""
    return similar_document_groups(spark.read.parquet(f"{folder}/documents.parquet"), width=4, percent=85)
