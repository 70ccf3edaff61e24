"""Near copies of documents by 64-bit fingerprints (SimHash).

Fingerprints are split into blocks of bits.  Two that differ in few bits agree
in all blocks but a few, so they meet under a key made of the blocks they
share; there the Hamming distance is verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.common import checkpointed, joined_to_classes, slices
from spendlake.llm.components import connected_components

#: Shingles whose bits are counted at a time, so that a long text needs no more memory.
COUNTED_AT_ONCE = 50_000

#: Fingerprints under one key up to which every two are compared; more are compared by the values one flipped bit away.
COMPARED_ALL = 64


def simhash(text: str | None, width: int = 3) -> int:
    """The text's fingerprint: each bit that over half of its shingles' hashes have.

    Shingles are runs of ``width`` words (A-Z in lower case, split at ASCII white space), repeats included; fewer words
    make one shingle.  Without words the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:max(1, len(words) - width + 1)].tolist()
    ends = ends[min(width, len(words)) - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), COUNTED_AT_ONCE):
        hashes = [xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts[at:at + COUNTED_AT_ONCE], ends[at:at + COUNTED_AT_ONCE])]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes())


def _fingerprints(width: int):
    def each(batches):
        for batch in slices(batches):
            found = np.array([simhash(t.as_py(), width) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fingerprint"])
    return each


def _block_masks(radius: int, blocks: int) -> list[int]:
    """Masks of the blocks that two fingerprints within ``radius`` may share: all but ``radius`` of them, in every choice."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    block = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(block, blocks - radius)]


def close_pairs(groups: list[np.ndarray], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of distinct values within ``radius`` bits in each group, as many as connect what is connected.

    Small groups are compared value by value, all groups at once.  In a large one, values near each other are found by
    what they become when up to half the radius of their bits is flipped: two within the radius have such a value in
    common.  The work then grows with the group, not with its square.
    """
    small = [g for g in groups if len(g) <= COMPARED_ALL or radius != 2]
    pairs = [(np.zeros(0, np.uint64),) * 2]
    if small:
        values = np.concatenate(small)
        group = np.repeat(np.arange(len(small)), [len(g) for g in small])
        for step in range(1, max(map(len, small))):
            near = (group[step:] == group[:-step]) & (np.bitwise_count(values[step:] ^ values[:-step]) <= radius)
            pairs.append((values[step:][near], values[:-step][near]))
    for g in groups:
        if len(g) > COMPARED_ALL and radius == 2:
            differ = int(np.bitwise_or.reduce(g ^ g[0]))
            flips = np.array([0] + [1 << b for b in range(64) if differ >> b & 1], np.uint64)
            flipped = (g[:, None] ^ flips).ravel()
            order = np.argsort(flipped, kind="stable")
            value, flipped = np.repeat(g, len(flips))[order], flipped[order]
            first = np.flatnonzero(np.concatenate(([True], flipped[1:] != flipped[:-1])))
            hub = np.repeat(value[first], np.diff(np.append(first, len(value))))
            near = (value != hub) & (np.bitwise_count(value ^ hub) <= radius)
            pairs.append((value[near], hub[near]))
    return tuple(np.concatenate(side) for side in zip(*pairs))


def _verified(radius: int):
    def each(batches):
        for batch in batches:
            lists = batch.column(0)
            flat = lists.flatten().to_numpy().view(np.uint64)
            groups = np.split(flat, np.cumsum(lists.value_lengths().to_numpy())[:-1])
            a, b = close_pairs(groups, radius) if len(flat) else (flat, flat)
            both = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)], axis=1), axis=0).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])
    return each


def fingerprint_links(fingerprints: DataFrame, radius: int = 2, blocks: int = 6) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct values of ``fingerprint`` within ``radius`` differing bits.

    Values that share all but ``radius`` of their ``blocks`` meet under one key.  They can differ in the other blocks
    alone, so with the defaults no key can have more than 2^22 values, 32 MB, however large the table.
    """
    masks = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in _block_masks(radius, blocks)))
    keyed = fingerprints.select("fingerprint", F.posexplode(masks).alias("choice", "mask"))
    met = (keyed.groupBy(F.xxhash64("choice", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key"))
           .agg(F.collect_list("fingerprint").alias("values")).where(F.size("values") > 1))
    return met.select("values").mapInArrow(_verified(radius), "a bigint, b bigint")


def fingerprint_groups(documents: DataFrame, width: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's ``fingerprint`` (see :func:`simhash`) and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked; the component is the smallest id
    reachable by links.  Texts that are null or have no word share the fingerprint 0 and are linked by it.  Each row
    gives one row, repeated ones too; rows with a null id take part and get the smallest id of their component, null if
    it has none.  An empty table gives an empty result.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    rows = checkpointed(texts.mapInArrow(_fingerprints(width), f"id {kind}, fingerprint bigint"))
    classes = checkpointed(rows.groupBy("fingerprint").agg(F.min("id").alias("least"), F.count("*").alias("copies")))
    linked = checkpointed(connected_components(fingerprint_links(classes, radius)))
    members = linked.join(classes, F.col("node") == F.col("fingerprint")).select("fingerprint", "component", "least", "copies")
    least = members.groupBy("component").agg(F.min("least").alias("component_id"))
    grouped = (members.join(least, "component").select("fingerprint", "component_id", "copies")
               .unionByName(classes.where("copies > 1").join(linked, F.col("node") == F.col("fingerprint"), "left_anti")
                            .select("fingerprint", F.col("least").alias("component_id"), "copies")))
    return (joined_to_classes(rows, checkpointed(grouped), "fingerprint", "copies")
            .select(F.col("id").alias(id_col), "fingerprint", F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")))


def groups_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal, and the group of documents within two bits of each other."""
    groups = fingerprint_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
