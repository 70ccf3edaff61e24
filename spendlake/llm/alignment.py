"""Alignment of two tokenizers' tokens over whole texts.

Tokens of both are laid over the text's bytes, where each byte at which a token
ends is marked.  Links and groups follow from these marks for a whole text at once.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.common import checkpointed, in_blocks, joined_to_classes, slices, stored

#: How a byte-level BPE splits a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space of a length at which the faster library's search for words overflows its stack.
LONG_SPACE = re.compile(r"\s{10000}")


class ByteLevelTokens:
    """A byte-level BPE whose ids follow the order of its merges, from a JSON file; encodes a text with a space put before it."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {t["content"] for t in model["added_tokens"]}
        # Bytes that are printable characters stand for themselves, the others for characters from 256 on, in order.
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in own)}
        ranks = {bytes(byte[c] for c in t): number for t, number in model["model"]["vocab"].items() if t not in special}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.bytes[number] = token
        self.path = path
        self.model = tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._slowly(" " + t) if LONG_SPACE.search(t) else self.model.encode_ordinary(" " + t) for t in texts]

    def _slowly(self, text: str) -> list[int]:
        """The same tokens from the library of the file's format, which has no limit on white space."""
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(self.path)
        model.encode_special_tokens = True
        return model.encode(text, add_special_tokens=False).ids


class PieceTokens:
    """A SentencePiece model that puts a space before each text by itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.bytes = [bytes([int(self.model.id_to_piece(k)[1:-1], 16)]) if self.model.is_byte(k)
                      else self.model.id_to_piece(k).replace("▁", " ").encode() for k in range(self.model.get_piece_size())]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def tokens_of(path: str) -> ByteLevelTokens | PieceTokens:
    return ByteLevelTokens(path) if path.endswith(".json") else PieceTokens(path)


class Aligner:
    """Aligns the tokens of two tokenizers, given the bytes of every token."""

    def __init__(self, bytes_a: list[bytes], bytes_b: list[bytes]):
        self.bytes = bytes_a, bytes_b
        self.lengths = [np.array([len(t) for t in side]) for side in self.bytes]
        # Each id's text after a comma, after the sign that opens a group, and after the one that opens its second side.
        self.ids = max(map(len, self.bytes))
        self.written = [f"{sign}{number}" for sign in ",;|" for number in range(self.ids)]

    def align(self, text: str, a: list[int], b: list[int]) -> tuple[int, int, int, str, np.ndarray, np.ndarray]:
        """Numbers of tokens of both and of groups, the groups, and the linked pairs of ids with how often each is linked."""
        whole = b" " + text.encode()
        if not text or any(b"".join(map(side.__getitem__, ids)) != whole for side, ids in zip(self.bytes, (a, b))):
            return 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        ids_a, ids_b = np.array(a), np.array(b)
        ends_a, ends_b = np.cumsum(self.lengths[0][ids_a]), np.cumsum(self.lengths[1][ids_b])
        marks = np.zeros(len(whole) + 1, np.int8)            # 1 where a token of the first side ends, 2 of the second, 3 of both
        marks[ends_a] = 1
        marks[ends_b] += 2
        ended = marks[marks > 0]
        in_a, in_b = ended & 1, ended >> 1                   # between two ends, one token of each side overlaps the other
        links = ids_a[np.cumsum(in_a, dtype=np.int64) - in_a] << 32 | ids_b[np.cumsum(in_b, dtype=np.int64) - in_b]
        pairs, times = np.unique(links, return_counts=True)

        # A group begins after an end of both.  Its first side's tokens are written before those of the second.
        opens_a, opens_b = (np.append(True, marks[ends[:-1]] == 3) for ends in (ends_a, ends_b))
        before_b, after_a = np.flatnonzero(opens_b), np.append(np.flatnonzero(opens_a)[1:], len(a))
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_b[np.cumsum(opens_a) - 1]] = ids_a + self.ids * opens_a
        order[np.arange(len(b)) + after_a[np.cumsum(opens_b) - 1]] = ids_b + 2 * self.ids * opens_b
        groups = "".join(map(self.written.__getitem__, order.tolist()))[1:]
        return len(a), len(b), len(before_b), groups, pairs, times


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0] + [len(v) for v in values], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values)))


def _aligned(path_a: str, path_b: str):
    def each(batches):
        a, b = tokens_of(path_a), tokens_of(path_b)
        aligner = Aligner(a.bytes, b.bytes)
        for batch in slices(batches, 500):
            rows = []
            for _, block in in_blocks(t.as_py() or "" for t in batch.column(1)):
                rows += map(aligner.align, block, a.encode(block), b.encode(block))
            n_a, n_b, n_groups, groups, pairs, times = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups)), pa.array(groups), _lists(pairs), _lists(times)],
                names=["id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])
    return each


def aligned_tokens(documents: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The tokens of two tokenizers over each text, set side by side.

    Gives the id, the numbers of tokens ``n_a`` and ``n_b``, and ``groups``: the shortest runs of tokens of both that cover
    the same bytes, as ``a1,a2|b1;a3|b2,b3`` with ids in order, ``n_groups`` of them.  ``pairs`` are the distinct pairs of
    ids (a * 2^32 + b) whose tokens overlap somewhere, and ``times`` how often each does.  Both tokenizers see the text
    with a space before it; special tokens' names in it are plain text.  Null and empty texts, and those that the tokens
    of either do not spell exactly, have no tokens.  Each row gives one row.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(_aligned(path_a, path_b), f"id {kind}, n_a bigint, n_b bigint, n_groups bigint, groups string, pairs array<bigint>, times array<bigint>")
            .withColumnRenamed("id", id_col))


def with_corpus_support(aligned: DataFrame) -> DataFrame:
    """Rows of :func:`aligned_tokens` with sums over their links in place of ``pairs`` and ``times``.

    A pair's support is the number of rows that hold it.  ``n_links`` counts a row's links, ``n_best`` those whose support
    is the highest of all pairs with the same first token, and ``count_sum`` adds up the support of all.
    """
    others = [c for c in aligned.columns if c not in ("pairs", "times")]
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()))
    pairs = checkpointed(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("support")))
    best = pairs.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("support").alias("highest"))
    support = checkpointed(pairs.join(best, F.shiftright("pair", 32) == F.col("a")).select("pair", "support", (F.col("support") == F.col("highest")).alias("best")))
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = (joined_to_classes(links, support, "pair", "support").groupBy("row")
            .agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("times") * F.col("support")).alias("count_sum")))
    zero = {c: 0 for c in ("n_links", "n_best", "count_sum")}
    return rows.join(sums, "row", "left").select(*others, *zero).fillna(zero)


def token_alignment_of_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a piece vocabulary split every document, with digests of the aligned groups.

    ``tokenizers`` is the folder of the vocabulary files, by default the one that the variable TOKENIZER_DIR names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = aligned_tokens(spark.read.parquet(f"{folder}/documents.parquet"), f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return with_corpus_support(aligned.withColumn("groups_sha256", digest).drop("groups"))
