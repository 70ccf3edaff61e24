"""Fill-in-the-middle examples: each text cut in three and put together so that its middle comes last.

Texts stay UTF-8 bytes.  A Fenwick tree over blocks of fixed length holds how
many units and code points start in each; a cut's block is found by descent in
that tree, and the cut's byte within the block alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.common import slices

#: Marks the beginning of prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")

#: Bytes of a block.
BLOCK = 1024

_white = np.zeros(256, dtype=bool)
_white[[9, 10, 11, 12, 13, 32]] = True


def unit_starts(data: np.ndarray, unit: str) -> np.ndarray:
    """Which bytes of a UTF-8 text begin a unit: a ``character`` (code point), or a ``word`` with the white space after it.

    White space at the start of a text belongs to its first word.
    """
    if unit == "character":
        return (data & 0xC0) != 0x80
    white = _white[data]
    starts = ~white & np.concatenate(([True], white[:-1]))
    starts[np.flatnonzero(starts)[:1]] = False
    starts[:1] = True
    return starts


class UnitIndex:
    """Finds where the first k units of a text end."""

    def __init__(self, text: bytes, unit: str = "character", block: int = BLOCK):
        data = np.frombuffer(text, dtype=np.uint8)
        self.block, self.length = block, len(data)
        self.unit_starts = unit_starts(data, unit) if len(data) else np.zeros(0, bool)
        self.character_starts = (data & 0xC0) != 0x80
        edges = np.arange(0, len(data), block)
        counts = [np.add.reduceat(s, edges, dtype=np.int64) if len(edges) else edges for s in (self.unit_starts, self.character_starts)]
        self.units, self.characters = int(counts[0].sum()), int(counts[1].sum())
        self.tree = [(0, 0), *zip(*(c.tolist() for c in counts))]
        for at in range(1, len(self.tree)):
            above = at + (at & -at)
            if above < len(self.tree):
                self.tree[above] = (self.tree[above][0] + self.tree[at][0], self.tree[above][1] + self.tree[at][1])

    def cut_after(self, units: int) -> tuple[int, int]:
        """The byte at which the first ``units`` units end, and how many code points lie before it."""
        if units >= self.units:
            return self.length, self.characters
        at, characters = 0, 0
        step = 1 << (len(self.tree).bit_length() - 1)
        while step:
            if at + step < len(self.tree) and self.tree[at + step][0] <= units:
                at += step
                units -= self.tree[at][0]
                characters += self.tree[at][1]
            step >>= 1
        begin = at * self.block
        byte = begin + int(np.flatnonzero(self.unit_starts[begin:begin + self.block])[units])
        return byte, characters + int(np.count_nonzero(self.character_starts[begin:byte]))


def _rearranged(unit: str):
    marks = [m.encode() for m in MARKERS]

    def one(text: bytes, first: int, second: int, plain: bool, suffix_first: bool):
        index = UnitIndex(text, unit)
        if plain or not text or any(m in text for m in marks):
            return index.units, "plain", None, None, text
        cuts = sorted((first % (index.units + 1), second % (index.units + 1)))
        (a, before), (b, until) = map(index.cut_after, cuts)
        prefix, middle, suffix = marks[0] + text[:a], marks[2] + text[a:b], marks[1] + text[b:]
        parts = (suffix, prefix, middle) if suffix_first else (prefix, suffix, middle)
        return index.units, "spm" if suffix_first else "psm", before, until - before, b"".join(parts)

    def each(batches):
        for batch in slices(batches, 250):
            texts = (t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column(1))
            rows = [one(t, *draws) for t, *draws in zip(texts, *(batch.column(k).to_pylist() for k in range(2, 6)))]
            n, form, prefix, middle, output = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                 pa.array(output, pa.binary()).cast(pa.string())],
                names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])
    return each


def fill_in_middle(documents: DataFrame, unit: str = "character", plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text as a fill-in-the-middle example: the id, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``n`` counts the text's units (see :func:`unit_starts`); the text is cut after two numbers of units drawn from 0 to n.
    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) for about ``suffix_first_percent`` of the
    others, or ``plain``: the text as it is, for about ``plain_percent`` of the texts and for those that are empty or hold one
    of the ``MARKERS``.  Lengths are in code points, null for plain ones.  Draws depend on ``seed`` and the id alone, so that
    repeated rows give the same.  Null texts count as empty; null ids are drawn for as one id.  Each row gives one row.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)]
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), draw[0].alias("first"), draw[1].alias("second"),
                            (draw[2] % 100 >= 100 - plain_percent).alias("plain"), (draw[3] % 100 < suffix_first_percent).alias("suffix_first"))
    kind = rows.schema["id"].dataType.simpleString()
    done = rows.mapInArrow(_rearranged(unit), f"id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")
    return done.withColumnRenamed("id", id_col)


def original_text(output: Column, form: Column) -> Column:
    """The text from which :func:`fill_in_middle` made ``output``."""
    parts = F.split(output, "|".join(MARKERS))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def infilling_examples_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, by digests of the example and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
