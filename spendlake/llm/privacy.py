"""Personal data in documents, and terms that give it away, with column expressions only.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  Terms in the same texts are then weighed by how much they tell about
one of these entities: over the whole corpus, the information that a term's presence
gives about the entity, as a share of the information in the entity itself.
Where that share is high, the term is removed or generalised as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.common import broadcast_if_small, checkpointed, version
from spendlake.llm.decontaminate import bound, words

# Possessive repeats and look-behinds keep each search linear in the text; they do not change what matches.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A character without which a kind cannot occur.
SIGNS = {"email": "@", "ip": ".", "phone": "+"}
KINDS = (*PATTERNS, "term")

#: Share of an entity's information from which a term is generalised, and from which it is removed.
GENERALISE_FROM, REMOVE_FROM = 0.8, 0.95

SPAN = "array<struct<start: int, kind: int, end: int, value: string>>"


def _passes_luhn(digits: Column) -> Column:
    places = F.sequence(F.lit(1), F.length(digits))
    doubled = F.transform(places, lambda at: F.substring(digits, F.length(digits) - at + 1, F.lit(1)).cast("int") * F.when(at % 2 == 0, 2).otherwise(1))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
            F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(999)) <= 255)
    if kind == "card":
        return _passes_luhn(digits)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _spans(kind: str, found: Column, gaps: Column) -> Column:
    """Places of ``found`` matches from the lengths of the text between them."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(have, step):
        begin = have["at"] + F.length(step["gap"])
        value = step["value"]
        span = F.struct(begin.cast("int").alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (begin + F.length(value)).cast("int").alias("end"),
                        value.alias("value"))
        return F.struct((begin + F.length(value)).alias("at"), F.concat(have["spans"], F.array(span)).cast(SPAN).alias("spans"))

    steps = F.transform(found, lambda value, at: F.struct(value.alias("value"), F.get(gaps, at).alias("gap")))
    return F.filter(F.aggregate(steps, start, add, lambda done: done["spans"]), lambda s: _is_valid(kind, s["value"]))


def base_spans(texts: DataFrame) -> DataFrame:
    """``texts`` (``id``, ``version``, ``text``) with ``spans`` of the four fixed kinds in place of the text."""
    none = F.array().cast("array<string>")
    found = texts.select("*", *(
        F.when(F.contains("text", F.lit(SIGNS[kind])) if kind in SIGNS else F.lit(True), F.regexp_extract_all("text", F.lit(p), 0)).otherwise(none).alias(kind)
        for kind, p in PATTERNS.items()))
    split = found.select("*", *(F.when(F.size(kind) > 0, F.split("text", p, -1)).alias("no_" + kind) for kind, p in PATTERNS.items()))
    spans = [F.when(F.size(kind) > 0, _spans(kind, F.col(kind), F.col("no_" + kind))).otherwise(F.array().cast(SPAN)) for kind in PATTERNS]
    return split.select("id", "version", F.array_sort(F.concat(*spans)).alias("spans"))


def _terms_in_place(text: Column) -> Column:
    """Each different word of a text once, with the words on either side of its first occurrence as ``context``.

    Words written together with digits or @ are left out, as they may be part of an entity.
    """
    def neighbours(own: Column) -> Column:
        return F.array_sort(F.transform(own, lambda word, at: F.struct(word.alias("term"), at.alias("at"), F.xxhash64(F.get(own, at - 1), F.lit(0), F.get(own, at + 1)).alias("context"))))

    plain = F.regexp_replace(text, r"\S*[0-9@]\S*", " ")
    return bound(bound(words(plain), neighbours), lambda found: F.filter(
        found, lambda word, at: (word["term"] != "") & ((at == 0) | (F.get(found, at - 1)["term"] != word["term"]))))


def disclosing_terms(texts: DataFrame, spans: DataFrame, least_contexts: int = 3) -> DataFrame:
    """Terms that give away an entity found in the same texts: ``term`` and ``disclosure``, the share of its information.

    With n documents, of which some hold the entity, some the term and some both, the term tells
    log2(n * both / (entity * term)) bits of the entity's log2(n / entity).  A term needs ``least_contexts`` different
    surroundings, so that copies of one text prove nothing; they are told apart by two bitmaps, which never count too many.
    Documents are counted by term before anything is joined, so a frequent term is one row however many hold it.
    """
    held = checkpointed(spans.select("id", "version", F.explode(F.array_distinct(F.transform("spans", lambda s: F.lower(s["value"])))).alias("entity")))
    n_entity = held.groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") >= least_contexts)
    repeated = held.join(n_entity, "entity").groupBy("id", "version").agg(F.collect_set(F.struct("entity", "n_entity")).alias("entities"))
    repeated = checkpointed(repeated).withColumnsRenamed({"id": "held_id", "version": "held_version"})
    together = (texts.join(broadcast_if_small(repeated), F.col("id").eqNullSafe(F.col("held_id")) & (F.col("version") == F.col("held_version")))
                .select("entities", F.inline(_terms_in_place(F.col("text")))).select(F.inline("entities"), "term", "context"))
    seen = [F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(xxhash64(context, {k}), 64) as int))")).alias(f"seen_{k}") for k in (0, 1)]
    near = together.groupBy("entity", "n_entity", "term").agg(F.count("*").alias("both"), *seen)
    near = near.where(F.greatest(F.bit_count("seen_0"), F.bit_count("seen_1")) >= least_contexts)
    n_term = texts.select(F.explode(F.array_distinct(words(F.col("text")))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    n = F.lit(float(max(2, texts.count())))
    known = F.greatest(F.log2(n / F.col("n_entity")), F.lit(1e-9))
    told = F.log2(n * F.col("both") / (F.col("n_entity") * F.col("n_term")))
    return near.join(n_term, "term").groupBy("term").agg(F.max(told / known).alias("disclosure")).where(F.col("disclosure") >= GENERALISE_FROM)


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_contexts: int = 3) -> DataFrame:
    """Personal data of every document: the id, the text's ``version`` and ``spans``.

    ``spans`` has ``start`` and ``end`` in code points, ``kind`` (see ``KINDS``) and ``value``, by start and kind.  The
    fixed kinds come first; terms that disclose one of them (see :func:`disclosing_terms`) are added where they do not
    overlap, ``removed`` if they tell nearly all.  :func:`sanitised_text` applies the spans.  Null and empty texts have no
    spans.  Every row of ``documents`` gives one row; repeated rows give the same.
    """
    texts = documents.select(F.col(id_col).alias("id"), version(F.col(text_col)).alias("version"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    base = checkpointed(base_spans(texts))
    terms = checkpointed(disclosing_terms(texts, base, least_contexts))
    told = (texts.select("id", "version", F.explode(F.array_distinct(words(F.col("text")))).alias("term")).join(broadcast_if_small(terms), "term")
            .groupBy("id", "version").agg(F.collect_set("term").alias("terms"), F.collect_set(F.when(F.col("disclosure") >= REMOVE_FROM, F.col("term"))).alias("removed")))
    told = checkpointed(told)
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    same = lambda a, b: a["id"].eqNullSafe(b["id"]) & (a["version"] == b["version"])
    marked = (texts.join(broadcast_if_small(told), same(texts, told)).select(texts["id"], texts["version"], "text", "removed", pattern.alias("pattern"))
              .select("id", "version", "removed", F.regexp_extract_all("text", F.col("pattern"), 0).alias("found"), F.split("text", F.col("pattern"), -1).alias("gaps"))
              .select("id", "version", "removed", _spans("term", F.col("found"), F.col("gaps")).alias("term_spans")).dropDuplicates(["id", "version"]))
    both = base.join(marked, same(base, marked), "left").select(base["id"], base["version"], "spans", "term_spans", "removed")
    apart = F.filter("term_spans", lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    spans = F.when(F.col("term_spans").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", apart)))
    return both.select(F.col("id").alias(id_col), "version", F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"), s["value"].alias("value"),
        F.coalesce(F.array_contains("removed", F.lower(s["value"])), F.lit(False)).alias("removed"))).alias("spans"))


def sanitised_text(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets, and without the terms that are to be removed."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(have, s):
        between = F.substring(text, have["at"] + 1, F.greatest(F.lit(0), s["start"] - have["at"]))
        label = F.when(s["removed"] | (s["start"] < have["at"]), "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        return F.struct(F.greatest(have["at"], s["end"]).alias("at"), F.concat(have["out"], between, label).alias("out"))

    return F.aggregate(spans, start, add, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def personal_data_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document, with a digest of the places of the fixed kinds."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
