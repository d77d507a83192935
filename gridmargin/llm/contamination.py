"""Benchmark questions in documents, found by canonical templates, with column expressions only.

Texts are reduced to words; numbers, names inside sentences and units after numbers become typed
placeholders. Every window of eight template words of a benchmark item is hash-joined with every window of
the documents, so a shared passage of eight words always meets. Each meeting fixes how the two texts are
aligned. The item is then compared with the document word by word: a document holds the item when most of
its words agree in one alignment, or in several that fit each other, and its placeholders are filled
consistently, each filler always by the same other one. That also catches questions asked again with other
numbers or names, and several versions of a question in one document.

Items of fewer than eight words are searched for as a whole, and all their words have to agree. Null and
empty texts hold nothing. Rows without an id take no part; repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmargin.llm.storage import stored

WINDOW, LEAST_SHARE = 8, 0.5
_NUMBER, _NAME, _UNIT = "\ue000", "\ue001", "\ue002"
_UNITS = (
    "mm|cm|m|km|inch|inches|feet|foot|yards?|miles?|mg|g|kg|grams?|kilograms?|tons?|pounds?|lbs?|ounces?|oz|ml|l|liters?"
    "|litres?|gallons?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|dollars?|cents?|euros?|percent|degrees?"
    "|kmh|mph|watts?|volts?|joules?|meters?|metres?|kilometers?|kilometres?"
)
#: Joins send the smaller side to all tasks up to this many bytes of JSON, and shuffle both sides beyond it.
_SMALL = 32_000_000


def _plain(text: Column) -> Column:
    """Lower-cased words with one space between them."""
    return F.trim(F.regexp_replace(F.lower(text), rf"[^\p{{L}}\p{{M}}\p{{N}}{_NUMBER}-{_UNIT}]++", " "))


def _with_words(texts: DataFrame, template: str, raw: str | None = None) -> DataFrame:
    """Replace `text` by its template words and, if asked for, its own words: as many, in the same places."""
    name = r"\p{Lu}(?<=[\p{L}\p{N},;] .)\p{Ll}++(?![\p{L}\p{M}\p{N}])"
    rest = [c for c in texts.columns if c != "text"]
    own = [] if raw is None else [F.split(_plain(F.col("text")), " ").alias(raw)]
    named = texts.select(*rest, *own, _plain(F.regexp_replace("text", name, _NAME)).alias("text"))
    rest += [] if raw is None else [raw]
    numbered = F.regexp_replace("text", r"\p{N}(?<![^ ].)\p{N}*+(?![^ ])", _NUMBER)
    measured = F.regexp_replace(numbered, rf"{_NUMBER} (?:{_UNITS})(?![^ ])", f"{_NUMBER} {_UNIT}")
    typed = F.when(F.col("text").rlike(r"\p{N}"), measured).otherwise(F.col("text"))
    return named.select(*rest, F.split(typed, " ").alias(template))


def _windows(words: Column, width: int = WINDOW, least: int = 1) -> Column:
    """Hash and place of every run of `width` words; texts of `least` words or more, but fewer than that, have one run."""
    at = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
    # Places beyond the end are null, which a hash passes over.
    hashed = F.transform(at, lambda i: F.struct(
        i.alias("at"), F.xxhash64(*(F.get(words, i + k) for k in range(width))).alias("hash")
    ))
    return F.when(F.size(words) >= least, hashed).otherwise(F.array().cast("array<struct<at:int,hash:bigint>>"))


def _is_placeholder(word: Column) -> Column:
    return word.isin(_NUMBER, _NAME, _UNIT)


def _sent(small: DataFrame) -> DataFrame:
    """`small`, marked for a broadcast if all its rows together take few bytes."""
    size = small.agg(F.sum(F.octet_length(F.to_json(F.struct(*small.columns))))).first()[0] or 0
    return F.broadcast(small) if size <= _SMALL else small


def _joined(large: DataFrame, small: DataFrame, on: str) -> DataFrame:
    """Inner join that broadcasts `small` only if it has been measured to be small."""
    return large.join(_sent(small), on)


def _meetings(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct doc_id, item_id and shift (place in the document less place in the item) of equal windows."""
    asked = _with_words(items, "words", "raw")
    none = F.array().cast("array<struct<at:int,hash:bigint>>")

    def searchable(item: Column) -> Column:
        """Template windows, and a short item's own words; placeholders alone would meet any row of numbers."""
        is_short = F.size(item["words"]) <= WINDOW
        typed = F.exists(item["words"], lambda w: ~_is_placeholder(w)) | ~is_short
        return F.concat(
            F.when(typed, _windows(item["words"])).otherwise(none), F.when(is_short, _windows(item["raw"])).otherwise(none)
        )

    windows = F.flatten(F.transform(F.array(F.struct("words", "raw")), searchable))
    hashes = asked.select("item_id", F.inline(windows)).select("hash", "item_id", F.col("at").alias("item_at")).distinct()

    size = F.size("words")
    short = [r.n for r in asked.select(size.alias("n")).where(F.col("n") <= WINDOW).distinct().collect()]
    searched = {("words", WINDOW)} | {(words, n) for n in short for words in ("words", "raw")}
    split = _with_words(texts, "words", "raw" if short else None)
    # As the element of an array, a document's words are split once, not once for each window.
    whole = F.array(F.struct(*(c for c in split.columns if c != "doc_id")))
    windows = F.transform(whole, lambda doc: F.concat(*(_windows(doc[words], n, n) for words, n in sorted(searched))))
    found = split.select("doc_id", F.inline(F.flatten(windows)))
    met = _joined(found, hashes, "hash")
    return met.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()


def _is_consistent(pairs: Column) -> Column:
    """Whether each filler of the item always meets the same one, for distinct pairs of fillers."""
    return F.size(F.array_distinct(pairs["a"])) == F.size(pairs)


def _without_repeats(passages: str) -> Column:
    """The passages, ordered by shift, less those that repeat an earlier one between equal neighbours.

    Such a repeat covers the same words with the same fillers, so it adds nothing, however often a text says it.
    """
    kinds = F.transform(passages, lambda p: F.xxhash64(p["at"], p["pairs"]))
    # As the element of an array, the kinds are computed once, not once for each passage.
    placed = F.transform(F.array(kinds), lambda k: F.transform(
        k, lambda own, i: F.xxhash64(F.when(i > 0, F.get(k, i - 1)), F.lit("|"), own, F.lit("|"), F.get(k, i + 1))
    ))
    firsts = F.transform(placed, lambda k: F.transform(F.array_distinct(k), lambda one: F.array_position(k, one)))
    return F.transform(F.flatten(firsts), lambda i: F.get(passages, (i - 1).cast("int")))


def _largest_share() -> Column:
    """Largest share of the item's words in one alignment, joined by the nearest ones that fit its fillers.

    Alignments come with the largest first. Unless that one covers the whole item, each is tried as the first one.
    """
    passages = F.col("passages")
    enough = -F.get(passages, F.lit(0))["less"] == F.col("size")
    firsts = F.slice(passages, 1, F.when(enough, 1).otherwise(F.size(passages)))

    def covered(first: Column) -> Column:
        near = F.array_sort(F.transform(passages, lambda p: F.struct(
            F.abs(p["shift"] - first["shift"]).alias("far"), p["at"].alias("at"), p["pairs"].alias("pairs")
        )))

        def add(chosen: Column, p: Column) -> Column:
            both = F.struct(
                F.array_union(chosen["at"], p["at"]).alias("at"), F.array_union(chosen["pairs"], p["pairs"]).alias("pairs")
            )
            return F.when(_is_consistent(both["pairs"]), both).otherwise(chosen)

        start = F.struct(first["at"].alias("at"), first["pairs"].alias("pairs"))
        return F.size(F.aggregate(near, start, add)["at"])

    return F.array_max(F.transform(firsts, covered)) / F.col("size")


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and share (of the item's words, 0.5 to 1) for each item that a document holds."""
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    items = benchmark.select("item_id", "text").where("item_id is not null").where(_plain(F.col("text")) != "").distinct()
    met = _meetings(texts, items).groupBy("doc_id", "item_id").agg(F.sort_array(F.collect_set("shift")).alias("shifts"))
    both = _joined(_joined(texts, stored(met), "doc_id"), _with_words(items, "asked", "asked_raw"), "item_id")
    held = _with_words(both, "words", "raw")

    def compare(doc: Column) -> Column:
        """For each shift, the places of the item's words that agree and the fillers that meet in placeholders."""

        def agreeing(shift: Column) -> Column:
            def agrees(i: Column) -> Column:
                same = (F.get(doc["words"], i + shift) == F.get("asked", i)) | (F.get(doc["raw"], i + shift) == F.get("asked_raw", i))
                return F.coalesce(F.when(i + shift >= 0, same), F.lit(False))

            places = F.filter(F.sequence(F.lit(0), F.size("asked") - 1), agrees)
            return F.struct(shift.alias("shift"), places.alias("at"))

        def filled(passage: Column) -> Column:
            slots = F.filter(passage["at"], lambda i: _is_placeholder(F.get("asked", i)))
            pairs = F.transform(slots, lambda i: F.struct(
                F.get("asked_raw", i).alias("a"), F.get(doc["raw"], i + passage["shift"]).alias("b")
            ))
            return F.struct(
                passage["shift"].alias("shift"), passage["at"].alias("at"), F.array_distinct(pairs).alias("pairs"),
                (F.size(slots) < F.size(passage["at"])).alias("worded"),
            )

        return F.transform(F.transform("shifts", agreeing), filled)

    # As the element of an array, a document's words are split once, not once for each word compared.
    both_texts = F.array(F.struct("words", "raw"))
    compared = held.select("doc_id", "item_id", F.size("asked").alias("size"), F.explode(F.transform(both_texts, compare)).alias("all"))
    # Where placeholders alone agree, any row of numbers would do, so there the fillers have to be the same.
    told = F.filter("all", lambda p: _is_consistent(p["pairs"]) & (p["worded"] | F.forall(p["pairs"], lambda x: x["a"] == x["b"])))
    told = compared.select("doc_id", "item_id", "size", told.alias("told")).where(F.size("told") > 0)
    largest_first = F.array_sort(F.transform(_without_repeats("told"), lambda p: F.struct(
        (-F.size(p["at"])).alias("less"), p["shift"].alias("shift"), p["at"].alias("at"), p["pairs"].alias("pairs")
    )))
    shares = told.select("doc_id", "item_id", "size", largest_first.alias("passages"))
    shares = shares.select("doc_id", "item_id", "size", _largest_share().alias("share"))
    found = shares.where(F.col("share") >= F.when(F.col("size") < WINDOW, 1.0).otherwise(LEAST_SHARE))
    return found.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that hold no benchmark item, with all their columns."""
    found = stored(find_benchmark_items(docs, benchmark).select("doc_id").distinct())
    return docs.join(_sent(found), "doc_id", "left_anti")
