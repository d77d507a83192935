"""Finding and redacting personal data with column expressions only.

E-mail addresses, IP addresses, payment card numbers and phone numbers are found by fixed rules. Beyond
them, generators with high recall propose overlapping spans: number groups, long digit runs and spelled-out
addresses. Boosted trees judge the proposals by their format and the words before them. They learn from
the corpus itself: from what the fixed rules confirm, from addresses that those rules would confirm if
"(at)" and "(dot)" were signs, and from phone numbers with an area code in parentheses. The trees do not see
the sign or checksum that the rules test, so they carry over to numbers written without one. A threshold
calibrated on the same counts selects the spans to add.

Positions count code points from 0, ends are exclusive. Null text counts as empty and has no spans.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmargin.llm.boosting import BoostedTrees, fit_trees
from gridmargin.llm.storage import unused_name

KINDS = ("email", "ip", "card", "phone", "address", "number")
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
#: Each pattern starts a match only where a run begins, so long runs are read once.
_EMAIL = (
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_GROUPS = r"(?<![A-Za-z0-9.+(-])[+(]?[0-9][0-9() .-]{5,24}[0-9](?![A-Za-z0-9])"
_DIGITS = r"(?<![A-Za-z0-9])[0-9]{8,19}+(?![A-Za-z0-9])"
_SPELLED = (
    r"(?i)(?<![a-z0-9._-])[a-z0-9][a-z0-9._-]{0,63}+ ?(?:@|\(at\)|\[at\]) ?"
    r"[a-z0-9-]{1,63}+(?: ?(?:\.|\(dot\)|\[dot\]) ?[a-z0-9-]{2,63}+){1,4}+"
)
_CUE = r"(?i)(?:tel|phone|call|fax|mobil|cell|card|visa|account|contact|mail|ssn|iban|address)[a-z]*[ :.#=]*$"
_NATIONAL = r"^\([2-9][0-9]{2}\) ?[2-9][0-9]{2}[ .-][0-9]{4}$"
_SPAN = "array<struct<start:int,end:int,found:string,before:string>>"


def _located(text: Column, pattern: str, possible: Column) -> Column:
    """Every match of the pattern with its position and the 24 characters before it."""
    parts = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, found: F.struct(gap.alias("gap"), found.alias("found")),
    )

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        span = F.struct(
            start.alias("start"), end.alias("end"), part["found"].alias("found"),
            F.right(part["gap"], F.lit(24)).alias("before"),
        )
        spans = F.when(part["found"].isNull(), seen["spans"]).otherwise(F.array_append(seen["spans"], span))
        return F.struct(F.coalesce(end, start).alias("at"), spans.alias("spans"))

    none = F.array().cast(_SPAN)
    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]
    return F.when(possible, spans).otherwise(none)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_checksum(found: Column) -> Column:
    """The Luhn test: from the right, every second digit counts double."""
    turned = F.reverse(_digits(found))

    def add(total: Column, i: Column) -> Column:
        value = F.substring(turned, i, F.lit(1)).cast("int")
        doubled = value * 2 - F.when(value > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, doubled).otherwise(value)

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) % 10 == 0


def rule_spans(text: Column) -> dict[str, Column]:
    """Spans of each kind found by the fixed rules, leftmost first and never overlapping."""
    numbers = text.rlike("[0-9]")
    return {
        "email": _located(text, _EMAIL, F.contains(text, F.lit("@"))),
        "ip": F.filter(_located(text, _IP, numbers), lambda s: s["found"].rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
        "card": F.filter(_located(text, _CARD, numbers), lambda s: _passes_checksum(s["found"])),
        "phone": F.filter(
            _located(text, _PHONE, F.contains(text, F.lit("+"))), lambda s: F.length(_digits(s["found"])).between(8, 15)
        ),
    }


def proposed_spans(text: Column) -> dict[str, Column]:
    """Spans that may hold personal data, from generators that would rather propose too many."""
    numbers = text.rlike("[0-9]")
    return {
        "address": _located(text, _SPELLED, text.rlike(r"(?i)@|\(at\)|\[at\]")),
        "number": F.concat(_located(text, _GROUPS, numbers), _located(text, _DIGITS, numbers)),
    }


def _features(span: Column) -> dict[str, Column]:
    """Format and context of a proposed span. The leading plus sign and the checksum stay out."""
    found, count = span["found"], F.length(_digits(span["found"]))
    return {
        "letters": found.rlike("[A-Za-z]"),
        "at_sign": F.contains(found, F.lit("@")),
        "parenthesis": F.contains(found, F.lit("(")),
        "separated": found.rlike("[0-9][ .)-]"),
        "four_parts": found.rlike(r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$"),
        "ends_in_four": found.rlike("[ .-][0-9]{4}$"),
        "phone_length": count.between(10, 12),
        "card_length": count.between(15, 19),
        "cue_before": span["before"].rlike(_CUE),
    }


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (o["end"] > span["start"]))


def _is_telling(span: Column) -> Column:
    """Whether a proposal is an address once its words are read as signs, or a phone number with its area code."""
    signs = F.regexp_replace(F.regexp_replace(span["found"], r"(?i) ?[(\[]at[)\]] ?", "@"), r"(?i) ?[(\[]dot[)\]] ?", ".")
    return signs.rlike(rf"^(?:{_EMAIL})$") | span["found"].rlike(_NATIONAL)


def fit_selector(docs: DataFrame) -> BoostedTrees:
    """Fit the trees to all proposals in `docs`, counted by feature pattern (at most 512 of them)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = docs.where(text.rlike(r"[0-9]|@|(?i)[(\[]at[)\]]")).select(
        F.concat(*rule_spans(text).values()).alias("rules"), F.concat(*proposed_spans(text).values()).alias("all")
    )
    one = spans.where(F.size("all") > 0).select(
        F.explode(F.transform("all", lambda s: F.struct(
            (_overlaps(s, F.col("rules")) | _is_telling(s)).alias("hit"), *(c.alias(n) for n, c in _features(s).items())
        ))).alias("s")
    ).select("s.*")
    names = [c for c in one.columns if c != "hit"]
    counted = one.groupBy(*names).agg(F.count("*").alias("n"), F.count_if("hit").alias("hits")).collect()
    counted.sort(key=lambda r: [r[n] for n in names])
    patterns = np.array([[bool(r[n]) for n in names] for r in counted], bool).reshape(-1, len(names))
    return fit_trees(names, patterns, np.array([r.n for r in counted], float), np.array([r.hits for r in counted], float))


def find_personal_data(
    docs: DataFrame, selector: BoostedTrees | None = None, into: str = "personal_data"
) -> DataFrame:
    """Add the column `into`: an array of (kind, start, end) by kind, then start.

    Rule spans always stay. Proposals are added where the trees select them and no rule span or
    earlier proposal covers the place. The input keeps its rows and columns; a column of that name is
    replaced. Pass a fitted selector to reuse it.
    """
    selector = selector or fit_selector(docs)
    text = F.coalesce(F.col("text"), F.lit(""))

    def plain(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    rules = F.concat(*(plain(k, s) for k, s in rule_spans(text).items()))
    proposals = F.concat(*(
        plain(k, F.filter(spans, lambda s: selector.selected(_features(s)))) for k, spans in proposed_spans(text).items()
    ))

    def keep(chosen: Column, span: Column) -> Column:
        return F.when(_overlaps(span, chosen), chosen).otherwise(F.array_append(chosen, span))

    order = F.array(*map(F.lit, KINDS))

    def ranked(a: Column, b: Column) -> Column:
        left, right = F.array_position(order, a["kind"]), F.array_position(order, b["kind"])
        return (F.when(left != right, left - right).otherwise(a["start"] - b["start"])).cast("int")

    found = F.aggregate(F.array_sort(proposals, ranked), rules, keep)
    return docs.withColumn(into, F.array_sort(found, ranked))


def redact(docs: DataFrame, selector: BoostedTrees | None = None) -> DataFrame:
    """`docs` with every span of personal data in `text` replaced by its kind in brackets.

    Rows, columns and null texts stay as they are otherwise.
    """
    spans = unused_name(docs, "personal_data")
    found = find_personal_data(docs, selector, spans)

    def cut(done: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(
            F.greatest(span["end"], done["at"]).alias("at"),
            F.when(span["start"] < done["at"], done["out"]).otherwise(F.concat(done["out"], gap, label)).alias("out"),
        )

    in_order = F.array_sort(spans, lambda a, b: (a["start"] - b["start"]).cast("int"))
    done = F.aggregate(in_order, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut)
    rest = F.substring(F.col("text"), done["at"] + 1, F.length("text"))
    clean = F.when(F.size(spans) > 0, F.concat(done["out"], rest)).otherwise(F.col("text"))
    return found.withColumn("text", clean).select(*docs.columns)
