"""Licence detection with a positional index of rare words, in column expressions only.

Each licence statement below is indexed by its rarest words, weighted by how few statements hold them. A
file that holds such a word is compared with the statement around that place: every other word must stand
at its relative position. A statement counts when most of its weight matches and its key phrase stands in
the file. Short names of licences ("MIT License") are found wherever their words stand in a row.

Words are runs of digits, ASCII letters (lower-cased) and all characters beyond ASCII. Null text has none.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"

#: Short names and their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label, statement and key phrase, as these licences print them.
STATEMENTS = [
    ("agpl", "under the terms of the gnu affero general public license", "affero general public license"),
    ("apache", "you may not use this file except in compliance with the license", "in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "source and binary forms"),
    ("cc0", "has waived all copyright and related or neighboring rights", "waived all copyright"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    ("epl", "made available under the terms of the eclipse public license", "eclipse public license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license",
     "gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
     "with or without fee"),
    ("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "free of charge to any person"),
    ("mpl", "is subject to the terms of the mozilla public license", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
]
_LEAST_MATCH = 0.8


def _weights() -> dict[str, float]:
    held = Counter(w for _, statement, _ in STATEMENTS for w in set(statement.split()))
    return {w: math.log((1 + len(STATEMENTS)) / n) for w, n in held.items()}


_WEIGHT = _weights()


def _rarest(statement: str, count: int = 2) -> list[tuple[str, int]]:
    """The statement's rarest words and their positions."""
    words = statement.split()
    order = sorted(range(len(words)), key=lambda i: (-_WEIGHT[words[i]], -len(words[i]), i))
    return [(words[i], i) for i in order[:count]]


def _places(words: Column, phrase: str) -> Column:
    """Positions at which the phrase's words stand in a row."""
    first, *rest = phrase.split()

    def stands(i: Column) -> Column:
        match = F.get(words, i) == first
        for k, word in enumerate(rest, 1):
            match = match & F.coalesce(F.get(words, i + k) == word, F.lit(False))
        return match

    return F.filter(F.sequence(F.lit(0), F.size(words) - 1), stands)


def _match(words: Column, statement: str) -> Column:
    """Largest share of the statement's weight found around one of its rarest words."""
    parts = statement.split()
    total = sum(_WEIGHT[w] for w in parts)

    def around(place: Column, at: int) -> Column:
        found = F.lit(0.0)
        for k, word in enumerate(parts):
            here = F.when(place + (k - at) >= 0, F.get(words, place + (k - at)))
            found = found + F.when(here == word, _WEIGHT[word]).otherwise(0.0)
        return found / total

    shares = [_best_share(words, word, at, around) for word, at in _rarest(statement)]
    return F.coalesce(F.greatest(*shares), F.lit(0.0))


def _best_share(words: Column, word: str, at: int, around) -> Column:
    return F.array_max(F.transform(_places(words, word), lambda place: around(place, at)))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences named or stated in every text.

    Returns id_col, n_words, names (array of label, start and end word, by start), statements (array of
    label and match, 0 to 1) for each input row, repeated rows included. Both arrays are empty where
    nothing is found. Only texts that hold an indexed word or a name's first word are split into words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    looked_up = sorted({p.split()[-1] for p in NAMES} - {"by"} | {w for _, s, _ in STATEMENTS for w, _ in _rarest(s)})
    possible = text.rlike(rf"(?i)(?<![^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])cc[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+by|{'|'.join(looked_up)}")
    none = F.array().cast("array<string>")
    words = F.when(possible, F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))).otherwise(none)
    split = docs.select(F.col(id_col), F.regexp_count(text, F.lit(_WORD)).cast("long").alias("n_words"), words.alias("words"))

    column = F.col("words")
    has_words = F.size(column) > 0

    def named(phrase: str, label: str) -> Column:
        return F.transform(_places(column, phrase), lambda i: F.struct(
            F.lit(label).alias("label"), i.alias("start"), (i + len(phrase.split())).alias("end")
        ))

    names = F.array_sort(
        F.concat(*(named(p, label) for p, label in NAMES.items())), lambda a, b: (a["start"] - b["start"]).cast("int")
    )
    stated = F.array(*(
        F.struct(
            F.lit(label).alias("label"),
            F.when(F.size(_places(column, key)) > 0, _match(column, statement)).otherwise(0.0).alias("match"),
        )
        for label, statement, key in STATEMENTS
    ))
    no_names = F.array().cast("array<struct<label:string,start:int,end:int>>")
    no_statements = F.array().cast("array<struct<label:string,match:double>>")
    return split.select(
        id_col,
        "n_words",
        F.when(has_words, names).otherwise(no_names).alias("names"),
        F.when(has_words, F.filter(stated, lambda s: s["match"] >= _LEAST_MATCH)).otherwise(no_statements).alias("statements"),
    )
