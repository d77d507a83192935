"""Address rules, ranked search and hard negatives against plain versions, with odd rows.

All addresses, texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridmargin.llm import hard_negatives, ranked_search
from gridmargin.llm.url_rules import SiteRule, WildcardSet, judge_urls

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_wildcards_match_like_regular_expressions():
    rng = random.Random(1)

    def some(signs: str) -> str:
        return "".join(rng.choices(signs, k=rng.randrange(9))) + "x" * rng.choice([0, 0, 70])

    for _ in range(400):
        patterns = [some("ab?**") for _ in range(rng.randrange(1, 12))]
        texts = [some("abcé") for _ in range(20)]
        plain = [re.compile(re.sub(r"\*+", ".*", p).replace("?", "."), re.S) for p in patterns]
        expected = [[p.fullmatch(t) is not None for p in plain] for t in texts]
        assert WildcardSet(patterns).matches(texts).tolist() == expected


def test_longest_rule_decides_for_its_host_and_subdomains(spark):
    rules = [SiteRule("org", "/", "allow"), SiteRule("site.org", "/a", "block"), SiteRule("site.org", "/a/b", "allow")]
    cases = {
        "http://site.org/a?x=/a/b": ("site.org", "/a", "site.org/a", "block"),
        "HTTPS://www.Site.ORG/a/b#c": ("www.site.org", "/a/b", "site.org/a/b", "allow"),
        "http://site.org/A": ("site.org", "/A", "org/", "allow"),
        "http://othersite.org/a": ("othersite.org", "/a", "org/", "allow"),
        "http://site.org": ("site.org", "", None, "allow"),
        "http://best-casino.net/org/": ("best-casino.net", "/org/", None, "block"),
        "http://a.net/x.org/": ("a.net", "/x.org/", None, "allow"),
        "http://É.org/" + "é" * 5000: ("É.org", "/" + "é" * 5000, "org/", "allow"),
        "x\ny://h/p": ("h", "/p", None, "allow"),
        "site.org/a": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate([*cases, None])], "page_id long, url string, host string")
    found = judge_urls(pages, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == [*cases.values(), cases[None]]
    assert judge_urls(pages.limit(0), rules).count() == 0


def plain_search(docs, queries, k):
    terms = {i: Counter(TERM.findall((t or "").translate(LOWER))) for i, t in docs}
    n_docs, n_terms = sum(1 for c in terms.values() if c), sum(c.total() for c in terms.values())
    out = []
    for item, text in queries:
        scores = Counter()
        for term in TERM.findall((text or "").translate(LOWER)):
            df = sum(1 for c in terms.values() if term in c)
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            for i, c in terms.items():
                if term in c:
                    m = 25 + 75 * c.total() * n_docs // n_terms
                    scores[i] += weight * (10**9 * c[term] // (1000 * c[term] + 8 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


def test_search_scores_every_document(spark):
    rng = random.Random(5)
    words = ["Ab", "cd", "ab", "É", "x1", "漢字", "the", "the", "the", "q", "r", "s"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 40)))) for i in range(400)]
    docs += [(400 + i, t) for i, t in enumerate([None, "", " .,", "the " * 20000, "q", "q", "q", "a_b-c"])]
    queries = [(1, "the q Q"), (2, "AB é"), (3, None), (4, "unknown"), (5, "x1 漢字 cd cd r s the"), (6, "c b")]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, rank int").repartition(3)
    asked = spark.createDataFrame([(i, t, "x") for i, t in queries + queries[:1]], "item_id long, text string, doc_id string")
    assert sorted(map(tuple, ranked_search.search(table, asked, k=7).collect())) == plain_search(docs, queries, 7)
    assert ranked_search.search(table.limit(0), asked).count() == 0
    assert ranked_search.search(table, asked.limit(0)).count() == 0


def test_bounds_resolve_every_list():
    rng = np.random.default_rng(2)
    ids = rng.permutation(3000) * 7
    for _ in range(30):
        lists, total = [], np.zeros(3000, np.int64)
        for _ in range(rng.integers(1, 6)):
            rows = rng.permutation(3000)[: rng.integers(0, 3000)]
            impacts = np.sort(rng.integers(0, 9, len(rows)))[::-1]
            total[rows] += impacts
            lists.append((rows, impacts))
        expected = sorted((-s, i) for s, i in zip(total.tolist(), ids.tolist(), strict=True) if s > 0)[:5]
        assert ranked_search.best_documents(lists, ids, 5) == [(-s, i) for s, i in expected]


def plain_negatives(rows, anchors):
    codes = {i: [math.floor(256 * x) for x in v] for i, _, v in rows}
    labels = {i: label for i, label, _ in rows}
    out = []
    for a in anchors:
        near = sorted((-sum(x * y for x, y in zip(codes[a], c, strict=True)), i) for i, c in codes.items() if i != a)
        for positive, p in [(-s, i) for s, i in near if labels[i] == labels[a]][:5]:
            fit = [(i, -s) for s, i in near if labels[i] != labels[a] and 80 * positive <= -100 * s <= 100 * positive]
            out += [(a, p, rank, i, positive, s) for rank, (i, s) in enumerate(fit[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [1.0, 0.01])
def test_negatives_match_full_comparison(spark, monkeypatch, spread):
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(400, 6)) * spread).astype(np.float32)
    vectors[50:90] = vectors[0]
    vectors[100] = 0
    rows = [(i, int(rng.integers(3)) if i % 3 else 0, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, 1, None), (1010, None, [1.0] * 6), (1020, 1, [None] + [1.0] * 5), (1030, 1, [float("nan")] * 6),
           (1040, 1, [float("inf")] * 6), (1050, 1, []), (None, 1, [1.0] * 6), rows[10]]
    schema = "vec_id long, label int, embedding array<float>, score string"
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], schema)
    monkeypatch.setattr(hard_negatives, "_CANDIDATES", 150)
    monkeypatch.setattr(hard_negatives, "_ANCHORS", 16)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, range(0, 400, 10))
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_lists_are_left_once_the_threshold_is_low_enough():
    rng = np.random.default_rng(3)
    codes = rng.integers(-9, 10, (5000, 2))
    codes[7] = [90, 90]
    block = hard_negatives.Block(np.arange(5000), np.zeros(5000, int), codes, np.argsort(codes, axis=0, kind="stable").T)
    window = hard_negatives.ScoreWindow(-np.inf, np.inf, 1, [])
    read = hard_negatives.search_block(np.array([1, 1]), block, np.ones(5000, bool), [window])
    assert window.best == [(-180, 7)] and read < 5000
