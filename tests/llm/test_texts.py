"""Text operators against plain versions, round trips and held-out rows.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridmargin.llm import (
    byte_pairs,
    contamination,
    licenses,
    near_duplicates,
    pages,
    personal_data,
    quality,
    repeated_spans,
    toxicity,
)

ODD = [None, "", " ", "\n\t", "a", "é漢🙂", "word " * 3000, "9" * 5000, "x" * 20000]
SYLLABLES = "ba ce di fo gu ha ki lo mu ne pa ri so tu ve".split()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=3)) for _ in range(count)]


def documents(spark, texts, first: int = 0):
    """Documents with a column more than usual, whose name operators might use themselves."""
    rows = [(first + i, t, "id", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, personal_data string, copy int")


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_equal_those_of_tiktoken(rank_file):
    import tiktoken

    ranks = byte_pairs.read_ranks(rank_file)
    codec = byte_pairs.BytePairCodec(ranks)
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    other = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    signs = "ab cdeé ñ\n\t\x1c\x85  'stre123٣漢字🙂—%%  \r"
    texts = ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(1500)]
    for text in texts + [t or "" for t in ODD]:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text)
        assert codec.decode(ids).decode() == text


def test_encoding_keeps_every_row(spark, rank_file):
    docs = documents(spark, ODD).union(documents(spark, ["again", None]))
    rows = byte_pairs.encode_texts(docs, rank_file).collect()
    assert len(rows) == len(ODD) + 2
    assert sorted(bytes(r.decoded) for r in rows) == sorted((t or "").encode() for t in [*ODD, "again", None])
    assert all(r.n_tokens * 4 == len(r.ids) for r in rows)
    assert byte_pairs.encode_texts(docs.limit(0), rank_file).count() == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    def digits(found: str) -> list[int]:
        return [int(c) for c in found if c.isdigit()]

    def checksum(found: str) -> bool:
        d = digits(found)[::-1]
        return sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(d)) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and checksum(m)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(k, *m.span()) for k, p, ok in rules for m in re.finditer(p, text) if ok(m[0])]


def test_personal_data_matches_plain_rules(spark):
    texts = ODD + [
        "a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 300.1.1.1 001.2.3.004", "+1 (4) 5-555-1234 +12 3+123456789",
        "4111 1111 1111 1111", "4111-1111-1111-1111 4111111111111111", "🙂é +1 (437) 555-0689", "9" * 300 + " 1" * 3000,
    ]
    docs = documents(spark, texts)
    rules = set(personal_data.KINDS[:4])
    for row in personal_data.find_personal_data(docs).collect():
        found = [(s.kind, s.start, s.end) for s in row.personal_data if s.kind in rules]
        assert found == plain_spans(row.text or "")
    clean = {r.doc_id: r for r in personal_data.redact(docs).collect()}
    assert personal_data.redact(docs).columns == docs.columns
    assert clean[len(ODD) + 5].text == "🙂é [PHONE]" and clean[len(ODD) + 5].personal_data == "id"
    assert clean[0].text is None
    assert personal_data.redact(docs.limit(0)).count() == 0


def test_proposals_add_what_looks_like_confirmed_numbers(spark):
    texts = [f"call +1 (437) 555-{i:04d} now" for i in range(60)] + ["call (437) 555-0000 now", "in 1998 there were 12 of 30"]
    rows = {r.doc_id: r.personal_data for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert [s.kind for s in rows[60]] == ["number"]
    assert rows[61] == []


def test_spelled_addresses_and_numbers_without_plus_are_found(spark):
    texts = [
        "write jane (at) example (dot) com soon", "ring (437) 555-0199 at once", "lunch (at) noon, pay 12345678",
        "in 1998 there were 12 of 30, 1999-2004, 10 000 000 people and ISBN 978-3-16-148410-0",
    ]
    rows = personal_data.find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.personal_data] for r in rows] == [[("address", 6, 33)], [("number", 5, 19)], [], []]


def test_numbers_in_pairs_of_digits_are_proposed(spark):
    docs = documents(spark, ["ring 06 12 34 56 78 today"])
    spans = docs.select(personal_data.proposed_spans(F.col("text"))["number"].alias("spans")).first().spans
    assert [s.found for s in spans] == ["06 12 34 56 78"]


def test_licences(spark):
    texts = ODD + [
        "Released under the MIT License. MIT\nLicense", "gnu general public  License v3, CC-BY",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "a person may obtain permission to copy, free of charge", "mit licenses", "éMIT License",
    ]
    rows = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    assert [rows[i].n_words for i in range(len(texts))] == [len(pattern.findall(t or "")) for t in texts]
    labels = [sorted({n.label for n in rows[i].names} | {s.label for s in rows[i].statements}) for i in range(len(texts))]
    assert labels == [[]] * len(ODD) + [["mit"], ["cc-by", "gpl"], ["mit"], [], [], []]
    assert [n.start for n in rows[len(ODD)].names] == [3, 5]


def test_licence_names_between_underscores(spark):
    row = licenses.scan_licenses(documents(spark, ["see _CC BY 4.0_ for terms"])).first()
    assert [(n.label, n.start) for n in row.names] == [("cc-by", 1)]


def test_page_text_keeps_the_article_only(spark):
    site = "<nav><a>Home</a></nav><div>Site motto</div>{}<div class='comments'>Nice!</div><footer>(c)</footer>"
    rows = [
        (1, "http://a.org/x/1", site.format("<article><h1>One</h1><p>A &amp; b<b>c</b>\n d<script>var t='</p>'</script></article>")),
        (2, "http://a.org/x/2", site.format("<div>First text</div><div>more of it</div>")),
        (3, "http://a.org/x/3", site.format("<div>Second text</div>")),
        (4, "http://a.org/x/4", site.format("<div>Second text</div>")),
        (5, None, "<p>alone<br>here &copy; 1 < 2"),
        (6, "http://b.org/", None),
        (7, "not a url", ""),
        (7, "not a url", ""),
    ]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert sorted((r.page_id, r.text) for r in found.collect()) == [
        (1, "One A & bc d"), (2, "First text more of it"), (3, "Second text"), (4, "Second text"),
        (5, "alone here © 1 < 2"), (6, ""), (7, ""), (7, ""),
    ]


def test_lines_around_an_article_are_compared_with_other_pages(spark):
    site = ("<div>Site motto</div><h1>On {0}</h1><article><p>Story of {0}</p><p>A quoted line</p></article>"
            "<p>Written near {0}</p><div>All rights reserved</div>")
    topics = ["rivers", "lakes", "lakes", "hills", "woods", "moors", "coasts", "fields"]
    rows = [(i, f"http://a.org/x/{i}", site.format(t)) for i, t in enumerate(topics)]
    rows.append((len(rows), None, site.format("caves")))
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert [r.text for r in found.orderBy("page_id").collect()] == [
        *[f"On {t} Story of {t} A quoted line Written near {t}" for t in topics], "Story of caves A quoted line"]


@pytest.mark.parametrize(("page", "text"), [
    ("<article>Text<article class='comment-body'>Nice!</article> end</article>", "Text end"),
    ("<aside><article>Read this too</article></aside><article>Text</article>", "Text"),
    ("<nav>Menu<article>Text</article>", "Text"),
    ("<p>Before <svg class='icon'/>after</p><p><svg><text>x</text><path d=''/></svg>end", "Before after end"),
    ("<p>See <a title='The Hidden Valley'>the valley</a><span hidden>no</span>", "See the valley"),
    ("<h2 id='search-algorithms'>Search</h2><section id='social-history'>History</section><div id='search-box'>Find</div>", "Search History"),
    ("<article><ul><li class='share'>Share<li>Fact one<li>Fact two</ul><p class=ad>Buy<p>More</article>", "Fact one Fact two More"),
    ("<div class='main sidebar-left'><p>Text</div>", "Text"),
    ("<div><b>" * 3000 + "x", "x"),
])
def test_page_blocks_are_dropped_by_whole_names(page, text):
    assert pages.main_text(pages.text_lines(page), ()) == text


@pytest.mark.parametrize("parts", [1, 7])
def test_equal_pages_get_equal_texts(spark, parts):
    site = "<div>Home News Contact</div><div>{}</div><div>All rights reserved</div>"
    texts = ["The same long story about rivers and hills"] * 6 + ["Another story, told at about the same length", "A third one of similar length, on lakes"]
    rows = [(i, f"http://a.org/x/{i}", site.format(t)) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(parts, "page_id")
    assert [r.text for r in pages.extract_main_text(table).orderBy("page_id").collect()] == texts
    assert pages.extract_main_text(table.limit(0)).count() == 0


def test_longest_common_subsequence():
    own, other = list("xaybzcq"), list("abcxyz")
    shared = pages.shared_lines(own, other)
    assert [own[i] for i in sorted(shared)] in (list("abc"), list("xyz"))
    assert pages.shared_lines([], other) == set()


def plain_components(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    top = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                    top[i] = top[j] = min(top[i], top[j])
    return top


@pytest.mark.parametrize("block", [1024, 8])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block):
    """Copies of one text with ever more words changed, so that links form chains; also in small blocks."""
    monkeypatch.setattr(near_duplicates, "_BLOCK", block)
    base, rng, texts = words(1, 150), random.Random(5), []
    for copy in range(40):
        changed = list(base)
        for at in rng.sample(range(150), copy % 9):
            changed[at] = f"new{copy}x{at}"
        texts.append(" ".join(changed))
    texts += ODD + ["Short one", "short ONE", " ".join(words(2, 80)), " ".join(words(2, 80)) + " end"]
    docs = documents(spark, texts, first=10)
    found = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(docs.union(docs.limit(3))).collect()}
    expected = plain_components({10 + i: t for i, t in enumerate(texts)})
    assert found == expected
    kept = near_duplicates.drop_near_duplicates(docs.union(docs.limit(3)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({*expected.values()})
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_pairs_at_the_least_similarity_are_linked(spark):
    """Each pair shares 30 of 40 shingles, exactly 0.75."""
    texts = []
    for pair in range(400):
        start = [f"{w}{pair}" for w in words(1000 + pair, 34)]
        texts += [" ".join(start + [f"{side}{pair}x{i}" for i in range(5)]) for side in "ab"]
    found = near_duplicates.group_near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(800)}
    assert {r.n_shingles for r in found} == {35}


@pytest.mark.parametrize("joined", ["true", "false"])
def test_repeated_spans_match_a_plain_scan(spark, joined):
    """Once in a single task, once with the paths of an anchor dealt to several tasks."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, joined)
    try:
        check_repeated_spans(spark)
    finally:
        spark.conf.set(setting, before)


def check_repeated_spans(spark):
    shared = words(3, 60)
    texts = [
        " ".join(words(4, 30) + shared), " ".join(shared[10:50] + words(5, 10)), " ".join(shared[:19]),
        " ".join(words(6, 25) * 3), " ".join(shared), *ODD,
        *(" ".join(words(20 + i, 9) + shared[i % 7 : 30 + i % 11] + words(50 + i, 5)) for i in range(30)),
    ]
    docs = documents(spark, texts)
    loose = spark.createDataFrame([(None, " ".join(shared), "", 0)], docs.schema)
    rows = {r.doc_id: r for r in repeated_spans.remove_repeated_spans(docs.union(docs.limit(2)).union(loose)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        own = (text or "").encode().split()
        covered = [False] * len(own)
        for s in range(len(own) - 19):
            window = tuple(own[s : s + 20])
            if window in seen:
                covered[s : s + 20] = [True] * 20
            seen.add(window)
        left = b" ".join(w for w, c in zip(own, covered, strict=True) if not c).decode()
        assert (rows[i].n_words, rows[i].n_removed, rows[i].text) == (len(own), sum(covered), left)
    assert rows[None].n_removed == 0


def test_benchmark_items_are_found_with_other_numbers_and_names(spark):
    item = "A train leaves the station with Anna at 40 km per hour and comes back after 3 hours, how far did Anna go"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (1, item)], "item_id long, text string")
    before, after = " ".join(words(7, 33)), " ".join(words(8, 21))
    texts = [
        f"{before} {item} {after}", f"{before} {item.replace('40', '75').replace('Anna', 'Peter')} {after}",
        f"{before} {item.replace('Anna at', 'Peter at')} {after}", f"{before} {after}", item.upper(), *ODD,
    ]
    docs = documents(spark, texts)
    found = contamination.find_benchmark_items(docs.union(docs.limit(1)), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 1), (4, 1)]
    left = contamination.drop_contaminated(docs, benchmark)
    assert left.count() == len(texts) - 3 and left.columns == docs.columns


def test_windows_with_a_common_phrase_and_half_a_hash_are_no_repeats(spark):
    """Two texts that share their anchor and the upper 32 bits of their hash."""
    texts = [
        "w37 w16 w80 w10 w18 w22 w8 w59 w85 w0 w14 w68 w96 w40 w42 w4 w93 w85 w23 w97",
        "w37 w16 w80 w10 w18 w22 w19 w63 w35 w70 w17 w13 w42 w58 w5 w98 w10 w5 w88 w98",
    ]
    assert [r.n_removed for r in repeated_spans.remove_repeated_spans(documents(spark, texts)).collect()] == [0, 0]


def held_items(spark, texts: list[str], items: list[str]) -> list[tuple[int, int]]:
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contamination.find_benchmark_items(documents(spark, texts), benchmark).collect()
    return sorted((r.doc_id, r.item_id) for r in found)


def test_versions_of_a_benchmark_item_do_not_hide_each_other(spark):
    item = "a farmer sells 3 baskets of plums and 4 baskets of pears at the market on the first day of the month before noon"
    row = "put these in order " + " ".join(map(str, range(20, 34))) + " and name the largest"
    other, third = (item.replace("3", a).replace("4", b) for a, b in (("7", "9"), ("5", "5")))
    gap = " ".join(words(9, 30))
    torn = item.replace("4", "also 4").replace("the first", "just the first")
    texts = [f"{item} {gap} {other}", f"{other} {gap} {third}", third, f"{gap} {row}", torn, " ".join(map(str, range(50, 90)))]
    assert held_items(spark, texts, [item, row]) == [(0, 0), (1, 0), (2, 0), (3, 1), (4, 0)]


def test_repeated_parts_of_a_benchmark_item(spark):
    """A part said a thousand times is no item by itself; with the rest it is, and the share covers both."""
    first = "a farmer sells 3 baskets of plums and many baskets of"
    rest = "pears at the old market on the first day of the month before noon"
    often = " ".join(f"{first} x{i}" for i in range(1000))
    benchmark = spark.createDataFrame([(0, f"{first} {rest}")], "item_id long, text string")
    docs = documents(spark, [often, f"{often} {rest}", f"{often} {rest} {often}", rest])
    found = contamination.find_benchmark_items(docs, benchmark).orderBy("doc_id").collect()
    assert [(r.doc_id, round(r.share, 3)) for r in found] == [(1, 1.0), (2, 1.0), (3, 0.56)]


def test_short_benchmark_items_are_found_at_every_place(spark):
    items = ["Which river runs through the old town", "Name the 3 largest moons of that planet", "how many legs have 4 cats", "17", "Quito"]
    before = words(10, 8)
    texts = [" ".join([*before[:i], items[k], *before[i:]]) for k in range(5) for i in range(5)]
    texts += ["how many legs have 6 cats", "how many legs have 6 dogs", "18 Lima"]
    assert held_items(spark, texts, items) == [(5 * k + i, k) for k in range(5) for i in range(5)] + [(25, 2)]


def area(scores: list[float], labels: list[int]) -> float:
    good = [s for s, y in zip(scores, labels, strict=True) if y]
    bad = [s for s, y in zip(scores, labels, strict=True) if not y]
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


@pytest.mark.parametrize(("label", "least"), [("quality", 0.97), ("toxic", 0.9)])
def test_classifiers_on_held_out_documents(spark, data_root, label, least):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    scored = quality.score_quality if label == "quality" else toxicity.score_toxicity
    rows = scored(docs, labels).join(held, "doc_id").select("score", label).collect()
    assert area([r[0] for r in rows], [r[1] for r in rows]) >= least
    assert all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in held.limit(5).collect())


def test_classifiers_take_odd_rows(spark):
    docs = documents(spark, ODD)
    labels = spark.createDataFrame([(1, 1, 0), (5, 0, 1), (None, 1, 1), (6, None, None)], "doc_id long, quality int, toxic int")
    for scored in (quality.score_quality(docs, labels), toxicity.score_toxicity(docs, labels.limit(0))):
        rows = scored.collect()
        assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns


def test_offending_sentences_are_located():
    texts = [" ".join(words(i, 20)) + ". " + ("you idiot there. " if i % 2 else "") + " ".join(words(i + 99, 9)) for i in range(60)]
    model = toxicity.fit_sentences(texts, np.array([i % 2 for i in range(60)], float))
    assert model.locate(texts[1]) == ["you idiot there."]
    assert model.locate(texts[2]) == []


def test_quality_without_labels_is_one_half(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    scores = quality.score_quality(documents(spark, ["some text", "", None]), labels).collect()
    assert [r.score for r in scores] == [0.5] * 3
