"""Main text of web pages, by differencing each page with pages at nearby URLs of its host.

Elements that never hold content (menus, forms, scripts, adverts, comments and the like) are dropped by their tag,
role, class or id. The page is then compared with others of its directory and host: text lines are aligned by a
longest common subsequence, and lines that both pages share come from the site's template and are deleted. Lines
of an article or main element always stay, since pages may quote each other; the comparison decides on those around
it, such as a headline above the element or a motto that all pages carry.

Every directory and host has a few reference pages, chosen by a hash of their lines. So equal pages of a directory
get equal texts, however the table is stored, and a host of any size is shared by many tasks.

Null and empty pages give an empty text. A page without a URL or without another page to compare with is judged by
its elements alone.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)"
    r"|<(script|style|noscript|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[!?/][^>]*>",
    re.S | re.I,
)
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_NEVER = set("nav footer aside form button dialog menu head svg math template object select".split())
_HEADINGS = {f"h{i}" for i in range(1, 7)}
_CONTENT = {"article", "main"}
# Start tags that end an open element whose own end tag may be left out, and the element that limits their reach.
_ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr"}, {"table"}),
}
_ENDS_PARAGRAPH = _HEADINGS | _CONTENT | set(
    "address aside blockquote details dialog div dl fieldset figcaption figure footer form header hr menu nav ol p pre"
    " section table ul".split()
)
_ATTRIBUTE = re.compile(r"""([^\s"'=<>/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# A class or id marks boilerplate if one of its words is of the first kind and all others are of the second.
_ADVERTS = set("ad ads advert adverts advertisement advertising promo promoted promotion sponsor sponsored teaser teasers".split())
_COMMENTS = set("comment comments disqus replies reply respond".split())
_MARKS = _ADVERTS | _COMMENTS | set(
    "banner breadcrumb breadcrumbs consent cookie cookies footer gdpr login masthead menu modal nav navbar navigation"
    " newsletter notice notices pagination popup related search share sharing sidebar signup skip social subscribe"
    " toolbar widget widgets".split()
)
_PLACES = set(
    "area articles bar block body bottom box buttons container content form header icons inner item items left link links"
    " list main message outer page panel policy post posts primary right row secondary section site slot thread to top"
    " unit wrap wrapper".split()
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _names_boilerplate(names: str, marks: set[str]) -> bool:
    for name in names.split():
        words = [w.lower() for w in _WORD.findall(name)]
        if any(w in marks for w in words) and all(w in marks or w in _PLACES for w in words):
            return True
    return False


def _is_boilerplate(tag: str, attributes: str, in_content: bool, by_name: bool) -> bool:
    if tag in _NEVER or tag == "header" and not in_content:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    found = {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)}
    style = found.get("style", "").replace(" ", "").lower()
    if "hidden" in found or found.get("aria-hidden", "").lower() == "true" or "display:none" in style:
        return True
    if tag in _HEADINGS or not by_name:
        return False
    # An article may carry the names of things around it; only comments and adverts are marked up as articles.
    marks = _ADVERTS | _COMMENTS if tag == "article" else _MARKS
    return found.get("role", "").lower() in _ROLES or _names_boilerplate(f"{found.get('class', '')} {found.get('id', '')}", marks)


def _lines(page: str, by_name: bool) -> list[tuple[bool, str]]:
    lines: list[tuple[bool, str]] = []
    parts: list[str] = []
    # Open elements: tag, whether it is dropped, whether it is an article or main element.
    stack: list[tuple[str, bool, bool]] = []
    count: Counter[str] = Counter()
    dropped = content = 0

    def end_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((content > 0, text))
        parts.clear()

    def close(depth: int) -> None:
        nonlocal dropped, content
        if not dropped and any(e[0] not in _INLINE or e[1] for e in stack[depth:]):
            end_line()
        for tag, is_dropped, is_content in stack[depth:]:
            count[tag] -= 1
            dropped -= is_dropped
            content -= is_content
        del stack[depth:]

    def nearest(tags: set[str], limits: set[str]) -> int | None:
        if not any(count[t] for t in tags):
            return None
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in tags:
                return i
            if stack[i][0] in limits:
                return None
        return None

    at = 0
    for token in _TOKEN.finditer(page):
        if not dropped:
            parts.append(page[at : token.start()])
        at = token.end()
        closing, tag, attributes = token[2], (token[3] or "").lower(), token[4]
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if closing:
            # An end tag reaches past inline elements only if it is a block's own, and never out of an article.
            limits = _CONTENT if tag not in _INLINE else {e[0] for e in stack} - _INLINE
            depth = nearest({tag}, limits - {tag})
            if depth is not None:
                close(depth)
            elif tag not in _INLINE and not dropped:
                end_line()
            continue
        if tag in _CONTENT and dropped:
            # A dropped element that is never closed ends where the article begins.
            first = next(i for i, e in enumerate(stack) if e[1])
            if not re.compile(rf"</{stack[first][0]}\b", re.I).search(page, at):
                close(first)
        if tag in _ENDED_BY:
            depth = nearest(*_ENDED_BY[tag])
        elif tag in _ENDS_PARAGRAPH:
            depth = nearest({"p"}, {"table", "td", "th", "button", "object"} | _CONTENT)
        else:
            depth = None
        if depth is not None:
            close(depth)
        drops = tag not in _EMPTY and _is_boilerplate(tag, attributes, content > 0, by_name)
        if not dropped and (drops or tag not in _INLINE):
            end_line()
        if tag not in _EMPTY and not (drops and attributes.rstrip().endswith("/")):
            stack.append((tag, drops, tag in _CONTENT))
            count[tag] += 1
            dropped += drops
            content += tag in _CONTENT
    if not dropped:
        parts.append(page[at:])
    end_line()
    return lines


def text_lines(page: str | None) -> list[tuple[bool, str]]:
    """The page's text blocks in order, each with whether it stands inside an article or main element.

    Blocks of elements that never hold content are left out, and white space inside a block is one space. If that
    leaves nothing, the names of a wrapper have misled, and only tags and hidden elements count.
    """
    return _lines(page or "", True) or _lines(page or "", False)


def shared_lines(own: Sequence, other: Sequence) -> set[int]:
    """Positions in `own` of a longest common subsequence with `other`."""
    places = defaultdict(list)
    for j, line in enumerate(other):
        places[line].append(j)
    ends: list[int] = []
    steps: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(own):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            step = (i, steps[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                steps.append(step)
            else:
                ends[k], steps[k] = j, step
    found, step = set(), steps[-1] if steps else None
    while step:
        found.add(step[0])
        step = step[1]
    return found


def _hashes(lines: list[tuple[bool, str]]) -> bytes:
    return np.array([xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) for _, text in lines], np.uint64).tobytes()


def main_text(lines: list[tuple[bool, str]], others: Sequence[bytes]) -> str:
    """Text of a page's lines after deleting its template, which is what the page shares with one of the others.

    Copies of the page share its content as well, so the one that shares least decides, and none that shares over
    three quarters of the text. Around an article, a line goes if any page shares it whose article is another one;
    without such a page to compare with, the article alone is the text.
    """
    own = np.frombuffer(_hashes(lines), np.uint64).tolist()
    size = [len(text) for _, text in lines]
    found = [shared_lines(own, np.frombuffer(o, np.uint64).tolist()) for o in others]
    article = {i for i, (inside, _) in enumerate(lines) if inside}
    if article:
        length = sum(size[i] for i in article)
        unlike = [s for s in found if sum(size[i] for i in s & article) <= 0.75 * length]
        template = set().union(*unlike) if unlike else set(range(len(lines)))
        return " ".join(text for i, (_, text) in enumerate(lines) if i in article or i not in template)
    usable = [s for s in found if s and sum(size[i] for i in s) <= 0.75 * sum(size)]
    template = min(usable, key=lambda s: (sum(size[i] for i in s), sorted(s)), default=set())
    return " ".join(text for i, (_, text) in enumerate(lines) if i not in template)


# Reference pages of a directory and of a host, at most.
_REFERENCES = 4
# Tasks that share the pages of one directory.
_LANES = 16


def _references(parsed: DataFrame) -> DataFrame:
    """Line hashes of reference pages for every host and folder: those of the folder, and those of the host.

    There is a copy for each lane of pages.
    """
    pages = parsed.where("host <> ''").select("host", "folder", F.col("page.hashes").alias("hashes"))
    mark = F.xxhash64("hashes")
    one = pages.groupBy("host", "folder", F.pmod(mark, F.lit(_REFERENCES)).alias("part")).agg(
        F.min(F.struct(mark.alias("mark"), "hashes")).alias("page"))
    near = one.groupBy("host", "folder").agg(F.array_sort(F.collect_list("page")).alias("near"))
    far = one.groupBy("host", "part").agg(F.min("page").alias("page")).groupBy("host").agg(
        F.array_sort(F.collect_list("page")).alias("far"))
    lanes = F.explode(F.sequence(F.lit(0), F.lit(_LANES - 1))).alias("lane")
    return near.join(far, "host").select("host", "folder", F.col("near.hashes").alias("near"), F.col("far.hashes").alias("far"), lanes)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of every row of `pages`, repeated rows and null ids included."""

    @F.pandas_udf("text string, hashes binary, lines array<string>, inside array<boolean>")
    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page in batch:
                lines = text_lines(page)
                inside, texts = [i for i, _ in lines], [t for _, t in lines]
                # Where the article is all that is left, no line is in doubt.
                known = bool(lines) and all(inside)
                rows.append((" ".join(texts), _hashes(lines), None, None) if known else (None, _hashes(lines), texts, inside))
            yield pd.DataFrame(rows, columns=["text", "hashes", "lines", "inside"])

    @F.pandas_udf("string")
    def difference(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for texts, lines, insides, near, far in batches:
            done = []
            for text, own, inside, folder, host in zip(texts, lines, insides, near, far, strict=True):
                if own is not None:
                    blocks = [*zip(inside, own, strict=True)]
                    others = [] if folder is None else [*folder]
                    if any(inside) and others:
                        others += [*host]
                    text = main_text(blocks, others)
                    if others and not any(inside) and len(text) == sum(map(len, own)) + max(len(own) - 1, 0):
                        text = main_text(blocks, [*host])
                done.append(text)
            yield pd.Series(done, dtype=object)

    url = F.coalesce(F.col("url"), F.lit(""))
    path = F.regexp_extract(url, r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*)?([^?#]*)", 1)
    parsed = pages.select(
        "page_id", "url",
        F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(path, r"(?s)^(.*/)[^/]+/?$", 1).alias("folder"),
        F.pmod(F.xxhash64("page_id", "url"), F.lit(_LANES)).cast("int").alias("lane"),
        parse(F.coalesce(F.col("html"), F.lit(""))).alias("page"),
    )
    known = _references(parsed)
    text = difference("page.text", "page.lines", "page.inside", "near", "far").alias("text")
    return parsed.join(known, ["host", "folder", "lane"], "left").select("page_id", "url", text)
