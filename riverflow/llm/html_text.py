"""Main text of web pages by wrappers inferred for each host.

A wrapper is a union-free regular expression over the blocks of a host's pages: each item is a kind of
block that may be repeated, may be optional, and holds either a fixed text or a text slot. Wrappers come
from pages by alignment: what two of them share stays, differing texts become slots, and blocks that only
one has become optional. As merging two wrappers gives a wrapper again, each task first merges the pages it
reads, and only small wrappers are shuffled. The text of a page is what fills the article's slots.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.llm.url_rules import split_url
from riverflow.session import materialize, prepare

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                     r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that never end, that stand within a line of text, and that hold no main text.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
ASIDE = frozenset("nav footer aside form button select dialog menu head title".split())
#: Classes, ids and roles that mark an element as no part of the article. Only a whole name counts: ``site-header`` does,
#: ``with-sidebar``, ``entry-header`` and ``social-history`` don't.
ASIDE_NAMES = re.compile(
    r"(?:(?:site|page|main|top|bottom|left|right|global|primary|secondary|cookie|social|share|post|user)[_-])?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|contentinfo|footer|header|menu|nav|navbar|navigation|newsletter|"
    r"notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:[_-](?:area|bar|banner|block|box|buttons?|container|inner|links?|list|menu|nav|notice|popup|posts?|section|widget|wrapper|\d+))?",
    re.I)
_SPACE = re.compile(r"\s+")
#: Different pages of a host from which on a text that all of them hold is taken for fixed.
FIXED_FROM = 3


def blocks(page: str) -> list[tuple[str, str]]:
    """(kind, text) of each block of a page: its element path, and its text with character references
    decoded and white space turned into single spaces. Unclosed elements end with their parent."""
    out: list[tuple[str, str]] = []
    open_: list[tuple[str, str]] = []
    text: list[str] = []
    article_found = False

    def end_block() -> None:
        words = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        if words:
            out.append(("/".join(label for name, label in open_ if name not in INLINE), words))
        text.clear()

    at = 0
    for mark in _MARKUP.finditer(page):
        text.append(page[at:mark.start()])
        at = mark.end()
        name = (mark[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            end_block()
        elif name == "br":
            text.append(" ")
        if mark[2]:
            if any(name == n for n, _ in open_):
                while open_.pop()[0] != name:
                    pass
        elif name not in EMPTY:
            if name in ("p", "li", "tr", "td", "th", "dt", "dd", "option") or name in _ENDS_PARAGRAPH:
                ended = ("p",) if name not in ("li", "tr", "td", "th", "dt", "dd", "option") else ("p", name)
                for depth in range(len(open_) - 1, -1, -1):
                    if open_[depth][0] in ended:
                        del open_[depth:]
                        break
                    if open_[depth][0] not in INLINE:
                        break
            names = " ".join("".join(found) for found in _NAMES.findall(mark[4])) if mark[4] else ""
            inside = any(n in ("article", "main") for n, _ in open_)
            if name in ("article", "main") and not article_found:  # what holds the article is no aside, whatever its name
                article_found = True
                open_ = [(n, n if n not in ASIDE else label) for n, label in open_]
            named = name not in ("html", "body", "article", "main") and any(
                ASIDE_NAMES.fullmatch(n) and not (inside and n.lower() == "header") for n in names.split())
            aside = name in ASIDE or name == "header" and not inside or named
            open_.append((name, ("!" if aside else "") + name))
    text.append(page[at:])
    end_block()
    return out


_ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p "
                            "pre section table ul".split())


def groups(found: list[tuple[str, str]]) -> Iterator[tuple[str, list[str], str]]:
    """Consecutive blocks of one kind: the kind, their texts, and a digest of these."""
    for kind, part in groupby(found, itemgetter(0)):
        texts = [text for _, text in part]
        yield kind, texts, blake2b("\n".join(texts).encode("utf-8", "replace"), digest_size=12).hexdigest()


def page_wrapper(found: list[tuple[str, str]]) -> list[list]:
    """The wrapper of one page: [kind, digest of a fixed text or null for a slot, repeated, optional]."""
    return [[kind, digest, len(texts) > 1, False] for kind, texts, digest in groups(found)]


def merge_wrappers(a: list[list], b: list[list]) -> list[list]:
    """The smallest wrapper of this form that fits all pages of both."""
    if [x[0] for x in a] == [y[0] for y in b]:
        same = [(0, 0, len(a)), (len(a), len(b), 0)]
    else:
        same = SequenceMatcher(None, [x[0] for x in a], [y[0] for y in b], autojunk=False).get_matching_blocks()
    merged, i, j = [], 0, 0
    for start, other, size in same:
        merged += [[*x[:3], True] for x in a[i:start] + b[j:other]]
        for x, y in zip(a[start:start + size], b[other:other + size]):
            merged.append([x[0], x[1] if x[1] == y[1] else None, x[2] or y[2], x[3] or y[3]])
        i, j = start + size, other + size
    folded: list[list] = []
    for item in merged:
        if folded and folded[-1][0] == item[0]:
            folded[-1] = [item[0], None, True, folded[-1][3] and item[3]]
        else:
            folded.append(item)
    return folded


def content_slots(wrapper: list[list], pages: int) -> tuple[set[str], set[str], set[tuple[str, str]]]:
    """Kinds of block in article or main elements, the other kinds that may hold an article, and (kind, digest) of
    texts that are fixed on the host.

    The article is in the article or main elements of a page that has them, and else in all blocks that are not marked
    as something else. There, the slots of the wrapper hold the text; what stays the same on ``pages`` different pages
    is fixed. If nothing varies, the pages are copies of one article, and all of it is text.
    """
    open_ = [item for item in wrapper if "!" not in item[0]]
    varies = pages >= FIXED_FROM and any(digest is None for _, digest, _, _ in open_)
    fixed = {(kind, digest) for kind, digest, _, optional in open_ if varies and digest is not None and not optional}
    kinds = {item[0] for item in open_ if {"article", "main"} & set(item[0].split("/"))}
    return kinds, {item[0] for item in open_} - kinds, fixed


def extract_text(page: str, marked: set[str], others: set[str], fixed: set[tuple[str, str]]) -> str:
    found = blocks(page)
    kinds = marked if any(kind in marked for kind, _ in found) else others
    return "\n".join(text for kind, texts, digest in groups(found) if kind in kinds and (kind, digest) not in fixed for text in texts)


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper, pages) of every host, with digests of up to ``FIXED_FROM`` different pages. ``pages``: host and html."""
    schema = "host string, wrapper string, pages string"

    def merge(rows: Iterator[tuple[str, list[list], set[str]]], found: dict[str, tuple[list[list], set[str]]]) -> None:
        for host, wrapper, seen in rows:
            known = found.get(host)
            found[host] = (merge_wrappers(known[0], wrapper), set(sorted(known[1] | seen)[:FIXED_FROM])) if known else (wrapper, seen)

    def frame(found: dict[str, tuple[list[list], set[str]]]) -> pd.DataFrame:
        return pd.DataFrame([(host, json.dumps(wrapper), " ".join(sorted(seen))) for host, (wrapper, seen) in found.items()],
                            columns=["host", "wrapper", "pages"])

    def of_page(host: str, page: str) -> tuple[str, list[list], set[str]]:
        wrapper = page_wrapper(blocks(page))
        return host, wrapper, {blake2b(json.dumps(wrapper).encode(), digest_size=8).hexdigest()}

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, tuple[list[list], set[str]]] = {}
        for batch in batches:
            merge(map(of_page, batch["host"], batch["html"]), found)
            if len(found) > 10_000:
                yield frame(found)
                found.clear()
        yield frame(found)

    def join(group: pd.DataFrame) -> pd.DataFrame:
        found: dict[str, tuple[list[list], set[str]]] = {}
        merge(zip(group["host"], map(json.loads, group["wrapper"]), map(set, group["pages"].str.split())), found)
        return frame(found)

    return pages.mapInPandas(learn, schema).groupBy("host").applyInPandas(join, schema)


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html).

    Blocks of text are joined by line feeds. A null or empty html, and a page without an article, give an
    empty text. Pages with a null or odd url share the wrapper of the empty host. Repeated rows give equal
    results, and other columns are not read.
    """
    rows = pages.select("page_id", "url", split_url(F.col("url"))[0].alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    wrappers = materialize(host_wrappers(rows.select("host", "html")), "host-wrappers")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[set[str], set[str], set[tuple[str, str]]]] = {}
        for batch in batches:
            texts = []
            for wrapper, seen, page in zip(batch["wrapper"], batch["pages"], batch["html"]):
                if wrapper not in known:
                    if len(known) > 1000:
                        known.clear()
                    known[wrapper] = content_slots(json.loads(wrapper), len(seen.split()))
                texts.append(extract_text(page, *known[wrapper]))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": list(map(len, texts))})

    id_type = pages.schema["page_id"].dataType.simpleString()
    return rows.join(wrappers, "host").select("page_id", "url", "html", "wrapper", "pages").mapInPandas(
        run, f"page_id {id_type}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of every page."""
    prepare(spark)
    return main_text(spark.read.parquet(f"{root}/pages.parquet"))
