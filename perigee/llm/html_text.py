"""The main text of web pages, without what their site repeats on every page.

Pages are cut into blocks, the innermost elements that hold text.  Elements whose tag
or class names a menu, notice, advert or the like are left out.  The other subtrees are
hashed and counted by host, and those that recur on many pages of a host go too.
Single headings and paragraphs stay even so, as different pages may well say the same.
"""

from __future__ import annotations

import hashlib
import html
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.llm.common import stored, table
from perigee.llm.hashing import mix, shingles

MIN_PAGES = 5
BROADCAST_ROWS = 1_000_000
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
# Each orders the shingles of a page anew.
ORDERS = np.random.default_rng(8).integers(1, 2**63, 8, dtype=np.uint64)

# A quote starts a quoted value only after an equals sign; elsewhere it is a character like any other.
VALUE = r"""\s*(?:"[^"]*"|'[^']*')"""
TAG = re.compile(rf"""<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:={VALUE}|=|[^>=]+)*+)>""", re.S)
ATTRIBUTE = re.compile(rf"""([^\s=/"'>][^\s=/>]*)(?:\s*=({VALUE}|\s*[^\s>]*))?""")

# Elements whose content is no text of the page, and is not markup either.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Elements that are never main text, and those that are so only inside an article.
APART = {"nav", "footer", "aside", "form", "button", "select", "noscript", "template", "dialog", "menu", "svg", "head", "object"}
OUTSIDE = {"header"}
# Words in a class, id or role that name such a part.  Inside an article only a whole name counts.
PARTS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "contentinfo",
    "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
BODY = {"html", "body", "article", "main"}
# An open element of the same row ends where the next begins.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements that are text of the article around them, not a box of their own.
TEXT = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "pre", "blockquote", "figcaption", "thead", "tbody", "caption"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that are never a template by themselves.
SINGLE = INLINE | BODY | TEXT
HOLDERS = {"ul", "ol", "dl", "table", "div", "section", "article", "main", "body", "blockquote"}


def _apart(tag: str, attributes: str, in_article: bool, in_text: bool) -> bool:
    if tag in APART or tag in OUTSIDE and not in_article:
        return True
    if "=" not in attributes and "hidden" not in attributes.lower() or tag in BODY:
        return False
    given = {name.lower(): value.strip().strip("\"'").lower() for name, value in ATTRIBUTE.findall(attributes)}
    if "hidden" in given or given.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", given.get("style", "")):
        return True
    if in_text and tag in INLINE:
        return False  # part of a sentence, whatever it is called
    # Ids of headings, paragraphs and sections are made from what these say.
    kinds = ("class", "role") if tag in TEXT | {"section"} else ("class", "role", "id")
    names = [(kind, name) for kind in kinds for name in given.get(kind, "").split()]
    return not PARTS.isdisjoint(w for kind, name in names for w in ([name] if in_article or kind == "id" else re.findall("[a-z]+", name)))


class _Blocks(list):
    """Texts of blocks, each with whether it lies in an article and is a heading.

    Any stretch of them has a hash that takes no second look at the texts.
    """

    def __init__(self):
        super().__init__()
        self.sums, self.powers, self.inverses, self.bodies = [0], [1], [1], [0]

    def add(self, text: str, inside: bool, heading: bool) -> None:
        self.append((text, inside))
        name = int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big")
        self.sums.append((self.sums[-1] + name * self.powers[-1]) % 2**64)
        self.powers.append(self.powers[-1] * BASE % 2**64)
        self.inverses.append(self.inverses[-1] * INVERSE % 2**64)
        self.bodies.append(self.bodies[-1] + (not heading))

    def digest(self, tag: str, first: int) -> int | None:
        """Hash of an element with the blocks from `first` on; None if they are headings alone."""
        if self.bodies[-1] == self.bodies[first]:
            return None
        blocks = (self.sums[-1] - self.sums[first]) * self.inverses[first] % 2**64
        return int.from_bytes(hashlib.blake2b(f"{tag} {len(self) - first} {blocks}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def blocks(page: str | None) -> tuple[list[str], list[dict]]:
    """Texts of the blocks in page order, and the subtrees over them that might be a template.

    Where the page marks articles, only their blocks count.  A subtree has its first
    block, the one after its last, and a hash.
    """
    page, found, inline, subtrees = page or "", _Blocks(), [], []
    open_tags: list[tuple[str, bool, int]] = []  # each with whether it is left out and its first block
    depth = {"article": 0, "text": 0, "heading": 0}  # open elements of these kinds
    kinds = (("article", {"article", "main"}), ("text", TEXT), ("heading", HEADINGS))

    def in_article() -> bool:
        return depth["article"] > 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(inline)).split())
        if text:
            found.add(text, in_article(), depth["heading"] > 0)
        inline.clear()

    def close(index: int) -> None:
        if any(tag[0] not in INLINE for tag in open_tags[index:]):
            end_block()
        while len(open_tags) > index:
            name, _, first = open_tags.pop()
            for kind, names in kinds:
                depth[kind] -= name in names
            # Single headings and paragraphs may say the same on many pages.
            if first < len(found) and name not in SINGLE and (digest := found.digest(name, first)) is not None:
                subtrees.append((first, len(found), digest))

    at = 0
    while at < len(page):
        tag = TAG.search(page, at)
        if not (open_tags and open_tags[-1][1]):
            inline.append(page[at : tag.start() if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            index = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None)
            if index is not None:
                close(index)
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in VOID:
            if name == "hr":
                end_block()
            inline.append(" " if name == "br" and not (open_tags and open_tags[-1][1]) else "")
            continue
        if name not in INLINE:
            # A new block ends an open paragraph, and a list item or cell the one before it.
            ends = SIBLINGS.get(name, set()) | {"p"}
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] in ends:
                    close(i)
                    break
                if open_tags[i][0] in HOLDERS:
                    break
            end_block()
        left_out = bool(open_tags and open_tags[-1][1]) or _apart(name, tag[3], in_article(), depth["text"] > 0)
        open_tags.append((name, left_out, len(found)))
        for kind, names in kinds:
            depth[kind] += name in names
    close(0)
    end_block()
    if any(inside for _, inside in found):
        before = [0, *itertools.accumulate(int(inside) for _, inside in found)]
        subtrees = [(before[first], before[last], digest) for first, last, digest in subtrees if before[first] < before[last]]
        found = [block for block in found if block[1]]
    return [text for text, _ in found], [{"first": a, "last": b, "digest": d} for a, b, d in subtrees]


def _signatures(texts: list[str]) -> list[int]:
    """The smallest shingle of a page in each of several orders; two pages share as many as they share text."""
    marks = shingles(" ".join(texts), 3)
    return [int(mix(marks ^ order).min().view(np.int64)) for order in ORDERS] if len(marks) else [0] * len(ORDERS)


def extract_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """One row per page: page_id, url, text.

    A subtree goes if it stands on at least `min_pages` different pages of its host,
    however large the host is.  Copies of one page share their signatures and count as one page, so an
    article that was published many times stays.  The order that tells most pages
    apart counts, as in others the smallest shingle may be one of the template.  Null and empty pages have an empty text.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [blocks(page) for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "blocks": [p[0] for p in parts], "subtrees": [p[1] for p in parts], "signatures": [_signatures(p[0]) for p in parts]})

    kind = pages.schema["page_id"].dataType.simpleString()
    parsed = stored(
        pages.select("page_id", "url", "html").mapInPandas(cut, f"page_id {kind}, url string, blocks array<string>, subtrees array<struct<first:int,last:int,digest:long>>, signatures array<long>")
        .withColumn("host", F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://(?:[^/?#@]*@)?([^/?#:]+)", 1)))
    )
    seen = parsed.where("host <> ''").select("host", "signatures", F.explode(F.array_distinct("subtrees.digest")).alias("subtree"))
    frequent = stored(seen.groupBy("host", "subtree").agg(F.count("*").alias("copies")).where(F.col("copies") >= min_pages))
    if frequent.count() <= BROADCAST_ROWS:
        frequent = F.broadcast(frequent)
    counted = (
        seen.join(frequent, ["host", "subtree"]).select("host", "subtree", "copies", F.posexplode("signatures").alias("order", "signature")).distinct()
        .groupBy("host", "subtree", "copies", "order").agg(F.count("*").alias("n"))
        .groupBy("host", "subtree", "copies").agg(F.max("n").alias("n"))
        # Near copies of one page share most signatures; different pages do not.
        .where((F.col("n") >= min_pages) & (2 * F.col("n") >= F.col("copies")))
    )
    recurring = stored(
        counted.groupBy("host").agg(F.collect_set("subtree").alias("template"))
    )
    if recurring.count() <= BROADCAST_ROWS:
        recurring = F.broadcast(recurring)
    gone = F.filter("subtrees", lambda t: F.array_contains("template", t.digest))
    own = F.when(F.col("template").isNull(), F.col("blocks")).otherwise(
        F.filter("blocks", lambda _, i: ~F.exists(gone, lambda t: (t.first <= i) & (i < t.last))))
    return parsed.join(recurring, "host", "left").select("page_id", "url", F.array_join(own, "\n\n").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    return extract_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
