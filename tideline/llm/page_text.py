"""The main text of web pages, found through the template that a site's pages share.

Tokens are the elements that hold text, told apart by their place among their siblings, and
the texts outside marked articles.  Tokens that occur on exactly the same pages of a site are of
one class if they stand in the same element.  Classes on most of its pages whose tokens keep one
order on all of them make up the template, nested as their elements are.  The text between its tokens falls into slots, one for each of its elements; a
page's text is what stands in the slots that hold the article.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.staging import stage

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
    r"|<[/!?a-z][^>]*(?:>|\Z)", re.I | re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""\shidden(?=[\s=/]|\Z)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
#: Elements within a line; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(("article", "main"))
#: Elements, and words in class, id or role, that mark what does not belong to an article.
OTHER_ELEMENTS = frozenset("nav footer aside form button dialog menu head object canvas audio video".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice "
    "notices popup promo recommended related replies respond search share sharing sidebar social sponsor "
    "sponsored subscribe subscription toolbar widget".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: A class belongs to a site's template if this share of the site's pages has it.
TEMPLATE_SHARE = 0.5
#: On sites with fewer pages, a text on most of them may be the article itself.
LEAST_PAGES = 5


class Element(NamedTuple):
    token: int
    parent: int
    tag: str
    in_article: bool
    place: int


class Block(NamedTuple):
    element: int
    text: str
    link_chars: int
    place: int


def is_other(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something besides the article. Headers count only outside of one."""
    if tag in OTHER_ELEMENTS or (tag == "header" and not in_article):
        return True
    if not attributes:
        return False
    words = {w for m in ATTRIBUTE.finditer(attributes)
             for w in re.findall("[a-z]+", (m[2] or m[3] or m[4] or "").lower())}
    return bool(words & OTHER_WORDS) and tag not in ("html", "body", *ARTICLE) \
        or ("header" in words and not in_article) or bool(HIDDEN.search(attributes))


def step_token(parent: int, step: str) -> int:
    """A number for a path, from that of the path before its last step."""
    return (parent * 0x9E3779B97F4A7C15 + zlib.crc32(step.encode("utf-8", "replace")) + 1) & 0x7FFFFFFFFFFFFFFF


def text_token(element: Element, text: str) -> int:
    place = element.token.to_bytes(8, "little")
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8, key=place).digest(), "little") >> 1


def element_name(tag: str, attributes: str) -> str:
    """A tag with its classes and id. Numbers in these differ between pages and are left out."""
    if not attributes or tag in ("html", "body"):
        return tag
    return " ".join([tag, *(w for m in ATTRIBUTE.finditer(attributes)
                            for w in re.findall("[a-z]+", (m[2] or m[3] or m[4] or "").lower()))])


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Elements and text blocks in page order, without those marked as something else than article text."""
    elements = [Element(0, -1, "", False, 0)]
    children: list[dict[str, int]] = [{}]
    found: list[Block] = []
    parts: list[str] = []
    links = 0
    # (tag, index of the element, marked as something else) of each open element
    open_ = [("", 0, False)]

    def close_block() -> None:
        nonlocal links
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append(Block(open_[-1][1], text, links, len(elements) + len(found)))
        parts.clear()
        links = 0

    def add(text: str) -> None:
        nonlocal links
        if text and not open_[-1][2]:
            parts.append(text)
            if any(x[0] == "a" for x in open_[-3:]):
                links += len(text)

    at = 0
    for m in MARKUP.finditer(html):
        add(html[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close_block()
        if m[2]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == tag), 0)
            if depth:
                del open_[depth:]
        elif tag not in VOID and not m[4].endswith("/"):
            if tag == "p" and open_[-1][0] == "p":
                open_.pop()
            _, element, other = open_[-1]
            other = other or is_other(tag, m[4], elements[element].in_article)
            if not other and tag not in INLINE and tag != "p":
                name = element_name(tag, m[4])
                children[element][name] = number = children[element].get(name, 0) + 1
                elements.append(Element(step_token(elements[element].token, f"{name} {number}"), element, tag,
                                        elements[element].in_article or tag in ARTICLE, len(elements) + len(found)))
                children.append({})
                element = len(elements) - 1
            open_.append((tag, element, other))
    add(html[at:])
    close_block()
    return elements, found


def text_held(elements: list[Element], blocks: list[Block]) -> tuple[list[int], list[int]]:
    """Characters outside and inside links in each element, with the elements in it."""
    prose, links = [0] * len(elements), [0] * len(elements)
    for b in blocks:
        prose[b.element] += len(b.text) - b.link_chars
        links[b.element] += b.link_chars
    for i in range(len(elements) - 1, 0, -1):
        prose[elements[i].parent] += prose[i]
        links[elements[i].parent] += links[i]
    return prose, links


TOKENS = ("host string, page_key long, token long, place long, parent long, tag string, in_article boolean, "
          "prose long, links long")


def page_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each token of a page, with how much text it holds. Texts have no ``tag``."""
    for pages in batches:
        rows = []
        for host, key, html in zip(pages["host"], pages["page_key"], pages["html"]):
            elements, blocks = parse_page(html)
            prose, links = text_held(elements, blocks)
            texts = {}
            for b in blocks:
                e = elements[b.element]
                if not e.in_article:
                    texts.setdefault(text_token(e, b.text), (b.place, e.token, None, False,
                                                             len(b.text) - b.link_chars, b.link_chars))
            rows += [(host, key, e.token, e.place, elements[e.parent].token, e.tag, e.in_article, prose[i], links[i])
                     for i, e in enumerate(elements) if i and (prose[i] or links[i])]
            rows += [(host, key, token, *entry) for token, entry in texts.items()]
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in TOKENS.split(", ")])


def article_slots(members: list) -> tuple[list[int], list[int]]:
    """Template elements that hold the article, and those inside them that hold something else.

    A marked article is taken if it is mostly prose.  Otherwise the way leads from the page down
    to the elements that hold most of the text, each a fifth of the site's prose or more.
    """
    elements = {m["token"]: m for m in members if m["tag"]}
    prose = lambda m: m["prose"] > m["links"]
    roots = [t for t, m in elements.items() if m["in_article"] and prose(m)
             and not (m["parent"] in elements and elements[m["parent"]]["in_article"])]
    if not roots:
        inside: dict[int, list] = {}
        for m in elements.values():
            inside.setdefault(m["parent"], []).append(m)
        total = sum(m["prose"] for m in inside.get(0, []))
        roots, held = [0], total
        while len(roots) == 1:
            large = [m for m in inside.get(roots[0], []) if prose(m) and m["prose"] >= 0.2 * total]
            if not large or sum(m["prose"] for m in large) < 0.5 * held:
                break
            roots, held = [m["token"] for m in large], large[0]["prose"]
    others = [t for t, m in elements.items() if not prose(m) and m["tag"] not in HEADINGS]
    return roots, others


def choose_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for sites in batches:
        chosen = [article_slots(members) for members in sites["members"]]
        fixed = [[m["token"] for m in members if not m["tag"]] if n >= LEAST_PAGES else []
                 for members, n in zip(sites["members"], sites["site_pages"])]
        yield pd.DataFrame({"host": sites["host"], "slots": [c[0] for c in chosen],
                            "others": [c[1] for c in chosen], "fixed": fixed})


def site_templates(pages: DataFrame) -> DataFrame:
    """For each ``host``: ``slots`` that hold the article, ``others`` inside them that do not, ``fixed`` texts."""
    tokens = stage(pages.mapInPandas(page_tokens, TOKENS), "page-tokens")
    sites = pages.groupBy("host").agg(F.count(F.lit(1)).alias("site_pages"))
    # Equal signatures: the tokens occur on the same pages.
    common = stage(
        tokens.groupBy("host", "token")
        .agg(F.bit_xor(F.xxhash64("page_key")).alias("signature"), F.count(F.lit(1)).alias("on_pages"),
             F.min("parent").alias("parent"), F.min("tag").alias("tag"), F.max("in_article").alias("in_article"),
             F.sum("prose").alias("prose"), F.sum("links").alias("links"))
        .join(sites, "host").where(F.col("on_pages") >= TEMPLATE_SHARE * F.col("site_pages")), "common-tokens")
    one_class = ["host", "parent", "signature", "on_pages"]
    order = F.array_distinct(F.transform(F.sort_array(F.collect_list(F.struct("place", "token"))), lambda x: x["token"]))
    ordered = (tokens.select("host", "token", "page_key", "place").join(common.select(*one_class, "token"), ["host", "token"])
               .groupBy(*one_class, "page_key").agg(F.xxhash64(order).alias("order"))
               .groupBy(*one_class).agg(F.min("order").alias("least"), F.max("order").alias("most"))
               .where("least = most").select(*one_class))
    template = (common.join(ordered, one_class, "left_semi").groupBy("host", "site_pages")
                .agg(F.collect_list(F.struct("token", "parent", "tag", "in_article", "prose", "links")).alias("members")))
    return template.mapInPandas(choose_slots, "host string, slots array<long>, others array<long>, fixed array<long>")


def article_text(html: str, slots: set[int], others: set[int], fixed: set[int]) -> str:
    """The text in the template's article slots; of pages built otherwise, the marked article or all prose.

    An extra element can shift its siblings into each other's slots.  So a slot for other things is left
    out only if it holds mostly links here too, and unmarked slots count only if they hold most of the prose.
    """
    elements, blocks = parse_page(html)
    prose, links = text_held(elements, blocks)
    inside: list[bool] = []
    for i, e in enumerate(elements):
        inside.append((e.token not in others or prose[i] > links[i]) and (e.token in slots or (e.parent >= 0 and inside[e.parent])))
    own = [b for b in blocks if elements[b.element].in_article or text_token(elements[b.element], b.text) not in fixed]
    kept = [b for b in own if inside[b.element]]
    size = lambda some: sum(len(b.text) - b.link_chars for b in some)
    if not any(elements[b.element].in_article for b in kept) and 2 * size(kept) < size(own):
        kept = []
    kept = (kept or [b for b in own if elements[b.element].in_article]
            or [b for b in own if 2 * b.link_chars < len(b.text)])
    return " ".join(b.text for b in kept)


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def extract_pages(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars`` (code points) to every row of ``pages``.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined by one space in page order.  Null and empty pages give an empty text.  Pages
    without a host count as one site.  Repeated rows give repeated results.
    """
    kept = [c for c in pages.columns if c not in ("text", "n_chars")]
    source = pages.select(host_of(F.col(url)).alias("host"), F.xxhash64(url, html).alias("page_key"),
                          F.coalesce(html, F.lit("")).alias("html"))
    templates = stage(site_templates(source), "site-templates").withColumnRenamed("host", "_host")

    @F.pandas_udf("string")
    def text(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for htmls, *templates in batches:
            yield pd.Series([article_text(h, *(set(() if t is None else t) for t in template))
                             for h, *template in zip(htmls, *templates)], dtype="object")

    return (pages.select(*kept, host_of(F.col(url)).alias("_site"))
            .join(templates, F.col("_site") == F.col("_host"), "left")
            .withColumn("text", text(F.coalesce(html, F.lit("")), "slots", "others", "fixed"))
            .select(*kept, "text", F.char_length("text").cast("long").alias("n_chars")))
