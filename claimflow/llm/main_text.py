"""Main text of web pages by the tags around it, and by what the pages of a host share.

Each page becomes a row of text blocks, each with the tags that are open there.
Blocks of menus, adverts, comments and the like are left out. A page with an
article, or else a main element, gives all other blocks in it. From a page with
neither, blocks that nearly all pages of its host show are left out as well.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.llm.storage import small_batches, stored
from claimflow.llm.url_filter import host_and_path
from claimflow.operators.joins import bounded_broadcast

#: Elements that start and end a block of text.
BLOCKS = set("""
address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3
h4 h5 h6 head header hr html iframe legend li main menu nav noscript object ol option p pre script search section select style summary
svg table tbody td template textarea tfoot th thead title tr ul
""".split())
#: Elements without content.
EMPTY = {"hr"}
#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
#: Elements that hold no main text.
ASIDE = set("aside button dialog footer form head iframe menu nav noscript object option script search select style svg template textarea title".split())
#: Words in a class, id or role that mark such parts.
MARKS = set("""
ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer discussion
disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification outbrain pagination pager
popup promo promoted promotion recommended related replies reply respond responses search share sharing sidebar signup social sponsor
sponsored subscribe subscription taboola tags toolbar topbar widget
""".split())
#: Words that may stand beside a mark in one name, as in comment-list. Any other word gives the name another meaning, as in with-sidebar.
BESIDE = set("""
area bar block body bottom box btn button buttons col column container content form group header heading icon icons inner item items left
link links list main media outer page panel post posts right row section site slot text thread title top unit user wrap wrapper
""".split())
SHARED = 0.9  # part of a host's distinct pages that show a block of its template

_TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)", re.S)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I | re.S)


@lru_cache(1 << 16)
def is_mark(name: str) -> bool:
    """Whether one class, id or role says that its element is no main text."""
    parts = set(re.split(r"[^a-z]+", name.lower())) - {""}
    return bool(parts & MARKS) and parts <= MARKS | BESIDE


def blocks(page: str | None) -> Iterator[tuple[tuple[str, ...], str]]:
    """The open elements and the text of every block, in page order.

    An element is named by its tag, with ``!`` after it where its class, id or
    role marks it as no main text. White space in a block is one blank.
    Comments and inline tags vanish; a tag that is never closed ends with what
    surrounds it.
    """
    page = page or ""
    path: list[str] = []
    text: list[str] = []
    at = 0

    def flush() -> Iterator[tuple[tuple[str, ...], str]]:
        found = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if found:
            yield tuple(path), found

    while True:
        tag = _TAG.search(page, at)
        text.append(page[at : tag.start() if tag else len(page)])
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if name == "br":
            text.append(" ")
        if name not in BLOCKS:
            continue
        yield from flush()
        if tag[1]:
            names = [x.rstrip("!") for x in path]
            if name in names:
                del path[len(names) - 1 - names[::-1].index(name) :]
            continue
        if path and path[-1].rstrip("!") in {"p", "li", "dt", "dd", "option"} and (path[-1].rstrip("!") == name or path[-1].rstrip("!") == "p"):
            path.pop()
        marked = any(is_mark(x) for m in _NAMES.finditer(tag[3]) for x in (m[1] or m[2] or m[3] or "").split())
        if name in EMPTY or tag[3].endswith("/"):
            continue
        path.append(name + "!" * (marked and name not in {"html", "body"}))
        if name in RAW:
            end = re.compile(rf"</{name}", re.I).search(page, at)
            text.append(page[at : end.start() if end else len(page)])
            yield from flush()
            at = end.start() if end else len(page)
    yield from flush()


@lru_cache(1 << 16)
def aside(path: tuple[str, ...]) -> bool:
    """Whether a block with these open elements is no main text."""
    inner = path.index("article") if "article" in path else len(path)
    held = max((k for k, x in enumerate(path) if x in {"article", "main"}), default=-1)
    return any(x.endswith("!") or x in ASIDE and not (x == "form" and k < held) or x == "header" and k < inner for k, x in enumerate(path))


def candidates(page: str | None) -> tuple[list[tuple[tuple[str, ...], str]], bool]:
    """The blocks that may be main text, and whether an article or main element holds them."""
    every = list(blocks(page))
    # Where nothing is left, a form may hold the whole page.
    found = [x for x in every if not aside(x[0])] or [x for x in every if not aside(tuple(y for y in x[0] if y != "form"))]
    for name in ("article", "main"):
        within = [x for x in found if name in x[0]]
        if within:
            return within, True
    return found, False


def block_key(path: tuple[str, ...], text: str) -> int:
    return int.from_bytes(blake2b(f"{'/'.join(path)} {text}".encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def without_template(found: list[tuple[tuple[str, ...], str]], template: set[int]) -> list[tuple[tuple[str, ...], str]]:
    """The blocks that are not in the template; all of them where that would take half the text, as from two versions of one page."""
    left = [x for x in found if x[0][-1:] in {("h1",), ("h2",)} or block_key(*x) not in template]
    size = lambda some: sum(len(text) for _, text in some)
    return left if 2 * size(left) > size(found) else found


def templates(rows: DataFrame) -> DataFrame:
    """(host, template): keys of the blocks on nearly all of a host's distinct pages without an article or main element.

    Pages with the same blocks count once, and a single page has no template.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hosts, keys = [], []
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found, marked = candidates(page)
                if found and not marked:
                    hosts.append(host)
                    keys.append(sorted({block_key(*x) for x in found}))
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(keys, pa.list_(pa.int64()))], ["host", "keys"])

    pages = stored(rows.select("host", "html").mapInArrow(describe, "host string, keys array<bigint>").distinct(), "page-blocks")
    several = pages.groupBy("host").agg(F.count("*").alias("pages")).where("pages > 1")
    shown = pages.select("host", F.explode("keys").alias("key")).groupBy("host", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = shown.join(bounded_broadcast(several), "host").where(F.col("n") >= SHARED * F.col("pages"))
    return stored(shared.groupBy("host").agg(F.collect_list("key").alias("template")), "templates")


def main_text(pages: DataFrame, url: str = "url", page_html: str = "html") -> DataFrame:
    """(page, text): each row of ``pages`` as a struct with its main text, blocks apart by an empty line.

    The text is empty where a page has none; null html reads as an empty page.
    Pages with a null URL or one without a host are one host of their own.
    """
    rows = pages.select(F.struct("*").alias("page"), host_and_path(F.col(url).cast("string"))[0].alias("host"), F.col(page_html).cast("string").alias("html"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = []
            for page, template in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                found, marked = candidates(page)
                if template and not marked:
                    found = without_template(found, set(template))
                texts.append("\n\n".join(text for _, text in found))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["page", "text"])

    joined = rows.join(bounded_broadcast(templates(rows), 200_000), "host", "left").select("page", "html", "template")
    return joined.mapInArrow(read, T.StructType([joined.schema["page"], T.StructField("text", T.StringType())]))
