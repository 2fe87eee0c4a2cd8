"""The main text of web pages, found by vote among the pages of a host.

Pages of one host share templates. Each page nominates the smallest container that
holds all of its running text, or all of it inside article and main elements where
most of it stands there. A container is written as the path of tags and classes that
leads to it, with digits taken out so that pages agree. Spark adds up the nominations per host,
and every page is then extracted from the host's most popular path that it has. A
page with none of them, or without a host, uses its own nomination.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments are left out wherever they stand. Character references are decoded,
white space inside a block becomes one space, and blocks are joined by empty lines
in page order. A page without text, or with null html, gives an empty string.
Repeated pages give repeated rows and count as votes each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.session import checkpoint_root

#: Elements whose content is neither markup nor running text; the first end tag ends them.
RAW = frozenset("script style title noscript iframe textarea".split())

#: Elements with markup inside that is never running text.
HIDDEN = frozenset("template svg math object canvas select datalist button".split())

#: Elements around the main text rather than in it.
FRAME = frozenset("nav footer aside form dialog menu".split())

#: Elements that hold blocks; the path of a container is made of these.
CONTAINERS = frozenset("html body main article section div header td".split()) | FRAME

#: Elements that start and end a block of text without being containers.
BLOCKS = frozenset(("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote table thead tbody tfoot tr th caption figure "
                    "figcaption hr address details summary fieldset hgroup").split())

#: Elements that their names never make furniture: headings, and what is left out or has no content anyway.
KEPT = frozenset("h1 h2 h3 h4 h5 h6 br hr img input link meta option".split()) | RAW | HIDDEN

#: Words of class, id and role attributes that mark page furniture.
FURNITURE = frozenset(("ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice "
                       "notices alert popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs "
                       "header masthead footer comment comments disqus reply replies respond share sharing social "
                       "related recommended newsletter subscribe signup login search pagination pager").split())

#: Endings that are written together with such a word ("cookiebar", "commentlist").
ENDINGS = ("area", "banner", "bar", "block", "box", "buttons", "container", "links", "list", "section", "widget", "wrap", "wrapper")

#: Words that mark furniture on containers only; a heading or a line of text named so belongs to the article.
CONTAINER_WORDS = frozenset("header masthead banner".split())

#: Words that make a name tell a state of the page ("no-sidebar", "comments-open") rather than what the element is.
STATES = frozenset("no not has have with without open closed enabled disabled free".split())

#: Most hosts whose paths are sent to every task; beyond that, pages are shuffled to them.
SENT_HOSTS = 20_000

#: A host's path needs this share of its pages' votes.
LEAST_SHARE = 0.05

#: Share of a page's running text from which article and main elements count as holding the whole main text.
MOST_TEXT = 2 / 3

#: Characters outside links that make a block running text rather than a label.
LEAST_RUNNING = 20

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>", re.DOTALL)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_MAIN_PART = re.compile(r"<(?:h1|article|main)[\s>]", re.IGNORECASE)
_BLOCK_TAG = re.compile(rf"</?(?:{'|'.join(sorted(BLOCKS | CONTAINERS))})[\s/>]", re.IGNORECASE)


class Marked:
    """Containers of one path with a furniture word: whether all their names have one, and whether the page's main part is inside."""

    __slots__ = ("holds_main", "only", "size")

    def __init__(self, only: bool):
        self.only, self.holds_main, self.size = only, False, 0


class Block:
    """One block of text: its containers' paths from the page down, how many of them lead to the outermost
    article or main element (0: in none), how much of the text is links, and whether it is the page's heading."""

    __slots__ = ("heading", "links", "marked", "paths", "text")

    def __init__(self, paths: tuple[str, ...], marked: int, text: str, links: int, heading: bool):
        self.paths, self.marked, self.text, self.links, self.heading = paths, marked, text, links, heading


def _without_ending(word: str) -> str:
    """The furniture word that ``word`` starts with, if only a known ending follows; else the word itself."""
    return next((word[: -len(e)] for e in ENDINGS if word.endswith(e) and word[: -len(e)] in FURNITURE), word)


def _step(tag: str, attributes: str, known: frozenset[str] = FURNITURE) -> tuple[str, int, int]:
    """The path step of an element, how many names it has, and how many of them say that it is page furniture."""
    found = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
    names = [set(map(_without_ending, _WORD.findall(name))) for v in found.values() for name in v.split()]
    classes = sorted(set(re.sub(r"\d+", "", found.get("class", "")).split()))
    return ".".join([tag, *classes]), len(names), sum(not words.isdisjoint(known) and words.isdisjoint(STATES) for words in names)


def _is_furniture(tag: str, attributes: str) -> bool:
    """Whether all names of an element inside a container, such as a paragraph, list or span, say that it is furniture."""
    if not attributes or tag in KEPT or tag in CONTAINERS:
        return False
    _, names, marks = _step(tag, attributes, FURNITURE - CONTAINER_WORDS)
    return 0 < names == marks


def _ends(html: str, tag: str) -> dict[int, int]:
    """Where each element of the tag ends, by the place after its start tag; those never closed are left out."""
    ends, started = {}, []
    for m in re.finditer(rf"<(/?){tag}(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>", html, re.IGNORECASE):
        if m[1]:
            if started:
                ends[started.pop()] = m.end()
        elif not m[0].endswith("/>"):
            started.append(m.end())
    return ends


def _outside(found: list[tuple[Block, tuple[Marked, ...]]]) -> list[Block]:
    """The blocks outside furniture that is known by its names.

    A container with other names too, or with the page's main part inside, is no
    furniture if it holds most of the text.
    """
    found = [(b, marked) for b, marked in found if all(m.holds_main or not m.only for m in marked)]
    total = 0
    for block, marked in found:
        size = len(block.text) - block.links
        total += size
        for m in set(marked):
            m.size += size
    return [b for b, marked in found if all(2 * m.size > total for m in marked)]


def blocks(html: str) -> list[Block]:
    """The page's blocks of text outside page furniture, in page order."""
    out: list[tuple[Block, tuple[Marked, ...]]] = []
    stack: list[tuple[str, str, bool, Marked | None]] = []  # (tag, path, furniture, marked by a word) of the open containers
    parts: list[str] = []
    known: dict[tuple[str, bool], Marked] = {}
    ends: dict[str, dict[int, int]] = {}
    endless: set[str] = set()
    links, in_link, at, off = 0, False, 0, 0  # off: open containers that are furniture
    heading = False

    def close() -> None:
        nonlocal links, heading
        text = " ".join(unescape("".join(parts)).split())
        if text and not off:
            paths = ("", *(path for _, path, _, _ in stack))
            whole = next((k for k, (tag, *_) in enumerate(stack, start=2) if tag in ("article", "main")), 0)
            out.append((Block(paths, whole, text, min(links, len(text)), heading), tuple(m for *_, m in stack if m)))
        parts.clear()
        links, heading = 0, False

    def holds_main() -> None:
        for *_, m in stack:
            if m:
                m.holds_main = True

    def furniture_end(tag: str, at: int) -> int | None:
        """Where an element ends, by the place after its start tag; a paragraph ends where the next block starts or ends."""
        if tag == "p":
            after = _BLOCK_TAG.search(html, at)
            return after.start() if after else len(html)
        if tag not in ends:
            ends[tag] = _ends(html, tag)
        return ends[tag].get(at)

    while True:
        m = _TOKEN.search(html, at)
        text = html[at : m.start() if m else len(html)]
        if text:
            parts.append(text)
            links += len(text) if in_link else 0
        if not m:
            close()
            return _outside(out)
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            if tag in CONTAINERS:
                close()
                k = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
                if k is not None:
                    off -= sum(furniture for _, _, furniture, _ in stack[k:])
                    del stack[k:]
            elif tag in BLOCKS:
                close()
            elif tag == "a":
                in_link = False
        elif _is_furniture(tag, m[3]) and (end := furniture_end(tag, at)) and not _MAIN_PART.search(html, at, end):
            if tag in BLOCKS:
                close()
            at = end
        elif tag in RAW:
            if not m[0].endswith("/>") and tag not in endless:
                end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, at)
                if end:
                    at = end.end()
                elif tag in ("script", "style"):  # the page was cut off inside code
                    at = len(html)
                else:
                    endless.add(tag)
        elif tag in HIDDEN:
            if tag not in ends:
                ends[tag] = _ends(html, tag)
            at = ends[tag].get(at, at)
        elif tag == "option":  # holds text only, and needs no end tag
            after = html.find("<", at)
            at = after if after >= 0 else len(html)
        elif tag in CONTAINERS:
            close()
            step, names, marks = _step(tag, m[3])
            path = f"{stack[-1][1]}>{step}" if stack else step
            around = {t for t, *_ in stack}
            whole = tag in ("html", "body", "main") or tag == "article" and "article" not in around
            if tag == "main" or tag == "article" and not marks:
                holds_main()
            furniture = tag in FRAME or tag == "header" and around.isdisjoint(("article", "main"))
            marked = known.setdefault((path, marks == names), Marked(marks == names)) if marks and not whole else None
            stack.append((tag, path, furniture, marked))
            off += furniture
        elif tag in BLOCKS:
            close()
            if tag == "h1":
                heading = True
                holds_main()
        elif tag == "a":
            in_link = True
        elif tag == "br":
            parts.append(" ")


def nominate(found: list[Block]) -> str | None:
    """The path of the smallest container with all of the page's running text; the whole page's path is empty."""
    running = [b for b in found if b.heading or len(b.text) - b.links >= LEAST_RUNNING] or found
    size = lambda some: sum(len(b.text) - b.links for b in some)
    marked = [b for b in running if b.marked]
    if marked and size(marked) >= MOST_TEXT * size(running):
        paths = [b.paths[: b.marked] for b in marked]
    else:
        paths = [b.paths for b in running]
    return commonprefix(paths)[-1] if paths else None


def main_text(html: str | None, popular: list[str] | None = None) -> str:
    """The text under the first of the ``popular`` paths that the page has, or else under its own nomination."""
    found = blocks(html or "")
    have = {path for block in found for path in block.paths}
    path = next((p for p in popular or () if p in have), None) or nominate(found)
    return "\n\n".join(b.text for b in found if path is None or path in b.paths)


def with_host(pages: DataFrame) -> DataFrame:
    """page_id, url, html and the url's host in lower case, null where the url has none."""
    text = [F.col(c).cast("string").alias(c) for c in ("url", "html")]
    return pages.select("page_id", *text).withColumn("host", F.lower(F.try_parse_url("url", F.lit("HOST"))))


def host_paths(pages: DataFrame) -> DataFrame:
    """Per host, the container paths that its pages nominate, most popular first. Takes with_host()'s rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [nominate(blocks(h.as_py() or "")) for h in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], names=["host", "path"])

    votes = pages.select("host", "html").where("host is not null").mapInArrow(run, "host string, path string").where("path is not null")
    counts = votes.groupBy("host", "path").count()
    total = counts.groupBy("host").agg(F.sum("count").alias("votes"))
    ranked = counts.join(total, "host").where(F.col("count") >= LEAST_SHARE * F.col("votes"))
    order = F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("n"), "path")))
    return ranked.groupBy("host").agg(order.getField("path").alias("paths"))


def extract(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, its main text and the text's length in characters."""
    pages = with_host(pages)
    checkpoint_root(pages.sparkSession)
    paths = host_paths(pages).checkpoint()
    placed = pages.join(F.broadcast(paths) if paths.count() <= SENT_HOSTS else paths, "host", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py(), p.as_py()) for h, p in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return placed.select("page_id", "url", "html", "paths").mapInArrow(
        run, f"page_id {kind}, url string, text string, n_chars long")
