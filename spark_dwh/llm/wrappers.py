"""Main text of web pages by wrappers, inferred as union-free regular expressions.

Pages of one host with the same layout share a template.  A wrapper starts as one page's stream
of tags and texts; runs of equal groups are folded into one repeated group.  Each further sample
page is aligned with it: texts that differ become text slots, and tokens that only one side has
become optional.  Texts that never differ are the template's own.  Tags and class names only
hint which slots hold navigation and the like.  The wrapper then names the parts of the page
that hold main text, and every page with its layout is read by it.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spark_dwh.llm.tables import stored
from spark_dwh.session import ship_package

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|svg|iframe|select|button|textarea)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"(?:class|id)\s*=\s*[\"']?([^\"'>]*)", re.I)

CONTAINERS = set("body main article section div nav header footer aside form ul ol dl table blockquote figure details".split())
BREAKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre hr figcaption summary address".split())
FLOW = set("ul ol dl table blockquote figure details".split())  # parts of a text, not of the layout
CHROME = set("nav header footer aside form".split())
CHROME_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert|advertisement|banner|menu|nav|navbar|sidebar|header|footer|comments?|cookies?|notice|promo"
    r"|share|social|related|newsletter|subscribe|breadcrumbs?)(?:$|[\s_-])", re.I)
FEWEST = 4  # different pages that must agree before a text counts as the template's own
BLOCK = pa.struct([("path", pa.string()), ("text", pa.string())])


class Block(NamedTuple):
    """Text between two block borders, and the layout containers around it."""

    path: str
    text: str
    chrome: bool


def _close(stack: list[tuple], tag: str) -> Iterator[tuple]:
    """Containers that an end tag closes, innermost first; none if it has no open match."""
    while any(tag == entry[0] for entry in stack):
        entry = stack.pop()
        yield entry
        if entry[0] == tag:
            return


def _around_the_page(tags: list[re.Match], size: int) -> set[int]:
    """Places of containers that hold the headline and more than half of the page: frames of the page, whatever their names say."""
    headlines = [m.start() for m in tags if (m[3] or "").lower() == "h1" and not m[2]]
    frames: set[int] = set()
    open_containers: list[tuple[str, int]] = []

    def check(start: int, end: int) -> None:
        if 2 * (end - start) > size and any(start < at < end for at in headlines):
            frames.add(start)
    for m in tags:
        tag = (m[3] or "").lower()
        if tag in CONTAINERS and not m[2]:
            open_containers.append((tag, m.start()))
        elif tag in CONTAINERS:
            for _, start in _close(open_containers, tag):
                check(start, m.end())
    for _, start in open_containers:
        check(start, size)
    return frames


def blocks(page: str) -> Iterator[Block]:
    """The page's non-empty text blocks, references decoded and white space made one blank.

    In a path, ``!`` marks a container that by its tag or names holds no main text.  The body, a
    frame around the whole page (as some sites wrap it in a form) and an article's own header
    are never marked.
    """
    tags = list(MARKUP.finditer(page))
    frames = _around_the_page(tags, len(page))
    stack: list[tuple[str, str]] = []
    run: list[str] = []

    def block() -> Iterator[Block]:
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            path = "/".join(name for _, name in stack if name)
            yield Block(path, text, "!" in path)
    at = 0
    for m in tags:
        run.append(page[at:m.start()])
        at, tag = m.end(), (m[3] or "").lower()
        if tag == "br":
            run.append(" ")
        if tag not in BREAKS:
            continue
        yield from block()
        if tag in CONTAINERS and m[2]:
            for _ in _close(stack, tag):
                pass
        elif tag in CONTAINERS:
            names = " ".join(NAMES.findall(m[4]))
            first = re.sub(r"[\d!/]+", "", (names.split() or [""])[0])  # numbers tell pages apart, not layouts
            own_header = tag == "header" and any(x in ("article", "main") for x, _ in stack)
            chrome = tag != "body" and m.start() not in frames and not own_header and (
                tag in CHROME or bool(CHROME_NAMES.search(names)))
            stack.append((tag, "" if tag in FLOW and not chrome else f"{tag}.{first}" + "!" * chrome))
    run.append(page[at:])
    yield from block()


def fold(tokens: list, longest: int = 6) -> list:
    """Runs of equal neighbouring groups of up to ``longest`` tokens become one group."""
    folded: list = []
    for token in tokens:
        folded.append(token)
        for size in range(1, longest + 1):
            if len(folded) >= 2 * size and [t[0] for t in folded[-size:]] == [t[0] for t in folded[-2 * size:-size]]:
                folded[-2 * size:] = [merge(a, b, repeated=True) for a, b in zip(folded[-2 * size:-size], folded[-size:])]
                break
    return folded


def merge(a: tuple, b: tuple, repeated: bool = False) -> tuple:
    """One token (path, text or None for a slot, sign) for two at the same place."""
    return a[0], a[1] if a[1] == b[1] else None, "+" if repeated or "+" in (a[2], b[2]) else a[2] or b[2]


def align(wrapper: list, page: list) -> list:
    """The wrapper of both: common tokens are merged, others become optional."""
    merged: list = []
    matcher = SequenceMatcher(None, [t[0] for t in wrapper], [t[0] for t in page], autojunk=False)
    for what, a, b, c, d in matcher.get_opcodes():
        if what == "equal":
            merged += [merge(x, y) for x, y in zip(wrapper[a:b], page[c:d])]
        else:
            merged += [(path, text, sign or "?") for path, text, sign in [*wrapper[a:b], *page[c:d]]]
    return fold(merged)


def infer(pages: list[str]) -> tuple[list[str], list[tuple[str, str]]]:
    """Wrapper of pages of one layout: the paths that hold main text, and the template's own (path, text) there.

    Pages that mostly repeat an earlier one are passed over, as they say nothing about the template.
    """
    wrapper: list | None = None
    seen: list[set[str]] = []
    for page in pages:
        found = list(blocks(page))
        texts = {b.text for b in found if not b.chrome}
        size = sum(map(len, texts))
        if any(4 * sum(map(len, texts & other)) >= 3 * size for other in seen):
            continue
        seen.append(texts)
        tokens = fold([(b.path, b.text, "") for b in found])
        wrapper = tokens if wrapper is None else align(wrapper, tokens)
    main = [t for t in wrapper or [] if "!" not in t[0]]
    own = {t[:2] for t in main if t[1] is not None and t[2] != "?" and len(seen) >= FEWEST}
    return sorted({t[0] for t in main}), sorted(own)


def _infer(table: pa.Table) -> pa.Table:
    main, own = infer(sorted(table["html"].to_pylist()))
    return pa.table({"host": table["host"][:1], "layout": table["layout"][:1], "main": pa.array([main], pa.list_(pa.string())),
                     "own": pa.array([[{"path": p, "text": t} for p, t in own]], pa.list_(BLOCK))})


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's blocks in place of its html, and a digest of its set of paths as layout."""
    for batch in batches:
        found = [list(blocks(page or "")) for page in batch.column("html").to_pylist()]
        layouts = [hashlib.md5("\n".join(sorted({b.path for b in page})).encode()).hexdigest() for page in found]
        parsed = pa.array([[{"path": b.path, "text": b.text} for b in page] for page in found], pa.list_(BLOCK))
        kept = [c for c in batch.schema.names if c != "html"]
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(layouts, pa.string()), parsed],
                                         [*kept, "layout", "blocks"])


def extract(pages: DataFrame, sample: int = 8) -> DataFrame:
    """``page_id, url, text`` of each row of ``pages`` (page_id, url, html).

    A host has one wrapper per layout, inferred from ``sample`` of its pages, chosen by hash; every
    page is then read whole.  Pages without a url form one host.  A null or empty page, or one
    without main text, gives an empty text; equal rows give equal texts; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"), F.xxhash64("html").alias("hash"))
    block = "array<struct<path:string,text:string>>"
    parsed = pages.mapInArrow(_parse, StructType(
        [*pages.drop("html").schema, *StructType.fromDDL(f"layout string, blocks {block}")]))

    layouts = stored(parsed.where("size(blocks) > 0").groupBy("host", "layout", "hash").agg(F.min("page_id").alias("page_id")), "layouts")
    order = Window.partitionBy("host", "layout").orderBy("hash")
    chosen = layouts.withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample).drop("n")
    examples = pages.alias("p").join(chosen.alias("c"), F.col("p.page_id").eqNullSafe(F.col("c.page_id")) & (
        F.col("p.hash") == F.col("c.hash")) & (F.col("p.host") == F.col("c.host"))).select("c.host", "c.layout", "p.html")
    wrappers = stored(examples.groupBy("host", "layout").applyInArrow(
        _infer, f"host string, layout string, main array<string>, own {block}"), "wrappers")

    read = F.filter("blocks", lambda b: F.array_contains("main", b["path"]) & ~F.array_contains("own", b))
    return parsed.join(wrappers, ["host", "layout"], "left").select(
        "page_id", "url", F.coalesce(F.array_join(F.transform(read, lambda b: b["text"]), "\n"), F.lit("")).alias("text"))
