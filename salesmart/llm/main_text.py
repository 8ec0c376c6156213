"""Extract the main text of web pages.

Pages of one site repeat their frame: menus, notices, footers. Each page is
paired with the pages next to it when the site's URLs are sorted by path, the
text lines of both are aligned by their longest common subsequence, and the
lines they share are deleted. Pages of a site with equal lines, such as mirrors
or one page under several query strings, count as one page: a copy says nothing
about which lines are frame.

Markup is the check on that. Text inside elements that are never main text, such
as ``nav`` or an advert, goes even where it differs from page to page, and plain
text inside an ``article`` stays even where a neighbour is a copy of it. Names such
as ``share-price`` or ``menu-item`` prove nothing inside an article: their text goes
only where a neighbour shares it, and never from a paragraph. Pairing works on hashes
of lines, so only pages that lose a line to it are joined again.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.store import stored
from salesmart.llm.url_rules import url_host, url_path

#: Elements whose text is never main text.
_FRAME = set(
    "nav footer aside form script style noscript template head title button select textarea svg iframe object menu dialog".split()
)
#: Words in a class, id or role that mark the same.
_FRAME_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices popup "
    "promo related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Those that tell it inside an article too where they are only part of a name, as in ``comment-list``.
_CLEAR_WORDS = set(
    "advert adverts advertisement breadcrumb breadcrumbs comment comments cookie cookies disqus gdpr navbar newsletter "
    "sidebar sponsored".split()
)
_MAIN = {"article", "main"}
#: Elements that hold other blocks rather than text of their own.
_GROUPS = {"div", "section", "ul", "ol", "dl", "table", "header", "figure", "details"}
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup td th time tt u var wbr".split()
)
# Matching never starts over inside a tag, so the time it takes grows with the length of a page, however broken.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
_NAME = re.compile(r"""(?<![^\s"'/])(class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)
_RAW_END = {tag: re.compile(f"</{tag}", re.I) for tag in ("script", "style")}
_LONG_NUMBER = re.compile(r"&#0*(\d{1,8})\d*")
_SPACE = re.compile(r"[\s​]+")


#: How a block is marked: outside any main element, inside one, or inside one under a name that may mean frame.
OUTSIDE, SURE, UNSURE = 0, 1, 2


def _is_frame(tag: str, names: list[str], main: bool) -> bool | None:
    """Whether an element of these classes, id and role holds no main text; None if only a comparison of pages can tell."""
    if tag in _FRAME or tag == "header" and not main:
        return True
    if not names or tag in ("main", "body", "html"):
        return False
    parts = {x for name in names for x in re.split(r"[^a-z]+", name)}
    if tag == "article":
        return not parts.isdisjoint({"comment", "comments", "reply"})
    if not main:
        return not _FRAME_WORDS.isdisjoint(parts)
    if not _FRAME_WORDS.isdisjoint(names):
        return True
    if tag not in _GROUPS or _FRAME_WORDS.isdisjoint(parts):
        return False
    return None if _CLEAR_WORDS.isdisjoint(parts) else True


class _Lines:
    """Text blocks of a page, each with its mark."""

    def __init__(self):
        self.open: list[tuple[str, bool, int]] = []
        self.depth: Counter[str] = Counter()
        self.lines: list[tuple[str, int]] = []
        self.parts: list[str] = []

    def _end_block(self) -> None:
        if self.parts:
            text = _SPACE.sub(" ", "".join(self.parts)).strip()
            if text:
                self.lines.append((text, self.open[-1][2] if self.open else OUTSIDE))
            self.parts = []

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and all inside it."""
        while True:
            name = self.open.pop()[0]
            self.depth[name] -= 1
            if name == tag:
                return

    def read(self, html: str) -> None:
        """Add the blocks of a page. A tag or comment that never ends is text."""
        at, last_tag, last_comment = 0, html.rfind(">"), html.rfind("-->")
        while at < len(html):
            mark = html.find("<", at)
            if mark < 0 or mark > last_tag:
                break
            self._text(html[at:mark])
            at = mark + 1
            if html.startswith("<!--", mark):
                at = html.index("-->", mark + 2) + 3 if mark + 2 <= last_comment else mark + 4
            elif html[at] in "!?" or html.startswith("/", at) and not html[at + 1].isalpha():
                at = html.index(">", mark) + 1
            elif tag := _TAG.match(html, mark):
                at, name = tag.end(), tag[2].lower()
                if tag[1]:
                    self._end_tag(name)
                    continue
                named = [(kind.lower(), "".join(v).lower()) for kind, *v in _NAME.findall(tag[3])]
                self._start_tag(name, [x for _, v in named for x in v.split()], ("role", "main") in named)
                if name in _RAW_END:
                    end = _RAW_END[name].search(html, at)
                    at = end.start() if end else len(html)
            else:
                self._text("<")
        self._text(html[at:])
        self._end_block()

    def _text(self, text: str) -> None:
        if text and not (self.open and self.open[-1][1]):
            self.parts.append(unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text)

    def _start_tag(self, tag: str, names: list[str], main: bool) -> None:
        if tag in _VOID:
            if tag not in _INLINE:
                self._end_block()
            elif tag == "br":
                self.parts.append(" ")
            return
        if tag not in _INLINE:
            self._end_block()
            if tag in ("p", "li") and self.open and self.open[-1][0] == tag:
                self._close(tag)
        elif tag in ("td", "th"):
            self.parts.append(" ")
        _, frame, mark = self.open[-1] if self.open else ("", False, OUTSIDE)
        if not frame:
            found = _is_frame(tag, names, mark != OUTSIDE)
            if found is None:
                mark = UNSURE
            elif not found and mark == OUTSIDE and (main or tag in _MAIN):
                mark = SURE
            frame = bool(found)
        self.open.append((tag, frame, mark))
        self.depth[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if self.depth[tag]:
            if tag not in _INLINE:
                self._end_block()
            self._close(tag)


def page_lines(html: str | None) -> list[tuple[str, bool]]:
    """(text, sure) for each block outside the page's frame; ``sure`` if it stays whatever other pages hold.

    Where a page has an article or main element with text, blocks outside it are left out.
    """
    page = _Lines()
    page.read(html or "")
    main = [x for x in page.lines if x[1] != OUTSIDE]
    return [(text, mark == SURE) for text, mark in main or page.lines]


def _common(a: list[int], b: list[int]) -> Iterator[int]:
    """Bit vectors of ``b`` after each line of ``a``: the zeros below a bit count the longest common subsequence so far."""
    at: dict[int, int] = {}
    for j, x in enumerate(b):
        at[x] = at.get(x, 0) | 1 << j
    row = full = (1 << len(b)) - 1
    for x in a:
        hit = row & at.get(x, 0)
        row = (row + hit | row - hit) & full
        yield row


def _sizes(a: list[int], b: list[int]) -> np.ndarray:
    """Size of the longest common subsequence of ``a`` with each beginning of ``b``."""
    row = (1 << len(b)) - 1
    for row in _common(a, b):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.concatenate([[0], np.cumsum(1 - bits[: len(b)].astype(np.int64))])


def shared_lines(a: list[int], b: list[int], cells: int = 1 << 28) -> tuple[list[int], list[int]]:
    """Positions in ``a`` and ``b`` of one longest common subsequence, found with bit vectors.

    Tables of over ``cells`` bits are not kept: ``a`` is halved, and ``b`` is cut
    where both halves together have most in common.
    """
    both = set(a) & set(b)
    if len(both) < len(set(a)) or len(both) < len(set(b)):
        # lines that only one page holds are never shared
        at, bt = ([i for i, x in enumerate(page) if x in both] for page in (a, b))
        left, right = shared_lines([a[i] for i in at], [b[j] for j in bt], cells)
        return [at[i] for i in left], [bt[j] for j in right]
    if len(a) > 1 and len(a) * len(b) > cells:
        half = len(a) // 2
        cut = int(np.argmax(_sizes(a[:half], b) + _sizes(a[half:][::-1], b[::-1])[::-1]))
        left, right = shared_lines(a[:half], b[:cut], cells)
        more, others = shared_lines(a[half:], b[cut:], cells)
        return left + [half + i for i in more], right + [cut + j for j in others]
    rows = list(_common(a, b))
    i, j, left, right = len(a), len(b), [], []
    while i and j:
        if rows[i - 1] >> (j - 1) & 1:
            j -= 1
        elif i > 1 and not rows[i - 2] >> (j - 1) & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            left.append(i)
            right.append(j)
    return left[::-1], right[::-1]


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            pages = [page_lines(h.as_py()) for h in part["html"]]
            yield pa.RecordBatch.from_arrays(
                [
                    *[part[c] for c in ("page_id", "url", "host", "path")],
                    pa.array([[t for t, _ in p] for p in pages], pa.list_(pa.string())),
                    pa.array([[k for k, (_, sure) in enumerate(p) if not sure] for p in pages], pa.list_(pa.int64())),
                ],
                names=["page_id", "url", "host", "path", "lines", "unsure"],
            )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared lines of consecutive pages; the first and last page also come out whole, for the next task's side."""
    out, first, last = [], None, None
    for batch in batches:
        for page in batch.to_pylist():
            if last and last["host"] == page["host"]:
                left, right = shared_lines(last["hashes"], page["hashes"])
                out += [(last["page"], left), (page["page"], right)] if left else []
            first, last = first or page, page
            if len(out) > 10_000:
                yield _found(out, [])
                out = []
    yield _found(out, [first | {"side": 0}, last | {"side": 1}] if first else [])


def _compare_across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared lines of each task's last page (side 1) and the next task's first one (side 0)."""
    last = None
    for batch in batches:
        out = []
        for page in batch.to_pylist():
            if page["side"] == 0 and last and last["host"] == page["host"]:
                left, right = shared_lines(last["hashes"], page["hashes"])
                out += [(last["page"], left), (page["page"], right)] if left else []
            last = page
        yield _found(out, [])


_EDGE = pa.struct(
    [("side", pa.int32()), ("host", pa.string()), ("path", pa.string()), ("page", pa.string()), ("hashes", pa.list_(pa.int64()))]
)


def _found(shared: list[tuple[str, list[int]]], edges: list[dict]) -> pa.RecordBatch:
    blank = [None] * len(edges)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([p for p, _ in shared] + blank, pa.string()),
            pa.array([x for _, x in shared] + blank, pa.list_(pa.int64())),
            pa.array([None] * len(shared) + edges, _EDGE),
        ],
        names=["page", "shared", "edge"],
    )


def template_lines(lines: DataFrame) -> DataFrame:
    """(page, shared): positions of lines that a page shares with a neighbour in its host's URL order.

    ``lines`` has host, path, ``hashes`` of the page's lines and ``page``, a name
    that only pages of one host with equal lines have in common. Those are compared
    once, at the first of their paths, so neighbours always differ. A host's pages
    spread over many tasks; where one task's pages end and the next one's begin,
    those two pages are compared in a second step.
    """
    kind = "page string, shared array<bigint>, edge struct<side:int,host:string,path:string,page:string,hashes:array<bigint>>"
    order = ["host", "path", "page"]
    distinct = lines.groupBy("page").agg(
        F.min("host").alias("host"), F.min("path").alias("path"), F.any_value("hashes").alias("hashes")
    )
    compared = stored(
        distinct.select(*order, "hashes").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_compare, kind),
        "shared-lines",
    )
    # Two rows from each task, the same page twice if it had only one. Tasks hold consecutive ranges, so sides alternate.
    edges = compared.where("edge IS NOT NULL").select("edge.*").coalesce(1).sortWithinPartitions(*order, "side")
    across = edges.mapInArrow(_compare_across, kind)
    return (
        compared.select("page", "shared").union(across.select("page", "shared")).where("page IS NOT NULL")
        .select("page", F.explode("shared").alias("at"))
        .groupBy("page")
        .agg(F.collect_set("at").alias("shared"))
    )


def main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return (page_id, url, text) for every row of ``pages``, blocks joined by line breaks.

    Character references are decoded and white space inside a block becomes one
    space. A page with null or empty HTML, or with nothing but its frame, has an
    empty text. Pages without a URL are compared with each other. Repeated rows
    stay repeated and get the same text; other columns are left out.
    """
    url = F.col(url_col)
    kind = pages.schema[id_col].dataType.simpleString()
    parsed = pages.select(
        F.col(id_col).alias("page_id"), url.cast("string").alias("url"), url_host(url).alias("host"),
        url_path(url).alias("path"), F.col(html_col).cast("string").alias("html"),
    ).mapInArrow(_parsed, f"page_id {kind}, url string, host string, path string, lines array<string>, unsure array<bigint>")
    parsed = stored(parsed.withColumn("page", F.md5(F.concat_ws("\n", "host", "lines"))), "page-lines")
    hashed = parsed.select("host", "path", "page", F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes"))
    template = template_lines(hashed).join(parsed.where("size(unsure) > 0").select("page"), "page", "left_semi")
    cut = parsed.join(stored(template, "template-lines"), "page", "left")
    cut = cut.withColumn("frame", F.array_intersect("unsure", "shared"))
    kept = F.when(F.coalesce(F.size("frame"), F.lit(0)) <= 0, F.col("lines")).otherwise(
        F.filter("lines", lambda x, k: ~F.array_contains("frame", k.cast("bigint")))
    )
    return cut.select("page_id", "url", F.array_join(kept, "\n").alias("text"))


def page_main_texts(spark, sf_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    texts = main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
