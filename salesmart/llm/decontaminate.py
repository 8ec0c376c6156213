"""Find documents that contain items of a benchmark, exactly or with a few edits.

An item may differ by a share of its length. Split into one piece more than it
may have edits, at least one piece must stand in the text unchanged, so an exact
search for the pieces misses nothing. Around each hit, Myers' bit-parallel
algorithm then measures the edit distance of the whole item.

Texts are compared in lower case with every run of characters other than letters
and digits as one space. The benchmark is read in blocks of bounded size, each
of which is searched for in all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

ERROR_SHARE = 0.05
#: Shorter items must stand in a text unchanged and as whole words.
EDITED_CHARS = 40
#: Items of fewer words stand in many texts by chance and prove no leak.
LEAST_WORDS = 3
BLOCK_CHARS = 4 << 20

_GAPS = re.compile(r"[\W_]+")


def plain(text: str | None) -> str:
    """Lower-case letters and digits with single spaces between their runs."""
    return _GAPS.sub(" ", (text or "").lower()).strip()


def best_distance(item: str, text: str, limit: int) -> int | None:
    """Smallest edit distance of ``item`` to any part of ``text``, or None above ``limit``."""
    at: dict[str, int] = {}
    for k, c in enumerate(item):
        at[c] = at.get(c, 0) | 1 << k
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, score, best = full, 0, len(item), len(item)
    for c in text:
        equal = at.get(c, 0)
        across = equal | minus
        down = ((equal & plus) + plus ^ plus) | equal
        up_plus, up_minus = minus | ~(down | plus) & full, plus & down
        score += bool(up_plus & top) - bool(up_minus & top)
        # a match may begin anywhere in the text, so no bit is shifted in
        up_plus, up_minus = up_plus << 1 & full, up_minus << 1 & full
        plus, minus = up_minus | ~(across | up_plus) & full, up_plus & across
        best = min(best, score)
    return best if best <= limit else None


class ItemSearch:
    """An automaton over the pieces of a block of items."""

    def __init__(self, items: list[tuple[str, str]], error_share: float):
        is_long = lambda text: len(text) >= EDITED_CHARS
        self.items = [(key, text, int(len(text) * error_share)) if is_long(text) else (key, f" {text} ", 0) for key, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, errors) in enumerate(self.items):
            cuts = [len(text) * k // (errors + 1) for k in range(errors + 2)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                pieces.setdefault(text[a:b], []).append((n, a))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[str, int]]:
        """(item, distance) for each item that the text contains within its error budget."""
        text, found, tried = f" {plain(text)} ", {}, set()
        if not len(self.automaton):
            return []
        for end, (length, places) in self.automaton.iter(text):
            for n, offset in places:
                key, item, errors = self.items[n]
                begin = end + 1 - length - offset
                # hits whose items would begin within one error budget share a window
                slot = begin // (errors + 1)
                if found.get(key) == 0 or (n, slot) in tried:
                    continue
                tried.add((n, slot))
                window = text[max(0, slot * (errors + 1) - errors) : (slot + 1) * (errors + 1) + len(item) + errors]
                distance = best_distance(item, window, errors)
                if distance is not None and distance <= found.get(key, errors):
                    found[key] = distance
        return sorted(found.items())


_FOUND = ArrayType(StructType([StructField("item", StringType()), StructField("distance", IntegerType())]))


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    for key, text in benchmark.select(F.col(id_col).cast("string"), F.col(text_col).cast("string")).toLocalIterator():
        item = plain(text)
        if key is None or item.count(" ") + 1 < LEAST_WORDS:
            continue
        block.append((key, item))
        size += len(item)
        if size > BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def _finders(benchmark: DataFrame, error_share: float, id_col: str, text_col: str) -> list:
    """One column function for each block of the benchmark, giving the items found in a text."""

    def finder(items: list[tuple[str, str]]):
        search: list[ItemSearch] = []

        @F.arrow_udf(_FOUND)
        def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            if not search:
                search.append(ItemSearch(items, error_share))
            kind = pa.list_(pa.struct([("item", pa.string()), ("distance", pa.int32())]))
            for texts in batches:
                hits = ([{"item": k, "distance": d} for k, d in search[0].find(t.as_py())] for t in texts)
                yield pa.array(hits, kind)

        return find

    return [finder(items) for items in _blocks(benchmark, id_col, text_col)]


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE,
    id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Return (doc_id, item_id, distance) for every benchmark item that a document contains.

    ``distance`` is the smallest edit distance found. Null texts and items with a
    null id or fewer than three words match nothing. Items of fewer than 40 characters
    match only as whole words and without edits. Repeated documents give
    repeated rows; repeated item ids count as one item.
    """
    kind = benchmark.schema[item_id_col].dataType
    parts = [
        docs.select(F.col(id_col).alias("doc_id"), F.explode(find(F.col(text_col).cast("string"))).alias("hit")).select(
            "doc_id", F.col("hit.item").cast(kind).alias("item_id"), "hit.distance"
        )
        for find in _finders(benchmark, error_share, item_id_col, item_text_col)
    ]
    return reduce(DataFrame.union, parts)


def without_benchmark(
    docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE,
    text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The rows that contain no benchmark item, with all their columns unchanged."""
    for find in _finders(benchmark, error_share, item_id_col, item_text_col):
        docs = docs.where(F.size(find(docs[text_col].cast("string"))) == 0)
    return docs


def leaked_benchmark_items(spark, sf_dir: str) -> DataFrame:
    """Every benchmark item that stands in a document."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_matches(docs, items)
