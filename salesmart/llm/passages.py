"""Remove passages that already stand elsewhere in the corpus.

A window is a fixed number of consecutive words. Equal windows must meet in one
place to be counted, and sending each window by itself would repeat every word
once per window. Consecutive windows mostly share their minimiser, the smallest
hash of the short word groups inside them, so they travel together as one
string (a super-k-mer) to the minimiser's bucket. There, sorting brings equal
windows together and the earliest of each stays.

A passage that stands in very many documents fills one bucket only once for
each task: repeats that a task sees itself are settled before the shuffle.

A short line that very many documents share gives them one minimiser but
different words around it. Buckets that would grow too large by this are found
first, in a part of the documents; their windows travel one by one as 128-bit
hashes and are dealt out by those. A wrong estimate shifts load, never results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import slices, split_words

#: Words in the groups whose smallest hash is a window's minimiser.
GROUP = 4
#: Bytes of packed text that a task holds before it sends them, and that a bucket holds on average.
PACK_BYTES = 64 << 20
BUCKET_BYTES = 12 << 20
#: Buckets over so many times that size are split.
CROWDED = 4
#: Bucket sizes are measured on this share of the documents, or on so many bytes of text where that is more.
MEASURED_SHARE = 1 / 32
MEASURED_BYTES = 32 << 20
#: A window that travels by itself: its hash and its place.
WINDOW_BYTES = 32
NO_ID = -(1 << 63)

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit hash of two, in which their order counts."""
    x = (a ^ (b * _ODD + np.uint64(0x632BE59BD9B4E019))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(32))


def _runs(values: np.ndarray, length: int, join) -> np.ndarray:
    """Fold ``length`` neighbours at each position, doubling the span at every step."""
    out, done, span, power = None, 0, 1, values
    while True:
        if length & span:
            out = power if out is None else join(out[: len(power) - done], power[done:])
            done += span
        if done == length:
            return out[: max(0, len(values) - length + 1)]
        power, span = join(power[: len(power) - span], power[span:]), span * 2


def _word_hashes(words: pa.Array, seed: int = 0) -> np.ndarray:
    coded = words.dictionary_encode()
    own = np.fromiter(
        (xxhash.xxh3_64_intdigest(w, seed) for w in coded.dictionary.cast(pa.large_binary()).to_pylist()), np.uint64
    )
    return own[coded.indices.to_numpy()]


def _super_kmers(words: pa.Array, starts: np.ndarray, window: int, buckets: int) -> tuple[np.ndarray, ...]:
    """Text, first word, number of windows and bucket of each run of windows with one minimiser."""
    counts = np.diff(starts)
    if not (counts >= window).any():
        return (np.zeros(0, dtype=np.int64),) * 4
    least = _runs(_runs(_word_hashes(words), GROUP, _mixed), window - GROUP + 1, np.minimum)
    windows = np.maximum(counts - window + 1, 0)
    doc = np.repeat(np.arange(len(counts)), windows)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(windows) - windows, windows)
    least = least[starts[doc] + at]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (least[1:] != least[:-1])
    heads = np.flatnonzero(new)
    bucket = (least[heads] % np.uint64(buckets)).astype(np.int64)
    return doc[heads], at[heads], np.diff(np.append(heads, len(doc))), bucket


def _spaced(words: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
    """Offsets and bytes of the words with a space after each."""
    spaced = pc.binary_join_element_wise(words, pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
    return np.frombuffer(spaced.buffers()[1], dtype=np.int64)[: len(spaced) + 1], spaced.buffers()[2]


def _window_hashes(texts: pa.Array, places: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each window in the texts, and its place."""
    words, starts = split_words(texts)
    counts = np.diff(starts) - window + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = [_runs(_word_hashes(words, seed), window, _mixed)[starts[owner] + within] for seed in (1, 2)]
    return np.stack(hashes), np.stack([places[0][owner], places[1][owner] + within])


def _settled(hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the earliest of each distinct window, and of those that also start earlier."""
    order = np.lexsort((places[1], places[0], hashes[1], hashes[0]))
    hashes, places = hashes[:, order], places[:, order]
    head = np.ones(len(order), dtype=bool)
    head[1:] = (hashes[:, 1:] != hashes[:, :-1]).any(axis=0)
    lead = np.flatnonzero(head)[np.cumsum(head) - 1]
    return order[head], order[(places != places[:, lead]).any(axis=0)]


def _joined(places: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Spans (document, first word, end) of windows; those that start one word apart become one."""
    doc, first = places[:, np.lexsort((places[1], places[0]))]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (first[1:] != first[:-1] + 1)
    return doc[new], first[new], first[np.append(new[1:], True)[: len(doc)]] + window


class _Packer:
    """Collects the super-k-mers of one task, each distinct one once.

    Windows of ``crowded`` buckets go to ``extra`` further ones by their own hash.
    """

    def __init__(self, window: int, buckets: int, crowded: frozenset[int], extra: int):
        self.window, self.buckets, self.crowded, self.extra = window, buckets, crowded, extra
        self._clear()

    def _clear(self) -> None:
        self.first: dict[bytes, tuple[int, int, int]] = {}
        self.later: list[tuple[int, int, int]] = []
        self.size = 0

    def add(self, ids: np.ndarray, texts: pa.Array) -> None:
        words, starts = split_words(texts)
        doc, at, windows, bucket = _super_kmers(words, starts, self.window, self.buckets)
        if not len(doc):
            return
        offsets, data = _spaced(words)
        word = starts[doc] + at
        rows = zip(
            offsets[word].tolist(),
            (offsets[word + windows + self.window - 1] - 1).tolist(),
            ids[doc].tolist(),
            at.tolist(),
            bucket.tolist(),
            strict=True,
        )
        view = memoryview(data)
        for begin, end, doc_id, start, bucket in rows:
            text = bytes(view[begin:end])
            known = self.first.get(text)
            if known is None:
                self.first[text] = (doc_id, start, bucket)
                self.size += len(text)
            elif (doc_id, start) > known[:2]:
                self.later.append((doc_id, start, text.count(b" ") + 1))
            elif (doc_id, start) < known[:2]:
                self.first[text] = (doc_id, start, bucket)
                self.later.append((*known[:2], text.count(b" ") + 1))

    def _dealt_out(self, found: list[tuple[bytes, tuple[int, int, int]]]) -> Iterator[tuple[int, bytes, bytes]]:
        """Hashes and places of the windows in crowded buckets, each distinct window once."""
        texts = pa.array([x[0] for x in found], pa.large_binary()).cast(pa.large_string())
        rows = pa.RecordBatch.from_arrays([texts, *[pa.array([x[1][k] for x in found], pa.int64()) for k in (0, 1)]], names=["text", "doc", "first"])
        parts = [_window_hashes(x["text"], np.stack([x["doc"].to_numpy(), x["first"].to_numpy()]), self.window) for x in slices(rows, "text")]
        hashes, places = (np.concatenate(x, axis=1) for x in zip(*parts, strict=True))
        kept, later = _settled(hashes, places)
        self.later += [(doc, first, last - first) for doc, first, last in np.stack(_joined(places[:, later], self.window)).T.tolist()]
        part = (hashes[0, kept] % np.uint64(self.extra)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        kept, part = kept[order], part[order]
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield self.buckets + int(part[a]), hashes[:, kept[a:b]].tobytes(), places[:, kept[a:b]].tobytes()

    def flush(self) -> Iterator[pa.RecordBatch]:
        """One row for each bucket; settled repeats go under a number below zero."""
        crowded = [x for x in self.first.items() if x[1][2] in self.crowded]
        order = sorted((x for x in self.first.items() if x[1][2] not in self.crowded), key=lambda x: (x[1][2], x[0]))
        cuts = np.flatnonzero(np.diff([x[1][2] for x in order], prepend=-1, append=-1))
        pack = zstandard.ZstdCompressor(level=3)
        rows = [
            (
                order[a][1][2],
                pack.compress(b"\n".join(x[0] for x in order[a:b])),
                pack.compress(np.array([x[1][:2] for x in order[a:b]], dtype=np.int64).T.tobytes()),
            )
            for a, b in zip(cuts[:-1], cuts[1:], strict=True)
        ]
        if crowded:
            rows += [(bucket, pack.compress(x), pack.compress(y)) for bucket, x, y in self._dealt_out(crowded)]
        if self.later:
            spans = np.array(self.later, dtype=np.int64)
            rows.append((-1 - int(spans[0, 0]) % self.buckets, b"", pack.compress(spans.T.tobytes())))
        self._clear()
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), *[pa.array([r[k] for r in rows], pa.binary()) for k in (1, 2)]],
                names=["bucket", "texts", "places"],
            )


def _later_windows(texts: list[bytes], places: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Spans (document, first word, end) of windows that also start earlier."""
    words, starts = split_words(pa.array(texts, pa.large_binary()).cast(pa.large_string()))
    code = words.dictionary_encode().indices.to_numpy()
    word = code.astype(np.uint64)
    hashes = _runs(_mixed(word, word), window, _mixed)
    counts = np.diff(starts) - window + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = starts[owner] + within
    hashes = hashes[at]
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    met = np.zeros(len(order), dtype=bool)
    met[order[1:]] |= same
    met[order[:-1]] |= same
    rows = np.flatnonzero(met)
    if not len(rows):
        return (np.zeros(0, dtype=np.int64),) * 3
    docs, firsts = places[0][owner[rows]], places[1][owner[rows]] + within[rows]
    order = np.lexsort((firsts, docs, hashes[rows]))
    rows, docs, firsts = rows[order], docs[order], firsts[order]
    head = np.ones(len(rows), dtype=bool)
    head[1:] = hashes[rows][1:] != hashes[rows][:-1]
    lead = np.flatnonzero(head)[np.cumsum(head) - 1]
    if not all((code[at[rows] + k] == code[at[rows[lead]] + k]).all() for k in range(window)):
        # different windows with one hash: group by the words themselves
        whole = np.stack([code[at[rows] + k] for k in range(window)], axis=1)
        group = np.unique(whole, axis=0, return_inverse=True)[1].ravel()
        order = np.lexsort((firsts, docs, group))
        rows, docs, firsts, group = rows[order], docs[order], firsts[order], group[order]
        head = np.append(True, group[1:] != group[:-1])
        lead = np.flatnonzero(head)[np.cumsum(head) - 1]
    later = (docs != docs[lead]) | (firsts != firsts[lead])
    found = np.sort(rows[later])
    if not len(found):
        return (np.zeros(0, dtype=np.int64),) * 3
    new = np.append(True, (np.diff(found) != 1) | (np.diff(owner[found]) != 0))
    begin = found[new]
    end = found[np.append(new[1:], True)]
    first = places[1][owner[begin]] + within[begin]
    return places[0][owner[begin]], first, first + (end - begin) + window


def bucket_plan(docs: DataFrame, window: int) -> tuple[int, frozenset[int], int]:
    """The number of buckets, those of them that are crowded, and the number of further ones for their windows."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + 3 * size // BUCKET_BYTES
    share = min(1.0, max(MEASURED_SHARE, MEASURED_BYTES / max(size, 1)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, buckets), dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                words, starts = split_words(part["text"])
                doc, at, windows, bucket = _super_kmers(words, starts, window, buckets)
                if len(doc):
                    offsets, word = _spaced(words)[0], starts[doc] + at
                    np.add.at(held[0], bucket, offsets[word + windows + window - 1] - offsets[word])
                    np.add.at(held[1], bucket, windows)
        full = np.flatnonzero(held[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (full, *held[:, full])], names=["bucket", "bytes", "windows"])

    part = docs.select("text") if share == 1 else docs.select("text").sample(share, seed=1)
    sizes = part.mapInArrow(measure, "bucket bigint, bytes bigint, windows bigint").groupBy("bucket")
    crowded = sizes.agg(F.sum("bytes").alias("bytes"), F.sum("windows").alias("windows")).where(
        F.col("bytes") > CROWDED * BUCKET_BYTES * share
    ).collect()
    return buckets, frozenset(r.bucket for r in crowded), 1 + int(WINDOW_BYTES * sum(r.windows for r in crowded) / share) // BUCKET_BYTES


def packed_windows(docs: DataFrame, window: int, buckets: int, crowded: frozenset[int], extra: int) -> DataFrame:
    """Rows (bucket, texts, places) in which equal windows meet in one bucket.

    From number ``buckets`` on, texts are hashes of single windows; below zero are
    repeats that are already settled.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(window, buckets, crowded, extra)
        for batch in batches:
            for part in slices(batch, "text"):
                packer.add(part["doc_id"].to_numpy(), part["text"])
                if packer.size > PACK_BYTES:
                    yield from packer.flush()
        yield from packer.flush()

    return docs.select("doc_id", "text").mapInArrow(pack, "bucket bigint, texts binary, places binary")


def repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """Spans (doc_id, first, last) of word positions covered by a window that also starts earlier.

    ``docs`` has a bigint doc_id and a text. Earlier means a smaller doc_id, or an
    earlier start in the same document. ``last`` is exclusive; spans may overlap.
    """
    plan = bucket_plan(docs, window)

    def settle(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        if table["bucket"][0].as_py() < 0:
            spans = [np.frombuffer(unpack(x), dtype=np.int64).reshape(3, -1) for x in table["places"].to_pylist()]
            doc, first, count = np.concatenate(spans, axis=1)
            found = (doc, first, first + count)
        elif table["bucket"][0].as_py() >= plan[0]:
            hashes = np.concatenate([np.frombuffer(unpack(x), dtype=np.uint64).reshape(2, -1) for x in table["texts"].to_pylist()], axis=1)
            places = np.concatenate([np.frombuffer(unpack(x), dtype=np.int64).reshape(2, -1) for x in table["places"].to_pylist()], axis=1)
            found = _joined(places[:, _settled(hashes, places)[1]], window)
        else:
            texts = [t for x in table["texts"].to_pylist() for t in unpack(x).split(b"\n")]
            places = [np.frombuffer(unpack(x), dtype=np.int64).reshape(2, -1) for x in table["places"].to_pylist()]
            found = _later_windows(texts, np.concatenate(places, axis=1), window)
        return pa.table([pa.array(x) for x in found], names=["doc_id", "first", "last"])

    packed = packed_windows(docs, window, *plan)
    return packed.groupBy("bucket").applyInArrow(settle, "doc_id bigint, first bigint, last bigint")


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts and the words outside a document's spans, joined by one space."""
    for batch in batches:
        for part in slices(batch, "text"):
            words, starts = split_words(part["text"])
            change = np.zeros(len(words) + 1, dtype=np.int64)
            spans = pc.fill_null(pc.list_value_length(part["spans"]), 0).to_numpy(zero_copy_only=False)
            flat = part["spans"].flatten()
            begin = np.repeat(starts[:-1], spans)
            end = np.repeat(starts[1:], spans)
            np.add.at(change, np.minimum(begin + flat.field("first").to_numpy(), end), 1)
            np.add.at(change, np.minimum(begin + flat.field("last").to_numpy(), end), -1)
            stay = np.cumsum(change[:-1]) == 0
            before = np.append(0, np.cumsum(stay))
            lists = pa.ListArray.from_arrays(pa.array(before[starts], pa.int32()), words.filter(pa.array(stay)))
            text = pc.binary_join(lists, pa.scalar(" ", pa.large_string()))
            n = np.diff(starts)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(n), pa.array(n - np.diff(before[starts])), text.cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"],
            )


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return (doc_id, n_words, n_removed, text) for every row, without words of repeated windows.

    Windows are judged on the input as it is, not on what is left. Documents
    shorter than a window are unchanged but for their white space; a null text
    counts as empty. Ids are integers. Rows that share an id count as one
    document, so repeated rows are not held against each other; null ids count
    as one id below all others. Other columns are left out.
    """
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    spans = repeated_spans(rows, window).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    kept = rows.join(spans, "doc_id", "left").mapInArrow(
        _kept, "doc_id bigint, n_words bigint, n_removed bigint, text string"
    )
    return kept.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def documents_without_repeats(spark, sf_dir: str) -> DataFrame:
    """Word counts and a digest of what each document keeps."""
    kept = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
