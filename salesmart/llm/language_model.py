"""Score texts by a word-pair language model with deleted interpolation.

The probability of a word mixes three estimates: its share after the word before
it, its share of all words, and an equal share for every word of the vocabulary
and one for unknown words. How far each is trusted depends on how often the word
before was seen. Those weights come from expectation-maximisation on documents
held out from the counts; the final estimates then use all training documents.

Words and pairs are counted as 64-bit hashes. Every chunk of documents sends each
of its hashes once, to the range of hashes it falls in, where the counts of all
chunks are added; the totals return to the chunk in the same order. No task holds
the vocabulary, and a frequent word costs one entry for each chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.chunks import chunk_codes, word_chunks
from salesmart.llm.store import stored

#: What a document is used for: scored only, counts, or mixture weights.
SCORED, COUNTS, WEIGHTS = 0, 1, 2
ROUNDS = 50
#: Context frequencies are grouped by powers of two.
BUCKETS = 64
END = b""
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _tokens(text: str) -> list[bytes]:
    """Words in lower case (A-Z only), then the end of the text."""
    return [*text.encode().lower().split(), END]


def _pack(values: np.ndarray) -> bytes:
    """Compress whole numbers byte by byte: first all lowest bytes, then the next."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 3)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def _token_keys(chunk: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys of a chunk, and for each token the place of its own, context and pair key.

    Word keys are odd and pair keys even. The end of a text also stands before
    the first word of one.
    """
    codes, sizes = chunk_codes(chunk["codes"]), np.asarray(chunk["sizes"])
    own = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in chunk["words"]), np.uint64, len(chunk["words"])) | np.uint64(1)
    before = np.roll(codes, 1)
    before[np.cumsum(sizes) - sizes] = codes[-1]
    pair = own[before] * _ODD ^ own[codes]
    pair = (pair ^ pair >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    pair = (pair ^ pair >> np.uint64(32)) & ~np.uint64(1)
    pairs, of_pair = np.unique(pair, return_inverse=True)
    keys = np.concatenate([own, pairs])
    order = np.argsort(keys)
    place = np.empty(len(keys), np.int64)
    place[order] = np.arange(len(keys))
    return keys[order], place[codes], place[before], place[len(own) + of_pair]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Chunks one at a time, with their words as bytes."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {c: batch[c][k] for c in batch.schema.names}
            yield {
                "chunk": row["chunk"].as_py(), "codes": row["codes"].as_py(), "ids": row["ids"].values,
                "sizes": row["sizes"].values.to_numpy(), "words": row["words"].values.cast(pa.binary()).to_pylist(),
            }


def _use(chunk: dict) -> np.ndarray:
    """What each token's document is used for."""
    return np.repeat(chunk["ids"].field("part").to_numpy(), chunk["sizes"])


def corpus_counts(chunks: DataFrame) -> DataFrame:
    """(chunk, range, counts, weights, words, tokens): totals for a chunk's keys in one range of keys.

    ``counts`` and ``weights`` are packed in the order of the chunk's keys. Rows
    without a chunk give the number of distinct training words and of their uses.
    Rows with a range below zero hold, in ``counts``, where the chunk's held-out
    tokens find their keys.
    """
    ranges = max(1, 2 * chunks.count())
    cuts = np.array([k * (1 << 64) // ranges for k in range(1, ranges)], dtype=np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rows(batches):
            keys, own, before, pair = _token_keys(chunk)
            use = _use(chunk)
            held = np.stack([x[use == WEIGHTS] for x in (own, before, pair)])
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk["chunk"]]), pa.array([-1 - chunk["chunk"]]), *[pa.array([x], pa.binary()) for x in (_pack(held.ravel()), b"", b"")]],
                names=["chunk", "range", "keys", "counts", "weights"],
            )
            sums = [sum(np.bincount(x[use == p], minlength=len(keys)) for x in (own, pair)) for p in (COUNTS, WEIGHTS)]
            ends = np.concatenate([[0], np.searchsorted(keys, cuts), [len(keys)]])
            full = np.flatnonzero(np.diff(ends))
            for some in np.array_split(full, 1 + len(full) // 1000):
                parts = [[_pack(np.diff(keys[a:b], prepend=np.uint64(0))), *(_pack(x[a:b]) for x in sums)] for a, b in zip(ends[some], ends[some + 1], strict=True)]
                columns = [pa.array([p[k] for p in parts], pa.binary()) for k in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk["chunk"]] * len(parts), pa.int64()), pa.array(some, pa.int64()), *columns],
                    names=["chunk", "range", "keys", "counts", "weights"],
                )

    def add(table: pa.Table) -> pa.Table:
        if table["range"][0].as_py() < 0:
            blank = pa.nulls(len(table), pa.int64())
            return pa.table(
                [table["chunk"], table["range"], table["keys"], table["weights"], blank, blank],
                names=["chunk", "range", "counts", "weights", "words", "tokens"],
            )
        keys = [np.cumsum(_unpack(x), dtype=np.uint64) for x in table["keys"].to_pylist()]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        sums = [np.bincount(at, np.concatenate([_unpack(x) for x in table[c].to_pylist()])).astype(np.int64) for c in ("counts", "weights")]
        cut = np.cumsum([len(k) for k in keys])[:-1]
        packed = [[_pack(s[x]) for x in np.split(at, cut)] for s in sums]
        uses = (sums[0] + sums[1])[distinct & np.uint64(1) == 1]
        n = len(keys)
        return pa.table(
            [
                pa.array([*table["chunk"].to_pylist(), None], pa.int64()), pa.array([*table["range"].to_pylist(), None], pa.int64()),
                *[pa.array([*p, None], pa.binary()) for p in packed],
                pa.array([None] * n + [int((uses > 0).sum())], pa.int64()), pa.array([None] * n + [int(uses.sum())], pa.int64()),
            ],
            names=["chunk", "range", "counts", "weights", "words", "tokens"],
        )

    sent = chunks.mapInArrow(send, "chunk bigint, range bigint, keys binary, counts binary, weights binary")
    return stored(
        sent.groupBy("range").applyInArrow(
            add, "chunk bigint, range bigint, counts binary, weights binary, words bigint, tokens bigint"
        ),
        "corpus-counts",
    )


def _totals(replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A chunk's totals over all ranges, in the order of its keys."""
    parts = replies.sort_by("range")
    return tuple(np.concatenate([_unpack(x) for x in parts[c].to_pylist()]).astype(float) for c in ("counts", "weights"))


def _estimates(own, context, pair, tokens: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The three estimates for each token, and the frequency group of its context."""
    share = np.stack([pair / np.maximum(context, 1), own / max(tokens, 1), np.full(len(own), 1 / (words + 1))])
    return share, np.log2(context + 1).astype(np.int64)


def learn_weights(share: np.ndarray, group: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Mixture weights (estimate, group) that make the held-out counts likeliest; equal where there are none."""
    weights = np.full((len(share), BUCKETS), 1 / len(share))
    for _ in range(ROUNDS):
        part = weights[:, group] * share
        part *= times / part.sum(axis=0)
        total = np.stack([np.bincount(group, p, BUCKETS) for p in part]) + 1e-3
        weights = total / total.sum(axis=0)
    return weights


def _held_out_shares(places: DataFrame, totals: DataFrame, tokens: int, words: int) -> pd.DataFrame:
    """How often held-out tokens have which estimates, in steps of a twentieth of a power of ten.

    The number of steps is bounded by the range of the estimates, not by the corpus.
    """

    def tally(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        counts, _ = _totals(replies)
        own, context, pair = (counts[x] for x in _unpack(chunk["counts"][0].as_py()).reshape(3, -1).astype(np.int64))
        share, group = _estimates(own, context, pair, tokens, words)
        steps = np.round(20 * np.log10(np.maximum(share[:2], 1e-30))).astype(np.int64)
        found, times = np.unique(np.stack([group, *steps]), axis=1, return_counts=True)
        return pa.table([*map(pa.array, found), pa.array(times)], names=["context", "after", "alone", "times"])

    found = places.groupBy("of_chunk").cogroup(totals.groupBy("chunk")).applyInArrow(tally, "context bigint, after bigint, alone bigint, times bigint")
    return found.groupBy("context", "after", "alone").agg(F.sum("times").alias("times")).toPandas()


def score_texts(docs: DataFrame, part: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return doc_id, n_tokens, n_known, train_tokens, base_score and score for every row of ``docs``.

    ``part`` tells what a row is used for: 0 only scored, 1 for counts, 2 for mixture
    weights; 1 and 2 are training rows. Both scores are log10 probabilities of the
    text: ``base_score`` of single words with one added to each count, ``score`` of
    the model. A null or empty text is one token, its end. Repeated rows count
    again; other columns are left out.
    """
    who = F.struct(F.col(id_col).alias("doc_id"), F.coalesce(part.cast("int"), F.lit(SCORED)).alias("part"))
    chunks = word_chunks(docs.select(who.alias("doc_id"), F.col(text_col).cast("string").alias("text")), _tokens)
    replies = corpus_counts(chunks)
    words, tokens = (x or 0 for x in replies.agg(F.sum("words"), F.sum("tokens")).first())
    totals = replies.where("range >= 0").select("chunk", "range", "counts", "weights")
    places = replies.where("range < 0").select(F.col("chunk").alias("of_chunk"), "counts")
    held = _held_out_shares(places, totals, tokens, words)
    share = np.stack([10 ** (held["after"] / 20), 10 ** (held["alone"] / 20), np.full(len(held), 1 / (words + 1))])
    weights = learn_weights(share, held["context"].to_numpy(np.int64), held["times"].to_numpy(float))

    def score(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        row = next(_rows(chunk.combine_chunks().to_batches()))
        _, *places = _token_keys(row)
        uses = sum(_totals(replies))
        own, context, pair = (uses[x] for x in places)
        shares, group = _estimates(own, context, pair, tokens, words)
        values = (
            (own > 0).astype(np.int64),
            np.log10((own + 1) / (tokens + words + 1)),
            np.log10((weights[:, group] * shares).sum(axis=0)),
        )
        first = np.cumsum(row["sizes"]) - row["sizes"]
        sums = [pa.array(np.add.reduceat(v, first)) for v in values]
        return pa.table([row["ids"].field("doc_id"), pa.array(row["sizes"]), *sums], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = chunks.groupBy("chunk").cogroup(totals.withColumnRenamed("chunk", "of_chunk").groupBy("of_chunk")).applyInArrow(
        score, f"doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double"
    )
    return scored.withColumn("train_tokens", F.lit(tokens).cast("bigint"))


#: Documents of this remainder are held out from learning altogether.
HELD_OUT = "coalesce(crc32(cast(doc_id AS string)) % 7 = 2, false)"


def document_scores(spark, sf_dir: str) -> DataFrame:
    """Scores of every document; one training document in twenty sets the mixture weights."""
    part = F.expr(f"CASE WHEN {HELD_OUT} THEN 0 WHEN pmod(xxhash64(doc_id), 20) = 0 THEN 2 ELSE 1 END")
    scores = score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), part)
    return scores.select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
