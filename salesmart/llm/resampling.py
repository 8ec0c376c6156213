"""Draw documents that resemble a target text collection, by importance resampling.

Word runs are hashed into a fixed number of buckets. A bucket's gain compares how
often the target and the documents use it, and a document's weight is the mean gain
of its runs. Random noise that depends on the document's id alone turns the highest
scores into a sample drawn by weight, the same one in every repetition.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from salesmart.llm.store import stored

#: All ASCII characters but digits and lower-case letters stand between words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPLIT = Split(Regex(BETWEEN_WORDS), "removed")
_GAP = re.compile(BETWEEN_WORDS)
#: Characters split at once; longer texts are cut between words.
PIECE_CHARS = 1 << 14


def word_offsets(lowered: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word of a text."""
    found, at = [np.zeros((0, 2), np.int64)], 0
    while at < len(lowered):
        gap = _GAP.search(lowered, at + PIECE_CHARS)
        stop = gap.start() if gap else len(lowered)
        offsets = [x for _, x in _SPLIT.pre_tokenize_str(lowered[at:stop])]
        found.append(np.array(offsets, np.int64).reshape(-1, 2) + at)
        at = stop
    starts, ends = np.concatenate(found).T
    return starts, ends


def run_buckets(text: str, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of one to ``longest`` words."""
    lowered = text.encode().lower().decode()  # bytes have ASCII letters only
    starts, ends = word_offsets(lowered)
    out = []
    for n in range(1, longest + 1):
        windows = zip(starts[: len(starts) - n + 1].tolist(), ends[n - 1 :].tolist(), strict=True)
        runs = (lowered[a:b] for a, b in windows)
        out.append([zlib.crc32((r if n == 1 else _GAP.sub(" ", r)).encode()) % buckets for r in runs])
    return len(starts), np.array([b for found in out for b in found], dtype=np.uint32)


def _hashed(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """(id, n_words, n_features, buckets) of every text; runs are kept as packed numbers."""
    narrow = np.uint16 if buckets <= 1 << 16 else np.uint32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                found = [run_buckets(t.as_py() or "", longest, buckets) for t in rows["text"]]
                columns = [pa.array([n for n, _ in found], pa.int64()), pa.array([len(b) for _, b in found], pa.int64())]
                packed = pa.array([b.astype(narrow).tobytes() for _, b in found], pa.binary())
                yield pa.RecordBatch.from_arrays([rows["id"], *columns, packed], names=["id", "n_words", "n_features", "buckets"])

    kind = texts.schema["id"].dataType.simpleString()
    hashed = texts.select("id", "text").mapInArrow(run, f"id {kind}, n_words bigint, n_features bigint, buckets binary")
    return stored(hashed, "hashed-runs")


def _unpacked(column: pa.Array, buckets: int) -> list[np.ndarray]:
    return [np.frombuffer(b, np.uint16 if buckets <= 1 << 16 else np.uint32) for b in column.to_pylist()]


def histogram(hashed: DataFrame, buckets: int) -> np.ndarray:
    """Runs in each bucket over all texts; the driver gets one number for each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found in _unpacked(batch["buckets"], buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "uses"])

    out = np.zeros(buckets, np.int64)
    counted = hashed.select("buckets").mapInArrow(count, "bucket bigint, uses bigint").groupBy("bucket").agg(F.sum("uses").alias("uses"))
    for row in counted.collect():
        out[row.bucket] = row.uses
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more the target uses each bucket, in thousandths of a natural logarithm."""
    n = len(source)
    over, under = float(source.sum() + n), float(target.sum() + n)
    return np.array([math.floor(1000 * math.log((t + 1) * over / ((s + 1) * under))) for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10_000,
    seed: int = 2024, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Return (id, n_features, weight, score, rank) for every document; only drawn ones have a rank.

    Of the documents with ``least_words`` words, ``percent`` in a hundred are drawn,
    those with the highest scores first and of equals the smallest id. A null text has
    no words, a text without words weighs 0. Repeated rows are drawn one by one; null
    ids share their noise and come last among equals.
    """
    texts = lambda df, of: df.select(of.alias("id"), F.col(text_col).cast("string").alias("text"))
    source = _hashed(texts(docs, F.col(id_col)), longest, buckets)
    gains = bucket_gains(histogram(source, buckets), histogram(_hashed(texts(target, F.lit(0)), longest, buckets), buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [int(gains[b].sum()) // max(len(b), 1) for b in _unpacked(batch["buckets"], buckets)]
            columns = [batch[c] for c in ("id", "n_words", "n_features")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(weights, pa.int64())], names=["id", "n_words", "n_features", "weight"])

    kind = source.schema["id"].dataType.simpleString()
    weighed = source.mapInArrow(weigh, f"id {kind}, n_words bigint, n_features bigint, weight bigint")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "resampling-scores")

    # scores are whole numbers within some 100,000, so their counts stay few for any number of documents
    counts = scored.where(F.col("n_words") >= least_words).groupBy("score").count()
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.select("score", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("above"), "count"), "score-counts")
    wanted = (counts.agg(F.sum("count")).first()[0] or 0) * percent // 100
    reached = counts.where(F.col("above") < wanted).select("score", "above")
    lowest = reached.agg(F.min("score")).first()[0]
    can_win = F.lit(False) if lowest is None else (F.col("n_words") >= least_words) & (F.col("score") >= lowest)
    # noise spreads documents over the scores, so no score holds many of them
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last("id"), "n_features", "weight"))
    rank = F.col("above") + F.col("place")
    columns = ["id", "n_features", "weight", "score"]
    drawn = scored.where(can_win).withColumn("place", place).join(reached, "score").select(*columns, F.when(rank <= wanted, rank).alias("rank"))
    return drawn.unionByName(scored.where(~can_win).select(*columns, F.lit(None).cast("bigint").alias("rank")))


def documents_like_benchmark(spark, sf_dir: str) -> DataFrame:
    """Weight, score and rank of every document when drawing a tenth of them to resemble the benchmark's texts."""
    drawn = resample(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return drawn.withColumnRenamed("id", "doc_id")
