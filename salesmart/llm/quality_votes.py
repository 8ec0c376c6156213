"""Quality scores by a vote of the nearest labelled documents.

Texts become vectors in a latent semantic space: counts of hashed words and word
shapes, weighted by rarity and reduced by a truncated singular value
decomposition. Every document is compared with every labelled one by exact
cosine, in blocks, and the labels of the nearest are averaged by similarity.

Only the labelled sample reaches the driver and is broadcast; its size is a
parameter and doesn't grow with the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from salesmart.llm.words import slices, split_words

WORD_TERMS = 768
SHAPE_TERMS = 252
#: Words that equal the word before, and words seen before in the text two, eight or more times.
REPEAT_TERMS = 4
TERMS = WORD_TERMS + SHAPE_TERMS + REPEAT_TERMS
DIMENSIONS = 48

_SHAPES = [(re.compile(p), r) for p, r in ((r"[^\W\d_a-zà-ÿß]+", "A"), (r"[^\W\d_A]+", "a"), (r"\d+", "9"))]


def _terms_of(word: str) -> tuple[int, int]:
    """Hashed term numbers of a word and of its shape, such as ``Aa.`` for ``End.``."""
    shape = word
    for pattern, mark in _SHAPES:
        shape = pattern.sub(mark, shape)
    return (
        xxhash.xxh3_64_intdigest(word.lower()) % WORD_TERMS,
        WORD_TERMS + xxhash.xxh3_64_intdigest(shape[:12]) % SHAPE_TERMS,
    )


def term_counts(texts: pa.Array) -> np.ndarray:
    """A row of term counts for each text; an empty or null text has none."""
    words, starts = split_words(texts)
    n = len(starts) - 1
    if not len(words):
        return np.zeros((n, TERMS), dtype=np.float32)
    coded = words.dictionary_encode()
    code = coded.indices.to_numpy().astype(np.int64)
    terms = np.array([_terms_of(w) for w in coded.dictionary.to_pylist()], dtype=np.int64)[code]
    doc = np.repeat(np.arange(n), np.diff(starts))
    again = np.flatnonzero((code[1:] == code[:-1]) & (doc[1:] == doc[:-1])) + 1
    own = doc * len(coded.dictionary) + code
    order = np.argsort(own, kind="stable")
    new = np.append(True, own[order][1:] != own[order][:-1])
    seen = np.arange(len(order)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    cells = [doc * TERMS + terms[:, 0], doc * TERMS + terms[:, 1], doc[again] * TERMS + TERMS - 1]
    cells += [doc[order[seen >= k]] * TERMS + TERMS - 2 - i for i, k in enumerate((2, 8, 32))]
    return np.bincount(np.concatenate(cells), minlength=n * TERMS).reshape(n, TERMS).astype(np.float32)


@dataclass(frozen=True)
class QualityVotes:
    """Labelled vectors and the projection that made them; small enough to broadcast."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def project(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space; zero for a text without words."""
        share = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        weighted = np.sqrt(share) * self.rarity
        latent = weighted @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray, block: int = 512) -> np.ndarray:
        """Similarity-weighted share of good labels among the nearest labelled documents."""
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        out = np.full(len(counts), prior)
        k = min(self.neighbours, len(self.labels))
        if not k:
            return out
        latent = self.project(counts)
        for at in range(0, len(latent), block):
            near = latent[at : at + block] @ self.vectors.T
            top = np.argpartition(near, len(self.labels) - k, axis=1)[:, -k:]
            weight = np.maximum(np.take_along_axis(near, top, axis=1), 0) ** 8
            total = weight.sum(axis=1)
            vote = (weight * self.labels[top]).sum(axis=1) / np.maximum(total, 1e-12)
            out[at : at + block] = np.where(total > 1e-9, vote, prior)
        return np.clip(out, 0, 1)


def fit_votes(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 4000, neighbours: int = 15,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
) -> QualityVotes:
    """Learn from at most ``sample_rows`` labelled documents, picked by a hash of their id.

    Rows without a 0/1 label are left out. Repeated labels of one document count
    as one row each.
    """
    picked = (
        labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label"))
        .where("label IN (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(sample_rows)
    )
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).join(
        F.broadcast(picked), "doc_id"
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                packed = [c.astype(np.float16).tobytes() for c in term_counts(part["text"])]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.string()), part["label"], pa.array(packed, pa.binary())], names=["id", "label", "counts"]
                )

    found = sorted(rows.mapInArrow(count, "id string, label int, counts binary").collect())
    counts = np.array([np.frombuffer(r.counts, dtype=np.float16) for r in found], dtype=np.float32).reshape(-1, TERMS)
    counts = np.nan_to_num(counts, posinf=65504)
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.5
    share = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    weighted = np.sqrt(share) * rarity
    axes = np.linalg.eigh(weighted.T @ weighted)[1][:, ::-1][:, :DIMENSIONS]
    votes = QualityVotes(
        rarity.astype(np.float32), axes.astype(np.float32), np.zeros((0, DIMENSIONS), np.float32), np.zeros(0), neighbours
    )
    return QualityVotes(
        votes.rarity, votes.axes, votes.project(counts), np.array([r.label for r in found], dtype=np.float32), neighbours
    )


def quality_score(votes: QualityVotes) -> Callable[[str], Column]:
    """A column function that scores a text column; a higher score means better quality.

    A null or empty text gets the share of good labels in the sample, or 0.5
    without labels.
    """

    @F.arrow_udf(DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            batch = pa.RecordBatch.from_arrays([texts], names=["text"])
            scores = [votes.score(term_counts(part["text"])) for part in slices(batch, "text")]
            yield pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())

    return score


#: Documents of this remainder are held out from learning, to measure accuracy on them.
HELD_OUT = "crc32(cast(doc_id AS string)) % 4 = 2"
GOOD_SCORE = 0.7


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Score and verdict of every document, learned from the documents that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(f"NOT coalesce({HELD_OUT}, false)")
    score = quality_score(fit_votes(docs, labels))
    scored = docs.select("doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def good_documents(docs: DataFrame, votes: QualityVotes, text_col: str = "text") -> DataFrame:
    """The rows whose text scores as good, with all their columns unchanged."""
    return docs.where(quality_score(votes)(docs[text_col].cast("string")) >= GOOD_SCORE)
