"""Turn raw documents into encoded training text.

Five stages run in order, each over all that the one before kept: drop documents
of poor quality, keep one document of each near-duplicate group, drop documents
that leak benchmark items, mask personal data, and encode the text to pieces.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.decontaminate import without_benchmark
from salesmart.llm.pieces import encode, read_model
from salesmart.llm.private_data import find_private_data, masked_text
from salesmart.llm.quality_votes import fit_votes, good_documents
from salesmart.llm.simhash import keep_one_of_each
from salesmart.llm.store import stored


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose nearest labelled documents are mostly good."""
    return good_documents(docs, fit_votes(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group whose fingerprints are at most two bits apart."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with identifiers and the words that reveal them masked."""
    found = find_private_data(docs).withColumn("masked", masked_text(F.col("text"), F.col("spans")))
    changed = {"text": F.col("masked"), "n_chars": F.length("masked").cast("bigint")}
    return found.select(*[(changed[c] if c in changed else F.col("rest")[c]).alias(c) for c in docs.columns])


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return encode(docs, read_model())


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_private_data),
    ("piece encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
