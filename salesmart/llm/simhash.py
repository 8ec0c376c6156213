"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has one bit for each bit position that is set in over half the
hashes of a text's shingles. Two fingerprints at Hamming distance ``d`` differ
by at most ``d`` in their distance to any third one, so a table of distances to
fixed reference fingerprints (pivots) rules out most candidate pairs before
their bits are compared.

Equal fingerprints are merged first, which makes any number of exact copies one
row. Candidates then meet on halves of the fingerprint: of four 16-bit quarters
two must agree if at most two bits differ. Where more than ``crowd``
fingerprints agree on the same half, pairs would grow with the square of the
crowd; there, fingerprints are linked through the values one bit away instead,
which finds the same components with a number of rows in proportion to the
crowd.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.store import stored
from salesmart.llm.words import slices, split_words

BITS = 64
PIVOTS = 12
#: The most bits in which linked fingerprints may differ: two of four quarters then agree.
MAX_DISTANCE = 2


def _fingerprints(words: pa.Array, starts: np.ndarray, shingle: int) -> np.ndarray:
    """One unsigned 64-bit fingerprint for each text, zero for a text without words."""
    counts = np.diff(starts)
    full = np.flatnonzero(counts >= shingle)
    made = np.maximum(counts - shingle + 1, (counts > 0).astype(np.int64))
    bounds = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(made, out=bounds[1:])
    hashes = np.zeros(bounds[-1], dtype=np.uint64)
    if len(full):
        n = len(words) - shingle + 1
        joined = pc.binary_join_element_wise(*[words.slice(k, n) for k in range(shingle)], pa.scalar(" ", pa.large_string()))
        inside = np.zeros(n + 1, dtype=np.int32)
        np.add.at(inside, starts[full], 1)
        np.add.at(inside, starts[full + 1] - shingle + 1, -1)
        kept = joined.filter(pa.array(np.cumsum(inside[:-1]) > 0)).cast(pa.large_binary())
        of_full = np.repeat(counts >= shingle, made)
        hashes[of_full] = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in kept.to_pylist()), np.uint64, len(kept))
    for k in np.flatnonzero((counts > 0) & (counts < shingle)):
        short = " ".join(words.slice(starts[k], counts[k]).to_pylist())
        hashes[bounds[k]] = xxhash.xxh64_intdigest(short.encode(), 42)
    out = np.zeros(len(counts), dtype=np.uint64)
    for k in np.flatnonzero(made):
        own = hashes[bounds[k] : bounds[k + 1]]
        ones = np.zeros(BITS, dtype=np.int64)
        for at in range(0, len(own), 1 << 16):
            bits = np.unpackbits(own[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
            ones += bits.sum(axis=0, dtype=np.uint32)
        out[k] = np.packbits(2 * ones > len(own)).view(">u8")[0]
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Return (doc_id, fingerprint) with the fingerprint as a signed 64-bit integer.

    A-Z are lower-cased; a shingle is ``shingle`` words joined by spaces, hashed
    with XXH64 (seed 42), repeats included. A text with fewer words is one
    shingle; a null text or one without words has fingerprint zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, starts = split_words(pc.ascii_lower(part["text"]))
                found = _fingerprints(words, starts, shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found)], names=["doc_id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def _pivot_distances(fingerprint: Column) -> Column:
    """Hamming distances to the reference fingerprints, as one array."""
    pivots = [xxhash.xxh64_intdigest(b"pivot", k) for k in range(PIVOTS)]
    signed = [p - (1 << 64) if p >> 63 else p for p in pivots]
    return F.array(*[F.bit_count(fingerprint.bitwiseXOR(F.lit(p))).cast("tinyint") for p in signed])


def _halves(fingerprint: Column) -> list[Column]:
    """The six halves that two of the four quarters form, each marked with its mask."""
    out = []
    for quarters in combinations(range(4), 2):
        mask = sum(0xFFFF << (16 * q) for q in quarters)
        signed = mask - (1 << 64) if mask >> 63 else mask
        out.append(F.struct(F.lit(signed).alias("mask"), fingerprint.bitwiseAND(F.lit(signed)).alias("value")))
    return out


def fingerprint_links(distinct: DataFrame, crowd: int = 64) -> DataFrame:
    """Links (a, b) that join all fingerprints at most two bits apart into components.

    ``distinct`` has one row for each fingerprint. Pairs from small groups link
    directly; members of a crowd link to values one bit away, so a link's end
    may be a value that no document has.
    """
    keyed = distinct.select("fingerprint", F.explode(F.array(*_halves(F.col("fingerprint")))).alias("half")).select(
        "fingerprint", "half.*"
    )
    sizes = keyed.groupBy("mask", "value").agg(F.count("*").alias("members")).where("members > 1")
    met = stored(keyed.join(sizes, ["mask", "value"]), "candidates")

    small = met.where(F.col("members") <= crowd).withColumn("pivots", _pivot_distances(F.col("fingerprint")))
    a, b = small.alias("a"), small.alias("b")
    apart = [F.abs(F.col("a.pivots")[k] - F.col("b.pivots")[k]) for k in range(PIVOTS)]
    pairs = (
        a.join(b, (F.col("a.mask") == F.col("b.mask")) & (F.col("a.value") == F.col("b.value")))
        .where(F.col("a.fingerprint") < F.col("b.fingerprint"))
        .where(F.greatest(*apart) <= MAX_DISTANCE)
        .where(F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= MAX_DISTANCE)
        .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
    )
    # Two members at most two bits apart share a value that is at most one bit from both.
    flips = F.array(*[F.lit(1 << k if k < 63 else -(1 << 63)) for k in range(BITS)])
    crowded = met.where(F.col("members") > crowd).select("fingerprint").distinct()
    near = crowded.select("fingerprint", F.explode(flips).alias("flip")).select(
        F.col("fingerprint").alias("a"), F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("b")
    )
    shared = near.groupBy("b").agg(F.min("a").alias("least"), F.count("*").alias("n"))
    through = near.join(shared, "b").where("n > 1 and a > least").select("a", F.col("least").alias("b"))
    direct = near.join(crowded.select(F.col("fingerprint").alias("b")), "b", "left_semi").select("a", "b")
    return pairs.union(through).union(direct)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, crowd: int = 64
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most two bits are linked;
    ``component_id`` is the smallest doc_id reachable over links, the document's
    own included. Null and empty texts share fingerprint zero and are linked
    like any other. Repeated doc_ids stay separate rows; a null doc_id keeps its
    row and takes its group's component. Other columns of ``docs`` are ignored.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    links = fingerprint_links(distinct.select("fingerprint"), crowd)
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = labelled.join(least, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """One row of each near-duplicate group, unchanged: the one with the smallest id.

    Of rows that share this id one stays. Rows with a null id are judged like any
    other and come after all ids, so one stays only where its whole group has none.
    """
    # stored, so that a row keeps its number when it is read again
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    doc = F.col("doc")
    place = F.struct(doc[id_col].isNull().alias("unnamed"), doc[id_col].alias("id"), F.col("row").alias("row"))
    groups = near_duplicates(rows.select(place.alias("place"), doc[text_col].alias("text")), "place", "text", shingle)
    firsts = groups.where("doc_id.row = component_id.row").select("doc_id.row")
    return rows.join(firsts, "row", "left_semi").select("doc.*")


def simhash_groups(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with each fingerprint as 16 hex digits."""
    groups = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
