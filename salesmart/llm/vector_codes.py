"""Compress vectors to short codes by product quantisation in exact integers.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in a codebook for its position. The codebooks start from the vectors
with the smallest ids and follow the vectors assigned to them for a few rounds.

Most entries never need to be compared with a part. Its distances to a few fixed
pivots are measured once. By the triangle inequality, the difference between them
and an entry's distances to the same pivots is a lower bound on the distance of
part and entry. Entries are tried in order of that bound until it exceeds the best
exact distance found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.store import stored

#: Components are counted in steps of 1/256; larger ones than ``LARGEST`` steps count as that.
SCALE = 256
LARGEST = 1 << 25
PIVOTS = 6
ROWS_AT_ONCE = 2048


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of two integer tables."""
    return np.sqrt(((a[:, None].astype(np.float64) - b[None]) ** 2).sum(axis=2))


def far_apart(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Up to ``count`` entries, each the farthest from those picked before."""
    picked = [0]
    for _ in range(min(count, len(entries)) - 1):
        picked.append(int(_distances(entries, entries[picked]).min(axis=1).argmax()))
    return entries[picked]


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance; of equals, the first entry."""
    entry_to_pivots = _distances(entries, pivots)
    least = np.zeros((len(parts), len(entries)))
    for k in range(len(pivots)):
        a, b = to_pivots[:, k, None].astype(np.float64), entry_to_pivots[None, :, k]
        # the margin covers the rounding of stored distances
        np.maximum(least, np.abs(a - b) - 1e-6 * (a + b), out=least)
    least *= least
    order = np.argsort(least, axis=1)
    best = np.full(len(parts), np.iinfo(np.int64).max)
    found = np.zeros(len(parts), dtype=np.int64)
    open_rows = np.arange(len(parts))
    for tried in order.T:
        entry = tried[open_rows]
        hopeful = least[open_rows, entry] <= best[open_rows]
        open_rows, entry = open_rows[hopeful], entry[hopeful]
        if not len(open_rows):
            break
        exact = ((parts[open_rows] - entries[entry]) ** 2).sum(axis=1)
        better = (exact < best[open_rows]) | ((exact == best[open_rows]) & (entry < found[open_rows]))
        best[open_rows[better]], found[open_rows[better]] = exact[better], entry[better]
    return found, best


def _steps(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as integers, by row, part and position; a last part that is short is filled with zeros."""
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), -1)
    return np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts))).reshape(len(vectors), parts, -1)


def _parts_of(batch: pa.RecordBatch, shape: tuple[int, int], pivots: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch of measured vectors with their parts and distances to pivots."""
    for at in range(0, batch.num_rows, ROWS_AT_ONCE):
        rows = batch.slice(at, ROWS_AT_ONCE)
        table = lambda c, kind: np.frombuffer(b"".join(rows[c].to_pylist()), dtype=kind)
        yield rows, table("steps", np.int32).astype(np.int64).reshape(-1, *shape), table("to_pivots", np.float32).reshape(-1, shape[0], pivots)


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """Return the codes of all vectors, and the codebooks by part, entry and position.

    The codes have the columns ``id``, ``code`` (array of entry numbers), ``error``
    (squared distance to the coded vector) and ``rest``, a struct of all other columns
    of ``vectors``. Left out are vectors that are null or empty, hold a null or non-finite
    component, or differ in length from the one with the smallest id. Repeated ids
    are ordered by their vectors, null ids come last. An empty table gives no codes
    and codebooks without entries.
    """
    rest = F.struct(*[vectors[c] for c in vectors.columns if c != vector_col])
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), rest.alias("rest"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where((F.size("vector") > 0) & finite)
    start = lambda rows, count: [r.vector for r in rows.orderBy(F.asc_nulls_last("id"), "vector").select("vector").limit(count).collect()]
    length = len(next(iter(start(rows, 1)), []))
    rows = rows.where(F.size("vector") == length)
    first = start(rows, entries)
    books = np.swapaxes(_steps(pa.array(first, pa.list_(pa.float64())), parts), 0, 1) if first else np.zeros((parts, 0, 1), np.int64)
    pivots = [far_apart(book) for book in books] if first else []
    shape, n_pivots = (parts, books.shape[2]), len(pivots[0]) if first else 0

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(at, ROWS_AT_ONCE)
                steps = _steps(some["vector"], parts)
                near = np.stack([_distances(steps[:, p], pivots[p]) for p in range(parts)], axis=1)
                packed = [pa.array([r.tobytes() for r in x], pa.binary()) for x in (steps.astype(np.int32), near.astype(np.float32))]
                yield pa.RecordBatch.from_arrays([some["id"], some["rest"], *packed], names=["id", "rest", "steps", "to_pivots"])

    kind = lambda c: rows.schema[c].dataType.simpleString()
    measured = stored(
        rows.mapInArrow(measure, f"id {kind('id')}, rest {kind('rest')}, steps binary, to_pivots binary"), "measured-vectors"
    )

    def assigned(steps: np.ndarray, near: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = [nearest_entries(steps[:, p], near[:, p], books[p], pivots[p]) for p in range(parts)]
        return np.stack([f for f, _ in found], axis=1), np.stack([e for _, e in found], axis=1)

    for _ in range(rounds if first else 0):

        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            total, uses = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for _, steps, near in _parts_of(batch, shape, n_pivots):
                    found = assigned(steps, near, books)[0]
                    for p in range(parts):
                        np.add.at(total[p], found[:, p], steps[:, p])
                        uses[p] += np.bincount(found[:, p], minlength=len(uses[p]))
            cells = np.repeat(uses.ravel(), shape[1])
            at = np.flatnonzero(cells)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at, total.ravel()[at], cells[at])], names=["cell", "total", "uses"])

        moved = (
            measured.select("steps", "to_pivots")
            .mapInArrow(sums, "cell bigint, total bigint, uses bigint")
            .groupBy("cell")
            .agg(F.sum("total").alias("total"), F.sum("uses").alias("uses"))
        )
        books = books.copy()
        # as many rows as the codebooks have numbers, whatever the number of vectors
        for cell in moved.collect():
            books.flat[cell.cell] = cell.total // cell.uses

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, steps, near in _parts_of(batch, shape, n_pivots):
                found, error = assigned(steps, near, books)
                codes = pa.array(list(found.astype(np.int32)), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [some["id"], codes, pa.array(error.sum(axis=1)), some["rest"]], names=["id", "code", "error", "rest"]
                )

    codes = measured.mapInArrow(encode, f"id {kind('id')}, code array<int>, error bigint, rest {kind('rest')}")
    return stored(codes, "vector-codes"), books


def embedding_codes(spark, sf_dir: str) -> DataFrame:
    """Code and error of every usable embedding, with the total error of its label."""
    codes, books = compress_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    codes = codes.select("id", "code", "error", F.col("rest.label").alias("label"))
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digits = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    listed = F.lit(",".join(map(str, books.ravel().tolist())))
    return codes.join(by_label, codes["label"].eqNullSafe(by_label["of"])).select(
        F.col("id").alias("vec_id"), digits.alias("code"), "error", "label_error", F.sha2(listed, 256).alias("codebooks_sha256")
    )
