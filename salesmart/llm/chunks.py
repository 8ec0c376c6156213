"""Documents as numbers into lists of distinct words.

Texts are large and words repeat, so a job that needs something for every word
of every document moves only the distinct words of each chunk of documents. The
answers come back to the chunk and are spread over its word numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.store import stored

#: Text in a chunk. Larger chunks repeat fewer words, smaller ones need less memory.
CHUNK_BYTES = 8 << 20


def _packed(docs: list[tuple[pa.Array, list[int]]], codes: list[np.ndarray], words: dict[str, int]) -> pa.RecordBatch:
    ids = pa.concat_arrays([x for x, _ in docs])
    sizes = pa.array([n for _, x in docs for n in x], pa.int64())
    # all first bytes, then all second ones: most numbers are small, so the later ones shrink to nothing
    planes = np.concatenate([np.zeros(0, np.int32), *codes]).view(np.uint8).reshape(-1, 4).T
    whole = zstandard.compress(planes.tobytes(), 3)
    lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (ids, sizes, pa.array(list(words), pa.string()))]
    return pa.RecordBatch.from_arrays([lists[0], lists[1], pa.array([whole], pa.binary()), lists[2]], names=["ids", "sizes", "codes", "words"])


def chunk_codes(packed: bytes) -> np.ndarray:
    """Word numbers of a chunk's documents, one after the other."""
    planes = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.int32).ravel()


def packed_chunks(batches: Iterator[pa.RecordBatch], split: Callable[[str], list], chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """Pack rows of (doc_id, text) into one row for each chunk: ids, sizes, codes and words, as in :func:`word_chunks`."""
    rows, codes, words, size = [], [], {}, 0
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part, sizes = batch.slice(at, 500), []
            for text in part["text"]:
                text = text.as_py() or ""
                found = split(text)
                codes.append(np.array([words.setdefault(w, len(words)) for w in found], dtype=np.int32))
                sizes.append(len(found))
                size += len(text)
            # a copy, as a slice would keep the texts of its whole batch in memory
            rows.append((part["doc_id"].take(pa.array(np.arange(len(sizes)))), sizes))
            if size > chunk_bytes:
                yield _packed(rows, codes, words)
                rows, codes, words, size = [], [], {}, 0
    if rows:
        yield _packed(rows, codes, words)


def word_chunks(docs: DataFrame, split: Callable[[str], list], chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row for each chunk of documents: their ids, their numbers of words, word numbers and distinct words.

    ``split`` gives the words of a text; a null text is split as an empty one. The
    doc_id may have any type, also a struct that carries more about a document.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    chunks = docs.select("doc_id", "text").mapInArrow(
        lambda batches: packed_chunks(batches, split, chunk_bytes), f"ids array<{kind}>, sizes array<bigint>, codes binary, words array<string>"
    )
    return stored(chunks.withColumn("chunk", F.monotonically_increasing_id()), "word-chunks")
