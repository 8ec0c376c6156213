"""Split Arrow text columns into words with vectorised byte operations.

A word is a run of bytes other than space and the five ASCII controls from tab
to carriage return, so the split is the same for every UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with at most ``max_bytes`` of text each.

    A row whose text alone is longer gets a slice of its own.
    """
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start, before = 0, 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start, before = stop, int(ends[stop - 1])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and each text's first position in them.

    The second result has one more entry than there are texts; a null text has
    no words.
    """
    texts = pc.fill_null(pc.cast(texts, pa.large_string()), "")
    # a separator after each text keeps words of neighbouring texts apart
    spaced = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
    offsets = np.frombuffer(spaced.buffers()[1], dtype=np.int64)[spaced.offset : spaced.offset + len(spaced) + 1]
    if not len(spaced) or offsets[-1] == offsets[0]:
        return pa.array([], pa.large_string()), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(spaced.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    space = _IS_SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    starts = np.flatnonzero(first)
    last = ~space
    last[:-1] &= space[1:]
    lengths = np.flatnonzero(last) + 1 - starts
    at = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(lengths, out=at[1:])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(at), pa.py_buffer(data[~space]))
    return words, np.searchsorted(starts, offsets - offsets[0])
