"""Words of texts as Arrow arrays, for the functions that run inside tasks.

A word is a run of characters other than the ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return).  A null text has no
words, like an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugewise.functions.tasks import ship_by_value

ship_by_value(__name__)

#: The same definition of a word for SQL functions.
WORD = r"[^\x20\x09-\x0D]+"


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20,
           max_rows: int = 1 << 15) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds at most ``max_bytes`` of text, or one text.

    It bounds what a task holds in memory, however long the texts are.
    """
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(size, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, before + max_bytes, side="right"))
            stop = min(max(stop, start + 1), start + max_rows)
            yield batch.slice(start, stop - start)
            start = stop


def words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All words of ``texts`` in order, and for each the position of its text."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    flat = lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    owner = np.repeat(np.arange(len(texts)), counts)[full.to_numpy(zero_copy_only=False)]
    return owner, flat.filter(full)


def numbered(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The distinct values, and for each value its position among them."""
    coded = values.dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def binaries(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Consecutive runs of a numeric array as binary values, ``counts`` elements each."""
    offsets = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]) * values.dtype.itemsize
    return pa.Array.from_buffers(pa.binary(), len(counts),
                                 [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values.tobytes())])
