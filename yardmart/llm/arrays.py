"""Arrow and NumPy helpers for the work that operators do inside a task.

Ragged data is held as one flat array and *offsets*: item ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenizedTexts(NamedTuple):
    """The words of many texts: the distinct ones, and each text's as indexes into those."""

    distinct: pa.Array
    indexes: np.ndarray
    offsets: np.ndarray


def iter_block_slices(values: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Cut texts or lists of ids into runs of about so many bytes. A larger value stands alone.

    Python workers outlive their tasks, so the memory that a run has freed goes back to the system.
    """
    if pa.types.is_list(values.type):
        sizes = pc.list_value_length(values).fill_null(0).to_numpy() * np.int64(4)
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(values):
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + block_bytes, "right") - 1,
        )
        yield slice(start, stop)
        pa.default_memory_pool().release_unused()
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of items with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of a flat array, the number of the item that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal values."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], changes, [len(values)]])
        if len(values)
        else np.zeros(1, int)
    )


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of texts without nulls. The bytes are not copied."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Wrap bytes and offsets as an array of the type ``pa.string()`` or ``pa.binary()``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Wrap a flat array and its offsets as an array of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts without nulls at ASCII white space."""
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.flatten().dictionary_encode()
    indexes = encoded.indices.to_numpy()
    offsets = parts.offsets.to_numpy()
    # White space at either end of a text leaves an empty part there.
    empty = np.flatnonzero(indexes == encoded.dictionary.index("").as_py())
    offsets = offsets - np.searchsorted(empty, offsets)
    return TokenizedTexts(encoded.dictionary, np.delete(indexes, empty), offsets)
