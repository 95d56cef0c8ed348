"""Cache a byte-level tokenizer's output to avoid re-encoding repeated words.

Its tokens never span the boundary between a visible character and a following space. Texts can
therefore be split at these boundaries into *parts*, whose token ids do not depend on context.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yardmart.llm.arrays import from_bytes, lengths_to_offsets, to_bytes, to_list_array

# The cache is cleared once it exceeds this size.
_MEMO_BYTES = 48 << 20
_PARTS_PER_STRING = 512


class CachedWordEncoder:
    """Caching wrapper for ``encode_strings``, which returns its inputs' concatenated token ids.

    ``token_bytes`` maps each token id to the length of its text in bytes.
    """

    def __init__(
        self, encode_strings: Callable[[list[str]], np.ndarray], token_bytes: np.ndarray
    ) -> None:
        self._encode_strings = encode_strings
        self._token_bytes = token_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. The input must not contain nulls."""
        if self._parts.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        data, offsets = to_bytes(texts)
        is_boundary = _word_boundary_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        parts = from_bytes(data, boundaries, pa.string()).dictionary_encode()
        cache_indices = (
            pc.index_in(parts.dictionary, self._parts).fill_null(-1).to_numpy().copy()
        )
        cache_misses = parts.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._parts) + np.arange(
            len(cache_misses)
        )
        self._ids = pa.concat_arrays([self._ids, self._encode_parts(cache_misses)])
        self._parts = pa.concat_arrays([self._parts, cache_misses])
        ids_by_part = self._ids.take(cache_indices[parts.indices.to_numpy()])
        return to_list_array(
            ids_by_part.values,
            ids_by_part.offsets.to_numpy()[boundaries.searchsorted(offsets)],
        )

    def _forget(self) -> None:
        self._parts, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _encode_parts(self, parts: pa.Array) -> pa.ListArray:
        """Concatenate parts where safe, encode them, and split the token ids by byte offset."""
        data, offsets = to_bytes(parts)
        split_mask = ~_word_boundary_mask(data)[offsets]
        split_mask[::_PARTS_PER_STRING] = True
        ids = self._encode_strings(
            from_bytes(data, offsets[split_mask], pa.string()).to_pylist()
        )
        return to_list_array(
            ids, lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Mark the UTF-8 byte offsets guaranteed to lie between a visible character and a space."""
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    last = data[spaces - 1]
    second_last = data[spaces - 2]
    # Every non-ASCII whitespace character has one of these as its second-to-last byte.
    maybe_whitespace = (last >= 0x80) & np.isin(second_last, (0x80, 0x81, 0x9A, 0xC2))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[(last > ord(" ")) & ~maybe_whitespace]] = True
    return is_boundary
