"""Multi-pattern glob matching with a bit-parallel automaton (Shift-And with wildcard self-loops).

Each pattern uses one start bit and one bit per character position. The bits of all patterns are
packed contiguously into 64-bit words, so one shift, two ANDs and an OR advance every pattern by
one character. There is no backtracking: matching is linear in the text length for any pattern.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from yardmart.llm.arrays import lengths_to_offsets

_GLOB_ELEMENT_PATTERN = re.compile(r"\*\*+|\[[!^]?[^\]]+\]|\\.|.", re.DOTALL)
_RANGE_PATTERN = re.compile(r"(.)(?:-(.))?", re.DOTALL)
# Texts are matched in batches whose states fit in this many 64-bit words.
_STATE_WORDS = 1 << 16


class _CharClass(NamedTuple):
    """A set of code points defined by inclusive ranges, or their complement if ``negated``."""

    ranges: tuple[tuple[int, int], ...]
    negated: bool = False

    def holds(self, code_points: np.ndarray) -> np.ndarray:
        in_range = np.zeros(len(code_points), bool)
        for low, high in self.ranges:
            in_range |= (code_points >= low) & (code_points <= high)
        return in_range ^ self.negated


_NO_CHAR = _CharClass(())
_ANY_CHAR = _CharClass((), negated=True)
_NON_SLASH_CHAR = _CharClass(((ord("/"), ord("/")),), negated=True)


def escape(text: str) -> str:
    """Escape glob metacharacters so that the result matches ``text`` literally."""
    return re.sub(r"[*?\[\\]", r"\\\g<0>", text)


@dataclass(frozen=True)
class GlobAutomaton:
    """Compiled glob patterns, each matched against the entire text.

    ``?`` matches one character and ``*`` any sequence, both excluding ``/``. ``**`` also matches
    ``/``. ``[a-z0]`` and ``[!a-z0]`` are character classes, and a backslash escapes the next
    character.
    """

    class_starts: np.ndarray  # First code point of each character equivalence class.
    enter: (
        np.ndarray
    )  # Per class, the mask of states reachable from the preceding state.
    stay: np.ndarray  # Per class, the mask of states with a wildcard self-loop.
    start: np.ndarray
    accept: np.ndarray
    last_bits: np.ndarray

    @classmethod
    def compile(cls, patterns: Sequence[str]) -> GlobAutomaton:
        """Compile the patterns into one automaton, assigning lower bits to earlier patterns."""
        transitions = []
        self_loops = []
        first_bits = []
        last_bits = []
        for pattern in patterns:
            first_bits.append(len(transitions))
            transitions.append(_NO_CHAR)
            self_loops.append(_NO_CHAR)
            for element in _GLOB_ELEMENT_PATTERN.findall(pattern):
                if element.startswith("*"):
                    self_loops[-1] = _NON_SLASH_CHAR if element == "*" else _ANY_CHAR
                else:
                    transitions.append(_parse_char_class(element))
                    self_loops.append(_NO_CHAR)
            last_bits.append(len(transitions) - 1)

        char_classes = {*transitions, *self_loops}
        bounds = {
            bound
            for c in char_classes
            for low, high in c.ranges
            for bound in (low, high + 1)
        }
        class_starts = np.array(sorted({0, *bounds}))
        membership = {c: c.holds(class_starts) for c in char_classes}
        bits = np.arange(len(transitions))

        def to_masks(classes_by_bit: list[_CharClass]) -> np.ndarray:
            table = np.array([membership[c] for c in classes_by_bit], bool)
            return _pack_bits(table.reshape(len(bits), len(class_starts)).T)

        start, accept = (
            _pack_bits(np.isin(bits, indices)) for indices in (first_bits, last_bits)
        )
        return cls(
            class_starts,
            to_masks(transitions),
            to_masks(self_loops),
            start,
            accept,
            np.array(last_bits),
        )

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        pattern_indices = np.full(len(texts), -1, np.int32)
        batch_size = max(1, _STATE_WORDS // len(self.start))
        for offset in range(0, len(texts), batch_size):
            accepted = (
                self._final_states(texts[offset : offset + batch_size]) & self.accept
            )
            matched = np.flatnonzero(accepted.any(axis=1))
            word_index = (accepted[matched] != 0).argmax(axis=1)
            word = accepted[matched, word_index]
            lowest_bit = 64 * word_index + np.bitwise_count(~word & (word - 1))
            pattern_indices[offset + matched] = np.searchsorted(
                self.last_bits, lowest_bit
            )
        return pattern_indices

    def _final_states(self, texts: Sequence[str]) -> np.ndarray:
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        class_ids = np.searchsorted(self.class_starts, code_points, "right") - 1
        lengths = np.array([len(text) for text in texts])
        # Sort by descending length so the texts still being matched always form a leading slice.
        order = np.argsort(-lengths)
        starts = lengths_to_offsets(lengths)[order]
        states = np.tile(self.start, (len(texts), 1))
        active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        for position, count in enumerate(active_counts.tolist()):
            state = states[:count]
            current_classes = class_ids[starts[:count] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self.stay[current_classes]
            state |= shifted & self.enter[current_classes]
        return states[np.argsort(order)]


def _parse_char_class(element: str) -> _CharClass:
    if element == "?":
        return _NON_SLASH_CHAR
    if len(element) <= 2:
        return _CharClass(((ord(element[-1]), ord(element[-1])),))
    negated = element[1] in "!^" and len(element) > 3
    ranges = _RANGE_PATTERN.findall(element[1 + negated : -1])
    return _CharClass(
        tuple((ord(low), ord(high or low)) for low, high in ranges), negated
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into one or more 64-bit words, least significant bit first."""
    padded = np.zeros((*bits.shape[:-1], 64 * (bits.shape[-1] // 64 + 1)), bool)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")
