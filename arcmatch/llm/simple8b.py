"""Simple-8b coding (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top 4 bits of a word are its selector, which gives the number of values in the 60-bit payload.
Selector 0 marks an escape word, which holds the overflow bits (beyond 60) of the next word's value.
Words are therefore self-describing, and all words with the same selector are unpacked together. No
word crosses a block boundary, so decoding can start at any block offset.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from arcmatch.llm.ragged import lengths_to_offsets

WORD_TYPE = np.dtype("<u8")

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_ESCAPE_SELECTOR = 0
_SINGLE_VALUE_SELECTOR = 15
_PAYLOAD_BITS = 60


def encode(values: np.ndarray, block_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned ``values`` in blocks of ``block_size``; return words and block offsets."""
    values = values.astype(WORD_TYPE)
    best_selectors = _choose_densest_selectors(values, block_size)
    block_starts = np.arange(0, len(values), block_size)
    starts = _find_word_starts(best_selectors, block_starts)
    selectors = best_selectors[starts]
    words = selectors.astype(WORD_TYPE) << _PAYLOAD_BITS
    for word_indices, count, bits in _group_by_selector(selectors):
        value_offsets = starts[word_indices]
        packed = words[word_indices]
        for slot in range(count):
            packed |= (
                values[slot:].take(value_offsets) & (1 << bits) - 1
            ) << slot * bits
        words[word_indices] = packed
    overflow = values[starts] >> _PAYLOAD_BITS
    escape_indices = np.flatnonzero(overflow)
    starts = np.insert(starts, escape_indices, starts[escape_indices])
    return np.insert(words, escape_indices, overflow[escape_indices]), np.searchsorted(
        starts, block_starts
    )


def decode(words: np.ndarray) -> np.ndarray:
    """Decode the words of any number of complete blocks."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS.take(selectors))
    values = np.zeros(starts[-1], WORD_TYPE)
    for word_indices, count, bits in _group_by_selector(selectors):
        value_offsets = starts[word_indices]
        packed = words[word_indices]
        for slot in range(count):
            values[slot:][value_offsets] = packed >> slot * bits & (1 << bits) - 1
    escape_indices = np.flatnonzero(selectors == _ESCAPE_SELECTOR)
    values[starts[escape_indices]] |= words[escape_indices] << _PAYLOAD_BITS
    return values


def _group_by_selector(selectors: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
    for selector in np.flatnonzero(np.bincount(selectors)):
        yield np.flatnonzero(selectors == selector), int(COUNTS[selector]), int(
            BITS[selector]
        )


def _choose_densest_selectors(values: np.ndarray, block_size: int) -> np.ndarray:
    """Return, for each position, the selector that packs the most values starting there."""
    count_by_width = COUNTS[
        1 + np.searchsorted(BITS[1:_SINGLE_VALUE_SELECTOR], np.arange(66))
    ].astype(np.uint8)
    capacity = count_by_width.take(np.frexp(values.astype(np.float64))[1])
    capacity = np.pad(capacity, (0, -len(values) % block_size)).reshape(-1, block_size)
    best_selectors = np.full(capacity.shape, _SINGLE_VALUE_SELECTOR, np.uint8)
    for selector in range(_SINGLE_VALUE_SELECTOR - 1, _ESCAPE_SELECTOR, -1):
        # Rolling minimum: the widest of the next `COUNTS[selector]` values determines `capacity`.
        step = COUNTS[selector] - COUNTS[selector + 1]
        capacity = np.minimum(capacity[:, :-step], capacity[:, step:])
        best_selectors[:, : capacity.shape[1]] -= capacity >= int(COUNTS[selector])
    return best_selectors.ravel()[: len(values)]


def _find_word_starts(
    best_selectors: np.ndarray, block_starts: np.ndarray
) -> np.ndarray:
    """Return the index of each word's first value, using a greedy scan vectorized across blocks."""
    is_start = np.zeros(len(best_selectors), bool)
    cursors = block_starts
    ends = np.append(block_starts, len(best_selectors))[1:]
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + COUNTS.take(best_selectors.take(cursors))
        cursors, ends = cursors[cursors < ends], ends[cursors < ends]
    return np.flatnonzero(is_start)
