"""Elias-Fano encoding of non-decreasing integers, with vectorised random access that needs no decompression.

Each value's low bits are stored verbatim. Its high bits are unary-coded in a bit vector, where a zero starts each
bucket of equal high bits and a one represents a value. This takes about 2 + log2(max_value / count) bits per value.
"""

from functools import cached_property

import numpy as np

from cohortlake.llm.batches import lengths_to_offsets

HEADER_WORDS = 2
# Lookup table: for each byte value, the positions of its set bits, followed by those of its unset bits.
SELECT_IN_BYTE = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, kind="stable"
).ravel()


def _low_word_count(count: int, width: int) -> int:
    return count * width // 64 + 2


def encode(values: np.ndarray) -> np.ndarray:
    """Encode a non-empty, non-decreasing array of non-negative integers as 64-bit words."""
    count, max_value = len(values), int(values[-1])
    width = max(0, (max_value // count).bit_length() - 1)
    index = np.arange(count)

    low_bits = (values & (1 << width) - 1).astype(np.uint64)
    low_words = np.zeros(_low_word_count(count, width), np.uint64)
    word_index = index * width >> 6
    shift = (index * width & 63).astype(np.uint64)
    np.add.at(low_words, word_index, low_bits << shift)
    np.add.at(low_words, word_index + 1, low_bits >> 1 >> 63 - shift)

    high_bits = np.zeros(((max_value >> width) + count + 1) // 64 * 64 + 64, bool)
    high_bits[(values >> width) + index + 1] = True
    header = np.array([count, width], np.uint64)
    return np.concatenate(
        [header, low_words, np.packbits(high_bits, bitorder="little").view("<u8")]
    )


class _SelectIndex:
    """Finds the n-th set bit of a bit vector using the cumulative popcounts of its words."""

    def __init__(self, words: np.ndarray) -> None:
        self._words = words.view(np.int64)
        self._before = lengths_to_offsets(np.bitwise_count(words))

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word_index = np.searchsorted(self._before, ranks, "right") - 1
        bits = self._words[word_index]
        ranks = ranks - self._before[word_index]
        position = word_index << 6
        for step in (32, 16, 8):
            lower_popcount = np.bitwise_count(bits & (1 << step) - 1)
            in_upper_half = ranks >= lower_popcount
            ranks -= lower_popcount * in_upper_half
            shift = in_upper_half * np.uint8(step)
            bits >>= shift
            position += shift
        return position + SELECT_IN_BYTE[(bits & 255) << 3 | ranks]


class EliasFano:
    """A read-only view over the output of ``encode``, which may be memory-mapped."""

    def __init__(self, words: np.ndarray) -> None:
        self._count, self._width = map(int, words[:HEADER_WORDS])
        self._lows, self._highs = np.split(
            words[HEADER_WORDS:], [_low_word_count(self._count, self._width)]
        )
        self._ones = _SelectIndex(self._highs)
        self._largest = int(self[np.array([self._count - 1])][0])

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        return (self._ones.select(index) - index - 1) << self._width | self._low(index)

    @cached_property
    def _zeros(self) -> _SelectIndex:
        return _SelectIndex(~self._highs)

    def _low(self, index: np.ndarray) -> np.ndarray:
        bit_offset = index * self._width
        word_index = bit_offset >> 6
        shift = (bit_offset & 63).view(np.uint64)
        combined = (
            self._lows[word_index] >> shift
            | self._lows[word_index + 1] << 1 << 63 - shift
        )
        return combined.view(np.int64) & (1 << self._width) - 1

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each target, the index of the first value >= the target and whether it is an exact match."""
        bucket = np.minimum(targets, self._largest) >> self._width
        low_bits = targets - (bucket << self._width)
        left = self._zeros.select(bucket) - bucket
        right = self._zeros.select(bucket + 1) - bucket - 1
        is_exact = np.zeros(len(targets), bool)
        active = np.flatnonzero(left < right)
        while len(active):
            start = left[active]
            end = right[active]
            target_low = low_bits[active]
            mid = (start + end) >> 1
            mid_low = self._low(mid)
            start = np.where(mid_low < target_low, mid + 1, start)
            end = np.where(mid_low < target_low, end, mid)
            left[active], right[active], is_exact[active[mid_low == target_low]] = (
                start,
                end,
                True,
            )
            active = active[start < end]
        return left, is_exact
