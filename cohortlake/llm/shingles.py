"""Compute word shingle sets for a block of texts, represented as 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlake.llm.batches import (
    hash_words,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    split_words,
)

# An odd multiplier, which makes a shingle's hash depend on the order of its words.
ROLLING_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


class Sets(NamedTuple):
    """Sets flattened into one array: set ``n`` consists of the next ``sizes[n]`` values in ``elements``."""

    elements: np.ndarray
    sizes: np.ndarray

    @property
    def ids(self) -> np.ndarray:
        """A 64-bit hash of each set."""
        return mix64(
            np.diff(lengths_to_offsets(self.elements)[lengths_to_offsets(self.sizes)])
        )

    def distinct(self) -> "Sets":
        """Deduplicate the sets and drop empty ones."""
        keep_mask = np.zeros(len(self.sizes), bool)
        keep_mask[np.unique(self.ids, return_index=True)[1]] = True
        keep_mask &= self.sizes > 0
        return Sets(
            self.elements[np.repeat(keep_mask, self.sizes)], self.sizes[keep_mask]
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(lengths_to_offsets(self.sizes), self.elements)

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> "Sets":
        return cls(
            list_array.flatten().to_numpy(),
            list_array.value_lengths().to_numpy().astype(np.int64),
        )


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> Sets:
    """Return the distinct hashed shingles of ``shingle_size`` words for each text, after ASCII lowercasing.

    A non-empty text with fewer words produces a single shingle.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    hashes, codes = hash_words(words)
    word_counts = np.diff(offsets)

    # Pad each text with zeros so that shingles do not cross text boundaries.
    padded_hashes = np.insert(hashes[codes], np.repeat(offsets[1:], shingle_size), 0)
    window_hashes = padded_hashes.copy()
    for shift in range(1, shingle_size):
        window_hashes *= ROLLING_HASH_MULTIPLIER
        window_hashes[:-shift] += padded_hashes[shift:]
    sizes = np.where(word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0)
    is_shingle_start = np.repeat(
        [True, False] * len(sizes),
        np.column_stack([sizes, word_counts + shingle_size - sizes]).ravel(),
    )
    elements = mix64(window_hashes[is_shingle_start])
    offsets = lengths_to_offsets(sizes)

    for text_shingles in np.split(elements, offsets[1:-1]):
        text_shingles.sort()
    is_first = run_start_mask(elements)
    is_first[offsets[:-1][sizes > 0]] = True
    return Sets(elements[is_first], np.diff(lengths_to_offsets(is_first)[offsets]))
