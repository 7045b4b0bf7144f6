"""An Elias-Fano encoded trigram trie (Pibiri and Venturini, SIGIR 2017) with quantised smoothed probabilities.

Each level stores the children of every node in the level above. A monotone pointer sequence gives the range of each
node's children. Their ascending word ids are offset by the last value of the previous range, which makes the whole
level monotone too. A word is looked up by a successor search for its id plus that offset.

Smoothing interpolates each context with the next shorter one:

    P(word | context) = share(context, word) + backoff_weight(context) * P(word | shorter context)
"""

from collections.abc import Mapping

import numpy as np

from cohortlake.llm.batches import lengths_to_offsets, dense_rank_rows, run_start_mask
from cohortlake.llm.elias_fano import EliasFano, encode

NO_WORD = 0
NOT_FOUND = -1
ORDER = 3
# Codes scale with sqrt(-log10 p), which gives fine resolution near 1 and fits sixteen orders of magnitude in one byte.
CODE_SCALE = 64
CODE_OF_ONE, CODE_OF_ZERO = 0, 255
DEQUANTISATION_TABLE = np.append(
    10 ** -((np.arange(CODE_OF_ZERO) / CODE_SCALE) ** 2), 0.0
)


def backoff_weight(context_count: np.ndarray) -> np.ndarray:
    """Return the interpolation weight given to the next shorter context.

    As in Witten-Bell smoothing, the weight depends on the number of distinct successors. That number is estimated from
    the context's count by Heaps' law, so the successors of a context do not need to be co-located.
    """
    return 4 / (4 + context_count**0.25)


def share(count: np.ndarray, context_count: np.ndarray) -> np.ndarray:
    return (1 - backoff_weight(context_count)) * count / context_count


def quantise(probabilities: np.ndarray) -> np.ndarray:
    return np.minimum(
        np.rint(CODE_SCALE * np.sqrt(-np.log10(probabilities))), CODE_OF_ZERO - 1
    ).astype(np.uint8)


def _encode_level(
    depth: int, parents: np.ndarray, parent_count: int, words: np.ndarray
) -> dict[str, np.ndarray]:
    """Encode one trie level from distinct (parent, word) nodes sorted in ascending order."""
    deltas = np.where(run_start_mask(parents), words, np.diff(words, prepend=0))
    pointers = lengths_to_offsets(np.bincount(parents, minlength=parent_count))
    return {
        f"pointers_{depth}": encode(pointers),
        f"words_{depth}": encode(lengths_to_offsets(deltas)),
    }


def build_trie(
    first: np.ndarray,
    second: np.ndarray,
    third: np.ndarray,
    counts: np.ndarray,
    unigram_counts: np.ndarray,
    bigram_counts: np.ndarray,
) -> dict[str, np.ndarray]:
    """Build the trie arrays from partial trigram counts. The third word id is ``NO_WORD`` at the end of a text.

    ``unigram_counts`` holds the corpus count of each first word. ``bigram_counts`` holds the corpus count of the first
    two words if some of their trigrams are stored in other tries, and 0 otherwise.
    """
    unique_rows, rank = dense_rank_rows(first, second, third)
    counts = np.bincount(rank, counts, len(unique_rows))
    first = first[unique_rows]
    second = second[unique_rows]
    third = third[unique_rows]
    is_bigram_start = run_start_mask(first, second)
    bigram_ids = np.cumsum(is_bigram_start) - 1
    first = first[is_bigram_start]
    second = second[is_bigram_start]
    bigram_rows = unique_rows[is_bigram_start]
    bigram_counts = np.maximum(
        np.bincount(bigram_ids, counts, len(first)), bigram_counts[bigram_rows]
    )
    is_unigram_start = run_start_mask(first)
    unigrams = first[is_unigram_start]

    has_third = third != NO_WORD
    bigram_ids = bigram_ids[has_third]
    third = third[has_third]
    counts = counts[has_third]
    return {
        **_encode_level(0, np.zeros_like(unigrams), 1, unigrams),
        **_encode_level(1, np.cumsum(is_unigram_start) - 1, len(unigrams), second),
        **_encode_level(2, bigram_ids, len(second), third),
        "pair_shares": quantise(share(bigram_counts, unigram_counts[bigram_rows])),
        "pair_rests": quantise(
            backoff_weight(bigram_counts * has_third[is_bigram_start])
        ),
        "triple_shares": quantise(share(counts, bigram_counts[bigram_ids])),
    }


class Trie:
    """A read-only view over the arrays returned by ``build_trie``."""

    def __init__(self, arrays: Mapping[str, np.ndarray]) -> None:
        self._arrays = arrays
        self._levels = [
            (EliasFano(arrays[f"pointers_{n}"]), EliasFano(arrays[f"words_{n}"]))
            for n in range(ORDER)
        ]

    def _successors(
        self, depth: int, contexts: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return the child node for each (context node, word) pair. Consecutive duplicates are looked up once."""
        pointers, values = self._levels[depth]
        is_query_start = run_start_mask(contexts, words)
        contexts = contexts[is_query_start]
        words = words[is_query_start]
        nodes = np.full(len(words), NOT_FOUND)
        is_valid = (contexts != NOT_FOUND) & (words != NO_WORD)
        contexts = contexts[is_valid]
        words = words[is_valid]

        is_context_start = run_start_mask(contexts)
        context_index = np.cumsum(is_context_start) - 1
        contexts = contexts[is_context_start]
        index, is_exact = values.successor(
            values[pointers[contexts]][context_index] + words
        )
        nodes[is_valid] = np.where(
            is_exact & (index <= pointers[contexts + 1][context_index]),
            index - 1,
            NOT_FOUND,
        )
        return nodes[np.cumsum(is_query_start) - 1]

    def _codes(self, array_name: str, nodes: np.ndarray, default: int) -> np.ndarray:
        codes = np.full(len(nodes), default, np.uint8)
        is_found = nodes != NOT_FOUND
        codes[is_found] = self._arrays[array_name][nodes[is_found]]
        return codes

    def look_up(
        self, first: np.ndarray, second: np.ndarray, third: np.ndarray
    ) -> list[np.ndarray]:
        """Return the quantised share(first, second), backoff_weight(first, second) and share(first, second, third)."""
        bigram_nodes = self._successors(
            1, self._successors(0, np.zeros_like(first), first), second
        )
        return [
            self._codes("pair_shares", bigram_nodes, CODE_OF_ZERO),
            self._codes("pair_rests", bigram_nodes, CODE_OF_ONE),
            self._codes(
                "triple_shares", self._successors(2, bigram_nodes, third), CODE_OF_ZERO
            ),
        ]
