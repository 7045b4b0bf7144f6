"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

BLOCK_BYTES = 6 << 20


def split_batch(
    batch: pa.RecordBatch, weights: pa.Array, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into balanced slices of rows, each with a total weight of at most roughly ``limit``."""
    if batch.num_rows:
        cum_weights = np.cumsum(weights.fill_null(0).to_numpy().astype(np.int64) + 1)
        split_points = np.linspace(0, cum_weights[-1], -(-cum_weights[-1] // limit) + 1)
        for start, end in pairwise(
            np.unique(np.searchsorted(cum_weights, split_points, "right"))
        ):
            yield batch.slice(start, end - start)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of rows with about ``limit`` bytes of ``text`` each, to bound a task's memory usage."""
    for batch in batches:
        yield from split_batch(batch, pc.binary_length(batch["text"]), limit)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def dense_rank_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct row in sorted order, and every row's dense rank.

    The columns must contain non-negative integers.
    """
    key = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if (int(key.max(initial=0)) + 1) * radix >= 2**63:
            key = np.unique(key, return_inverse=True)[1]
        key = key * radix + column
    order = np.argsort(key)
    is_run_start = run_start_mask(key[order])
    key[order] = np.cumsum(is_run_start) - 1
    return order[is_run_start], key


def find_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search ``sorted_keys`` for the values, returning a membership mask and the indexes of the matches."""
    if not len(sorted_keys):
        return np.zeros(len(values), bool), np.zeros(0, np.int64)
    index = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    found = sorted_keys[index] == values
    return found, index[found]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


def hash_to_bucket(hashes: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Map hashes uniformly to buckets using their upper 32 bits."""
    return ((hashes >> 32) & 0xFFFFFFFF) * num_buckets >> 32


def group_by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty bucket with the indexes of its entries in ascending order."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_start_mask(buckets[order]))
    for start, end in pairwise([*starts, len(order)]):
        yield int(buckets[order[start]]), order[start:end]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and each text's offset into them."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return words if non_empty.all() else words.filter(non_empty), lengths_to_offsets(
        non_empty
    )[word_lists.offsets.to_numpy()]


def hash_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of the distinct words, and each word's index into those hashes."""
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return hashes.view(np.int64), encoded.indices.to_numpy()


def pack_integers(*columns: np.ndarray) -> bytes:
    """Compress integer arrays into one binary value, which is much smaller and cheaper to shuffle than rows.

    Each byte plane (the bytes of equal significance) is compressed together, so small and repeated values
    take little space.
    """
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    header, chunks = [len(columns)], []
    for column in columns:
        values = np.ascontiguousarray(column, "<i8").view("<u8")
        width = (int(values.max(initial=0)).bit_length() + 7) // 8
        header += len(values), width
        for plane in values.view(np.uint8).reshape(-1, 8).T[:width]:
            chunks += compressor.compress(plane.tobytes()), compressor.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([np.array(header, "<u4").tobytes(), *chunks, compressor.flush()])


def unpack_integers(packed: bytes) -> list[np.ndarray]:
    """Decompress the output of ``pack_integers`` into int64 arrays."""
    shapes = np.frombuffer(packed, "<u4", 2 * int.from_bytes(packed[:4], "little"), 4)
    data = (
        zstandard.ZstdDecompressor()
        .decompressobj()
        .decompress(packed[4 + shapes.nbytes :])
    )
    columns, offset = [], 0
    for length, width in shapes.reshape(-1, 2).tolist():
        values = np.zeros((length, 8), np.uint8)
        for plane in range(width):
            values[:, plane] = np.frombuffer(data, np.uint8, length, offset)
            offset += length
        columns.append(values.view("<i8").ravel())
    return columns


def unpack_and_concat(packed_values: Iterable[bytes]) -> list[np.ndarray]:
    """Unpack one or more values with the same layout and concatenate their corresponding arrays."""
    return [
        np.concatenate(chunks) for chunks in zip(*map(unpack_integers, packed_values))
    ]
