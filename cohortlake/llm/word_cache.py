"""Cache token ids so each distinct word is tokenised once. Ids are packed as little-endian unsigned 32-bit integers."""

import os
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from struct import pack
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

ID_DTYPE = "<u4"
ID_BYTES = 4
WORD_CACHE_SIZE = 600_000
MAX_CACHED_WORD_LENGTH = 64
WORDS_PER_CALL = 2_048
MAX_MODEL_BYTES = 256 << 20

Model = TypeVar("Model")


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the tokenizer's path, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def broadcast_model(
    spark: SparkSession, path: str, load_fn: Callable[[bytes], Model]
) -> Callable[[], Model]:
    """Broadcast a model file and return a getter that loads it once per worker process, so tasks reuse its caches."""
    if Path(path).stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    broadcast = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get_model() -> Model:
        if "model" not in broadcast.value:
            broadcast.value["model"] = load_fn(broadcast.value["file"])
        return broadcast.value["model"]

    return get_model


def map_distinct(values: pa.Array, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply ``func`` to an array's distinct values only, then map the results back to the original positions."""
    encoded = values.dictionary_encode()
    return func(encoded.dictionary).take(encoded.indices)


def concat_runs(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the byte strings between each pair of consecutive offsets."""
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), b"")


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class WordCache:
    """Bounded cache of the token ids that ``encode`` returns for each word."""

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
        capacity: int = WORD_CACHE_SIZE,
    ) -> None:
        self._encode = encode
        self._capacity = capacity
        self._known = {}

    def ids(self, words: pa.Array) -> pa.Array:
        return map_distinct(words, self._distinct_ids)

    def _distinct_ids(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        cache = self._known
        packed_ids = list(map(cache.get, words))
        miss_indices = [index for index, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(miss_indices), WORDS_PER_CALL):
            chunk = miss_indices[start : start + WORDS_PER_CALL]
            for index, ids in zip(
                chunk, self._encode([words[index] for index in chunk])
            ):
                packed_ids[index] = pack(f"<{len(ids)}I", *ids)
                if len(words[index]) <= MAX_CACHED_WORD_LENGTH:
                    cache[words[index]] = packed_ids[index]
        # Frequent words tend to be cached early, so evict the newest entries first (LIFO).
        if len(cache) > self._capacity:
            for _ in range(len(cache) - 3 * self._capacity // 4):
                cache.popitem()
        return pa.array(packed_ids, pa.binary())
