"""Tokenise documents with a Hugging Face ``tokenizers`` file and split the token ids into pieces."""

import os
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from cohortlake.llm.batches import (
    lengths_to_offsets,
    positions_in_runs,
    split_words,
    iter_text_blocks,
)
from cohortlake.llm.columns import coalesce_to_empty
from cohortlake.llm.word_cache import (
    ID_BYTES,
    ID_DTYPE,
    WordCache,
    concat_runs,
    map_distinct,
    get_bytes_and_offsets,
    broadcast_model,
)

# Matches Latin letters followed by optional ASCII punctuation.
STEM_AND_PUNCTUATION_PATTERN = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<tail>[[:punct:]]*)$"


def _make_text_encoder(file: bytes, by_word: bool) -> Callable[[pa.Array], pa.Array]:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_full_text(texts: pa.Array) -> pa.Array:
        return pa.array(
            [np.array(encode([text.as_py()])[0], ID_DTYPE).tobytes() for text in texts],
            pa.binary(),
        )

    cache = WordCache(encode)

    def get_word_ids(words: pa.Array) -> pa.Array:
        stems, punctuation = pc.extract_regex(
            words, STEM_AND_PUNCTUATION_PATTERN
        ).flatten()
        stems = pc.coalesce(pc.ascii_lower(stems), words)
        return pc.binary_join_element_wise(
            cache.ids(stems), cache.ids(punctuation.fill_null("")), b""
        )

    def encode_by_word(texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts)
        return concat_runs(map_distinct(words, get_word_ids), offsets)

    return encode_by_word if by_word else encode_full_text


def tokenise_into_pieces(
    documents_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise each ``text`` in full, append ``end_id``, and split the result into pieces of at most ``max_tokens``.

    Each output row has ``doc_id``, the ``piece`` index, its ``start`` offset in the document, its ``length`` and its
    ``ids`` as little-endian unsigned 32-bit integers. Null or empty text produces only the end id. Rows are split
    independently even if they share a ``doc_id``. Other columns are ignored, and empty input returns an empty result.

    ``by_word`` tokenises each distinct word only once, which is several times faster. Enable it for tokenizers that
    lowercase, discard whitespace and split letters from punctuation; for these the ids are identical.
    """
    get_encoder = broadcast_model(
        documents_df.sparkSession,
        tokenizer_path,
        partial(_make_text_encoder, by_word=by_word),
    )
    end_bytes = end_id.to_bytes(ID_BYTES, "little")

    def tokenise_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            data, offsets = get_bytes_and_offsets(
                pc.binary_join_element_wise(
                    get_encoder()(block["text"]), end_bytes, b""
                )
            )
            token_counts = np.diff(offsets) // ID_BYTES
            piece_counts = -(-token_counts // max_tokens)
            doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_idx = positions_in_runs(piece_counts)
            starts = piece_idx * max_tokens
            lengths = np.minimum(token_counts[doc_idx] - starts, max_tokens)
            buffers = [
                None,
                pa.py_buffer(lengths_to_offsets(lengths * ID_BYTES).astype(np.int32)),
                pa.py_buffer(data),
            ]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": starts,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                }
            )

    texts_df = documents_df.select(
        col("doc_id").cast("long"), coalesce_to_empty("text").alias("text")
    )
    return texts_df.mapInArrow(
        tokenise_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )
