"""Pack documents into blocks of about a million dictionary-encoded tokens and run sharded lookups for them."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, zeroifnull

from cohortlake.llm.batches import (
    group_by_bucket,
    hash_words,
    lengths_to_offsets,
    pack_integers,
    split_words,
    iter_text_blocks,
    unpack_integers,
)
from cohortlake.llm.columns import coalesce_to_empty
from cohortlake.llm.messages import (
    MESSAGE_SCHEMA,
    build_message_batch,
    map_shards,
    build_shard_messages,
)

BLOCK_CONTENT_SCHEMA = "doc_ids array<long>, size long, tokens binary, words binary"
BLOCK_SCHEMA = f"block long, {BLOCK_CONTENT_SCHEMA}"
# Uppercase, so it cannot collide with a token from the lowercased text.
END_TOKEN = "END"

Arrays = Sequence[np.ndarray]


@dataclass
class Block:
    """A block of whole documents. ``codes`` maps each token to its distinct word's index in the ``words`` arrays."""

    row: dict
    lengths: np.ndarray
    training: np.ndarray
    codes: np.ndarray
    words: Arrays

    @classmethod
    def from_row(cls, row: dict) -> "Block":
        lengths, training, codes = unpack_integers(row["tokens"])
        return cls(
            row, lengths, training.astype(bool), codes, unpack_integers(row["words"])
        )

    def with_words(self, *word_arrays: np.ndarray) -> pa.Table:
        """Return the block as a single-row table with ``words`` replaced by the given arrays."""
        doc_ids = pa.array([self.row["doc_ids"]], pa.list_(pa.int64()))
        columns = {name: [value] for name, value in self.row.items()}
        return pa.table(
            {**columns, "doc_ids": doc_ids, "words": [pack_integers(*word_arrays)]}
        )

    def training_tokens(self) -> np.ndarray:
        return np.repeat(self.training, self.lengths)

    def per_document(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token values by document."""
        return np.add.reduceat(token_values, lengths_to_offsets(self.lengths)[:-1])


def build_token_blocks(documents_df: DataFrame, is_training: Column) -> DataFrame:
    """Tokenise documents into blocks whose ``words`` are 64-bit hashes.

    Materialise the result before use, because block boundaries can change when it is recomputed.
    """

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words, offsets = split_words(
                pc.binary_join_element_wise(
                    pc.ascii_lower(block["text"]), END_TOKEN, " "
                )
            )
            hashes, codes = hash_words(words)
            tokens = pack_integers(
                np.diff(offsets),
                block["training"].to_numpy(zero_copy_only=False),
                codes,
            )
            doc_ids = pa.ListArray.from_arrays([0, block.num_rows], block["doc_id"])
            words = pack_integers(hashes)
            yield pa.record_batch(
                {
                    "doc_ids": doc_ids,
                    "size": [len(codes)],
                    "tokens": [tokens],
                    "words": [words],
                }
            )

    texts_df = documents_df.select(
        col("doc_id").cast("long"),
        coalesce_to_empty("text"),
        is_training.eqNullSafe(True),
    )
    blocks_df = texts_df.toDF("doc_id", "text", "training").mapInArrow(
        tokenise_batches, BLOCK_CONTENT_SCHEMA
    )
    return blocks_df.select(monotonically_increasing_id().alias("block"), "*")


def map_blocks(
    blocks_df: DataFrame, func: Callable[[Block], pa.RecordBatch], schema: str
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                yield func(Block.from_row(batch.slice(index, 1).to_pylist()[0]))

    return blocks_df.mapInArrow(process_batches, schema)


def scatter_to_shards(
    blocks_df: DataFrame, build_arrays: Callable[[Block], Arrays]
) -> DataFrame:
    """Build shard messages from the column arrays returned for each block. The first array holds the target shards."""
    return map_blocks(
        blocks_df,
        lambda block: build_shard_messages(block.row["block"], *build_arrays(block)),
        MESSAGE_SCHEMA,
    )


def count_tokens(blocks_df: DataFrame) -> int:
    return blocks_df.agg(zeroifnull(F.sum("size"))).first()[0]


def serve_lookups(
    requests_df: DataFrame,
    num_shards: int,
    num_tasks: int,
    lookup_fn: Callable[..., Arrays],
) -> DataFrame:
    """Reply to each request message with the results of ``lookup_fn(shard, *arrays)`` for its rows.

    If ``num_tasks`` exceeds ``num_shards``, each shard's requests are split across multiple tasks.
    """

    def build_replies(shard: int, messages: pa.Table) -> Iterator[pa.RecordBatch]:
        columns = list(
            zip(*(unpack_integers(data.as_py()) for data in messages["data"]))
        )
        split_points = lengths_to_offsets(list(map(len, columns[0])))[1:-1]
        results = lookup_fn(
            shard, *(np.concatenate(columns.pop(0)) for _ in range(len(columns)))
        )
        payloads = [
            pack_integers(*part)
            for part in zip(*(np.split(column, split_points) for column in results))
        ]
        yield build_message_batch(
            [shard] * len(payloads), messages["block"].to_pylist(), payloads
        )

    return map_shards(
        requests_df,
        num_shards,
        build_replies,
        MESSAGE_SCHEMA,
        -(-num_tasks // num_shards),
    )


def reorder_replies(
    replies: pa.Table, shard_ids: np.ndarray, num_columns: int
) -> np.ndarray:
    """Unpack a block's replies into ``num_columns`` arrays in request order, given the shard of each request."""
    payload_by_shard = dict(
        zip(replies["shard"].to_pylist(), replies["data"].to_pylist())
    )
    results = np.empty((num_columns, len(shard_ids)), np.int64)
    for shard, rows in group_by_bucket(shard_ids):
        for column, values in zip(results, unpack_integers(payload_by_shard[shard])):
            column[rows] = values
    return results


def map_blocks_with_replies(
    blocks_df: DataFrame,
    replies_df: DataFrame,
    num_tasks: int,
    func: Callable[[Block, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each block with its replies and apply ``func`` to the pair."""

    def process_cogroup(block_table: pa.Table, replies: pa.Table) -> pa.Table:
        return func(Block.from_row(block_table.to_pylist()[0]), replies)

    left, right = (
        df.repartition(num_tasks, "block").groupBy("block")
        for df in (blocks_df, replies_df)
    )
    return left.cogroup(right).applyInArrow(process_cogroup, schema)
