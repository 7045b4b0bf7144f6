"""Shuffle integer arrays between blocks of documents and numbered shards.

A corpus has about one n-gram or signature per word. Storing one per row would take several times the size of the text,
so each block packs all of its values for a shard into one message: a row of (``shard``, ``block``, ``data``).
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from cohortlake.llm.batches import group_by_bucket, pack_integers

MESSAGE_SCHEMA = "shard int, block long, data binary"


def build_message_batch(
    shard_ids: Sequence[int], block_ids: Sequence[int], payloads: Sequence[bytes]
) -> pa.RecordBatch:
    columns = [
        pa.array(shard_ids, pa.int32()),
        pa.array(block_ids, pa.int64()),
        pa.array(payloads, pa.binary()),
    ]
    return pa.record_batch(columns, names=["shard", "block", "data"])


def build_shard_messages(
    block_id: int, shard_ids: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Group the rows of ``columns`` by destination shard and pack each group into one message."""
    payloads = {
        shard: pack_integers(*(column[rows] for column in columns))
        for shard, rows in group_by_bucket(shard_ids)
    }
    return build_message_batch(
        list(payloads), [block_id] * len(payloads), list(payloads.values())
    )


def map_shards(
    messages: DataFrame,
    num_shards: int,
    process_shard: Callable[[int, pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
    tasks_per_shard: int = 1,
) -> DataFrame:
    """Call ``process_shard`` with each shard's id and messages, in dedicated tasks. Empty shards are skipped."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty := [batch for batch in batches if batch.num_rows]:
            yield from process_shard(
                non_empty[0]["shard"][0].as_py(), pa.Table.from_batches(non_empty)
            )

    partition_id = col("shard") * tasks_per_shard + pmod(
        F.hash("block"), lit(tasks_per_shard)
    )
    return messages.repartitionById(
        num_shards * tasks_per_shard, partition_id
    ).mapInArrow(process_partition, schema)
