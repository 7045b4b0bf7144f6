"""Pack document pieces into training sequences using hierarchical best-fit bin packing.

Each partition packs its own pieces with best-fit decreasing. Nearly full bins are final. Underfull bins become the
items of the next level, where fewer tasks pack them in the same way, as in a tree reduction.
Packing uses only the lengths, and the number of items that a task packs at once is bounded.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    zeroifnull,
)

from cohortlake.llm.best_fit import OpenBinTreap
from cohortlake.llm.frames import read_corpus
from cohortlake.llm.tokens import tokenise_into_pieces
from cohortlake.llm.word_cache import get_tokenizer_path
from cohortlake.operators.rows import unique_column_name
from cohortlake.sources.files import materialize

SEQUENCE_TOKENS = 4_096
MIN_FILL_RATIO = 0.998
ITEMS_PER_TASK = 50_000
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def _pack_best_fit(items: pa.RecordBatch, capacity: int) -> pa.RecordBatch:
    """Assign each ``item`` a ``bin`` (the id of its first item) and an ``offset``, and report the bin's ``fill``."""
    lengths = items["length"].to_numpy()
    if lengths.min() < 0 or lengths.max() > capacity:
        raise ValueError(f"The length of a piece must be from 0 to {capacity}")
    open_bins, (bin_indices, offsets, fills) = OpenBinTreap(), np.zeros(
        (3, len(lengths)), np.int64
    )
    order = np.argsort(-lengths, kind="stable")
    for index, length in zip(order.tolist(), lengths[order].tolist()):
        remaining, bin_index = open_bins.take_tightest(length) or (capacity, index)
        bin_indices[index], offsets[index], fills[bin_index] = (
            bin_index,
            capacity - remaining,
            capacity - remaining + length,
        )
        if remaining > length:
            open_bins.add(remaining - length, bin_index)
    item_ids = items["item"]
    return pa.record_batch(
        {
            "item": item_ids,
            "bin": item_ids.take(bin_indices),
            "offset": offsets,
            "fill": fills[bin_indices],
        }
    )


def _pack_partition(
    batches: Iterable[pa.RecordBatch], capacity: int, limit: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        items = pa.concat_batches([*pending, batch])
        while items.num_rows >= 2 * limit:
            yield _pack_best_fit(items.slice(0, limit), capacity)
            items = items.slice(limit)
        pending = [items]
    yield from (_pack_best_fit(items, capacity) for items in pending if items.num_rows)


def _levels(
    items: DataFrame, capacity: int, min_fill_ratio: float, items_per_task: int
) -> Iterator[DataFrame]:
    """Yield each level's bin assignments until a single task has packed all underfull bins or they stop merging."""
    pack_partition = partial(_pack_partition, capacity=capacity, limit=items_per_task)
    num_tasks, previous_count = None, float("inf")
    while True:
        assignments = materialize(
            items.mapInArrow(
                pack_partition, "item long, bin long, offset long, fill long"
            ),
            "bins",
        )
        yield assignments
        underfull = assignments.filter(
            (col("item") == col("bin")) & (col("fill") < min_fill_ratio * capacity)
        )
        if (
            num_tasks == 1
            or not 1 < (count := underfull.count()) < 0.99 * previous_count
        ):
            return
        num_tasks = -(-count // items_per_task)
        previous_count = count
        partition_id = pmod(F.hash("item", lit(count)), lit(num_tasks))
        items = underfull.select("item", col("fill").alias("length")).repartitionById(
            num_tasks, partition_id
        )


def pack_sequences(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    min_fill_ratio: float = MIN_FILL_RATIO,
    items_per_task: int = ITEMS_PER_TASK,
) -> DataFrame:
    """Pack rows by ``length`` into few sequences, adding or replacing ``sequence_id`` and a contiguous ``offset``.

    A bin is final once it reaches ``min_fill_ratio``. Pieces are never split, so one longer than ``capacity`` raises
    an error. A null length counts as 0, ties are broken by input order, duplicate rows are placed separately, and
    empty input gives empty output. Every level is materialized, so losing an executor cannot change an assignment.
    """
    item_col = unique_column_name("item", pieces)
    rows = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            item_col, monotonically_increasing_id()
        ),
        "pieces",
    )
    items = rows.select(item_col, zeroifnull(col("length").cast("long"))).toDF(
        "item", "length"
    )
    *lower_levels, assignments = (
        level.drop("fill")
        for level in _levels(items, capacity, min_fill_ratio, items_per_task)
    )
    for level in reversed(lower_levels):
        joined = level.join(
            assignments.toDF("bin", "outer_bin", "outer_offset"), "bin", "left"
        )
        assignments = joined.select(
            "item",
            coalesce("outer_bin", "bin"),
            col("offset") + zeroifnull("outer_offset"),
        )
    return rows.join(
        assignments.toDF(item_col, "sequence_id", "offset"), item_col
    ).drop(item_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with the concatenated ``ids`` of its pieces and their ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select("sequence_id", ids, "pieces.doc_id", "pieces.offset").toDF(
        "sequence_id", "ids", "doc_ids", "offsets"
    )


def build_packing_manifest(
    documents: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise with the word tokenizer and return each piece's placement, with a checksum in place of its token ids."""
    pieces = tokenise_into_pieces(
        documents,
        get_tokenizer_path(WORD_TOKENIZER),
        EOS_TOKEN_ID,
        capacity,
        by_word=True,
    )
    return pack_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def packed_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the packing manifest for all documents in the corpus."""
    return build_packing_manifest(read_corpus(spark, corpus))
