"""Assign indivisible groups of rows to shards using best-fit-decreasing bin packing.

Groups of equal size are interchangeable under best fit, so packing runs on a histogram of group sizes. The result
matches a sequential pass over all groups, while the histogram stays bounded regardless of data volume. Spark then
ranks the groups within each size and joins them to the resulting plan.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    crc32,
    explode,
    greatest,
    length,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
)

from cohortlake.llm.best_fit import OpenBinTreap
from cohortlake.llm.columns import div, coalesce_to_empty
from cohortlake.llm.frames import lookup, read_corpus
from cohortlake.operators.rows import assign_row_numbers, unique_column_name
from cohortlake.sources.files import materialize

# Group sizes are rounded up to this many significant bits, adding under 0.05% and leaving under 110,000 values.
SIZE_BITS = 12
RANKS_PER_SLICE = 2**16
SHARDS = 24
RECORD_OVERHEAD = 8


class ShardPlacement(NamedTuple):
    """Assignment to ``shard`` of the groups of a given ``size`` ranked ``first`` to ``last``, inclusive."""

    size: int
    first: int
    last: int
    shard: int


def compute_balanced_capacity(histogram: Sequence[tuple[int, int]], shards: int) -> int:
    """Return the mean shard size for a (size, count) histogram, after giving each oversized group its own shard."""
    total_size = sum(size * count for size, count in histogram)
    for size, count in sorted(histogram, reverse=True):
        if size * shards <= total_size or count >= shards:
            break
        total_size = total_size - size * count
        shards = shards - count
    return max(1, -(-total_size // shards))


def plan_shards(
    histogram: Sequence[tuple[int, int]], capacity: int, shards: int | None = None
) -> Iterator[ShardPlacement]:
    """Yield shard placements by running best-fit-decreasing over a (size, count) histogram.

    A group that fits no open shard opens a new one. Once all ``shards`` are open, it goes to the least loaded one.
    """
    bins, num_open = OpenBinTreap(), 0
    for size, count in sorted(histogram, reverse=True):
        num_placed = 0
        while num_placed < count:
            selected_bin = bins.take_tightest(size)
            if selected_bin is None and num_open != shards:
                selected_bin = (capacity, num_open)
                num_open = num_open + 1
            free_space, shard = selected_bin or bins.take_emptiest()
            num_to_place = min(count - num_placed, max(1, free_space // size))
            yield ShardPlacement(size, num_placed, num_placed + num_to_place - 1, shard)
            bins.add(free_space - num_to_place * size, shard)
            num_placed += num_to_place


def _size_class(size: Column) -> Column:
    excess_bits = greatest(length(F.bin(size)) - SIZE_BITS, lit(0))
    return call_function(
        "shiftleft", call_function("shiftright", size - 1, excess_bits) + 1, excess_bits
    )


def _assign_groups_to_shards(
    groups_df: DataFrame, shards: int | None, capacity: int | None
) -> DataFrame:
    """Return the assigned ``shard`` for each (``group``, ``size``) row."""
    histogram = list(map(tuple, groups_df.groupBy("size").count().collect()))
    placements = plan_shards(
        histogram, capacity or compute_balanced_capacity(histogram, shards), shards
    )
    schema = pa.schema([(name, pa.int64()) for name in ShardPlacement._fields])
    plan_df = groups_df.sparkSession.createDataFrame(
        pa.Table.from_pylist([p._asdict() for p in placements], schema)
    )

    slices = sequence(
        div(col("first"), RANKS_PER_SLICE), div(col("last"), RANKS_PER_SLICE)
    )
    ranked_df = assign_row_numbers(groups_df, "size", ["group"], "rank").withColumn(
        "slice", div(col("rank"), RANKS_PER_SLICE)
    )
    joined_df = ranked_df.join(
        plan_df.withColumn("slice", explode(slices)), ["size", "slice"]
    )
    in_range = col("rank").between(col("first"), col("last"))
    return joined_df.filter(in_range).select("group", col("shard").cast("int"))


def assign_shards(
    df: DataFrame,
    size_col: str,
    group_col: str,
    key_col: str,
    shards: int | None = None,
    capacity: int | None = None,
) -> DataFrame:
    """Add or replace ``shard`` and a consecutive per-shard ``slot``, keeping rows with equal ``group_col`` together.

    Pass either ``capacity``, to pack into as few shards of that size as best fit can, or ``shards``, to balance the
    rows across a fixed number of shards. An oversized group gets its own shard. Slots are assigned in a
    pseudo-random order based on ``key_col``.

    Null group values form a single group, null or negative sizes count as 0, and each group has a size of at least
    1. Ties between equally sized groups are broken by hash. Duplicate rows get distinct slots, and empty input
    returns an empty result.
    """
    if (shards is None) == (capacity is None) or (shards or capacity or 0) < 1:
        raise ValueError(
            "Give either a positive number of shards or a positive capacity"
        )
    join_key = unique_column_name("member", df)
    input_cols = [f"`{name}`" for name in df.drop("shard", "slot").columns]
    df = materialize(
        df.withColumn(join_key, struct(col(group_col).alias("value"))), "rows-to-shard"
    )
    group_size = greatest(F.sum(greatest(col(size_col).cast("long"), lit(0))), lit(1))
    groups_df = df.groupBy(col(join_key).alias("group")).agg(
        _size_class(group_size).alias("size")
    )
    assignments_df = _assign_groups_to_shards(
        materialize(groups_df, "groups-to-shard"), shards, capacity
    ).toDF(join_key, "shard")
    sharded_df = lookup(
        df.drop("shard", "slot"), assignments_df, join_key, key_col, "inner"
    ).drop(join_key)
    numbered_df = assign_row_numbers(
        materialize(sharded_df, "sharded-rows"), "shard", [key_col, group_col], "slot"
    )
    return numbered_df.select(*input_cols, "shard", "slot")


def document_shards(
    spark: SparkSession, corpus: str, shards: int = SHARDS
) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts. Null text is treated as empty."""
    text_bytes = coalesce_to_empty("text").cast("binary")
    records_df = read_corpus(spark, corpus).select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        unhex(sha2(text_bytes, 256)).alias("digest"),
    )
    return assign_shards(records_df, "size", "digest", "doc_id", shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
