"""General DataFrame helpers for schema alignment, sorting, deduplication and skew handling."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    explode,
    isnull,
    lit,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from cohortlake.functions import ColumnOrName

BROADCAST_KEYS = 2**21
CROWDED_ROWS = 10_000
CROWDED_KEYS = 10_000


def values_to_dataframe(
    spark: SparkSession, name: str, values: Iterable[str | int]
) -> DataFrame:
    """Create a single-column DataFrame from a small collection of values."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(name)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast exactly the columns of a DDL schema, matching names case-insensitively as Spark does.

    Missing columns and values that cannot be cast become null.
    """
    target_schema = StructType.fromDDL(schema)
    existing_cols = {name.lower() for name in df.columns}
    filled = df.withColumns(
        {
            name: lit(None)
            for name in target_schema.names
            if name.lower() not in existing_cols
        }
    )
    return filled.select(
        *(
            col(field.name).try_cast(field.dataType).alias(field.name)
            for field in target_schema
        )
    )


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of the DataFrames."""
    existing_cols = {column.lower() for df in dfs for column in df.columns}
    while name in existing_cols:
        name += "_"
    return name


def nulls_last_sort_fields(columns: Iterable[str]) -> list[Column]:
    """Return struct fields that sort by ``columns`` with nulls last. Structs sort nulls first by default."""
    return [field for name in columns for field in (isnull(name), col(name))]


def sort_nulls_last(df: DataFrame, *columns: str) -> DataFrame:
    """Sort ascending with nulls last, breaking ties by the remaining columns to avoid skew on repeated sort keys."""
    tie_breakers = (f"`{name}`" for name in df.columns if name not in columns)
    return df.orderBy(*map(asc_nulls_last, [*columns, *tie_breakers]))


def sort_for_export(df: DataFrame, *columns: str) -> DataFrame:
    """Sort ascending, spreading even duplicate rows across partitions.

    This blocks predicate pushdown, so use it just before writing.
    """
    return df.orderBy(*map(asc_nulls_last, columns), spark_partition_id())


def assign_row_numbers(
    df: DataFrame, key: str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number each non-null key's rows consecutively from 0, ordered by the hash of ``id_cols``.

    Rows are numbered within hash-range buckets, so the per-key window processes only one count per bucket.
    """
    bucket_col = unique_column_name("part", df)
    offset_col = unique_column_name("before", df)
    row_hash = xxhash64(*id_cols)
    bucket_bits = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    bucketed = df.withColumn(bucket_col, shiftright(row_hash, 64 - bucket_bits))
    count = F.count("*")
    offsets = bucketed.groupBy(key, bucket_col).agg(
        (F.sum(count).over(Window.partitionBy(key).orderBy(bucket_col)) - count).alias(
            offset_col
        )
    )
    local_index = (
        F.row_number().over(
            Window.partitionBy(key, bucket_col).orderBy(row_hash, *id_cols)
        )
        - 1
    )
    numbered = bucketed.withColumn(output_col, local_index).join(
        offsets, [key, bucket_col]
    )
    return numbered.withColumn(output_col, col(offset_col) + col(output_col)).drop(
        bucket_col, offset_col
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``.

    Spark reduces each input partition to one row per key before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(col("_position") == 1)
        .drop("_position")
    )


def add_unmatched_parents(
    children: DataFrame, parents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append one row for every parent without children, with nulls in the child-only columns.

    Applied after an inner join, this is equivalent to a left join. An inner join lets Spark broadcast a small
    parent table and split a skewed parent's children across tasks; a left join allows neither.
    """
    unmatched_parents = parents.join(
        children.select(*keys).distinct(), list(keys), "left_anti"
    )
    return union_by_name([children, unmatched_parents])


def limit_key_broadcast(keys_df: DataFrame) -> DataFrame:
    """Count a narrow table of join keys and hint a sort-merge join if it has more than ``BROADCAST_KEYS`` rows.

    Spark would otherwise estimate its size from the compressed source files, which may hold any number of rows.
    """
    return keys_df if keys_df.count() <= BROADCAST_KEYS else keys_df.hint("merge")


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], threshold: int | None = None
) -> DataFrame:
    """Return the hashes, as ``_crowded``, of keys with more than ``threshold`` rows (default: ``CROWDED_ROWS``).

    Only the ``CROWDED_KEYS`` largest are returned, which bounds the broadcast size; any other key holds less than
    ``1 / CROWDED_KEYS`` of the rows. Keys are compared by hash, so null counts as a key and a hash collision can
    mark a non-skewed key as skewed.
    """
    key_counts = df.groupBy(F.hash(*keys).alias("_crowded")).count()
    skewed_keys = key_counts.filter(
        col("count") > (CROWDED_ROWS if threshold is None else threshold)
    )
    return (
        skewed_keys.orderBy(desc("count"), "_crowded")
        .limit(CROWDED_KEYS)
        .select("_crowded")
    )


def split_by_skew(
    df: DataFrame, keys: Sequence[str], threshold: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into (non-skewed, skewed) DataFrames according to ``find_skewed_keys``."""
    skewed_keys = find_skewed_keys(df, keys, threshold)
    join_condition = F.hash(*keys) == col("_crowded")
    return df.join(skewed_keys, join_condition, "left_anti"), df.join(
        skewed_keys, join_condition, "left_semi"
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result, such as column names, to the driver. Raise ``ValueError`` above ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"More than {limit:,} {description}")
    return rows
