"""Helpers for reading a corpus, staging intermediate tables, sizing shards and joining on skewed keys."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod

from cohortlake.functions import ColumnOrName
from cohortlake.operators.rows import unique_column_name
from cohortlake.session import temporary_settings
from cohortlake.sources.files import require_path, staged

NUM_SALTS = 128
SMALL_TABLE_BYTES = 64 << 20
BROADCAST_BYTES = 10 << 20
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Stage = Callable[[DataFrame], DataFrame]


def _get_input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of a DataFrame's input files."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def read_corpus(
    spark: SparkSession, corpus: str, table: str = "documents"
) -> DataFrame:
    """Read a table from a corpus directory.

    A small table with few files is repartitioned across all cores, since text processing is CPU-bound.
    """
    df = spark.read.parquet(
        require_path(spark, f"{corpus}/{table}.parquet", f"the {table}")
    )
    size_bytes = _get_input_bytes(df)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if size_bytes < SMALL_TABLE_BYTES and len(df.inputFiles()) < num_cores
        else df
    )


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that materialises a DataFrame in the shared work directory and reads it back.

    The staged tables are deleted on exit. Within the context, shuffle files are cleaned up as soon as each query
    finishes, since later steps read from the staged tables, which also survive executor loss.
    """
    with temporary_settings(spark, SHUFFLE_CLEANUP_CONF), ExitStack() as stack:
        yield lambda df: stack.enter_context(staged(spark, df))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_shard_count(
    spark: SparkSession, entries: int, entries_per_shard: int
) -> int:
    """Return the shard count needed for ``entries_per_shard``, but at least the number of shuffle partitions."""
    return max(get_shuffle_partitions(spark), -(-entries // entries_per_shard))


def is_broadcastable(table: DataFrame) -> bool:
    """Check that a table's input files total at most ``BROADCAST_BYTES``. Stage it first to measure its own size."""
    return _get_input_bytes(table) <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    return broadcast(table) if is_broadcastable(table) else table


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: ColumnOrName,
    how: str = "left",
) -> DataFrame:
    """Join a lookup table with one row per ``key``, salting by ``salt_by`` to spread skewed keys across tasks.

    Each lookup row is replicated only for the salts that occur with its key, which requires scanning ``rows``
    twice. A small table is broadcast instead.
    """
    if is_broadcastable(table):
        return rows.join(broadcast(table), key, how)
    salt_col = unique_column_name("salt", rows, table)
    salted_df = rows.withColumn(salt_col, pmod(F.hash(salt_by), lit(NUM_SALTS)))
    replicated_df = salted_df.select(key, salt_col).distinct().join(table, key)
    return salted_df.join(replicated_df, [key, salt_col], how).drop(salt_col)
