"""Parquet file source and helpers for starting streaming queries over it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortlake.session import temporary_settings
from cohortlake.sources.files import staged
from cohortlake.sources.schemas import TABLES, dataset_schema

# Without a watermark, state outgrows the heap, so default to RocksDB unless the session overrides these settings.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """A landing directory into which fully written Parquet files with a warehouse dataset's schema are moved.

    ``every`` is the trigger interval, such as ``"5 minutes"``; if unset, a query processes available files and stops.
    ``state_partitions`` overrides the session's shuffle partition count, which cannot change after a query's first run.
    """

    folder: str
    files_per_batch: int = 1_000
    every: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Return a streaming DataFrame of one warehouse table, using its declared schema."""
        table_spec = TABLES[table]
        reader = spark.readStream.schema(dataset_schema(table_spec.dataset))
        stream_df = reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )
        return stream_df.filter(table_spec.rows).select(*table_spec.schema.names)

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, output: str
    ) -> StreamingQuery:
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        settings = {
            key: spark.conf.get(key, value) for key, value in STATE_STORE_CONF.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session's settings when it starts, so they can be restored immediately.
        with temporary_settings(spark, settings):
            return writer.option("checkpointLocation", f"{output}/progress").start()

    def apply(
        self, changes: DataFrame, output: str, write_batch: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of new or updated rows to ``write_batch``.

        A micro-batch is replayed if the query stops while processing it, so ``write_batch`` must be idempotent.
        """
        spark = changes.sparkSession

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            # Materialize the batch so that it is computed only once and joins get accurate size statistics.
            with staged(spark, batch_df) as staged_df:
                write_batch(staged_df)

        return self.start(
            spark,
            changes.writeStream.outputMode("update").foreachBatch(process_batch),
            output,
        )
