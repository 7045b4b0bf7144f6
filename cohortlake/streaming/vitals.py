"""Daily vital-sign summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count
from pyspark.sql.streaming import StreamingQuery

from cohortlake.functions.predicates import is_finite, present
from cohortlake.sources.tables import Partitioning, read_table
from cohortlake.streaming.feeds import Feed
from cohortlake.streaming.groups import maintain_groups
from cohortlake.vocabulary import VITAL_SIGNS

DAILY_KEYS = ("patient_ref", "rc_sap_ref", "reading_day")


def _aggregate_daily_readings(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*DAILY_KEYS).agg(
        count("*").alias("n_readings"),
        F.min("result_num").alias("min_value"),
        F.max("result_num").alias("max_value"),
        avg("result_num").alias("mean_value"),
    )


def maintain_daily_vitals(
    spark: SparkSession,
    feed: Feed,
    output: str,
    codes: Sequence[str] = VITAL_SIGNS,
    period: str = "day",
) -> StreamingQuery:
    """Maintain aggregates per patient, vital sign and day from a stream of measurements.

    Readings are deduplicated, and late arrivals update their day's aggregates. The table is partitioned by
    ``period`` (day, month or year), and each micro-batch processes only the partitions it has readings for.
    """
    is_valid_reading = (
        col("rc_sap_ref").isin(*codes)
        & present("patient_ref", "result_date")
        & is_finite("result_num")
    )
    valid_readings = (
        feed.read(spark, "rc")
        .filter(is_valid_reading)
        .withColumn("reading_day", col("result_date").cast("date"))
    )
    readings = valid_readings.select(*DAILY_KEYS, "result_date", "result_num")
    return maintain_groups(
        feed,
        readings,
        output,
        DAILY_KEYS,
        _aggregate_daily_readings,
        Partitioning.by_period("reading_day", period),
    )


def read_daily_vitals(spark: SparkSession, output: str) -> DataFrame:
    """Read the daily aggregates written so far by ``maintain_daily_vitals``."""
    return read_table(spark, f"{output}/table")
