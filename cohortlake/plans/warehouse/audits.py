"""Data quality audits for defects that cause joins to silently drop or duplicate rows."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from cohortlake.functions.predicates import present
from cohortlake.functions.times import effective_end
from cohortlake.operators.counts import fill_missing_groups
from cohortlake.operators.intervals import flag_overlaps
from cohortlake.operators.rows import values_to_dataframe, union_by_name
from cohortlake.sources.schemas import SHARED_DATASETS
from cohortlake.sources.warehouse import Warehouse

# Columns expected to uniquely identify a row in each table.
NATURAL_KEYS = {
    "roster": ["nhc"],
    "demographics": ["patient_ref"],
    "episodes": ["episode_ref"],
    "movements": ["episode_ref", "start_date"],
    "provisions": ["accession_number"],
    "labs": ["patient_ref", "extrac_date", "lab_sap_ref"],
    "prescriptions": ["patient_ref", "treatment_ref"],
    "clinical_reports": ["id", "version"],
}


def _read_labelled_tables(source: Warehouse, *tables: str) -> list[DataFrame]:
    return [source.table(name).withColumn("table_name", lit(name)) for name in tables]


def _count_rows_by_class(
    df: DataFrame, classes: dict[str, Column], weight: Column
) -> DataFrame:
    """Count rows per table, in total and by class. Each row is assigned to the first class whose condition it meets."""
    row_class = coalesce(
        *(when(condition, name) for name, condition in classes.items())
    )
    counts = (
        F.sum(when(col("class") == name, weight).otherwise(0)).alias(name)
        for name in classes
    )
    return (
        df.withColumn("class", row_class)
        .groupBy("table_name")
        .agg(F.sum(weight).alias("n_rows"), *counts)
    )


def join_key_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Check each event table's referential integrity against episodes, flagging tables whose join would be empty."""
    source = Warehouse(spark, warehouse)
    shared_datasets = [
        source.dataset(name).withColumnRenamed("source", "table_name")
        for name in SHARED_DATASETS
    ]
    # The patient key is irrelevant without an episode, so null it to aggregate those rows into one group per table.
    event_patient = when(isnotnull("episode_ref"), col("patient_ref")).alias(
        "event_patient"
    )
    tables = [
        *_read_labelled_tables(source, "movements", "provisions"),
        *shared_datasets,
    ]
    event_keys = union_by_name(
        table.select("table_name", "episode_ref", event_patient) for table in tables
    )
    episodes = source.table("episodes").select(
        "episode_ref", "patient_ref", lit(True).alias("exists")
    )
    classes = {
        "no_episode": isnull("episode_ref"),
        "unknown_episode": isnull("exists"),
        "patient_mismatch": ~(col("event_patient") == col("patient_ref")).eqNullSafe(
            True
        ),
        "linked": lit(True),
    }
    joined = (
        event_keys.groupBy(*event_keys.columns)
        .count()
        .join(episodes, "episode_ref", "left")
    )
    return _count_rows_by_class(joined, classes, col("count")).withColumn(
        "joins_nothing", col("linked") == 0
    )


def interval_audit(
    spark: SparkSession, warehouse: str, as_of: datetime | None = None
) -> DataFrame:
    """Count episodes and movements that are open-ended, inverted, zero-length or overlapping for the same patient."""
    table_names = ("episodes", "movements")
    intervals = union_by_name(
        _read_labelled_tables(Warehouse(spark, warehouse), *table_names)
    )
    start = col("start_date")
    end = col("end_date")
    classes = {
        "no_start": start.isNull(),
        "open_ended": end.isNull(),
        "backward": end < start,
        "zero_length": end == start,
        "regular": lit(True),
    }
    bounded_intervals = intervals.withColumn("end_date", effective_end(end, as_of))
    overlaps = (
        flag_overlaps(
            bounded_intervals, ["table_name", "patient_ref"], "start_date", "end_date"
        )
        .filter("overlaps")
        .groupBy("table_name")
        .agg(F.sum("copies").alias("overlapping"))
    )
    counts = _count_rows_by_class(intervals, classes, lit(1)).join(
        overlaps, "table_name", "left"
    )
    return fill_missing_groups(
        counts, values_to_dataframe(spark, "table_name", table_names)
    )


def duplicate_key_count(
    spark: SparkSession,
    warehouse: str,
    keys: Mapping[str, Sequence[str]] = NATURAL_KEYS,
) -> DataFrame:
    """Count duplicates (rows beyond the first for each key) per table. These cause fan-out in a join on that key."""

    def count_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
        row_count = col("count")
        is_key_complete = present(*key)
        return (
            df.groupBy(*key)
            .count()
            .agg(
                F.sum(row_count).alias("n_rows"),
                F.sum(when(~is_key_complete, row_count)).alias("incomplete_keys"),
                F.sum(when(is_key_complete, row_count - 1)).alias("repeats"),
                F.max(when(is_key_complete, row_count)).alias("most_rows_per_key"),
            )
        )

    source = Warehouse(spark, warehouse)
    return union_by_name(
        count_duplicates(source.table(name), key).select(
            lit(name).alias("table_name"), "*"
        )
        for name, key in keys.items()
    ).fillna(0)
