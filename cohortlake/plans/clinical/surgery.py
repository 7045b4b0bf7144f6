"""Surgery and pathology jobs, for warehouses that have these tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from cohortlake.functions.predicates import present
from cohortlake.operators.rows import add_unmatched_parents, sort_nulls_last
from cohortlake.sources.warehouse import Warehouse

# ``diag_type`` codes for the two types of pathology finding.
LOCATION, HISTOLOGY = "L", "M"


def with_tasks_and_events(
    surgeries: DataFrame, team: DataFrame, timestamps: DataFrame
) -> DataFrame:
    """Return one row per surgery, team task and theatre event, sorted by patient, start date and event time.

    Surgeries without tasks or events are kept, with nulls in the corresponding columns.
    """
    key_cols = ["surgery_ref"]
    surgery_cols = ["patient_ref", *key_cols, "start_date", "end_date"]
    event_cols = ["event_descr", "event_timestamp"]
    surgery_ids = surgeries.select(*key_cols).distinct()
    result = surgeries.select(*surgery_cols)
    for join_index, child in enumerate(
        [
            team.select(*key_cols, "task_descr"),
            timestamps.select(*key_cols, *event_cols),
        ]
    ):
        # A struct join key is null-safe, so a null surgery_ref still matches its placeholder row. Including the
        # index forces a separate shuffle per join, without which Spark would not split skewed partitions.
        join_key = struct(*key_cols, lit(join_index))
        padded_child = (
            add_unmatched_parents(
                child.filter(present(*key_cols)), surgery_ids, key_cols
            )
            .withColumn("link", join_key)
            .drop(*key_cols)
        )
        result = result.join(padded_child, join_key == col("link")).drop("link")
    return sort_nulls_last(
        result, "patient_ref", "start_date", "event_timestamp", *key_cols, "task_descr"
    )


def surgery_detail(spark: SparkSession, warehouse: str) -> DataFrame:
    """List surgeries with their team tasks and theatre events."""
    source = Warehouse(spark, warehouse)
    return with_tasks_and_events(
        *map(source.table, ("surgery", "surgery_team", "surgery_timestamps"))
    )


def with_findings(samples: DataFrame, findings: DataFrame) -> DataFrame:
    """Return one row per sample, with its distinct location and histology findings sorted and ``|``-delimited."""
    sample_keys = ["case_ref", "sample_ref"]

    def concat_descriptions(diag_type: str) -> Column:
        descriptions = sort_array(
            collect_set(when(col("diag_type") == diag_type, col("diag_descr")))
        )
        return when(size(descriptions) > 0, array_join(descriptions, "|"))

    summary = (
        findings.filter(present(*sample_keys))
        .groupBy(*sample_keys)
        .agg(
            concat_descriptions(LOCATION).alias("locations"),
            concat_descriptions(HISTOLOGY).alias("histologies"),
        )
    )
    return (
        samples.select(*sample_keys)
        .filter(present(*sample_keys))
        .distinct()
        .join(summary, sample_keys, "left")
    )


def pathology_pairs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Aggregate location and histology findings to one row per pathology sample."""
    source = Warehouse(spark, warehouse)
    return with_findings(
        source.table("pathology_sample"), source.table("pathology_diagnostic")
    )
