"""Jobs that publish warehouse tables as views and query them with SQL."""

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when, zeroifnull

from cohortlake.operators.counts import fill_missing_groups
from cohortlake.operators.rows import values_to_dataframe
from cohortlake.sources.catalog import PRIMARY_SCHEMA, VALIDATION_SCHEMA, resolve_schema
from cohortlake.sources.schemas import CLINICAL_TABLES
from cohortlake.sources.warehouse import TableSelection
from cohortlake.vocabulary import EPISODE_KEYS

PROVISIONS_BY_EPISODE_TYPE = f"""
WITH described AS (
    SELECT patient_ref, episode_ref
    FROM {PRIMARY_SCHEMA}.provisions
    WHERE contains(prov_descr, :term) AND start_date >= :lo AND start_date < :hi
),
per_episode AS (
    SELECT patient_ref, episode_ref, count(*) AS provisions FROM described GROUP BY patient_ref, episode_ref
)
SELECT episode_type_ref,
       sum(provisions) AS n_provisions,
       count(*) AS n_episodes,
       count(DISTINCT patient_ref) AS n_patients
FROM per_episode JOIN {PRIMARY_SCHEMA}.episodes USING (patient_ref, episode_ref)
GROUP BY episode_type_ref
"""
EXAMPLE_PARAMETERS = {
    "term": "d'alta",
    "lo": datetime(2024, 1, 1),
    "hi": datetime(2025, 1, 1),
}


def table_scan(
    spark: SparkSession, warehouse: str, schema: str = PRIMARY_SCHEMA
) -> DataFrame:
    """Validate every clinical table, publish it as a view ``schema.table``, and report its size and freshness."""
    resolved = resolve_schema(spark, {schema: warehouse}, schema)
    resolved.publish(CLINICAL_TABLES)

    def build_selection(name: str) -> TableSelection:
        table_schema = CLINICAL_TABLES[name].schema
        # Notes store the patient key as a string, so use a separate column for each key type.
        key_alias = {
            f"patient_{table_schema['patient_ref'].dataType.simpleString()}": "patient_ref"
        }
        return TableSelection(
            name,
            loaded="load_date" if "load_date" in table_schema.names else lit(None),
            **key_alias,
        )

    per_patient = (
        resolved.warehouse.stack(
            "table_name", {name: build_selection(name) for name in CLINICAL_TABLES}
        )
        .groupBy("table_name", "patient_bigint", "patient_string")
        .agg(count("*").alias("rows"), F.max("loaded").alias("loaded"))
    )
    is_patient_null = isnull("patient_bigint") & isnull("patient_string")
    table_stats = per_patient.groupBy("table_name").agg(
        F.sum("rows").alias("n_rows"),
        count_if(~is_patient_null).alias("patients"),
        F.sum(when(is_patient_null, col("rows"))).alias("rows_without_patient"),
        F.max("loaded").alias("last_load"),
    )
    return fill_missing_groups(
        table_stats, values_to_dataframe(spark, "table_name", CLINICAL_TABLES)
    )


def sql_query(
    spark: SparkSession,
    warehouse: str,
    statement: str | None = None,
    parameters: Mapping[str, Any] | None = None,
    schema: str = PRIMARY_SCHEMA,
    stored_as: str | None = None,
) -> DataFrame:
    """Run a SELECT against the warehouse's ``schema.table`` views, binding ``parameters`` to ``:name`` markers.

    ``stored_as`` is the schema stored in the warehouse folder, if it differs from the one queried. The default
    statement counts provisions per episode type that start in [``lo``, ``hi``) and whose description contains ``term``.
    """
    if statement is None:
        statement = PROVISIONS_BY_EPISODE_TYPE
        parameters = {**EXAMPLE_PARAMETERS, **(parameters or {})}
    return resolve_schema(spark, {stored_as or schema: warehouse}, schema).sql(
        statement, parameters
    )


def schema_variant(
    spark: SparkSession,
    warehouse: str,
    stored_as: str = VALIDATION_SCHEMA,
    requested: str = PRIMARY_SCHEMA,
) -> DataFrame:
    """List episodes with their provision counts, using the key column names of the resolved schema.

    ``stored_as`` is the schema stored in the warehouse folder. ``used_fallback`` is true if it was used in place
    of the requested schema.
    """
    resolved = resolve_schema(spark, {stored_as: warehouse}, requested)
    patient_key, episode_key = join_keys = [resolved.key(name) for name in EPISODE_KEYS]
    provision_counts = resolved.table("provisions").groupBy(*join_keys).count()
    return (
        resolved.table("episodes")
        .join(provision_counts, join_keys, "left")
        .select(
            episode_key,
            patient_key,
            "episode_type_ref",
            "start_date",
            zeroifnull("count").alias("n_provisions"),
            lit(resolved.used_fallback).alias("used_fallback"),
        )
    )
