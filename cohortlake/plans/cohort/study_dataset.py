"""Export a cohort's subset of the warehouse as a study dataset. Logs contain no patient-level data."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count_distinct, explode, lit

from cohortlake.functions.parsing import padded_key
from cohortlake.operators.cohorts import deduplicate_roster
from cohortlake.operators.rows import values_to_dataframe, union_by_name
from cohortlake.sources.files import materialize, new_checkpoint_path
from cohortlake.sources.rosters import Cohort, load_roster
from cohortlake.sources.schemas import CLINICAL_TABLES
from cohortlake.sources.versions import new_version
from cohortlake.sources.warehouse import Warehouse
from cohortlake.vocabulary import STUDY_GROUPS

log = logging.getLogger(__name__)

EXPORTED_DATASETS = tuple(
    dict.fromkeys(table.dataset for table in CLINICAL_TABLES.values())
)


def _member_join_condition(df: DataFrame) -> Column:
    """Build the condition that joins ``df`` to the cohort members.

    Clinical notes store the join key as a string, so it is parsed first. Both keys are bitwise-inverted to avoid
    co-partitioning on the patient key, so skewed partitions can still be split.
    """
    has_string_key = dict(df.dtypes)["patient_ref"] == "string"
    return bitwise_not(
        padded_key("patient_ref") if has_string_key else "patient_ref"
    ) == bitwise_not("nhc")


def _build_manifest(
    exported_datasets: dict[str, DataFrame], members: DataFrame, groups: Sequence[str]
) -> DataFrame:
    def select_keys(name: str, df: DataFrame) -> DataFrame:
        episode = (
            col("episode_ref") if "episode_ref" in df.columns else lit(None)
        ).cast("string")
        member_rows = df.join(members, _member_join_condition(df))
        return member_rows.select(
            lit(name).alias("table_name"), "estado", "nhc", episode.alias("episode")
        )

    manifest_keys = ["table_name", "estado"]
    per_episode = (
        union_by_name(map(select_keys, exported_datasets, exported_datasets.values()))
        .groupBy(*manifest_keys, "nhc", "episode")
        .count()
    )
    counts = per_episode.groupBy(manifest_keys).agg(
        F.sum("count").alias("n_rows"),
        count_distinct("nhc").alias("patients"),
        count_distinct("episode").alias("episodes"),
    )
    table_names = values_to_dataframe(
        members.sparkSession, "table_name", exported_datasets
    )
    return (
        table_names.withColumn("estado", explode(lit(sorted(set(groups)))))
        .join(counts, manifest_keys, "left")
        .fillna(0)
    )


def study_dataset_export(
    spark: SparkSession,
    warehouse: str,
    cohort: Cohort = None,
    output: str | None = None,
    groups: Sequence[str] = STUDY_GROUPS,
) -> DataFrame:
    """Export all rows for the patients in ``groups`` as a study dataset, and return its manifest.

    Writes a new version of ``output`` with one Parquet directory per clinical dataset, plus ``manifest.parquet``.
    Key columns are named ``patient_ref`` and ``episode_ref`` regardless of their names in the warehouse. Identifying
    fields are dropped from clinical notes, but the note text is not de-identified. All columns are validated before
    anything is written.
    """
    source = Warehouse(spark, warehouse)
    datasets = {
        name: source.dataset(name, undeclared=True).drop("identifiable_data")
        for name in EXPORTED_DATASETS
    }
    patients = deduplicate_roster(load_roster(source, cohort, "status")).filter(
        col("status").isin(*groups)
    )
    members = materialize(
        patients.select("nhc", col("status").alias("estado")), "study-members"
    )

    with new_version(
        spark, output or new_checkpoint_path(spark, "study-dataset")
    ) as version:

        def write_and_reload(name: str, df: DataFrame) -> DataFrame:
            df.write.parquet(f"{version.path}/{name}.parquet")
            return spark.read.schema(df.schema).parquet(
                f"{version.path}/{name}.parquet"
            )

        cohort_datasets = {
            name: df.join(members, _member_join_condition(df), "left_semi")
            for name, df in datasets.items()
        }
        exported_datasets = {
            name: write_and_reload(name, df) for name, df in cohort_datasets.items()
        }
        manifest = write_and_reload(
            "manifest", _build_manifest(exported_datasets, members, groups)
        )
    log.info(
        "Wrote %d rows in %d tables to %s",
        manifest.agg(F.sum("n_rows")).first()[0],
        len(EXPORTED_DATASETS),
        version.path,
    )
    return manifest
