"""Jobs that list notes and link them to episodes. None of them returns identifying fields."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnotnull,
    lit,
    max_by,
    struct,
    zeroifnull,
)

from cohortlake.clock import now
from cohortlake.functions.parsing import dotted_date, padded_key
from cohortlake.functions.predicates import present
from cohortlake.functions.times import age_in_years
from cohortlake.operators import notes
from cohortlake.operators.notes import LISTING_SIZE, REPORT_COLUMNS
from cohortlake.sources.warehouse import Warehouse
from cohortlake.vocabulary import DISCHARGE_REPORT_TYPES, EPISODE_KEYS

VERSION_COLUMNS = (
    "report_id",
    "version",
    "creation_date",
    "report_type",
    "patient_ref",
    "episode_ref",
)


def recent_discharge_reports(
    spark: SparkSession,
    warehouse: str,
    types: Sequence[str] = DISCHARGE_REPORT_TYPES,
    limit: int | None = LISTING_SIZE,
) -> DataFrame:
    """List the most recent reports of the given types (discharge reports by default), without their text."""
    reports = (
        Warehouse(spark, warehouse).notes().filter(col("report_type").isin(*types))
    )
    return notes.get_most_recent_rows(reports.select(*REPORT_COLUMNS).distinct(), limit)


def reports_last_30_days(
    spark: SparkSession, warehouse: str, days: int = 30, as_of: datetime | None = None
) -> DataFrame:
    """List the reports created at most ``days`` before ``as_of``, including any dated in the future."""
    reports = Warehouse(spark, warehouse).table("clinical_reports")
    return (
        notes.filter_by_creation_date(reports, now(as_of).date() - timedelta(days=days))
        .select(*REPORT_COLUMNS)
        .distinct()
    )


def report_demographics(
    spark: SparkSession, warehouse: str, as_of: datetime | None = None
) -> DataFrame:
    """Extract the demographic fields from each note with a parseable birth date, and compute the age.

    The sex code is not normalized, because notes may use a different coding from the warehouse.
    """
    reports = (
        Warehouse(spark, warehouse)
        .notes()
        .withColumn("birth_date", dotted_date("demographic_data.birth_date"))
    )
    return reports.filter(present("birth_date")).select(
        "report_id",
        "patient_ref",
        "birth_date",
        age_in_years("birth_date", lit(now(as_of).date())).alias("age_years"),
        *(f"demographic_data.{field}" for field in ("sex", "postal_code", "nation")),
    )


def unnest_sections(spark: SparkSession, warehouse: str) -> DataFrame:
    """Flatten the notes into one row per section, with a snippet from the start of its text."""
    sections = notes.with_snippet(
        notes.explode_sections(Warehouse(spark, warehouse).notes())
    )
    return sections.select(
        *VERSION_COLUMNS, "section_pos", "section_id", "section_snippet"
    )


def sections_preview(
    spark: SparkSession, warehouse: str, limit: int = LISTING_SIZE
) -> DataFrame:
    """Preview up to ``limit`` note sections exactly as stored."""
    raw_reports = (
        Warehouse(spark, warehouse)
        .table("clinical_reports")
        .withColumnsRenamed(notes.COLUMN_RENAMES)
    )
    return (
        notes.explode_sections(raw_reports)
        .select(*REPORT_COLUMNS, "section_id", "section_text")
        .limit(limit)
    )


def latest_report_version(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the latest version of each report, with its section count and version count."""
    n_sections = zeroifnull(notes.section_count()).alias("n_sections")
    versions = (
        Warehouse(spark, warehouse)
        .notes()
        .select(*VERSION_COLUMNS, n_sections)
        .distinct()
    )
    latest = max_by(struct(*versions.columns), notes.version_sort_key()).alias("latest")
    return (
        versions.groupBy("report_id")
        .agg(latest, count("*").alias("n_versions"))
        .select("latest.*", "n_versions")
    )


def reports_with_episodes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Left join each report version to its episode, after parsing the join keys from padded strings."""
    source = Warehouse(spark, warehouse)
    versions = source.notes().withColumns(
        {key: padded_key(key) for key in EPISODE_KEYS}
    )
    episodes = source.table("episodes").withColumn("found", lit(True))
    return (
        versions.select(*VERSION_COLUMNS)
        .distinct()
        .join(episodes, list(EPISODE_KEYS), "left")
        .select(
            "report_id",
            "version",
            "report_type",
            *EPISODE_KEYS,
            isnotnull("found").alias("linked"),
            "episode_type_ref",
            datediff("creation_date", "start_date").alias("days_from_start"),
        )
    )
