"""Validation of a patient roster before extraction."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count_if, desc, isnull, lit, when

from cohortlake.functions.parsing import iso_date
from cohortlake.functions.text import strip
from cohortlake.operators.cohorts import (
    ANCHOR_COLUMN,
    build_anchored_cases,
    deduplicate_roster,
)
from cohortlake.operators.rows import union_by_name
from cohortlake.sources.files import new_checkpoint_path
from cohortlake.sources.rosters import Cohort, load_roster
from cohortlake.sources.tables import save_with_quarantine
from cohortlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def roster_status_counts(
    spark: SparkSession, warehouse: str, cohort: Cohort = None
) -> DataFrame:
    """Count patients per status in descending order, along with lines dropped as duplicates or for a missing ID."""
    roster = load_roster(Warehouse(spark, warehouse), cohort, "status")
    lines = roster.select(
        strip("status").alias("status"), "nhc", lit(False).alias("is_patient")
    )
    patients = deduplicate_roster(roster).select(
        "status", "nhc", lit(True).alias("is_patient")
    )
    is_patient = col("is_patient")
    has_id = col("nhc").isNotNull()
    counts = (
        union_by_name([lines, patients])
        .groupBy("status")
        .agg(
            count_if(~is_patient).alias("n_lines"),
            count_if(is_patient).alias("patients"),
            (count_if(~is_patient & has_id) - count_if(is_patient)).alias("repeats"),
            count_if(~has_id).alias("missing_id"),
        )
    )
    return counts.orderBy(desc("patients"), asc_nulls_last("status"))


def roster_reconciliation(
    spark: SparkSession,
    warehouse: str,
    cohort: Cohort = None,
    output: str | None = None,
) -> DataFrame:
    """Validate each roster line, save the valid lines and quarantine the invalid ones unchanged.

    ``verdict`` is the first failed check among ``missing_id``, ``unknown_patient``, ``missing_anchor``,
    ``bad_anchor`` and ``repeated_case`` (an earlier line has the same patient and anchor), or ``ok`` if all pass.
    """
    source = Warehouse(spark, warehouse)
    roster = load_roster(source, cohort, ANCHOR_COLUMN)
    known_patients = source.table("demographics").select(
        col("patient_ref").alias("nhc"), lit(True).alias("known")
    )
    first_lines = (
        build_anchored_cases(roster)
        .groupBy("nhc", ANCHOR_COLUMN)
        .agg(F.min("line_no").alias("line_no"))
    )
    verdict = (
        when(isnull("nhc"), "missing_id")
        .when(isnull("known"), "unknown_patient")
        .when(isnull(ANCHOR_COLUMN) | (col(ANCHOR_COLUMN) == ""), "missing_anchor")
        .when(iso_date(ANCHOR_COLUMN).isNull(), "bad_anchor")
        .when(isnull("first"), "repeated_case")
        .otherwise("ok")
    )
    validated = (
        roster.join(known_patients, "nhc", "left")
        .join(
            first_lines.select("line_no", lit(True).alias("first")), "line_no", "left"
        )
        .select(*roster.columns, verdict.alias("verdict"))
    )
    output = output or new_checkpoint_path(spark, "reconciled-roster")
    lines = union_by_name(
        save_with_quarantine(validated, output, accept=col("verdict") == "ok")
    )
    log.info(
        "Lines per verdict in %s: %s",
        output,
        dict(sorted(lines.groupBy("verdict").count().collect())),
    )
    return lines.select(
        "line_no", "nhc", iso_date(ANCHOR_COLUMN).alias(ANCHOR_COLUMN), "verdict"
    )
