"""Note counts. Reports have multiple versions and sections, so these jobs count distinct keys rather than rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    trunc,
)

from cohortlake.operators import notes
from cohortlake.operators.counts import count_by_grain, fill_missing_groups
from cohortlake.operators.notes import Search
from cohortlake.sources.csv_files import read_csv
from cohortlake.sources.warehouse import Warehouse
from cohortlake.vocabulary import CHEST_PAIN_PATTERN, INFECTION_PATTERN

GRAINS = ("reports", "patients", "episodes")
# Codes of the sections that describe a presenting symptom.
SYMPTOM_SECTIONS = (
    "MOTIV_CONS",
    "MOTIV_CON2",
    "PROC_ACTL",
    "PROC_ACTL2",
    "TXT_DIAGN",
    "ORI_DIAG",
)


def _count_per_code_set(
    df: DataFrame, code_column: str, source: Warehouse, kind: str, set_column: str
) -> DataFrame:
    """Count reports, patients and episodes per code set of the given kind, including sets with no matches."""
    code_sets = source.table("code_sets").filter(col("kind") == kind)
    code_sets = code_sets.select(
        col("set_name").alias(set_column), col("code").alias(code_column)
    )
    return fill_missing_groups(
        count_by_grain(df.join(code_sets, code_column), [set_column], GRAINS),
        code_sets.select(set_column).distinct(),
    )


def report_type_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count reports, patients and episodes per report type, sorted by descending report count."""
    counts = count_by_grain(
        Warehouse(spark, warehouse).notes(), ["report_type"], GRAINS
    )
    return counts.orderBy(desc("reports"), asc_nulls_last("report_type"))


def report_group_counts(
    spark: SparkSession,
    warehouse: str,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 12, 31),
) -> DataFrame:
    """Count the reports created in a date range for each named group of report types."""
    source = Warehouse(spark, warehouse)
    reports = notes.filter_by_creation_date(
        source.table("clinical_reports"), first_day, last_day
    )
    return _count_per_code_set(
        reports, "report_type", source, "report_type", "report_group"
    )


def section_intent_mentions(
    spark: SparkSession, warehouse: str, pattern: str = INFECTION_PATTERN
) -> DataFrame:
    """Count mentions of a pattern per section group, to help choose which sections to search."""
    source = Warehouse(spark, warehouse)
    matches = notes.find_matching_sections(source.notes(), Search(pattern))
    return _count_per_code_set(
        matches, "section_id", source, "section", "section_group"
    )


def section_mention_trend(
    spark: SparkSession,
    warehouse: str,
    pattern: str = CHEST_PAIN_PATTERN,
    sections: Sequence[str] = SYMPTOM_SECTIONS,
) -> DataFrame:
    """Count the patients, episodes and reports that mention a symptom per month, with null months last."""
    matches = (
        Warehouse(spark, warehouse)
        .notes()
        .filter(Search(pattern, sections).in_any_section())
    )
    month = trunc("creation_date", "month").alias("month")
    return count_by_grain(
        matches, [month], ["patients", "episodes", "reports"]
    ).orderBy(asc_nulls_last("month"))


def report_section_catalog(
    spark: SparkSession, warehouse: str, labels: str | DataFrame
) -> DataFrame:
    """List the sections of each report type with their frequency and caller-provided labels.

    ``labels`` is a CSV path or a DataFrame of ``kind`` (``report_type`` or ``section``), ``code`` and ``label``. If a
    code has several labels, the minimum is used. ``share`` is the fraction of all reports of that type.
    """
    labels = read_csv(spark, labels, "line_no") if isinstance(labels, str) else labels

    def get_labels(kind: str, code_column: str, label_column: str) -> DataFrame:
        return (
            labels.filter(col("kind") == kind)
            .groupBy("code")
            .agg(F.min("label"))
            .toDF(code_column, label_column)
        )

    notes_df = Warehouse(spark, warehouse).notes()
    sections = notes_df.select("report_id", "report_type", inline("sections"))
    counts = (
        sections.groupBy("report_type", "section_id", "report_id")
        .agg(bool_or(col("section_text") != "").alias("has_text"))
        .groupBy("report_type", "section_id")
        .agg(
            count("*").alias("reports"), count_if("has_text").alias("reports_with_text")
        )
    )
    totals = notes_df.groupBy(col("report_type").alias("type")).agg(
        count_distinct("report_id").alias("total")
    )
    share = (col("reports") / col("total")).alias("share")
    return (
        counts.join(totals, col("report_type").eqNullSafe(col("type")))
        .join(
            get_labels("report_type", "report_type", "type_label"),
            "report_type",
            "left",
        )
        .join(
            get_labels("section", "section_id", "section_label"), "section_id", "left"
        )
        .select(
            "report_type",
            "section_id",
            "type_label",
            "section_label",
            "reports",
            "reports_with_text",
            share,
        )
    )
