"""Tables updated incrementally from a stream of clinical reports. Identifying fields are never stored."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, trunc, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from cohortlake.functions.predicates import present
from cohortlake.operators.notes import (
    normalize_reports,
    find_concept_mentions,
    deduplicate_versions,
    get_latest_versions,
    explode_sections,
    version_sort_key,
)
from cohortlake.sources.files import staged
from cohortlake.sources.tables import (
    LayeredTable,
    PartitionedTable,
    Partitioning,
    read_table,
)
from cohortlake.streaming.feeds import Feed
from cohortlake.streaming.groups import of_groups
from cohortlake.vocabulary import (
    CHEST_PAIN_PATTERN,
    ENDOPHTHALMITIS_PATTERN,
    INFECTION_PATTERN,
)

WATCHED_CONCEPTS = {
    "infection": INFECTION_PATTERN,
    "endophthalmitis": ENDOPHTHALMITIS_PATTERN,
    "chest_pain": CHEST_PAIN_PATTERN,
}


def _to_section_rows(reports: DataFrame) -> DataFrame:
    # A version with no sections keeps a placeholder row with a null position, so it still supersedes older versions.
    sections = explode_sections(reports, keep_empty=True)
    return sections.select(
        "report_id",
        "section_pos",
        "version",
        "patient_ref",
        "section_id",
        "section_text",
    )


def maintain_latest_sections(
    spark: SparkSession, feed: Feed, output: str, buckets: int = 4_096
) -> StreamingQuery:
    """Maintain a searchable table of the sections in the latest version of each report.

    A higher version replaces all stored sections of its report; lower and duplicate versions are ignored.
    """
    reports = normalize_reports(feed.read(spark, "clinical_reports")).select(
        "report_id", "version", "patient_ref", "sections"
    )
    partitioning = Partitioning.by_neighbourhood("report_id", buckets)
    table = LayeredTable(
        spark,
        f"{output}/table",
        _to_section_rows(reports).schema,
        partitioning,
        ["report_id"],
    )

    def upsert_sections(batch_df: DataFrame) -> None:
        first_sections = table.read(table.partitions_of(batch_df)).filter(
            zeroifnull("section_pos") <= 1
        )
        first_sections = of_groups(first_sections, batch_df, ["report_id"])
        stored_versions = first_sections.select(
            "report_id", col("version").alias("stored")
        )
        newer_versions = (
            get_latest_versions(batch_df)
            .join(stored_versions, "report_id", "left")
            .filter(version_sort_key() > version_sort_key("stored"))
        )
        with staged(spark, newer_versions.drop("stored")) as upsert_keys:
            new_sections = _to_section_rows(
                deduplicate_versions(batch_df).join(
                    upsert_keys, upsert_keys.columns, "left_semi"
                )
            )
            if affected_partitions := table.partitions_of(upsert_keys):
                table.add(new_sections, affected_partitions)

    return feed.apply(reports, output, upsert_sections)


def read_latest_sections(spark: SparkSession, output: str) -> DataFrame:
    """Read the sections written so far by ``maintain_latest_sections``."""
    return read_table(spark, f"{output}/table").filter(present("section_pos"))


def maintain_monthly_mentions(
    spark: SparkSession,
    feed: Feed,
    output: str,
    concepts: Mapping[str, str] = WATCHED_CONCEPTS,
) -> StreamingQuery:
    """Maintain exact monthly counts of the distinct reports and patients with a match for each concept's pattern.

    Later report versions do not retract earlier mentions. The state store holds only the keys already counted,
    never report text.
    """
    dated_reports = normalize_reports(feed.read(spark, "clinical_reports")).filter(
        present("creation_date")
    )
    mentions = find_concept_mentions(dated_reports, concepts).withColumn(
        "month", trunc("creation_date", "month")
    )
    group_cols = ["concept", "month"]
    mention_keys = mentions.unpivot(
        group_cols, ["report_id", "patient_ref"], "column", "key"
    ).filter(present("key"))
    counts = (
        mention_keys.dropDuplicates()
        .groupBy(*group_cols)
        .agg(
            count_if(col("column") == "report_id").alias("reports"),
            count_if(col("column") == "patient_ref").alias("patients"),
        )
    )
    # With one row per concept and month, the table is small enough for a single partition.
    table = PartitionedTable(
        spark, f"{output}/table", counts.schema, Partitioning("part", "0")
    )
    return feed.apply(
        counts, output, lambda batch_df: table.upsert(batch_df, group_cols)
    )


def read_monthly_mentions(spark: SparkSession, output: str) -> DataFrame:
    """Read the counts written so far by ``maintain_monthly_mentions``."""
    return read_table(spark, f"{output}/table")
