"""Abdominal CT extracts for a cohort with a separate year range per group. Logs contain no patient-level data."""

import json
import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnotnull, lag, lit

from cohortlake.functions.parsing import local_time
from cohortlake.functions.predicates import decode, keys_equal_without_copartitioning
from cohortlake.functions.times import in_years
from cohortlake.operators.cohorts import deduplicate_roster
from cohortlake.operators.counts import compute_attrition
from cohortlake.operators.imaging import ABDOMINAL_CT, CT, imaging_studies
from cohortlake.operators.rows import add_unmatched_parents, union_by_name
from cohortlake.plans.cohort.spreadsheets import ROSTER_SHEET, export_roster
from cohortlake.sources.csv_files import export_csv
from cohortlake.sources.files import (
    fingerprint,
    materialize,
    require_path,
    new_checkpoint_path,
)
from cohortlake.sources.rosters import (
    Cohort,
    load_roster,
    read_roster,
    warn_on_duplicate_patients,
)
from cohortlake.sources.tables import read_table, save_table
from cohortlake.sources.versions import get_or_create_version
from cohortlake.sources.warehouse import Warehouse
from cohortlake.sources.workbooks import export_xlsx, load_cells

log = logging.getLogger(__name__)

GroupYears = Mapping[str, tuple[int, int]]

# First and last year for each group label: the cancer group and the surveillance group.
GROUP_YEARS = {"CRC": (2006, 2026), "LynchP": (2020, 2024)}
# Labels are in Spanish for the extract's consumers.
SEX_LABELS = {1: "Hombre", 2: "Mujer", 3: "Otro"}
EXTRACT_SORT_COLUMNS = (
    "estado",
    "nhc",
    "fecha_prueba",
    "hora_prueba",
    "accession_number",
)


def abdominal_ct(source: Warehouse) -> DataFrame:
    """Return all abdominal CT studies in the warehouse."""
    studies = imaging_studies(
        source.table("provisions"), source.codes(ABDOMINAL_CT), [CT]
    )
    return studies.select(
        "accession_number",
        "patient_ref",
        "episode_ref",
        "prov_ref",
        "prov_descr",
        "start_date",
    )


def _select_group_members(roster: DataFrame, groups: GroupYears) -> DataFrame:
    """Return the patients whose first roster row has a status in ``groups``."""
    return (
        deduplicate_roster(roster)
        .filter(col("status").isin(*groups))
        .select("status", "nhc")
    )


def _join_studies(
    members: DataFrame, source: Warehouse, groups: GroupYears
) -> DataFrame:
    """Join each member to their abdominal CT studies within their group's year range."""
    first_years, last_years = zip(*groups.values())
    studies = abdominal_ct(source).filter(
        in_years("start_date", min(first_years), max(last_years))
    )
    in_group_years = decode(
        "status",
        {label: in_years("start_date", *years) for label, years in groups.items()},
    )
    return members.join(
        studies, keys_equal_without_copartitioning("patient_ref", "nhc")
    ).filter(in_group_years)


def _summarise_coverage(rows: DataFrame, group_column: str) -> DataFrame:
    per_patient = rows.groupBy(group_column, "nhc").agg(
        count("accession_number").alias("studies")
    )
    return per_patient.groupBy(group_column).agg(
        F.sum("studies").alias("pruebas"),
        count_if(col("studies") > 0).alias("pac_con_prueba"),
        count("*").alias("pac_total"),
    )


def _build_extract(source: Warehouse, cohort: Cohort, groups: GroupYears) -> DataFrame:
    roster = load_roster(source, cohort, "status")
    warn_on_duplicate_patients(roster)
    demographics = source.table("demographics").select(
        col("patient_ref").alias("nhc"), "birth_date", "sex"
    )
    members = _select_group_members(roster, groups).join(demographics, "nhc", "left")
    studies = materialize(_join_studies(members, source, groups), "ct-studies")
    return add_unmatched_parents(studies, members, ["nhc"]).select(
        col("status").alias("estado"),
        "nhc",
        col("birth_date").alias("fecha_nacimiento"),
        decode("sex", SEX_LABELS).alias("sexo"),
        col("episode_ref").alias("episodio_sap"),
        col("start_date").cast("date").alias("fecha_prueba"),
        local_time("start_date").alias("hora_prueba"),
        col("prov_ref").alias("prestacion"),
        col("prov_descr").alias("descripcion"),
        "accession_number",
    )


def _export_extract(
    extract: DataFrame, output: str, notes: Mapping[str, str] | None = None
) -> None:
    log.info(
        "Wrote %s", export_csv(extract, output, EXTRACT_SORT_COLUMNS, notes=notes).path
    )
    for counts in sorted(_summarise_coverage(extract, "estado").collect()):
        log.info("%s: %d studies, in %d of %d patients", *counts)


def ct_cohort_extract(
    spark: SparkSession,
    warehouse: str,
    cohort: Cohort = None,
    output: str | None = None,
    groups: GroupYears = GROUP_YEARS,
    xlsx_output: str | None = None,
) -> DataFrame:
    """Export each group member's birth date, sex and abdominal CT studies within the group's year range.

    Patients are deduplicated and take the status of their first roster row. A patient with no study still gets one
    row. The export is sorted CSV; set ``xlsx_output`` to also write the same rows as XLSX workbooks.
    """
    extract = materialize(
        _build_extract(Warehouse(spark, warehouse), cohort, groups), "ct-extract"
    )
    _export_extract(extract, output or new_checkpoint_path(spark, "ct-export"))
    if xlsx_output:
        log.info(
            "Wrote %s", export_xlsx(extract, xlsx_output, EXTRACT_SORT_COLUMNS).path
        )
    return extract


def workbooks_to_ct_extract(
    spark: SparkSession,
    warehouse: str,
    workbooks: str | None = None,
    output: str | None = None,
    groups: GroupYears = GROUP_YEARS,
) -> DataFrame:
    """Clean spreadsheets into a roster, export its CT extract, and return the patients and study dates.

    ``workbooks`` defaults to the warehouse's uploads. Each stage writes to a subdirectory of ``output``: ``list``
    (CSV), ``table`` and ``extract`` (CSV). A rerun reuses any completed stage whose inputs are unchanged.
    """
    source = Warehouse(spark, warehouse)
    output = output or new_checkpoint_path(spark, "ct-chain")
    workbooks = require_path(
        spark, workbooks or source.path("workbook_cells"), "the workbooks"
    )

    def write_roster(folder: str, notes: Mapping[str, str]) -> None:
        export_roster(load_cells(spark, workbooks, ROSTER_SHEET), folder, notes=notes)

    def write_extract_table(folder: str, notes: Mapping[str, str]) -> None:
        roster = read_roster(spark, roster_version.path, id_column="sap")
        save_table(_build_extract(source, roster, groups), folder, notes)

    roster_version = get_or_create_version(
        spark, f"{output}/list", fingerprint(spark, workbooks), write_roster
    )
    source_fingerprint = fingerprint(
        spark, *map(source.path, ("demographics", "provisions", "code_sets"))
    )
    table_version = get_or_create_version(
        spark,
        f"{output}/table",
        json.dumps([roster_version.name, source_fingerprint, groups], sort_keys=True),
        write_extract_table,
    )
    extract = read_table(spark, table_version.folder)
    get_or_create_version(
        spark,
        f"{output}/extract",
        table_version.name,
        partial(_export_extract, extract),
    )
    return extract.select(
        "estado", "nhc", "fecha_nacimiento", "accession_number", "fecha_prueba"
    )


def ct_coverage_summary(
    spark: SparkSession,
    warehouse: str,
    cohort: Cohort = None,
    groups: GroupYears = GROUP_YEARS,
) -> DataFrame:
    """Count CT studies (``pruebas``), patients with at least one study and total patients per group."""
    source = Warehouse(spark, warehouse)
    members = _select_group_members(load_roster(source, cohort, "status"), groups)
    return _summarise_coverage(
        union_by_name([members, _join_studies(members, source, groups)]), "status"
    )


def cohort_attrition(
    spark: SparkSession,
    warehouse: str,
    cohort: Cohort = None,
    groups: GroupYears = GROUP_YEARS,
) -> DataFrame:
    """Count the roster rows remaining after each inclusion criterion, for a study flow diagram."""
    source = Warehouse(spark, warehouse)
    roster = load_roster(source, cohort, "status")
    ct_flags = _join_studies(
        _select_group_members(roster, groups), source, groups
    ).select("nhc", lit(True).alias("scanned"))
    patients = deduplicate_roster(roster).join(ct_flags.distinct(), "nhc", "left")
    first_rows = patients.select(
        "line_no", "status", "scanned", lit(True).alias("first")
    )
    criteria = {
        "listed": lit(True),
        "has_id": isnotnull("nhc"),
        "first_line_of_patient": col("first"),
        "in_a_group": col("status").isin(*groups),
        "has_ct": col("scanned"),
    }
    return compute_attrition(
        roster.select("line_no", "nhc").join(first_rows, "line_no", "left"), criteria
    )


def ct_surveillance_intervals(
    spark: SparkSession,
    warehouse: str,
    cohort: Cohort = None,
    label: str = "LynchP",
    years: tuple[int, int] = GROUP_YEARS["LynchP"],
) -> DataFrame:
    """Summarise the distinct abdominal CT dates, and the gaps between them, for each patient in a group."""
    source = Warehouse(spark, warehouse)
    group_years = {label: years}
    members = _select_group_members(load_roster(source, cohort, "status"), group_years)
    study_dates = _join_studies(members, source, group_years).select(
        "nhc", col("start_date").cast("date").alias("day")
    )
    gap_days = datediff(
        "day", lag("day").over(Window.partitionBy("nhc").orderBy("day"))
    )
    interval_stats = (
        study_dates.distinct()
        .withColumn("gap", gap_days)
        .groupBy("nhc")
        .agg(
            count("*").alias("ct_days"),
            F.min("day").alias("first_ct"),
            F.max("day").alias("last_ct"),
            F.min("gap").alias("shortest_gap_days"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    return (
        members.select("nhc").join(interval_stats, "nhc", "left").fillna(0, ["ct_days"])
    )
