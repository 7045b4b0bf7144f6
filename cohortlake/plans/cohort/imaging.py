"""Abdominal CT and MRI studies around each case's anchor date."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    inline,
    lit,
    struct,
    unix_date,
    upper,
    when,
    zeroifnull,
)

from cohortlake.functions.parsing import iso_date
from cohortlake.functions.predicates import present
from cohortlake.functions.text import strip
from cohortlake.functions.times import midnight
from cohortlake.operators.cohorts import (
    ANCHOR_COLUMN,
    ANCHOR_WINDOW,
    WINDOW_MONTHS,
    build_anchored_cases,
    join_events_in_window,
    filter_near_anchors,
    filter_to_cohort,
)
from cohortlake.operators.counts import count_by_grain
from cohortlake.operators.imaging import (
    ABDOMINAL_CT,
    ABDOMINAL_MRI,
    IMAGING_CATEGORY,
    MODALITIES,
    build_class_predicates,
    imaging_studies,
    join_studies_in_window,
)
from cohortlake.operators.ordered import asof_join
from cohortlake.sources.csv_files import export_csv
from cohortlake.sources.files import materialize, new_checkpoint_path
from cohortlake.sources.rosters import Cohort, load_roster
from cohortlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ALL_MODALITIES = "ALL"
LISTING_COLUMNS = (
    "codi_cas",
    "nhc",
    "diagnostic",
    "data_donacio",
    "episode_sap",
    "modalitat",
    "prov_ref",
    "prov_descr",
    "level_2_descr",
    "level_3_descr",
    "accession_number",
    "data_prova",
    "dies_diferencia",
)


def _read_abdominal_studies(source: Warehouse) -> DataFrame:
    return imaging_studies(
        source.table("provisions"), source.codes(ABDOMINAL_CT, ABDOMINAL_MRI)
    )


def _count_per_modality(matches: DataFrame) -> DataFrame:
    """Sum the ``matches`` column and count distinct patients, for each modality present and overall."""
    modality_filters = {
        label: col("modalitat") == label for label in MODALITIES.values()
    } | {ALL_MODALITIES: lit(True)}
    per_patient = matches.groupBy("nhc").agg(
        *(
            F.sum(when(condition, col("matches"))).alias(label)
            for label, condition in modality_filters.items()
        )
    )
    totals = (
        struct(
            lit(label).alias("modalitat"),
            zeroifnull(F.sum(label)).alias("proves"),
            count(label).alias("pacients"),
        )
        for label in modality_filters
    )
    summary = per_patient.agg(array(*totals).alias("totals")).select(inline("totals"))
    return summary.filter((col("proves") > 0) | (col("modalitat") == ALL_MODALITIES))


def _compute_window_bounds(cases: DataFrame) -> DataFrame:
    return cases.agg(
        count("*").alias("cases"),
        F.min(ANCHOR_WINDOW.start).cast("date").alias("start_min"),
        date_sub(F.max(ANCHOR_WINDOW.end), 1).alias("start_max"),
    )


def imaging_around_anchor(
    spark: SparkSession,
    warehouse: str,
    cohort: Cohort = None,
    output: str | None = None,
    months: int = WINDOW_MONTHS,
) -> DataFrame:
    """Export and return each case's abdominal CT and MRI studies within ``months`` of its anchor date.

    Each roster row is a separate case, so a study can match several cases. The CSV export is sorted by
    patient and study date. Logs contain no patient-level data.
    """
    source = Warehouse(spark, warehouse)
    roster = load_roster(source, cohort, ANCHOR_COLUMN)
    malformed_count = roster.filter(
        (col(ANCHOR_COLUMN) != "") & iso_date(ANCHOR_COLUMN).isNull()
    ).count()
    if malformed_count:
        log.warning(
            "%d lines are skipped because their anchor is not a yyyy-MM-dd date",
            malformed_count,
        )

    matches = join_studies_in_window(
        build_anchored_cases(roster, months), _read_abdominal_studies(source)
    )
    listing = materialize(
        matches.withColumnRenamed("episode_ref", "episode_sap").select(
            *LISTING_COLUMNS
        ),
        "studies",
    )
    output = output or new_checkpoint_path(spark, "imaging")
    exported = export_csv(
        listing,
        output,
        ["nhc", "data_prova", "accession_number"],
        byte_order_mark=False,
    )
    for row in _count_per_modality(listing.withColumn("matches", lit(1))).collect():
        log.info(
            "%s: %d studies of %d patients in %s",
            row.modalitat,
            row.proves,
            row.pacients,
            exported.path,
        )
    return listing


def imaging_modality_summary(
    spark: SparkSession,
    warehouse: str,
    cohort: Cohort = None,
    months: int = WINDOW_MONTHS,
) -> DataFrame:
    """Count matched (case, study) pairs (``proves``) and distinct patients, per modality and overall."""
    source = Warehouse(spark, warehouse)
    # Pre-aggregate both sides by day, so the date range bounds the join fan-out for any one patient.
    cases = build_anchored_cases(load_roster(source, cohort, ANCHOR_COLUMN), months)
    case_counts = cases.groupBy("nhc", ANCHOR_WINDOW.start, ANCHOR_WINDOW.end).agg(
        count("*").alias("cases")
    )
    daily_study_counts = (
        filter_near_anchors(_read_abdominal_studies(source), cases, "start_date")
        .groupBy("nhc", "modalitat", midnight("start_date").alias("day"))
        .agg(count("*").alias("studies"))
    )
    pairs = join_events_in_window(case_counts, daily_study_counts, "day")
    return _count_per_modality(
        pairs.withColumn("matches", col("cases") * col("studies"))
    )


def nearest_imaging_to_anchor(
    spark: SparkSession,
    warehouse: str,
    cohort: Cohort = None,
    months: int = WINDOW_MONTHS,
) -> DataFrame:
    """Return each case's last abdominal study before the anchor date and its first on or after that date.

    Either side is null if it has no study within the case's window. Ties on time are broken by accession number.
    """
    source = Warehouse(spark, warehouse)
    cases = build_anchored_cases(
        load_roster(source, cohort, ANCHOR_COLUMN), months
    ).withColumn("anchor_time", midnight(ANCHOR_COLUMN))
    studies = filter_near_anchors(_read_abdominal_studies(source), cases, "start_date")
    studies = studies.select("nhc", "start_date", "accession_number")
    nearest = asof_join(
        cases, studies, ["nhc"], "anchor_time", "start_date", simultaneous="following"
    )
    output_columns = {}
    for prefix, study_column in (("before", "previous"), ("after", "following")):
        in_window = ANCHOR_WINDOW.holds(f"{study_column}.start_date")
        output_columns[f"{prefix}_accession"] = when(
            in_window, col(f"{study_column}.accession_number")
        )
        output_columns[f"{prefix}_days"] = when(
            in_window, datediff(f"{study_column}.start_date", ANCHOR_COLUMN)
        )
    return nearest.withColumns(output_columns).select(
        "line_no", "nhc", ANCHOR_COLUMN, *output_columns
    )


def cohort_bounds(
    spark: SparkSession,
    warehouse: str,
    cohort: Cohort = None,
    months: int = WINDOW_MONTHS,
) -> DataFrame:
    """Return the case count and the date range spanned by all case windows, as required for a data request."""
    return _compute_window_bounds(
        build_anchored_cases(
            load_roster(Warehouse(spark, warehouse), cohort, ANCHOR_COLUMN), months
        )
    )


def cohort_envelope_provisions(
    spark: SparkSession,
    warehouse: str,
    cohort: Cohort = None,
    months: int = WINDOW_MONTHS,
) -> DataFrame:
    """Return all imaging provisions for the cohort's patients within the date range spanned by all case windows."""
    source = Warehouse(spark, warehouse)
    cases = build_anchored_cases(load_roster(source, cohort, ANCHOR_COLUMN), months)
    # Collect the bounds as literals so the filter is pushed down to the scan, which can then skip whole files.
    bounds = (
        _compute_window_bounds(cases)
        .select(unix_date("start_min"), unix_date("start_max"))
        .first()
    )
    first_day, last_day = (date_from_unix_date(lit(day)) for day in bounds)
    imaging = source.table("provisions").filter(
        (col("category") == IMAGING_CATEGORY)
        & (col("start_date") >= midnight(first_day))
        & (col("start_date") < midnight(date_add(last_day, 1)))
    )
    return filter_to_cohort(imaging, cases).select(
        "accession_number",
        "patient_ref",
        "prov_ref",
        "start_date",
        first_day.alias("start_min"),
        last_day.alias("start_max"),
    )


def imaging_exclusions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count provisions with an abdominal code by the ``reason`` they are excluded from the imaging jobs.

    Those jobs match codes and classes exactly, so a study with a padded code or an inferred class is silently
    dropped. ``reason`` is the first failed check, or ``included`` if all checks pass.
    """
    source = Warehouse(spark, warehouse)
    codes = source.codes(ABDOMINAL_CT, ABDOMINAL_MRI).distinct()
    abdominal_provisions = source.table("provisions").join(
        codes, upper(strip("prov_ref")) == col("code")
    )
    checks = {
        "code_spelling": col("prov_ref") == col("code"),
        **build_class_predicates(),
        "no_start": present("start_date"),
    }
    reason = coalesce(
        *(when(~check.eqNullSafe(True), name) for name, check in checks.items()),
        lit("included"),
    )
    return count_by_grain(
        abdominal_provisions, [reason.alias("reason")], ["occurrences", "patients"]
    )
