"""Derive patients and cases from a roster, and select the events around their anchor dates.

A roster has the columns ``line_no``, ``nhc`` (patient number), ``status`` (group label) and
``data_donacio`` (anchor date, as a string).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, date_add

from cohortlake.functions.parsing import iso_date
from cohortlake.functions.predicates import present, keys_equal_without_copartitioning
from cohortlake.functions.text import strip
from cohortlake.functions.times import midnight
from cohortlake.operators.intervals import Span, interval_join, filter_near_intervals
from cohortlake.operators.rows import first_per_key

ANCHOR_COLUMN = "data_donacio"
WINDOW_MONTHS = 6
ANCHOR_WINDOW = Span("window_start", "window_end")
WINDOW_BUCKET_DAYS = 180


def deduplicate_roster(roster: DataFrame) -> DataFrame:
    """Keep each patient's first row, trimming the label and parsing the anchor date."""
    first_rows = first_per_key(roster.filter(present("nhc")), ["nhc"], ["line_no"])
    return first_rows.withColumns(
        {"status": strip("status"), ANCHOR_COLUMN: iso_date(ANCHOR_COLUMN)}
    )


def build_anchored_cases(roster: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """Keep rows with a patient and a valid anchor date, adding a window of ``months`` calendar months either side.

    The window includes its first and last day in full. A day missing from the target month is clamped to month end.
    """
    cases = roster.withColumn(ANCHOR_COLUMN, iso_date(ANCHOR_COLUMN)).filter(
        present("nhc", ANCHOR_COLUMN)
    )
    return cases.withColumns(
        {
            ANCHOR_WINDOW.start: midnight(add_months(ANCHOR_COLUMN, -months)),
            ANCHOR_WINDOW.end: midnight(date_add(add_months(ANCHOR_COLUMN, months), 1)),
        }
    )


def filter_to_cohort(events: DataFrame, cohort: DataFrame) -> DataFrame:
    """Keep the events of the cohort's patients. Duplicate cohort rows do not duplicate events."""
    return events.join(
        cohort.select("nhc"),
        keys_equal_without_copartitioning("patient_ref", "nhc"),
        "left_semi",
    )


def join_events_in_window(
    cases: DataFrame, events: DataFrame, time_col: str
) -> DataFrame:
    """Join each case to its patient's events within the case's window, returning one row per pair."""
    events_by_nhc = events.withColumnRenamed("patient_ref", "nhc")
    return interval_join(
        cases, events_by_nhc, ["nhc"], ANCHOR_WINDOW, time_col, WINDOW_BUCKET_DAYS
    )


def filter_near_anchors(
    events: DataFrame, cases: DataFrame, time_col: str
) -> DataFrame:
    """Keep events in or near any of their patient's windows, once each, with ``patient_ref`` renamed to ``nhc``."""
    events_by_nhc = events.withColumnRenamed("patient_ref", "nhc")
    return filter_near_intervals(
        events_by_nhc, cases, ["nhc"], ANCHOR_WINDOW, time_col, WINDOW_BUCKET_DAYS
    )
