"""Event timelines and baseline lab values for a cohort's patients."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    last,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from cohortlake.functions.predicates import is_finite, present
from cohortlake.functions.times import elapsed_units, midnight
from cohortlake.operators.cohorts import (
    ANCHOR_COLUMN,
    ANCHOR_WINDOW,
    WINDOW_MONTHS,
    build_anchored_cases,
    filter_near_anchors,
    filter_to_cohort,
)
from cohortlake.operators.ordered import dense_rank_timestamps
from cohortlake.operators.rows import union_by_name
from cohortlake.sources.rosters import Cohort, load_roster
from cohortlake.sources.warehouse import TableSelection, Warehouse
from cohortlake.vocabulary import EPISODE_KEYS


def cohort_timeline(
    spark: SparkSession, warehouse: str, cohort: Cohort = None
) -> DataFrame:
    """Union all timestamped events for the cohort into one timeline per patient.

    ``moment_no`` is the 1-based dense rank of the event time per patient, so simultaneous events share a rank.
    ``seconds_since_previous`` is the time elapsed since the previous distinct event time.
    """
    source = Warehouse(spark, warehouse)
    event_sources = [
        TableSelection("episodes", event_time="start_date", code="episode_type_ref"),
        TableSelection("provisions", event_time="start_date", code="prov_ref"),
        TableSelection("diagnostics", event_time="diag_date", code="code"),
        TableSelection("procedures", event_time="start_date", code="code"),
        TableSelection("prescriptions", event_time="start_drug_date", code="atc_ref"),
        TableSelection(
            "labs",
            event_time="extrac_date",
            code="lab_sap_ref",
            result_num="result_num",
        ),
        TableSelection(
            "rc", event_time="result_date", code="rc_sap_ref", result_num="result_num"
        ),
    ]
    all_events = source.stack(
        "kind",
        {selection.table: selection for selection in event_sources},
        keep=EPISODE_KEYS,
    )
    cohort_events = filter_to_cohort(
        all_events.filter(present("event_time")), load_roster(source, cohort)
    )
    ranked_events = dense_rank_timestamps(
        cohort_events, ["patient_ref"], "event_time", "moment_no", "previous"
    )
    gap_seconds = elapsed_units("second", "previous", "event_time").alias(
        "seconds_since_previous"
    )
    return ranked_events.select(*all_events.columns, "moment_no", gap_seconds)


def _nearest_result() -> Column:
    """Return the in-window ``previous`` or ``following`` result nearest the anchor, preferring the earlier on a tie."""
    previous, following = (
        when(ANCHOR_WINDOW.holds(f"{side}.extrac_date"), col(side))
        for side in ("previous", "following")
    )
    following_is_nearer = (
        following.extrac_date - midnight(ANCHOR_COLUMN)
        < midnight(ANCHOR_COLUMN) - previous.extrac_date
    )
    return when(following_is_nearer, following).otherwise(coalesce(previous, following))


def labs_around_anchor(
    spark: SparkSession,
    warehouse: str,
    cohort: Cohort = None,
    months: int = WINDOW_MONTHS,
) -> DataFrame:
    """Return the baseline result, the one nearest the anchor, for each case and analyte measured in its window.

    If several results share a sample time, the most recently loaded is used because it is the corrected one.
    ``n_results`` counts all numeric results for the analyte in the window.
    """
    source = Warehouse(spark, warehouse)
    cases = build_anchored_cases(load_roster(source, cohort, ANCHOR_COLUMN), months)
    numeric_labs = source.table("labs").filter(
        present("lab_sap_ref") & is_finite("result_num")
    )
    labs = filter_near_anchors(numeric_labs, cases, "extrac_date")

    # Pre-aggregate to one row per day, so the date range bounds the size of each (patient, analyte) series.
    series_keys = ["nhc", "lab_sap_ref"]
    day = midnight("extrac_date")
    result = struct("extrac_date", "load_date", "result_num", "units")
    daily_results = labs.groupBy(*series_keys, day.alias("day")).agg(
        count("*").alias("results"),
        F.max(struct(day - col("extrac_date"), result.alias("result")))["result"].alias(
            "first"
        ),
        F.max(result).alias("last"),
    )

    # Union three marker rows per case window (start, anchor, end) into each series. The result count is the
    # running total at the end minus that at the start, and the baseline is adjacent to the anchor marker.
    # This avoids joining each case to all of its results.
    marker_columns = [ANCHOR_WINDOW.start, ANCHOR_COLUMN, ANCHOR_WINDOW.end]
    markers = (
        cases.select("nhc", *marker_columns)
        .distinct()
        .join(labs.select(*series_keys).distinct(), "nhc")
        .select(
            "*", posexplode(array(*map(midnight, marker_columns))).alias("mark", "day")
        )
    )
    running_window = Window.partitionBy(*series_keys).rowsBetween(
        Window.unboundedPreceding, 0
    )
    forward_window = running_window.orderBy("day", "results")
    backward_window = running_window.orderBy(desc("day"), desc("results"))
    timeline = union_by_name([daily_results, markers]).withColumns(
        {
            "so_far": zeroifnull(F.sum("results").over(forward_window)),
            "previous": last("last", ignorenulls=True).over(forward_window),
            "following": last("first", ignorenulls=True).over(backward_window),
        }
    )
    marker_sign = col("mark") - marker_columns.index(ANCHOR_COLUMN)
    baselines = (
        timeline.filter(present("mark"))
        .groupBy(*series_keys, ANCHOR_COLUMN)
        .agg(
            F.sum(marker_sign * col("so_far")).alias("n_results"),
            F.max(when(marker_sign == 0, _nearest_result())).alias("baseline"),
        )
    )
    return cases.join(
        baselines.filter(col("n_results") > 0), ["nhc", ANCHOR_COLUMN]
    ).select(
        "line_no",
        "lab_sap_ref",
        "nhc",
        "n_results",
        "baseline.extrac_date",
        "baseline.result_num",
        "baseline.units",
    )
