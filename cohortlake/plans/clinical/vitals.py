"""Bedside measurement jobs. Measurements have no episode key, so they join to episodes on patient and time."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    explode,
    lit,
    median,
    min_by,
    sequence,
    struct,
    when,
)

from cohortlake.functions.predicates import is_finite, present
from cohortlake.functions.times import effective_end, elapsed_units, in_period
from cohortlake.operators.intervals import (
    Span,
    with_covering_interval,
    interval_join,
    aggregate_windows,
)
from cohortlake.operators.ordered import Measure
from cohortlake.operators.rows import sort_nulls_last
from cohortlake.sources.files import new_checkpoint_path
from cohortlake.sources.tables import save_table
from cohortlake.sources.warehouse import Warehouse
from cohortlake.vocabulary import (
    BED_OCCUPYING_TYPES,
    EPISODE_KEYS,
    INPATIENT_TYPES,
    NEWBORN,
    VITAL_SIGNS,
)

EPISODE_SPAN = Span("start_date", "end_date")


def _read_episodes(
    source: Warehouse, episode_types: Sequence[str], as_of: datetime | None
) -> DataFrame:
    episodes = source.table("episodes").filter(
        col("episode_type_ref").isin(*episode_types)
    )
    return episodes.select(
        *EPISODE_KEYS, "start_date", effective_end("end_date", as_of).alias("end_date")
    )


def vitals_during_episode(
    spark: SparkSession,
    warehouse: str,
    codes: Sequence[str] = VITAL_SIGNS,
    episode_types: Sequence[str] = ("HOSP",),
    start: datetime = datetime(2024, 1, 1),
    end: datetime = datetime(2025, 1, 1),
    as_of: datetime | None = None,
) -> DataFrame:
    """Join vital signs to the episodes during which they were measured.

    Only episodes that started from ``start`` up to ``end`` are included. A measurement within overlapping episodes
    appears once per episode. The result is sorted by patient, episode and measurement time.
    """
    source = Warehouse(spark, warehouse)
    episodes = _read_episodes(source, episode_types, as_of).filter(
        in_period("start_date", start, end)
    )
    reading_columns = ["rc_sap_ref", "rc_descr", "result_num", "units", "result_date"]
    readings = (
        source.table("rc")
        .filter(col("rc_sap_ref").isin(*codes))
        .select("patient_ref", *reading_columns)
    )
    episode_readings = interval_join(
        episodes, readings, ["patient_ref"], EPISODE_SPAN, "result_date"
    )
    return sort_nulls_last(
        episode_readings.select(*EPISODE_KEYS, *reading_columns),
        *EPISODE_KEYS,
        "result_date",
    )


def rc_episode_backfill(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write a copy of the bedside measurements with ``episode_ref`` backfilled, and return its key columns.

    ``n_candidates`` counts the emergency, inpatient or at-home episodes open at the measurement time. The one with
    the latest start is selected, with ties broken by the highest ``episode_ref``.
    """
    source = Warehouse(spark, warehouse)
    readings = source.table("rc")
    backfilled = with_covering_interval(
        readings.drop("episode_ref"),
        _read_episodes(source, BED_OCCUPYING_TYPES, as_of),
        ["patient_ref"],
        EPISODE_SPAN,
        "result_date",
        details=["episode_ref"],
        ties=[bitwise_not("episode_ref")],
    )
    backfilled = backfilled.select(
        *readings.columns, col("n_covering").alias("n_candidates")
    )
    saved = save_table(backfilled, output or new_checkpoint_path(spark, "filled-rc"))
    return saved.select(
        "patient_ref",
        "result_date",
        "rc_sap_ref",
        "result_num",
        "episode_ref",
        "n_candidates",
    )


def icu_first_day_vitals(
    spark: SparkSession,
    warehouse: str,
    codes: Sequence[str] = VITAL_SIGNS,
    hours: int = 24,
) -> DataFrame:
    """Aggregate each vital sign over the first ``hours`` after an episode's first ICU admission."""
    source = Warehouse(spark, warehouse)
    icu_admissions = (
        source.table("movements")
        .filter(
            (col("care_level_type_ref") == "ICU") & present(*EPISODE_KEYS, "start_date")
        )
        .groupBy(*EPISODE_KEYS)
        .agg(F.min("start_date").alias("icu_start"))
        .select(
            *EPISODE_KEYS,
            explode(lit(sorted(set(codes)))).alias("rc_sap_ref"),
            "icu_start",
        )
    )
    value = col("result_num")
    readings = source.table("rc").filter(
        col("rc_sap_ref").isin(*codes) & is_finite(value)
    )
    measures = {
        "n_readings": Measure(F.sum, lit(1)),
        "min_value": Measure(F.min, value),
        "max_value": Measure(F.max, value),
        "total": Measure(F.sum, value),
        "first": Measure(F.min, struct("result_date", "result_num")),
    }
    summary = aggregate_windows(
        icu_admissions,
        readings,
        ["patient_ref", "rc_sap_ref"],
        "icu_start",
        timedelta(hours=hours),
        "result_date",
        measures,
    )
    derived_columns = {
        "mean_value": col("total") / col("n_readings"),
        "first_reading": col("first.result_num"),
    }
    return summary.withColumns(derived_columns).drop("total", "first")


def hourly_vitals_grid(
    spark: SparkSession,
    warehouse: str,
    codes: Sequence[str] = VITAL_SIGNS,
    episode_types: Sequence[str] = (*INPATIENT_TYPES, NEWBORN),
    carry_hours: int = 6,
    as_of: datetime | None = None,
) -> DataFrame:
    """Resample irregular bedside readings to an hourly series per episode, with one column per vital sign.

    Each hour takes the median of its readings, and gaps are forward-filled for up to ``carry_hours``. Hours with
    no value are omitted. The forward fill explodes each measured hour into the following ``carry_hours``, which
    avoids sorting an episode or generating all of its empty hours.
    """
    source = Warehouse(spark, warehouse)
    vital_filters = {code.lower(): col("rc_sap_ref") == code for code in codes}
    readings = source.table("rc").filter(
        col("rc_sap_ref").isin(*codes) & is_finite("result_num")
    )
    readings = readings.select("patient_ref", "result_date", "rc_sap_ref", "result_num")
    episodes = _read_episodes(source, episode_types, as_of)
    episode_readings = interval_join(
        episodes, readings, ["patient_ref"], EPISODE_SPAN, "result_date"
    )
    hourly_medians = episode_readings.groupBy(
        *episodes.columns,
        elapsed_units("hour", "start_date", "result_date").alias("measured"),
    ).agg(
        count("*").alias("readings"),
        *(
            median(when(is_vital, col("result_num"))).alias(vital)
            for vital, is_vital in vital_filters.items()
        ),
    )

    age_hours = col("age")
    exploded = hourly_medians.withColumn(
        "age", explode(sequence(lit(0), lit(carry_hours)))
    )
    exploded = exploded.withColumn("hour_no", col("measured") + age_hours)
    exploded = exploded.withColumn(
        "hour_start", col("start_date") + col("hour_no") * lit(timedelta(hours=1))
    )
    return (
        exploded.filter(EPISODE_SPAN.holds("hour_start"))
        .groupBy("episode_ref", "hour_no", "patient_ref", "hour_start")
        .agg(
            *(
                min_by(vital, when(present(vital), age_hours)).alias(vital)
                for vital in vital_filters
            ),
            F.sum(when(age_hours == 0, col("readings")).otherwise(0)).alias(
                "n_readings"
            ),
        )
    )
