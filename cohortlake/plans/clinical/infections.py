"""Infection surveillance from bed movements, antibacterials and cultures."""

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    col,
    count_distinct,
    desc,
    explode,
    isnull,
    least,
    lit,
    struct,
)

from cohortlake.clock import now
from cohortlake.functions.predicates import is_marked, present, starts_with_any
from cohortlake.functions.times import instant
from cohortlake.operators.intervals import aggregate_windows
from cohortlake.operators.ordered import Measure
from cohortlake.operators.rows import first_per_key
from cohortlake.sources.warehouse import Warehouse
from cohortlake.vocabulary import ANTIBACTERIALS, EPISODE_KEYS

CULTURE_LOOKBACK = timedelta(hours=168)
COMMUNITY_ONSET = timedelta(hours=48)


def _explode_survey_times(
    df: DataFrame,
    times: Sequence[datetime],
    start_col: str,
    is_active: Callable[[Column], Column],
) -> DataFrame:
    """Explode each row to one per survey time (``as_of``) at or after ``start_col`` that satisfies ``is_active``."""
    in_period = (col(start_col) <= instant(max(times))) & is_active(instant(min(times)))
    active_times = F.filter(
        array(*map(instant, sorted(set(times)))),
        lambda time: (col(start_col) <= time) & is_active(time),
    )
    return df.filter(in_period).withColumn("as_of", explode(active_times))


def _open_interval_predicate(end_col: str) -> Callable[[Column], Column]:
    return lambda time: isnull(end_col) | (col(end_col) > time)


def survey_inpatients(
    spark: SparkSession, warehouse: str, times: Sequence[datetime] = ()
) -> DataFrame:
    """List inpatients at each of ``times`` (default: now), with active antibacterials and recent positive cultures.

    If movements overlap, the latest to start determines the unit and bed. A null end date is treated as open-ended.
    """
    source = Warehouse(spark, warehouse)
    times = times or [now()]
    join_keys = ["as_of", *EPISODE_KEYS]
    movements = source.table("movements").filter(present("patient_ref", "place_ref"))
    latest_first = [
        desc("start_date"),
        *map(asc_nulls_last, ("place_ref", "episode_ref", "ou_loc_ref")),
    ]
    inpatients = first_per_key(
        _explode_survey_times(
            movements, times, "start_date", _open_interval_predicate("end_date")
        ),
        join_keys[:2],
        latest_first,
    )

    prescriptions = source.table("prescriptions").filter(
        starts_with_any("atc_ref", ANTIBACTERIALS)
    )
    active_prescriptions = _explode_survey_times(
        prescriptions,
        times,
        "start_drug_date",
        _open_interval_predicate("end_drug_date"),
    )
    positive_cultures = source.table("micro").filter(is_marked("positive"))
    recent_cultures = _explode_survey_times(
        positive_cultures,
        times,
        "extrac_date",
        lambda time: col("extrac_date") >= time - CULTURE_LOOKBACK,
    )
    return (
        inpatients.select(*join_keys, "ou_loc_ref", "place_ref")
        .join(
            active_prescriptions.groupBy(join_keys).agg(
                count_distinct("atc_ref").alias("antibacterials")
            ),
            join_keys,
            "left",
        )
        .join(
            recent_cultures.select(
                *join_keys, lit(True).alias("positive_culture")
            ).distinct(),
            join_keys,
            "left",
        )
        .fillna({"antibacterials": 0, "positive_culture": False})
    )


def point_prevalence_survey(
    spark: SparkSession,
    warehouse: str,
    first: date = date(2024, 1, 1),
    last: date = date(2026, 8, 1),
    hour: int = 8,
) -> DataFrame:
    """Survey inpatients at ``hour`` on day 1 of each month, from the month of ``first`` through that of ``last``."""
    months = range(12 * first.year + first.month - 1, 12 * last.year + last.month)
    if not months:
        raise ValueError("The last month is before the first")
    return survey_inpatients(
        spark,
        warehouse,
        [datetime(month // 12, month % 12 + 1, 1, hour) for month in months],
    )


def suspected_infection_cohort(
    spark: SparkSession, warehouse: str, hours_before: int = 24, hours_after: int = 72
) -> DataFrame:
    """Find episodes with an antibacterial dose within a time window around a culture, and compute the onset date.

    The onset is the earlier event of the episode's first culture-dose pair. Only the earliest dose in a culture's
    window can form that pair, which avoids a many-to-many join between cultures and doses.
    """
    source = Warehouse(spark, warehouse)
    keys = list(EPISODE_KEYS)
    cultures = source.table("micro").groupBy(
        *keys, col("extrac_date").alias("culture_date")
    )
    cultures = cultures.agg(bool_or(is_marked("positive")).alias("culture_positive"))
    doses = source.table("administrations").filter(
        starts_with_any("atc_ref", ANTIBACTERIALS) & ~is_marked("given")
    )
    pairs = aggregate_windows(
        cultures.withColumn(
            "since", col("culture_date") - timedelta(hours=hours_before)
        ),
        doses.select(*keys, col("administration_date").alias("dose_date"), "atc_ref"),
        keys,
        "since",
        timedelta(hours=hours_before + hours_after),
        "dose_date",
        {"dose": Measure(F.min, struct("dose_date", "atc_ref"))},
        closed=True,
    )
    onset = least("culture_date", "dose.dose_date").alias("onset_date")
    pair = struct(
        onset, "culture_date", "dose.dose_date", "dose.atc_ref", "culture_positive"
    )
    first_pairs = (
        pairs.groupBy(keys)
        .agg(F.min(pair).alias("pair"))
        .join(source.table("episodes"), keys)
    )
    is_hospital_onset = (
        col("pair.onset_date") > col("start_date") + COMMUNITY_ONSET
    ).eqNullSafe(True)
    return first_pairs.select(
        "episode_ref",
        "patient_ref",
        "pair.*",
        is_hospital_onset.alias("hospital_onset"),
    )
