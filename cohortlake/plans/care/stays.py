"""Stays, care levels and occupancy derived from bed movements."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    bool_or,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    row_number,
    size,
    when,
    zeroifnull,
)

from cohortlake.clock import now
from cohortlake.functions.predicates import decode, present, yes_no
from cohortlake.functions.times import (
    age_in_years,
    effective_end,
    elapsed_units,
    in_years,
    instant,
    overlaps_years,
)
from cohortlake.operators.intervals import (
    Span,
    interval_semi_join,
    compute_midnight_census,
)
from cohortlake.operators.ordered import assign_run_numbers
from cohortlake.operators.stays import (
    TOLERANCE_MINUTES,
    bed_movements,
    movement_minutes,
    number_stays,
    unit_rank,
)
from cohortlake.sources.warehouse import Warehouse
from cohortlake.vocabulary import EPISODE_KEYS, MONITORED_UNITS

SEX_LABELS = {1: "Male", 2: "Female", 3: "Other"}
STAY_SPAN = Span("admission_date", "effective_discharge_date", closed=True)


def _stay_duration_aggregates() -> list[Column]:
    """Return aggregate expressions for a stay's start, end and duration in whole hours, days and minutes."""
    admitted_at = F.min("start_date")
    discharged_at = F.max("effective_end")
    return [
        admitted_at.alias(STAY_SPAN.start),
        F.max("end_date").alias("discharge_date"),
        discharged_at.alias(STAY_SPAN.end),
        *(
            elapsed_units(unit, admitted_at, discharged_at).alias(f"{unit}s_stay")
            for unit in ("hour", "day", "minute")
        ),
    ]


def _summarise_stays(movements: DataFrame, units: Sequence[str]) -> DataFrame:
    """Aggregate movements to one row per stay, with its start, end, duration and minutes in each unit."""
    minutes_by_unit, unit_ranks = {}, []
    for unit in units:
        in_unit = col("ou_loc_ref") == unit
        minutes = F.sum(when(in_unit, movement_minutes()))
        first_entry = F.min(when(in_unit, col("start_date")))
        minutes_by_unit[f"minutes_{unit.lower()}"] = zeroifnull(minutes)
        unit_ranks.append(
            when(first_entry.isNotNull(), unit_rank(minutes, first_entry, lit(unit)))
        )
    visited_units = array_compact(array(*unit_ranks))
    return movements.groupBy(*EPISODE_KEYS, "stay_id").agg(
        array_min(visited_units)["unit"].alias("ou_loc_ref"),
        *_stay_duration_aggregates(),
        yes_no(F.max("end_date").isNull()).alias("still_admitted"),
        F.sum("copies").alias("num_movements"),
        size(visited_units).cast("bigint").alias("num_units_visited"),
        *(total.alias(name) for name, total in minutes_by_unit.items()),
        yes_no(size(visited_units) > 1).alias("had_transfer"),
    )


def _with_outcomes(stays: DataFrame, demographics: DataFrame) -> DataFrame:
    died_in_stay = col("exitus_date").between(
        col(STAY_SPAN.start).cast("date"), col(STAY_SPAN.end).cast("date")
    )
    return stays.join(demographics, "patient_ref", "left").select(
        *(f"`{name}`" for name in stays.columns),
        F.year(STAY_SPAN.start).alias("year_admission"),
        age_in_years("birth_date", STAY_SPAN.start).alias("age_at_admission"),
        decode("sex", SEX_LABELS, "Not reported").alias("sex"),
        yes_no(died_in_stay).alias("exitus_during_stay"),
        "exitus_date",
    )


def ward_stays(
    spark: SparkSession,
    warehouse: str,
    units: Sequence[str] = MONITORED_UNITS,
    year: int = 2024,
    tolerance_minutes: int = TOLERANCE_MINUTES,
    require_prescription: bool = True,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build the stays in ``units`` for one year, with predominant unit, duration, age and in-stay mortality.

    Only movements in these units that overlap the year are merged: time in another unit splits a stay, and a
    movement that starts after the year does not extend one. ``still_admitted`` means that no movement of the
    stay has ended. Stays in which no prescription starts are excluded unless ``require_prescription`` is False.
    Rows are sorted by admission time.
    """
    source = Warehouse(spark, warehouse)
    movements = (
        bed_movements(source.table("movements"), as_of, units)
        .filter(overlaps_years("start_date", "effective_end", year, year))
        .select(*EPISODE_KEYS, "ou_loc_ref", "start_date", "end_date", "effective_end")
    )
    stays = _summarise_stays(
        number_stays(movements, "stay_id", tolerance_minutes), units
    )
    stays = stays.filter(in_years(STAY_SPAN.start, year, year))
    if require_prescription:
        prescriptions = source.table("prescriptions").filter(
            col("start_drug_date") >= instant(date(year, 1, 1))
        )
        stays = interval_semi_join(
            stays, prescriptions, EPISODE_KEYS, STAY_SPAN, "start_drug_date"
        )
    return _with_outcomes(stays, source.table("demographics")).orderBy(
        STAY_SPAN.start, *EPISODE_KEYS
    )


def _read_movements_with_stay_ids(
    source: Warehouse, tolerance_minutes: int, as_of: datetime | None, *extra_cols: str
) -> DataFrame:
    """Read the bed movements of all units with their ``stay_id`` and any ``extra_cols``."""
    movements = bed_movements(source.table("movements"), as_of)
    movements = movements.select(
        "episode_ref", "ou_loc_ref", "start_date", "effective_end", *extra_cols
    )
    return number_stays(movements, "stay_id", tolerance_minutes)


def assign_stay_ids(
    spark: SparkSession,
    warehouse: str,
    tolerance_minutes: int = TOLERANCE_MINUTES,
    as_of: datetime | None = None,
) -> DataFrame:
    """Assign a ``stay_id`` to each distinct bed movement, so that a stay can be traced to its source rows."""
    movements = _read_movements_with_stay_ids(
        Warehouse(spark, warehouse), tolerance_minutes, as_of, "place_ref", "end_date"
    )
    return movements.select(
        "episode_ref",
        "stay_id",
        "ou_loc_ref",
        "place_ref",
        "start_date",
        "end_date",
        "copies",
    )


def stay_rollup(
    spark: SparkSession,
    warehouse: str,
    tolerance_minutes: int = TOLERANCE_MINUTES,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return one row per hospital stay with its start, end, duration and number of units visited."""
    movements = _read_movements_with_stay_ids(
        Warehouse(spark, warehouse), tolerance_minutes, as_of, "end_date"
    )
    return movements.groupBy("episode_ref", "stay_id").agg(
        *_stay_duration_aggregates(),
        bool_or(isnull("end_date")).alias("has_open_movement"),
        F.sum("copies").alias("num_movements"),
        count_distinct("ou_loc_ref").alias("num_units_visited"),
    )


def unit_time_per_stay(
    spark: SparkSession,
    warehouse: str,
    tolerance_minutes: int = TOLERANCE_MINUTES,
    as_of: datetime | None = None,
) -> DataFrame:
    """Merge bed movements into hospital-wide stays and aggregate each stay's time by unit."""
    movements = _read_movements_with_stay_ids(
        Warehouse(spark, warehouse), tolerance_minutes, as_of
    )
    unit_totals = movements.groupBy("episode_ref", "stay_id", "ou_loc_ref").agg(
        F.sum("copies").alias("n_movements"),
        F.min("start_date").alias("first_entry"),
        F.sum(movement_minutes()).alias("minutes_in_unit"),
    )
    sort_key = unit_rank(col("minutes_in_unit"), col("first_entry"), col("ou_loc_ref"))
    row_num = row_number().over(
        Window.partitionBy("episode_ref", "stay_id").orderBy(sort_key)
    )
    return unit_totals.withColumn("predominant", row_num == 1)


def care_level_runs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Group each episode's consecutive movements at the same care level into runs (ward, ICU, ward is three).

    Gaps and overlaps in time do not split a run. A run's ``end_date`` is null if any of its movements is open.
    """
    level_col = "care_level_type_ref"
    order_cols = ["start_date", "end_date", level_col]
    movements = (
        Warehouse(spark, warehouse)
        .table("movements")
        .select("episode_ref", *order_cols)
    )
    numbered_movements = assign_run_numbers(
        movements,
        ["episode_ref"],
        order_cols,
        lambda prev, curr: prev[level_col].eqNullSafe(curr[level_col]),
        "run_no",
    )
    return numbered_movements.groupBy("episode_ref", "run_no", level_col).agg(
        F.min("start_date").alias("start_date"),
        when(count("end_date") == count("*"), F.max("end_date")).alias("end_date"),
        F.sum("copies").alias("n_movements"),
    )


def daily_unit_census(
    spark: SparkSession,
    warehouse: str,
    first_day: date = date(2005, 1, 1),
    as_of: datetime | None = None,
) -> DataFrame:
    """Count the patients and the occupied beds of each unit at every midnight before ``as_of``."""
    movements = (
        Warehouse(spark, warehouse)
        .table("movements")
        .filter(present("patient_ref", "ou_loc_ref", "place_ref"))
    )
    movements = movements.withColumn("end_date", effective_end("end_date", as_of))
    count_cols = {"patients": "patient_ref", "beds": "place_ref"}
    last_day = (now(as_of) - timedelta.resolution).date()
    census = compute_midnight_census(
        movements,
        "ou_loc_ref",
        "start_date",
        "end_date",
        count_cols,
        first_day,
        last_day,
    )
    return census.withColumnRenamed("day", "census_date")
