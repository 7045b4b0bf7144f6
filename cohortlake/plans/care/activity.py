"""Annual activity report per unit."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    make_date,
    when,
)

from cohortlake.functions.predicates import present
from cohortlake.functions.times import (
    SECONDS_PER_UNIT,
    hour_bucket,
    instant,
    midnight,
    seconds_between,
    time_bucket,
)
from cohortlake.operators.intervals import EPOCH
from cohortlake.operators.ordered import Measure, with_running_aggregates
from cohortlake.operators.rows import split_by_skew, union_by_name
from cohortlake.operators.stays import lasting
from cohortlake.plans.warehouse.yearly import YEARS_PER_PASS, store_by_year
from cohortlake.sources.files import new_checkpoint_path
from cohortlake.sources.warehouse import Warehouse

UNIT_YEAR_KEYS = ["report_year", "ou_loc_ref"]


def time_in_beds(moves: DataFrame, year: Column) -> DataFrame:
    """Return the movements of patients in beds, with each interval clipped to ``year`` as ``since`` and ``until``."""
    year_start, year_end = (
        midnight(make_date(year + offset, lit(1), lit(1))) for offset in (0, 1)
    )
    clipped_bounds = {
        "since": greatest("start_date", year_start),
        "until": least("effective_end", year_end),
    }
    return moves.filter(present("patient_ref", "ou_loc_ref", "place_ref")).withColumns(
        clipped_bounds
    )


def _compute_occupancy(intervals: DataFrame) -> DataFrame:
    """Compute patient-days and peak occupancy per unit and year, counting a patient's overlapping time only once."""
    patient_keys = [*UNIT_YEAR_KEYS, "patient_ref"]
    # Pre-aggregation and hourly bucketing only pay off for skewed keys, such as placeholder patients.
    non_skewed, skewed = split_by_skew(
        intervals.select(*patient_keys, "since", "until"), patient_keys
    )
    longest_per_start = skewed.groupBy(*patient_keys, "since").agg(
        F.max("until").alias("until")
    )
    timelines = union_by_name(
        [non_skewed, longest_per_start.withColumn("hour", hour_bucket("since"))]
    )
    max_end = {"reach": Measure(F.max, col("until"))}
    with_max_end = with_running_aggregates(
        timelines, patient_keys, ["since", "until"], before=max_end, slices=col("hour")
    )
    disjoint = with_max_end.withColumn("since", greatest("since", "reach")).filter(
        col("since") < col("until")
    )

    change = col("change")
    endpoints = disjoint.selectExpr(
        *UNIT_YEAR_KEYS, "stack(2, since, 1, until, -1) AS (time, change)"
    )
    net_changes = (
        endpoints.groupBy(*UNIT_YEAR_KEYS, "time")
        .agg(F.sum(change).alias("change"))
        .filter(change != 0)
    )
    running_total = {"present": Measure(F.sum, change)}
    occupancy = with_running_aggregates(
        net_changes,
        UNIT_YEAR_KEYS,
        ["time"],
        before=running_total,
        slices=time_bucket("time"),
    )
    # The total duration equals the sum of the end times minus the sum of the start times.
    total_seconds = F.sum(-change * seconds_between(instant(EPOCH), "time"))
    return occupancy.groupBy(UNIT_YEAR_KEYS).agg(
        (total_seconds.cast("double") / SECONDS_PER_UNIT["day"]).alias("patient_days"),
        F.max("present").alias("peak_patients"),
    )


def annual_unit_activity(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    years: tuple[int, int] = (2005, 2026),
    extract_fn: Callable[[DataFrame, Column], DataFrame] = time_in_beds,
    recompute_years: Sequence[int] = (),
    years_per_pass: int = YEARS_PER_PASS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write and return patient counts, episode counts, patient-days and peak occupancy per unit and year.

    ``extract_fn`` receives the movements, with one row per year they overlap, and that year as a column, so all
    years in a pass share the same scans. Years already written are kept, as in ``yearly_extract``; to resume, pass
    the same ``as_of``. ``carried_over`` counts the patients who were already in the unit at the start of the year.
    """
    source = Warehouse(spark, warehouse)
    moves = lasting(source.table("movements"), as_of)

    def build_report(report_years: Sequence[int]) -> DataFrame:
        start_year = F.year("start_date")
        end_year = F.year("effective_end")
        overlapping_years = F.filter(
            lit(list(report_years)), lambda year: year.between(start_year, end_year)
        )
        intervals = extract_fn(
            moves.withColumn("report_year", explode(overlapping_years)),
            col("report_year"),
        )
        intervals = intervals.filter(col("since") < col("until"))
        counts = intervals.groupBy(UNIT_YEAR_KEYS).agg(
            count_distinct("patient_ref").alias("patients"),
            count_distinct("episode_ref").alias("episodes"),
            count_distinct(
                when(col("start_date") < col("since"), col("patient_ref"))
            ).alias("carried_over"),
        )
        return counts.join(_compute_occupancy(intervals), UNIT_YEAR_KEYS)

    output = output or new_checkpoint_path(spark, "unit-activity")
    return store_by_year(
        source,
        build_report,
        "report_year",
        output,
        years,
        recompute_years,
        years_per_pass,
    )
