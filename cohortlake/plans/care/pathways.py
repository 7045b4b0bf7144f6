"""Link a patient's episodes. No foreign key relates them, so they are matched by patient and time only."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    count,
    datediff,
    explode,
    struct,
    when,
)

from cohortlake.functions.predicates import present
from cohortlake.functions.times import elapsed_units
from cohortlake.operators.components import connected_components
from cohortlake.operators.ordered import asof_join
from cohortlake.sources.files import materialize
from cohortlake.sources.warehouse import Warehouse
from cohortlake.vocabulary import (
    ADMISSION_TYPES,
    BED_OCCUPYING_TYPES,
    EMERGENCY,
    INPATIENT_TYPES,
)

TRANSFER_HOURS = 6


def _read_episodes(source: Warehouse, *episode_types: str) -> DataFrame:
    return source.table("episodes").filter(col("episode_type_ref").isin(*episode_types))


def _neighbours_within_hours(
    hours: float, time_col: str, event_time_col: str
) -> Column:
    """Return an as-of join's ``previous`` and ``following`` episodes within ``hours``, with their ``distance``."""

    def build_candidate(side: str) -> Column:
        distance = F.abs(col(side)[event_time_col] - col(time_col))
        candidate = struct(
            distance.alias("distance"),
            col(f"{side}.episode_ref"),
            col(side).alias("episode"),
        )
        return when(distance <= timedelta(hours=hours), candidate)

    return array_compact(
        array(build_candidate("previous"), build_candidate("following"))
    )


def emergency_admission_link(
    spark: SparkSession, warehouse: str, hours: float = TRANSFER_HOURS
) -> DataFrame:
    """Link each emergency visit to the patient's admission that starts nearest to its end, within ``hours``.

    Ties are broken by the lowest ``episode_ref``. ``gap_minutes`` is negative if the admission starts before
    the visit ends.
    """
    source = Warehouse(spark, warehouse)
    visits = _read_episodes(source, EMERGENCY).select(
        "episode_ref", "patient_ref", "end_date"
    )
    admissions = _read_episodes(source, *ADMISSION_TYPES).select(
        "patient_ref", "start_date", "episode_ref", "episode_type_ref"
    )
    joined = asof_join(visits, admissions, ["patient_ref"], "end_date", "start_date")
    nearest = array_min(_neighbours_within_hours(hours, "end_date", "start_date"))[
        "episode"
    ]
    return joined.withColumn("admission", nearest).select(
        col("episode_ref").alias("emergency_ref"),
        "patient_ref",
        col("admission.episode_ref").alias("admission_ref"),
        col("admission.episode_type_ref").alias("admission_type"),
        elapsed_units("minute", "end_date", "admission.start_date").alias(
            "gap_minutes"
        ),
    )


def readmissions_30_days(
    spark: SparkSession, warehouse: str, days: int = 30
) -> DataFrame:
    """Join each inpatient discharge to the patient's next admission and flag readmission or death within ``days``."""
    source = Warehouse(spark, warehouse)
    admissions = _read_episodes(source, *INPATIENT_TYPES).filter(
        present("patient_ref", "start_date")
    )
    discharges = admissions.filter(col("end_date") >= col("start_date")).select(
        "episode_ref", "patient_ref", col("end_date").alias("discharge_date")
    )
    admission_starts = admissions.select("patient_ref", "start_date", "episode_ref")
    joined = asof_join(
        discharges,
        admission_starts,
        ["patient_ref"],
        "discharge_date",
        "start_date",
        simultaneous="previous",
    )
    days_to_next = datediff("following.start_date", "discharge_date")
    died = datediff("exitus_date", "discharge_date").between(0, days)
    return joined.join(source.table("exitus"), "patient_ref", "left").select(
        *discharges.columns,
        col("following.episode_ref").alias("next_episode_ref"),
        days_to_next.alias("days_to_next"),
        (days_to_next <= days).eqNullSafe(True).alias("readmitted"),
        died.eqNullSafe(True).alias(f"died_{days}_days"),
    )


def _find_transfer_links(episodes: DataFrame, hours: float) -> DataFrame:
    """Build sparse edges (episode_ref, partner) connecting episodes where one starts within ``hours`` of another's end.

    Each start is linked only to the nearest end on either side, and each end to the nearest starts. Any start
    and end within range of each other are still connected transitively, with at most four edges per episode.
    """
    endpoints = episodes.unpivot(
        ["patient_ref", "episode_ref"], ["start_date", "end_date"], "bound", "time"
    )
    is_start = col("bound") == "start_date"
    lookups = endpoints.select(
        "patient_ref", "time", "episode_ref", (~is_start).alias("is_start")
    )
    candidates = endpoints.select(
        "patient_ref", "time", "episode_ref", is_start.alias("is_start")
    )
    nearest = asof_join(
        lookups, candidates, ["patient_ref", "is_start"], "time", "time"
    )
    neighbour_refs = _neighbours_within_hours(hours, "time", "time")["episode_ref"]
    return nearest.select("episode_ref", explode(neighbour_refs).alias("partner"))


def patient_journeys(
    spark: SparkSession, warehouse: str, hours: float = TRANSFER_HOURS
) -> DataFrame:
    """Group a patient's emergency, inpatient and at-home episodes into journeys, one row per episode.

    Two episodes are linked when one starts within ``hours`` before or after the other's end. ``journey_id`` is
    the journey's lowest ``episode_ref``, and ``journey_end`` is null while any of its episodes is open.
    """
    episodes = _read_episodes(Warehouse(spark, warehouse), *BED_OCCUPYING_TYPES).filter(
        present("patient_ref", "start_date")
    )
    components = connected_components(
        _find_transfer_links(episodes, hours), "episode_ref", "partner"
    )
    members = episodes.join(
        components.withColumnRenamed("node", "episode_ref"), "episode_ref", "left"
    ).select(
        "episode_ref",
        "patient_ref",
        "start_date",
        "end_date",
        coalesce("component", "episode_ref").alias("chain"),
    )
    members = materialize(members, "journey-members")
    journeys = members.groupBy("chain").agg(
        F.min("episode_ref").alias("journey_id"),
        count("*").alias("journey_episodes"),
        F.min("start_date").alias("journey_start"),
        when(count("end_date") == count("*"), F.max("end_date")).alias("journey_end"),
    )
    # Materialize the aggregate first, or Spark's skew join optimization cannot split a very long journey across tasks.
    enriched = members.join(materialize(journeys, "journeys"), "chain")
    return enriched.drop("chain", "start_date", "end_date")
