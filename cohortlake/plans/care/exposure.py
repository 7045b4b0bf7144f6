"""Contact tracing based on bed occupancy."""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from cohortlake.functions.predicates import present
from cohortlake.operators.intervals import aggregate_windows
from cohortlake.operators.ordered import Measure, with_running_aggregates
from cohortlake.operators.rows import first_per_key, limit_key_broadcast, union_by_name
from cohortlake.sources.files import materialize, staged, new_checkpoint_path
from cohortlake.sources.warehouse import Warehouse
from cohortlake.vocabulary import RESISTANT

log = logging.getLogger(__name__)


def _find_bed_handovers(moves: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return the movements that start within ``max_gap`` after a departure from their bed, or end so before an arrival."""

    def match_events(window_start: Column, event_time_col: str) -> DataFrame:
        events = moves.select("place_ref", col(event_time_col).alias("time"))
        measures = {"seen": Measure(F.max, lit(1))}
        windows = moves.withColumn("since", window_start)
        return aggregate_windows(
            windows,
            events,
            ["place_ref"],
            "since",
            max_gap,
            "time",
            measures,
            closed=True,
        )

    matches = [
        match_events(col("start_date") - max_gap, "end_date"),
        match_events(col("end_date"), "start_date"),
    ]
    return union_by_name(matches).select(*moves.columns).distinct()


def _find_vacated_beds(exposures: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the beds vacated at or after an episode's exposure, each with its minimum ``carrier_ref`` so far."""
    departures = moves.join(
        limit_key_broadcast(exposures.select("episode_ref")), "episode_ref", "left_semi"
    ).select("episode_ref", col("end_date").alias("time"), "place_ref")
    # Exposures have a null place_ref, so they sort before a departure with the same timestamp.
    merged = with_running_aggregates(
        union_by_name([exposures, departures]),
        ["episode_ref"],
        ["time", "place_ref"],
        before={"carrier_ref": Measure(F.min, col("carrier_ref"))},
    )
    return merged.filter(present("place_ref", "carrier_ref")).select(
        "place_ref", "time", "carrier_ref"
    )


def _find_next_occupants(
    vacated_beds: DataFrame, moves: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return the exposures of episodes that enter a bed within ``max_gap`` after it was vacated.

    This includes an episode that returns to its own bed, which is harmless: it was already reached earlier and
    in fewer hops.
    """
    arrivals = moves.select(
        "episode_ref",
        "place_ref",
        "start_date",
        (col("start_date") - max_gap).alias("since"),
    )
    min_carrier = {"carrier_ref": Measure(F.min, col("carrier_ref"))}
    exposed = aggregate_windows(
        arrivals,
        vacated_beds,
        ["place_ref"],
        "since",
        max_gap,
        "time",
        min_carrier,
        closed=True,
        rarer="events",
    )
    return exposed.select("episode_ref", col("start_date").alias("time"), "carrier_ref")


def bed_exposure_reach(
    spark: SparkSession, warehouse: str, hours: int = 24
) -> DataFrame:
    """Trace the episodes exposed, directly or transitively, to beds vacated by carriers of a resistant organism.

    An episode is exposed when it enters a bed up to ``hours`` after a carrier or an exposed episode left it.
    Paths run forward in time, starting at the carrier's first resistant sample. ``hops`` is an episode's shortest
    path length, 0 for carriers, and ``carrier_ref`` is the lowest carrier ID with a path of that length.

    The search is breadth-first over (episode, exposure time), because a longer path can expose an episode earlier
    and so reach more episodes. A later exposure cannot, so it is pruned. The search ends when the frontier is empty.
    """
    source = Warehouse(spark, warehouse)
    in_bed = present("episode_ref", "place_ref") & (col("end_date") > col("start_date"))
    moves = (
        source.table("movements")
        .filter(in_bed)
        .select("episode_ref", "place_ref", "start_date", "end_date")
    )
    max_gap = timedelta(hours=hours)
    with staged(spark, moves.distinct()) as distinct_moves:
        moves = materialize(
            _find_bed_handovers(distinct_moves, max_gap), "bed-handovers"
        )
    carriers = (
        source.table("antibiograms")
        .filter(
            (col("sensitivity") == RESISTANT) & present("episode_ref", "extrac_date")
        )
        .groupBy("episode_ref")
        .agg(
            F.min("extrac_date").alias("time"), col("episode_ref").alias("carrier_ref")
        )
    )

    # Checkpoint every hop to shared storage to truncate the lineage and limit recomputation after executor loss.
    checkpoint_dir = new_checkpoint_path(spark, "exposures")
    reader = spark.read.schema(carriers.schema)

    def checkpoint_hop(exposures: DataFrame, hops: int) -> DataFrame:
        exposures.write.parquet(f"{checkpoint_dir}/hops={hops}")
        return reader.parquet(f"{checkpoint_dir}/hops={hops}")

    hops, frontier = 0, checkpoint_hop(carriers, hops=0)
    while not frontier.isEmpty():
        hops += 1
        with staged(spark, _find_vacated_beds(frontier, moves)) as vacated_beds:
            earliest = (
                reader.parquet(checkpoint_dir)
                .groupBy("episode_ref")
                .agg(F.min("time").alias("earliest"))
            )
            # Use a sort-merge join: a broadcast would collect all visited episodes again on every hop.
            exposed = _find_next_occupants(vacated_beds, moves, max_gap).join(
                earliest.hint("merge"), "episode_ref", "left"
            )
            new_exposures = exposed.filter(
                isnull("earliest") | (col("time") < col("earliest"))
            )
            frontier = checkpoint_hop(new_exposures.drop("earliest"), hops)
    log.info("Hop %d found no new exposure", hops)
    shortest_paths = first_per_key(
        reader.parquet(checkpoint_dir), ["episode_ref"], ["hops", "carrier_ref"]
    )
    return shortest_paths.select("episode_ref", col("hops").cast("int"), "carrier_ref")
