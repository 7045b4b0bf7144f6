"""Case-control matching.

Within a stratum, cases with the same anchor date are interchangeable, as are candidates with the same birth and death
dates. Matching therefore runs on per-date counts, whose size is bounded by the date range rather than the number of
patients. Spark then joins individual cases to controls by row number within those groups.
"""

import heapq
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, struct, year
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlake.functions.predicates import present
from cohortlake.operators.cohorts import ANCHOR_COLUMN, deduplicate_roster
from cohortlake.operators.rows import assign_row_numbers
from cohortlake.sources.files import materialize
from cohortlake.sources.rosters import Cohort, load_roster
from cohortlake.sources.warehouse import Warehouse

STRATUM_KEYS = ["sex", "birth_year"]
KNOWN_SEXES = (1, 2, 3)
MATCHES_PER_ALLOCATION = 10_000


def _allocate_candidates(slots: DataFrame, candidates: DataFrame) -> DataFrame:
    """Allocate ranges of candidates to ranges of control slots.

    Each row assigns ``n`` candidates from a ``pool``, starting at offset ``first_person``, to ``n`` slots in the
    slot group ``need``, starting at offset ``first_slot``.
    """
    schema = StructType([slots.schema["need"], candidates.schema["pool"]])
    schema = (
        schema.add("first_slot", "long").add("first_person", "long").add("n", "long")
    )
    arrow_schema = to_arrow_schema(schema)

    def allocate_stratum(stratum_slots: pa.Table, stratum_pools: pa.Table) -> pa.Table:
        """Allocate greedily by slot number, then anchor date, using the eligible pool with the earliest death date."""
        pools = sorted(
            stratum_pools.to_pylist(), key=lambda row: tuple(row["pool"].values())
        )
        used_counts = [0] * len(pools)
        allocations = []
        current_slot = None
        for slot_group in sorted(
            stratum_slots.to_pylist(), key=lambda row: tuple(row["need"].values())
        ):
            slot_key, filled_count = slot_group["need"], 0
            if slot_key["slot"] != current_slot:
                current_slot = slot_key["slot"]
                next_pool_index = 0
                pool_heap = []
            while (
                next_pool_index < len(pools)
                and pools[next_pool_index]["pool"]["birth_date"]
                <= slot_key[ANCHOR_COLUMN]
            ):
                heapq.heappush(
                    pool_heap,
                    (pools[next_pool_index]["pool"]["death"], next_pool_index),
                )
                next_pool_index += 1
            while pool_heap and filled_count < slot_group["count"]:
                death_date, pool_index = pool_heap[0]
                n = min(
                    slot_group["count"] - filled_count,
                    pools[pool_index]["count"] - used_counts[pool_index],
                    MATCHES_PER_ALLOCATION,
                )
                if n and death_date > slot_key[ANCHOR_COLUMN]:
                    allocations.append(
                        dict(
                            zip(
                                schema.names,
                                (
                                    slot_key,
                                    pools[pool_index]["pool"],
                                    filled_count,
                                    used_counts[pool_index],
                                    n,
                                ),
                            )
                        )
                    )
                    filled_count, used_counts[pool_index] = (
                        filled_count + n,
                        used_counts[pool_index] + n,
                    )
                else:
                    heapq.heappop(pool_heap)
        return pa.Table.from_pylist(allocations, arrow_schema)

    slot_counts = slots.groupBy(*STRATUM_KEYS, "need").count()
    pool_counts = candidates.groupBy(*STRATUM_KEYS, "pool").count()
    return (
        slot_counts.groupBy(STRATUM_KEYS)
        .cogroup(pool_counts.groupBy(STRATUM_KEYS))
        .applyInArrow(allocate_stratum, schema)
    )


def matched_controls(
    spark: SparkSession,
    warehouse: str,
    cohort: Cohort = None,
    label: str = "CRC",
    controls: int = 2,
) -> DataFrame:
    """Match each case to up to ``controls`` controls of the same sex and birth year, alive at its anchor date.

    Controls are drawn without replacement from patients not on the roster. All first slots are filled before any
    second slot, and a slot stays null only if no eligible candidate remains. Ties are broken by a hash of the
    patient ID, so the result does not depend on row order.
    """
    source = Warehouse(spark, warehouse)
    roster = load_roster(source, cohort, "status", ANCHOR_COLUMN)
    demographics = source.table("demographics").withColumns(
        {"nhc": col("patient_ref"), "birth_year": year("birth_date")}
    )
    cases = (
        deduplicate_roster(roster)
        .where((col("status") == label) & present(ANCHOR_COLUMN))
        .join(demographics, "nhc", "left")
    )
    slots = cases.select(
        "nhc",
        explode(lit(list(range(1, controls + 1)))).alias("slot"),
        ANCHOR_COLUMN,
        *STRATUM_KEYS,
    )
    slots = materialize(
        slots.withColumn("need", struct(*STRATUM_KEYS, "slot", ANCHOR_COLUMN)),
        "control-slots",
    )

    eligible_patients = demographics.where(
        col("sex").isin(*KNOWN_SEXES) & present("birth_date")
    ).join(roster, "nhc", "left_anti")
    pool_key = struct(
        "sex", "birth_date", coalesce("exitus_date", lit(date.max)).alias("death")
    )
    candidates = materialize(
        eligible_patients.select("patient_ref", *STRATUM_KEYS, pool_key.alias("pool")),
        "control-candidates",
    )

    offset = explode(sequence(lit(0), col("n") - 1))
    matches = (
        _allocate_candidates(slots, candidates)
        .repartition("need", "first_slot")
        .withColumn("step", offset)
    )
    matches = matches.selectExpr(
        "need",
        "first_slot + step AS slot_no",
        "pool",
        "first_person + step AS person_no",
    )
    selected_controls = matches.join(
        assign_row_numbers(candidates, "pool", ["patient_ref"], "person_no"),
        ["pool", "person_no"],
    )
    assignments = assign_row_numbers(slots, "need", ["nhc"], "slot_no").join(
        selected_controls.drop(*STRATUM_KEYS), ["need", "slot_no"], "left"
    )
    return assignments.select(
        "nhc",
        "slot",
        ANCHOR_COLUMN,
        *STRATUM_KEYS,
        col("patient_ref").alias("control_ref"),
    )
