"""Incremental upserts into a table of current lab results, where corrections overwrite earlier values."""

import logging
from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc_nulls_last,
    lit,
    when,
    xxhash64,
)

from cohortlake.functions.predicates import present
from cohortlake.functions.times import instant
from cohortlake.operators.rows import first_per_key, nulls_last_sort_fields
from cohortlake.sources.files import new_checkpoint_path
from cohortlake.sources.tables import (
    PartitionedTable,
    Partitioning,
    read_table,
    save_with_quarantine,
)
from cohortlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LAB_KEY_COLUMNS = ("patient_ref", "extrac_date", "lab_sap_ref")
LAB_COLUMNS = (
    *LAB_KEY_COLUMNS,
    "episode_ref",
    "result_num",
    "result_txt",
    "units",
    "load_date",
)
# Deduplication keeps the greatest row in this order. It covers every non-key column, so load order is irrelevant.
PRECEDENCE_COLUMNS = ("load_date", "result_num", "result_txt", "units", "episode_ref")


def _content_checksum() -> Column:
    """Return an aggregate checksum of all values in a load, independent of row order."""
    row_hash = xxhash64(*nulls_last_sort_fields(LAB_COLUMNS))
    return concat_ws("-", count("*"), F.sum(row_hash.cast("decimal(38,0)")))


def merge_load(
    labs: DataFrame,
    output: str,
    load_name: str,
    checksum: str | None = None,
    period: str = "month",
) -> bool:
    """Upsert one load into ``output/current``; return False if it was already merged.

    A load is identified by ``load_name`` and ``checksum``, which is computed if omitted. It is first staged in
    ``output/loads/<load_name>``, and rows with a missing key are quarantined. Only the affected ``extrac_date``
    partitions are rewritten, and they are committed atomically with the load's completion record.
    """
    load = labs.select(*LAB_COLUMNS)
    checksum = checksum or load.agg(_content_checksum()).first()[0]
    partitioning = Partitioning.by_period("extrac_date", period)
    table = PartitionedTable(
        labs.sparkSession, f"{output}/current", load.schema, partitioning
    )
    finished_loads = table.notes.get("finished_loads", {})
    if finished_loads.get(load_name) == checksum:
        return False
    valid_rows, rejected_rows = save_with_quarantine(
        load, f"{output}/loads/{load_name}", accept=present(*LAB_KEY_COLUMNS)
    )

    def upsert(existing_rows: DataFrame) -> DataFrame:
        return first_per_key(
            existing_rows.unionByName(valid_rows),
            LAB_KEY_COLUMNS,
            list(map(desc_nulls_last, PRECEDENCE_COLUMNS)),
        )

    table.merge(
        valid_rows, upsert, finished_loads=finished_loads | {load_name: checksum}
    )
    log.info(
        "Merged load %s; %d rows are in quarantine", load_name, rejected_rows.count()
    )
    return True


def _load_name_and_filter(
    start: datetime | None, end: datetime | None
) -> tuple[str, Column]:
    """Return the name and row filter of the load between two cutoffs."""
    name = "-".join(
        f"{cutoff:%Y%m%dT%H%M%S}" if cutoff else "open" for cutoff in (start, end)
    )
    load_date = col("load_date")
    before_end = load_date < instant(end) if end else lit(True)
    return name, (
        before_end & (load_date >= instant(start))
        if start
        else before_end | load_date.isNull()
    )


def labs_incremental_merge(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    cutoffs: Sequence[datetime] = (datetime(2024, 1, 1), datetime(2025, 1, 1)),
    period: str = "year",
) -> DataFrame:
    """Incrementally merge each load into the table of current lab results and return the table.

    ``cutoffs`` split the source rows into loads by ``load_date``; rows with a null date go into the first load.
    A rerun merges only unfinished or changed loads. ``period`` (year, month or day) sets the partition
    granularity and should roughly match the time span of a load.
    """
    labs = Warehouse(spark, warehouse).table("labs")
    output = output or new_checkpoint_path(spark, "current-labs")
    load_filters = dict(
        _load_name_and_filter(start, end)
        for start, end in pairwise([None, *sorted(cutoffs), None])
    )
    load_name_expr = coalesce(
        *(when(predicate, name) for name, predicate in load_filters.items())
    )
    checksums = dict(labs.groupBy(load_name_expr).agg(_content_checksum()).collect())
    for name, predicate in load_filters.items():
        merge_load(
            labs.filter(predicate), output, name, checksums.get(name, "0"), period
        )
    return read_table(spark, f"{output}/current")
