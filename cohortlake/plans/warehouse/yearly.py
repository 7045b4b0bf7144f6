"""Multi-year extractions, partitioned by year."""

import hashlib
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    zeroifnull,
)

from cohortlake.functions.predicates import any_of
from cohortlake.functions.times import in_years
from cohortlake.operators.rows import union_by_name
from cohortlake.plans.cohort.ct_extract import abdominal_ct
from cohortlake.session import temporary_settings
from cohortlake.sources.files import qualify_path, new_checkpoint_path
from cohortlake.sources.tables import PartitionedTable, Partitioning
from cohortlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# A function that takes a Warehouse. If it has a ``year`` parameter, it is called once per year.
Extraction = Callable[..., DataFrame]

# SQL gateways silently truncate results at 2,000 rows. Years with at least this many rows are flagged.
GATEWAY_CAP_THRESHOLD = 1_900
YEARS_PER_PASS = 25


def _extract_years(
    source: Warehouse, extraction: Extraction, time: str, years: Sequence[int]
) -> DataFrame:
    """Return the extraction's rows whose ``time`` column falls in ``years``, adding the year as ``extract_year``."""
    if "year" in inspect.signature(extraction).parameters:
        df = union_by_name(
            extraction(source, year=year).filter(in_years(time, year, year))
            for year in years
        )
    else:
        df = extraction(source).filter(
            any_of(in_years(time, year, year) for year in years)
        )
    return df.select(df.columns[0], F.year(time).alias("extract_year"), *df.columns[1:])


def _query_fingerprint(source: Warehouse, df: DataFrame) -> str:
    """Return a hash of a query's warehouse path, schema and logical plan that is stable across sessions."""
    with temporary_settings(
        source.spark, {"spark.sql.debug.maxToStringFields": str(2**31 - 1)}
    ):
        plan = re.sub(
            r"(_\d+)?#\d+", "", df._jdf.queryExecution().analyzed().toString()
        )
    return hashlib.sha256(
        f"{qualify_path(source.spark, source.folder)} {df.dtypes} {plan}".encode()
    ).hexdigest()


def store_by_year(
    source: Warehouse,
    extract_fn: Callable[[Sequence[int]], DataFrame],
    year_column: str,
    output: str,
    years: tuple[int, int],
    redo: Sequence[int] = (),
    years_per_pass: int = YEARS_PER_PASS,
) -> DataFrame:
    """Backfill a table partitioned by ``year_column`` using ``extract_fn``, and return all requested years.

    Existing partitions are kept unless listed in ``redo``. Each batch is committed separately, so an interruption
    loses at most one batch. The table stores a fingerprint of its query, and a different query raises ValueError.
    """
    requested_years = range(years[0], years[1] + 1)
    first_year_df = extract_fn(requested_years[:1])
    table = PartitionedTable(
        source.spark, output, first_year_df.schema, Partitioning("year", year_column)
    )
    fingerprint_year, stored_fingerprint = table.notes.get(
        "made_by", (requested_years[0], None)
    )
    fingerprint = _query_fingerprint(
        source,
        (
            first_year_df
            if fingerprint_year == requested_years[0]
            else extract_fn([fingerprint_year])
        ),
    )
    if stored_fingerprint not in (None, fingerprint):
        raise ValueError(
            f"{output} holds the years of another extraction; give this one an output of its own"
        )

    pending_years = [
        year for year in requested_years if year in redo or year not in table.partitions
    ]
    for offset in range(0, len(pending_years), years_per_pass):
        batch = pending_years[offset : offset + years_per_pass]
        table.replace(batch, extract_fn(batch), made_by=(fingerprint_year, fingerprint))

    stored_df = table.read(requested_years)
    counts = dict.fromkeys(requested_years, 0) | dict(
        stored_df.groupBy(year_column).count().collect()
    )
    log.info("%d rows in %s; per year: %s", sum(counts.values()), table.folder, counts)
    return stored_df


def yearly_extract(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    years: tuple[int, int] = (2006, 2026),
    extraction: Extraction = abdominal_ct,
    time: str = "start_date",
    redo: Sequence[int] = (),
    years_per_pass: int = YEARS_PER_PASS,
) -> DataFrame:
    """Write an extraction to a table partitioned by the year of its ``time`` column, and return the requested years.

    Partitions already in ``output`` are kept unless listed in ``redo``; an output written by a different extraction
    is rejected. The remaining years are written in batches of one scan each, so an interruption loses at most the
    current batch.
    """
    source = Warehouse(spark, warehouse)
    output = output or new_checkpoint_path(spark, "by-year")
    extract_fn = partial(_extract_years, source, extraction, time)
    return store_by_year(
        source, extract_fn, "extract_year", output, years, redo, years_per_pass
    )


def yearly_volume_audit(
    spark: SparkSession,
    warehouse: str,
    years: tuple[int, int] = (2006, 2026),
    extraction: Extraction = abdominal_ct,
    time: str = "start_date",
    threshold: int = GATEWAY_CAP_THRESHOLD,
) -> DataFrame:
    """Count an extraction's rows for each year in a range, flagging years near or over the SQL gateway row limit."""
    df = _extract_years(
        Warehouse(spark, warehouse), extraction, time, range(years[0], years[1] + 1)
    )
    counts = df.groupBy(col("extract_year").alias("year")).count()
    totals = counts.agg(
        map_from_entries(collect_list(struct("year", "count"))).alias("by_year"),
        zeroifnull(F.sum("count")).alias("total_rows"),
    )
    n_rows = zeroifnull(try_element_at("by_year", col("extract_year")))
    return totals.withColumn(
        "extract_year", explode(sequence(*map(lit, years)))
    ).select(
        "extract_year",
        n_rows.alias("n_rows"),
        (n_rows >= threshold).alias("near_cap"),
        "total_rows",
    )
