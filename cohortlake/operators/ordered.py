"""Skew-resistant window operations over each key's time-ordered rows.

A window partitioned by patient sends all rows of a monitored or placeholder patient to one task. These operators
partition by key and hourly bucket instead, which distributes even a burst of a few days. Only one summary row per
bucket is then sorted per key, and the date range limits those to about half a million. The operators repartition
explicitly, because Spark would otherwise skip the shuffle for input that is already partitioned by key alone.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    lag,
    lit,
    struct,
    when,
    zeroifnull,
)

from cohortlake.functions.predicates import present
from cohortlake.functions.times import hour_bucket
from cohortlake.operators.rows import nulls_last_sort_fields, union_by_name


class Measure(NamedTuple):
    """A value and its aggregate function, which must also merge partial results: ``F.sum``, ``F.min`` or ``F.max``."""

    aggregate: Callable[[Column | str], Column]
    value: Column


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before: Mapping[str, Measure] | None = None,
    after: Mapping[str, Measure] | None = None,
    slices: Column | None = None,
) -> DataFrame:
    """Add aggregates over all preceding (``before``) or all following (``after``) rows of the same key.

    ``order_by`` must start with a time column. Aggregates exclude the current row and are null when the
    window frame is empty.

    ``slices`` overrides the hourly bucket and affects only performance. It must be non-decreasing over time within
    a key. A key whose buckets are all null is processed in one task and needs no summary rows.
    """
    before, after = before or {}, after or {}
    slices = hour_bucket(order_by[0]) if slices is None else slices
    measures = {**before, **after}

    def apply_windows(
        input_df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        aggregates = {}
        for direction, side_measures in ((asc, before), (desc, after)):
            window = Window.partitionBy(*partition_cols).orderBy(
                desc("_carried"), *map(direction, order_cols)
            )
            preceding = window.rowsBetween(Window.unboundedPreceding, -1)
            aggregates |= {
                name: measure.aggregate(name).over(preceding)
                for name, measure in side_measures.items()
            }
        return input_df.withColumns(aggregates)

    values = {name: measure.value for name, measure in measures.items()}
    bucketed = df.withColumns({**values, "_slice": slices, "_carried": lit(False)})
    bucket_totals = (
        bucketed.filter(present("_slice"))
        .groupBy(*keys, "_slice")
        .agg(
            *(measure.aggregate(name).alias(name) for name, measure in measures.items())
        )
    )
    # Prepend a summary row to each bucket, holding the aggregates of all earlier and all later buckets.
    summary_rows = apply_windows(
        bucket_totals.withColumn("_carried", lit(True)), keys, ["_slice"]
    )
    bucket_keys = [*keys, "_slice"]
    result = apply_windows(
        union_by_name([bucketed, summary_rows]).repartition(*bucket_keys),
        bucket_keys,
        order_by,
    )
    return result.filter(~col("_carried")).drop("_slice", "_carried")


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time_col: str,
    simultaneous: Literal["previous", "following"] = "following",
) -> DataFrame:
    """Add the ``previous`` and ``following`` event with the same key to each row, or null if there is none.

    Both are structs of the event's non-key columns. Ties on event time resolve to the smallest event by those
    columns. ``simultaneous`` sets which side an event at exactly the row's time is assigned to.
    Rows and events are merged in time order, so the cost is linear in the number of rows and events per key.
    """
    payload_cols = [
        name for name in events.columns if name not in (*keys, event_time_col)
    ]
    unique_events = (
        events.filter(present(*keys, event_time_col))
        .groupBy(*keys, col(event_time_col).alias(time_col))
        .agg(F.min(struct(event_time_col, *payload_cols)).alias("_event"))
        .withColumn("_turn", lit({"previous": -1, "following": 1}[simultaneous]))
    )
    lookup_keys = (
        df.select(*keys, time_col)
        .filter(present(*keys, time_col))
        .distinct()
        .withColumn("_turn", lit(0))
    )
    merged = with_running_aggregates(
        union_by_name([lookup_keys, unique_events]),
        keys,
        [time_col, "_turn"],
        before={"previous": Measure(F.max, col("_event"))},
        after={"following": Measure(F.min, col("_event"))},
    )
    return df.join(
        merged.filter(col("_turn") == 0).drop("_turn", "_event"),
        [*keys, time_col],
        "left",
    )


def assign_run_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    continues_run: Callable[[Column, Column], Column],
    output_col: str,
    ties_share_number: bool = False,
) -> DataFrame:
    """Number each key's runs of consecutive rows (gaps and islands) from 1, in ``output_col``.

    ``order_by`` must start with a time column; nulls sort last. A row starts a new run unless
    ``continues_run(previous, current)`` is true for the two rows as structs. The run number is the cumulative count
    of run starts; with ``ties_share_number`` it includes those of all rows with the same timestamp.

    Rows with a null key or time are dropped. Duplicate rows are collapsed, with their count in ``copies``.
    """
    time_col = order_by[0]
    deduplicated = (
        df.filter(present(*keys, time_col))
        .groupBy(*df.columns)
        .agg(count("*").alias("copies"))
    )
    sort_key = struct(*nulls_last_sort_fields(order_by))
    value_cols = [column for column in deduplicated.columns if column not in keys]
    packed = deduplicated.select(
        *keys,
        hour_bucket(time_col).alias("_slice"),
        struct(sort_key.alias("_position"), *value_cols).alias("_row")
    ).repartition(*keys, "_slice")

    def continuation_flag(previous: Column, current: Column) -> Column:
        return when(
            previous.isNotNull() & continues_run(previous, current), 1
        ).otherwise(0)

    # Assume that the first row of each bucket starts a run.
    row = col("_row")
    bucket_window = Window.partitionBy(*keys, "_slice")
    continuations = continuation_flag(
        lag(row).over(bucket_window.orderBy(row)), row
    ) + (row.copies - 1) * continuation_flag(row, row)
    flagged = packed.withColumn("_openings", row.copies - continuations)

    # Offset each bucket by the run starts in earlier buckets, minus the bucket boundaries so far that continue a run.
    bucket_stats = flagged.groupBy(*keys, "_slice").agg(
        F.min(row).alias("first"),
        F.max(row).alias("last"),
        F.sum("_openings").alias("openings"),
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    bucket_stats = bucket_stats.withColumn(
        "real",
        col("openings") - continuation_flag(lag("last").over(key_window), col("first")),
    )
    offsets = bucket_stats.select(
        *keys,
        "_slice",
        (F.sum("real").over(key_window) - col("openings")).alias("_offset")
    )

    local_run_number = F.sum("_openings").over(
        bucket_window.orderBy(row[time_col] if ties_share_number else row)
    )
    return (
        flagged.withColumn("_number", local_run_number)
        .join(offsets.filter(col("_offset") != 0), [*keys, "_slice"], "left")
        .select(
            *keys, "_row.*", (col("_number") + zeroifnull("_offset")).alias(output_col)
        )
        .drop("_position")
    )


def dense_rank_timestamps(
    df: DataFrame, keys: Sequence[str], time_col: str, rank_col: str, previous_col: str
) -> DataFrame:
    """Add the dense rank of each key's timestamps as ``rank_col`` and the prior distinct one as ``previous_col``.

    Rows with a null key or time are dropped. The remaining rows are scanned and shuffled once.
    """
    bucket_keys = [*keys, "_slice"]
    row = col("_row")
    packed = df.filter(present(*keys, time_col)).select(
        *keys,
        hour_bucket(time_col).alias("_slice"),
        struct(time_col, *df.drop(*keys, time_col).columns).alias("_row")
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(row[time_col])
    ranked = packed.repartition(*bucket_keys).withColumns(
        {
            "_rank": dense_rank().over(bucket_window),
            "_before": lag(row[time_col]).over(bucket_window),
        }
    )

    # Aggregate the whole last row so that both branches need the same columns and Spark reuses the exchange.
    bucket_stats = ranked.groupBy(*bucket_keys).agg(
        F.max("_rank").alias("moments"), F.max(row).alias("last")
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    offset = F.sum("moments").over(key_window) - col("moments")
    previous_bucket_time = lag(col("last")[time_col]).over(key_window)
    previous_time = F.max(when(col("_before") < row[time_col], col("_before"))).over(
        bucket_window
    )
    return (
        ranked.withColumn("_before", previous_time)
        .join(
            bucket_stats.select(
                *bucket_keys,
                offset.alias("_offset"),
                previous_bucket_time.alias("_carried")
            ),
            bucket_keys,
        )
        .withColumns(
            {
                rank_col: col("_rank") + col("_offset"),
                previous_col: coalesce("_before", "_carried"),
            }
        )
        .select(*keys, "_row.*", rank_col, previous_col)
    )
