"""Range joins and aggregations between time intervals and point-in-time events.

A join on the patient key with a range condition compares all of a patient's intervals with all of their
events in a single task. These operators add a time bucket (``_slice``) to the join key, and avoid generating
the matching pairs when they would only be counted or ranked.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    min_by,
    octet_length,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cohortlake.functions import ColumnOrName
from cohortlake.functions.predicates import present
from cohortlake.functions.times import (
    TIME_BUCKET_DAYS,
    BUCKETED_DATE_RANGE,
    instant,
    midnight,
    seconds_between,
    time_bucket,
)
from cohortlake.operators.ordered import Measure, with_running_aggregates
from cohortlake.operators.rows import (
    find_skewed_keys,
    nulls_last_sort_fields,
    limit_key_broadcast,
    split_by_skew,
    union_by_name,
)

EPOCH = date(1970, 1, 1)
BROADCAST_BYTES = 64 * 2**20
# Keys with at most this many intervals are swept unbucketed, as bucket 0: comparing an event with all of them is cheap.
UNSLICED_INTERVALS = 256
# Those keys are bucketed only to spread their events across tasks, and longer buckets replicate fewer intervals.
LONG_BUCKET_DAYS = 4 * TIME_BUCKET_DAYS


class Span(NamedTuple):
    """The start and end columns of an interval. The start is inclusive; the end is inclusive only if ``closed``."""

    start: str
    end: str
    closed: bool = False

    def lasts_until(self, time_col: str) -> Column:
        return (
            col(time_col) <= col(self.end)
            if self.closed
            else col(time_col) < col(self.end)
        )

    def holds(self, time_col: str) -> Column:
        return (col(time_col) >= col(self.start)) & self.lasts_until(time_col)


def _explode_time_buckets(
    intervals: DataFrame, span: Span, bucket_days: int = TIME_BUCKET_DAYS
) -> DataFrame:
    """Explode each non-empty interval into one row per time bucket it touches."""
    buckets = sequence(
        time_bucket(span.start, bucket_days), time_bucket(span.end, bucket_days)
    )
    return intervals.filter(span.holds(span.start)).withColumn(
        "_slice", explode(buckets)
    )


def _prepare_join_sides(
    intervals: DataFrame, events: DataFrame, span: Span, time_col: str, slice_days: int
) -> tuple[DataFrame, DataFrame]:
    """Add time buckets to both join sides, running one job to collect statistics on the intervals.

    Their overall bounds become a filter that is pushed down to the events scan. Their exploded size decides whether
    they may be broadcast, because Spark estimates size from the source files and ignores the growth from exploding.
    """
    bucketed_intervals = _explode_time_buckets(intervals, span, slice_days)
    string_bytes = (
        zeroifnull(octet_length(name))
        for name, dtype in bucketed_intervals.dtypes
        if dtype == "string"
    )
    row_bytes = sum(string_bytes, lit(8 * len(bucketed_intervals.columns)))
    total_bytes, *bounds = bucketed_intervals.agg(
        zeroifnull(F.sum(row_bytes)),
        F.min(span.start).cast("string"),
        F.max(span.end).cast("string"),
    ).first()
    events_in_range = events.filter(
        col(time_col).between(*(lit(bound).cast("timestamp_ntz") for bound in bounds))
    )
    bucketed_events = events_in_range.withColumn(
        "_slice", time_bucket(time_col, slice_days)
    )
    return (
        bucketed_intervals
        if total_bytes <= BROADCAST_BYTES
        else bucketed_intervals.hint("merge")
    ), bucketed_events


def _prefilter_by_key_hash(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose ``keys`` occur in ``other_df``, plus rare false positives from hash collisions.

    Joining on a hash keeps ``other_df`` narrow and does not leave the result partitioned by ``keys``, so a
    downstream ``groupBy`` still does partial aggregation before its shuffle.
    """
    key_hashes = other_df.select(xxhash64(*keys).alias("_used"))
    return df.join(key_hashes, xxhash64(*keys) == col("_used"), "left_semi")


def filter_near_intervals(
    events: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    span: Span,
    time_col: str,
    slice_days: int = TIME_BUCKET_DAYS,
) -> DataFrame:
    """Drop events that are far from every interval of their key, as a prefilter for more expensive exact matching."""
    bucketed_intervals, bucketed_events = _prepare_join_sides(
        intervals.select(*keys, span.start, span.end),
        events,
        span,
        time_col,
        slice_days,
    )
    return _prefilter_by_key_hash(
        bucketed_events.filter(present(*keys)), bucketed_intervals, [*keys, "_slice"]
    ).drop("_slice")


def interval_join(
    intervals: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    span: Span,
    time_col: str,
    slice_days: int = TIME_BUCKET_DAYS,
) -> DataFrame:
    """Join each interval to the events with the same key that fall within it, returning one row per pair.

    ``slice_days`` is the bucket width and only affects performance; a typical interval's length works best.
    """
    bucketed_intervals, bucketed_events = _prepare_join_sides(
        intervals, events, span, time_col, slice_days
    )
    return (
        bucketed_intervals.join(bucketed_events, [*keys, "_slice"])
        .filter(span.holds(time_col))
        .drop("_slice")
    )


def interval_semi_join(
    intervals: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    span: Span,
    time_col: str,
) -> DataFrame:
    """Return the distinct intervals that contain an event with the same key. The semi join stops at the first match."""
    event_times = events.select(
        *keys, col(time_col).alias("_time"), time_bucket(time_col).alias("_slice")
    )
    key_conditions = [
        col(f"span.{key}") == col(f"event.{key}") for key in (*keys, "_slice")
    ]
    bucketed_intervals = _explode_time_buckets(intervals, span).alias("span")
    matched = bucketed_intervals.join(
        event_times.alias("event"), [*key_conditions, span.holds("_time")], "left_semi"
    )
    return matched.drop("_slice").distinct()


def _build_interval_pieces(
    intervals: DataFrame, keys: Sequence[str], span: Span, rank: Column
) -> DataFrame:
    """Split intervals by key and bucket into pieces from ``_from`` to ``_until``, with a ``_weight`` and ``_best`` rank.

    Only skewed keys are bucketed. Bounds outside a bucket are irrelevant within it, so intervals that span the
    bucket, like duplicates, are collapsed into the best-ranked one and counted in ``_weight``.
    """

    def normalise_bound(bound_col: str, sentinel: date) -> Column:
        return coalesce(
            when(col("_slice").isin(0, time_bucket(bound_col)), col(bound_col)),
            instant(sentinel),
        )

    partition_cols = [*keys, "_slice"]
    bounds = normalise_bound(span.start, date.min).alias("_from"), normalise_bound(
        span.end, date.max
    ).alias("_until")
    non_skewed, skewed = split_by_skew(intervals, keys, UNSLICED_INTERVALS)
    unbucketed = non_skewed.withColumns({"_slice": lit(0), "_weight": lit(1)})
    best_values = (
        min_by(f"`{name}`", rank).alias(name) for name in intervals.drop(*keys).columns
    )
    collapsed = (
        _explode_time_buckets(skewed, span)
        .groupBy(*partition_cols, *bounds)
        .agg(count("*").alias("_weight"), *best_values)
    )
    # Set the partition count explicitly: pieces compress so well that AQE would coalesce too many into one task.
    num_partitions = int(
        intervals.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    pieces = union_by_name([unbucketed, collapsed.drop("_from", "_until")]).repartition(
        num_partitions, *partition_cols
    )
    return pieces.select(*partition_cols, *bounds, rank.alias("_best"), "_weight")


def _build_disjoint_segments(
    pieces: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Split overlapping pieces into disjoint segments ``_at`` to ``_next``, with ``n_covering`` and the ``_best`` rank.

    A sweep line tracks, at each endpoint, how many pieces are open and which one started last. That piece wins the
    segment unless it has already ended, nested inside a longer one. In that case a new ``_stretch`` begins and the
    start rows of the open pieces are replicated into it, so within a stretch the latest start always wins. Every
    window is partitioned by at least ``partition_cols``, so input already partitioned by them is not reshuffled.
    """

    def build_endpoint(time_col: str, delta: Column, rank: Column) -> Column:
        return struct(
            col(time_col).alias("_at"), delta.alias("_change"), rank.alias("_best")
        )

    start = build_endpoint("_from", col("_weight"), col("_best"))
    end = build_endpoint("_until", -col("_weight"), lit(None))
    is_start = col("_change") > 0
    is_segment = (col("n_covering") > 0) & (col("_next") > col("_at"))
    time_window = Window.partitionBy(*partition_cols).orderBy("_at")
    n_covering = F.sum("_change").over(time_window)
    latest_has_ended = min_by("_until", "_best").over(time_window) <= col("_at")
    endpoints = pieces.select(
        *partition_cols, "_until", inline(array(start, end))
    ).withColumns(
        {
            "n_covering": n_covering,
            "_nested": latest_has_ended & (n_covering > 0),
            "_next": lead("_at").over(time_window),
        }
    )
    numbered = endpoints.withColumn(
        "_own", count_if(is_segment & col("_nested")).over(time_window)
    )
    numbered = numbered.filter(is_start | is_segment | (col("_own") > 0))

    # Replicate a start row until its piece ends, or until a better-ranked piece with the same end starts.
    same_end_window = Window.partitionBy(*partition_cols, "_until").orderBy(
        "_at", desc("_best")
    )
    last_stretch = lead(col("_own") - col("_nested").cast("int")).over(same_end_window)
    replicated = (
        numbered.withColumn("_last", greatest("_own", last_stretch))
        .filter(is_start | is_segment)
        .withColumn("_stretch", explode(sequence("_own", "_last")))
    )
    ranked = replicated.withColumn(
        "_best",
        F.min("_best").over(
            Window.partitionBy(*partition_cols, "_stretch").orderBy("_at")
        ),
    )
    segments = ranked.filter(is_segment & (col("_stretch") == col("_own")))
    return segments.select(
        *partition_cols, "_stretch", "_at", "_next", "n_covering", "_best"
    )


def _explode_long_buckets(segments: DataFrame) -> DataFrame:
    """Explode the segments of unbucketed keys (bucket 0) into one row per long bucket they touch."""
    buckets = sequence(
        time_bucket("_at", LONG_BUCKET_DAYS), time_bucket("_next", LONG_BUCKET_DAYS)
    )
    return segments.withColumn(
        "_slice", explode(when(col("_slice") == 0, buckets).otherwise(array("_slice")))
    )


def _fill_timeline_gaps(
    segments: DataFrame, attributes: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Add rows for the gaps around the segments and join ``attributes`` to every row. A null bound means unbounded.

    The segments keep the sweep's sort order until the join, which avoids another sort.
    """

    def build_range(
        start: Column, end: Column, is_covered: bool, condition: Column
    ) -> Column:
        return when(
            condition,
            struct(
                start.alias("_at"),
                end.alias("_next"),
                lit(is_covered).alias("_covered"),
            ),
        )

    start = col("_at")
    end = col("_next")
    time_window = Window.partitionBy(*partition_cols).orderBy("_stretch", "_at")
    with_neighbours = segments.withColumns(
        {
            "_before": lag(start).over(time_window),
            "_after": lead(start).over(time_window),
        }
    )
    ranges = array(
        build_range(lit(None), start, False, isnull("_before")),
        build_range(start, end, True, present("_at")),
        build_range(end, col("_after"), False, ~end.eqNullSafe(col("_after"))),
    )
    value_cols = segments.drop(*partition_cols, "_stretch", "_at", "_next").columns
    values = (when(col("_part._covered"), col(name)).alias(name) for name in value_cols)
    filled = (
        with_neighbours.join(attributes, list(partition_cols), "full")
        .withColumn("_part", explode(ranges))
        .filter(present("_part"))
    )
    return filled.select(
        *partition_cols,
        "_part._at",
        "_part._next",
        *values,
        *attributes.drop(*partition_cols).columns,
    )


def _replicate_skewed_keys(
    df: DataFrame, keys: Sequence[str], skewed_keys: DataFrame
) -> DataFrame:
    """Replicate the rows of ``skewed_keys`` across all time buckets. Other rows are assigned to bucket 0."""
    all_buckets = sequence(*(time_bucket(lit(day)) for day in BUCKETED_DATE_RANGE))
    flagged = df.filter(present(*keys)).join(
        skewed_keys, F.hash(*keys) == col("_crowded"), "left"
    )
    buckets = when(present("_crowded"), all_buckets).otherwise(lit([0]))
    return flagged.withColumn("_slice", explode(buckets)).drop("_crowded")


def with_covering_interval(
    events: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    span: Span,
    time_col: str,
    details: Sequence[str],
    ties: Sequence[ColumnOrName] = (),
    per_key: DataFrame | None = None,
) -> DataFrame:
    """Add to each event the ``details`` columns of the latest-starting interval containing it, and ``n_covering``.

    Equal starts are resolved by the smallest ``ties``, then the smallest ``details``, nulls last. Unmatched events
    are kept with null details. Overlaps are resolved on the interval side alone, so the events are scanned
    and joined only once.

    The columns of ``per_key`` are added as in a left join on the keys, regardless of time. They are joined to the
    interval side, which avoids an extra shuffle of the events.
    """
    if span.closed:
        intervals = intervals.withColumn(span.end, col(span.end) + timedelta.resolution)
        span = Span(*span[:2])
    intervals = intervals.filter(present(*keys) & span.holds(span.start))
    partition_cols = [*keys, "_slice"]
    rank = struct(
        (instant(EPOCH) - col(span.start)).alias("_age"),
        *ties,
        *nulls_last_sort_fields(details),
    )
    segments = _build_disjoint_segments(
        _build_interval_pieces(intervals, keys, span, rank), partition_cols
    )
    segments = segments.select("*", *(f"_best.{name}" for name in details)).drop(
        "_best"
    )
    skewed_keys = find_skewed_keys(intervals, keys, UNSLICED_INTERVALS)
    if per_key is None:
        segments = _explode_long_buckets(segments)
        non_skewed_bucket = time_bucket(time_col, LONG_BUCKET_DAYS)
    else:
        # As in a plain equi-join on the keys, skew on the event side is left to Spark's skew join handling.
        segments = _fill_timeline_gaps(
            segments, _replicate_skewed_keys(per_key, keys, skewed_keys), partition_cols
        )
        details, non_skewed_bucket = [*details, *per_key.drop(*keys).columns], lit(0)

    flagged_events = events.join(skewed_keys, F.hash(*keys) == col("_crowded"), "left")
    bucketed_events = flagged_events.withColumn(
        "_slice",
        when(present("_crowded"), time_bucket(time_col)).otherwise(non_skewed_bucket),
    )
    key_conditions = [
        col(f"event.{key}") == col(f"segment.{key}") for key in partition_cols
    ]
    # An event with a null timestamp matches the gap before the first interval.
    has_started = coalesce(col(time_col) >= col("_at"), isnull("_at"))
    has_ended = col(time_col) >= col("_next")
    in_segment = has_started & ~has_ended.eqNullSafe(True)
    return (
        bucketed_events.alias("event")
        .join(
            segments.hint("merge").alias("segment"),
            [*key_conditions, in_segment],
            "left",
        )
        .select(
            *(
                f"event.{name}"
                for name in (*keys, time_col, *events.drop(*keys, time_col).columns)
            ),
            *(f"segment.{name}" for name in details),
            zeroifnull("n_covering").alias("n_covering"),
        )
    )


def aggregate_windows(
    windows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start_col: str,
    length: timedelta,
    time_col: str,
    measures: Mapping[str, Measure],
    closed: bool = False,
    rarer: Literal["windows", "events"] = "windows",
) -> DataFrame:
    """Aggregate the events in each distinct window of ``length`` from ``start_col``. Empty windows are omitted.

    Time is divided into blocks of that length, so a window is a suffix of one block plus a prefix of the
    next. Running aggregates compute both parts, so each event is read once however many windows contain it
    (van Herk, Pattern Recognition Letters 13, 1992). Only blocks present on the sparser side, named by ``rarer``,
    are sorted. That side is counted first, and its block keys are broadcast only if there are few of them.
    """
    partition_cols = [*keys, "_block"]
    final_aggs = [
        measure.aggregate(name).alias(name) for name, measure in measures.items()
    ]

    def block_index(timestamp_col: str) -> Column:
        return floor(
            floor(seconds_between(instant(EPOCH), timestamp_col))
            / length.total_seconds()
        )

    # On equal timestamps, a window's start sorts before the events; its end sorts after them only if inclusive.
    window_start = struct(
        col(start_col).alias("_time"), lit(True).alias("_opens"), lit(-1).alias("_turn")
    )
    window_end = struct(
        (col(start_col) + length).alias("_time"),
        lit(False).alias("_opens"),
        lit(1 if closed else -1).alias("_turn"),
    )
    endpoints = windows.filter(present(*keys, start_col)).select(
        "*", inline(array(window_start, window_end))
    )
    endpoints = endpoints.withColumn("_block", block_index("_time"))
    block_events = events.filter(present(*keys, time_col)).withColumns(
        {"_time": col(time_col), "_block": block_index(time_col)}
    )
    if rarer == "windows":
        block_events = _prefilter_by_key_hash(
            block_events,
            limit_key_broadcast(endpoints.select(*partition_cols)),
            partition_cols,
        )
    else:
        endpoints = _prefilter_by_key_hash(
            endpoints,
            limit_key_broadcast(block_events.select(*partition_cols)),
            partition_cols,
        )

    timestamp_aggs = (
        block_events.groupBy(*partition_cols, "_time")
        .agg(
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
        .withColumn("_turn", lit(0))
    )
    timeline = union_by_name([endpoints, timestamp_aggs])

    block_window = Window.partitionBy(*partition_cols).rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = block_window.orderBy("_time", "_turn")
    suffix_window = block_window.orderBy(desc("_time"), desc("_turn"))
    running_aggs = {
        name: when(col("_opens"), agg_func(name).over(suffix_window)).otherwise(
            agg_func(name).over(prefix_window)
        )
        for name, (agg_func, _) in measures.items()
    }
    partial_aggs = (
        timeline.withColumns(running_aggs)
        .filter(col("_turn") != 0)
        .dropna("all", subset=list(measures))
    )
    return partial_aggs.groupBy(*windows.columns).agg(*final_aggs)


def flag_overlaps(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Deduplicate positive-length intervals, adding a ``copies`` count and an ``overlaps`` flag.

    Only intervals with the same key are compared. Duplicates count as overlapping; adjacent intervals do not.
    """
    distinct_intervals = (
        intervals.filter(present(*keys) & (col(end_col) > col(start_col)))
        .groupBy(*keys, start_col, end_col)
        .agg(count("*").alias("copies"))
    )
    with_neighbours = with_running_aggregates(
        distinct_intervals,
        keys,
        [start_col, end_col],
        before={"_reach": Measure(F.max, col(end_col))},
        after={"_next": Measure(F.min, col(start_col))},
    )
    overlaps = (
        (col("copies") > 1)
        | (col("_reach") > col(start_col))
        | (col("_next") < col(end_col))
    )
    return with_neighbours.withColumn("overlaps", overlaps.eqNullSafe(True)).drop(
        "_reach", "_next"
    )


def compute_midnight_census(
    intervals: DataFrame,
    group_col: str,
    start_col: str,
    end_col: str,
    count_cols: Mapping[str, str],
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Count distinct values among the intervals that are open at 00:00, per ``group_col`` and ``day``.

    ``count_cols`` maps each output column to the input column it counts; the inputs must share a type. Only days
    from ``first_day`` to ``last_day`` with a non-zero count are returned. Intervals are not exploded into days:
    each emits +1 when it starts contributing and -1 when it stops, and a running sum gives the counts.
    """

    def ceil_to_day(time_col: str) -> Column:
        return date_add(
            col(time_col).cast("date"), (col(time_col) > midnight(time_col)).cast("int")
        )

    day_ranges = intervals.filter(present(start_col, end_col)).withColumns(
        {
            "_from": greatest(ceil_to_day(start_col), lit(first_day)),
            "_until": least(ceil_to_day(end_col), lit(last_day + timedelta(days=1))),
        }
    )
    value_ranges = (
        day_ranges.filter(col("_from") < col("_until"))
        .unpivot(
            [group_col, "_from", "_until"],
            list(count_cols.values()),
            "_column",
            "_value",
        )
        .filter(present("_value"))
        .groupBy(group_col, "_column", "_value", "_from")
        .agg(F.max("_until").alias("_until"))
    )
    # Each value now has at most one range per start day. Trim overlap with earlier ranges to avoid double counting.
    value_window = Window.partitionBy(group_col, "_column", "_value").orderBy("_from")
    max_prior_end = F.max("_until").over(
        value_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    delta = when(col("_edge") == "_from", 1).otherwise(-1)
    daily_deltas = (
        value_ranges.withColumn("_from", greatest("_from", max_prior_end))
        .filter(col("_from") < col("_until"))
        .unpivot([group_col, "_column"], ["_from", "_until"], "_edge", "day")
        .groupBy(group_col, "day")
        .agg(
            *(
                F.sum(when(col("_column") == input_col, delta).otherwise(0)).alias(
                    output_col
                )
                for output_col, input_col in count_cols.items()
            )
        )
    )
    day_window = Window.partitionBy(group_col).orderBy("day")
    running_counts = daily_deltas.withColumns(
        {"_next": lead("day").over(day_window)}
        | {name: F.sum(name).over(day_window) for name in count_cols}
    )
    occupied = running_counts.filter(greatest(lit(0), *count_cols) > 0)
    return occupied.select(
        group_col,
        explode(sequence("day", date_sub("_next", 1))).alias("day"),
        *count_cols,
    )
