"""Compare the time-bucketed operators with brute-force results on ties, duplicates, nulls and outlier timestamps."""

import random
from collections import Counter
from datetime import date, datetime, time, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortlake.operators import intervals as ops
from cohortlake.operators.intervals import Span
from cohortlake.operators.ordered import (
    Measure,
    asof_join,
    assign_run_numbers,
    with_running_aggregates,
)
from cohortlake.operators.rows import CROWDED_ROWS
from tests.support import assert_rows_equal, create_df

RNG = random.Random(7)
KEYS = [1, 1, 1, 2, 3, None]


def _random_timestamp() -> datetime | None:
    if RNG.random() < 0.06:
        return RNG.choice([None, datetime(1950, 1, 1), datetime(2100, 1, 1)])
    return datetime(2024, 1, 1) + timedelta(hours=12 * RNG.randrange(90))


def _random_interval() -> tuple:
    start = _random_timestamp()
    return start, (
        start + timedelta(hours=12 * RNG.randint(-1, 6))
        if start and RNG.random() < 0.8
        else _random_timestamp()
    )


EVENTS = [(RNG.choice(KEYS), _random_timestamp(), RNG.randrange(3)) for _ in range(300)]
SPANS = [
    (RNG.choice(KEYS), *_random_interval(), RNG.choice(["a", "b", None]))
    for _ in range(150)
]
SPANS += SPANS[:20]


@pytest.fixture
def events(spark):
    return create_df(spark, "k int, t timestamp_ntz, v int", EVENTS).repartition(3)


@pytest.fixture
def spans(spark):
    return create_df(
        spark, "k int, s timestamp_ntz, e timestamp_ntz, label string", SPANS
    ).repartition(3)


def _span_contains_event(span: tuple, event: tuple, closed: bool) -> bool:
    (key, start, end, *_), (event_key, event_time, *_) = span, event
    if None in (key, start, end, event_time) or key != event_key:
        return False
    return start <= event_time and (event_time <= end if closed else event_time < end)


def _nulls_last_key(values) -> list:
    return [(value is None, value) for value in values]


def test_with_running_aggregates(events):
    rows = sorted({row for row in EVENTS if None not in row})
    result = with_running_aggregates(
        events.dropna().distinct(),
        ["k"],
        ["t", "v"],
        before={"total": Measure(F.sum, col("v"))},
        after={"next": Measure(F.min, col("t"))},
    )
    expected = []
    for row in rows:
        preceding_values = [
            other[2] for other in rows if other[0] == row[0] and other < row
        ]
        following_times = [
            other[1] for other in rows if other[0] == row[0] and other > row
        ]
        expected.append(
            (
                *row,
                sum(preceding_values) if preceding_values else None,
                min(following_times, default=None),
            )
        )
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("simultaneous", ["previous", "following"])
def test_asof_join(spans, events, simultaneous):
    expected = []
    for key, start, _, _ in SPANS:
        candidates = [
            (t, v) for k, t, v in EVENTS if k == key and None not in (k, t, start)
        ]
        preceding = [
            (t, v)
            for t, v in candidates
            if t < start or (t == start and simultaneous == "previous")
        ]
        previous = max(
            preceding, key=lambda event: (event[0], -event[1]), default=(None, None)
        )
        following = min(
            (event for event in candidates if event not in preceding),
            default=(None, None),
        )
        expected.append((key, start, *previous, *following))
    joined_df = asof_join(spans, events, ["k"], "s", "t", simultaneous)
    flattened_df = joined_df.select("k", "s", "previous.*", "following.*").toDF(
        "k", "s", "t1", "v1", "t2", "v2"
    )
    assert_rows_equal(flattened_df, expected)


@pytest.mark.parametrize("shared", [False, True])
def test_assign_run_numbers(spans, shared):
    rows = sorted((row for row in SPANS if None not in row[:2]), key=_nulls_last_key)
    # Null labels never continue a run, so duplicate rows can also start new runs.
    run_start_flags = [
        n == 0 or row[3] is None or rows[n - 1][::3] != row[::3]
        for n, row in enumerate(rows)
    ]

    def expected_run_number(row: tuple) -> int:
        key_len = 2 if shared else 4
        frame_mask = (
            other[0] == row[0]
            and _nulls_last_key(other[:key_len]) <= _nulls_last_key(row[:key_len])
            for other in rows
        )
        return sum(
            is_run_start and in_frame
            for is_run_start, in_frame in zip(run_start_flags, frame_mask)
        )

    result = assign_run_numbers(
        spans,
        ["k"],
        ["s", "e", "label"],
        lambda a, b: a.label == b.label,
        "run",
        shared,
    )
    assert_rows_equal(
        result,
        [
            (*row, count, expected_run_number(row))
            for row, count in Counter(rows).items()
        ],
    )


@pytest.mark.parametrize(
    ("closed", "slice_days"), [(False, 7), (True, 2), (False, 365)]
)
def test_interval_join(spans, events, closed, slice_days):
    result = ops.interval_join(
        spans, events, ["k"], Span("s", "e", closed), "t", slice_days
    )
    assert_rows_equal(
        result,
        [
            span + event[1:]
            for span in SPANS
            for event in EVENTS
            if _span_contains_event(span, event, closed)
        ],
    )


@pytest.mark.parametrize("closed", [False, True])
def test_interval_semi_join(spans, events, closed):
    result = ops.interval_semi_join(spans, events, ["k"], Span("s", "e", closed), "t")
    assert_rows_equal(
        result,
        {
            span
            for span in SPANS
            if any(_span_contains_event(span, event, closed) for event in EVENTS)
        },
    )


def test_filter_near_intervals_preserves_all_matches(spans, events):
    span = Span("s", "e")
    short_spans_df = spans.filter(col("e") - col("s") == timedelta(hours=12))
    filtered_df = ops.filter_near_intervals(
        events, short_spans_df, ["k"], span, "t", slice_days=1
    )
    assert filtered_df.count() < events.count()
    match_counts = [
        ops.interval_join(short_spans_df, df, ["k"], span, "t").count()
        for df in (filtered_df, events)
    ]
    assert match_counts[0] == match_counts[1] > 0


@pytest.mark.parametrize("crowded_rows", [CROWDED_ROWS, 50, 0])
@pytest.mark.parametrize("closed", [False, True])
def test_with_covering_interval(spans, events, closed, crowded_rows, monkeypatch):
    monkeypatch.setattr(
        "cohortlake.operators.intervals.UNSLICED_INTERVALS", crowded_rows
    )
    expected = []
    for event in EVENTS:
        covering_spans = [
            span for span in SPANS if _span_contains_event(span, event, closed)
        ]
        latest_span = min(
            covering_spans,
            key=lambda span: (datetime.max - span[1], _nulls_last_key(span[3:])),
            default=[None],
        )
        expected.append((*event, latest_span[-1], len(covering_spans)))
    assert_rows_equal(
        ops.with_covering_interval(
            events, spans, ["k"], Span("s", "e", closed), "t", ["label"]
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("closed", "rarer", "hours"), [(False, "windows", 24), (True, "events", 36)]
)
def test_aggregate_windows(spans, events, closed, rarer, hours):
    duration, expected = timedelta(hours=hours), []
    for key, start in {span[:2] for span in SPANS if span[1]}:
        values = [
            event[2]
            for event in EVENTS
            if _span_contains_event((key, start, start + duration), event, closed)
        ]
        if values:
            expected.append((key, start, sum(values), max(values)))
    measures = {"total": Measure(F.sum, col("v")), "highest": Measure(F.max, col("v"))}
    windows_df = spans.select("k", "s").distinct()
    assert_rows_equal(
        ops.aggregate_windows(
            windows_df, events, ["k"], "s", duration, "t", measures, closed, rarer
        ),
        expected,
    )


def test_flag_overlaps(spans):
    valid_spans = [
        span[:3]
        for span in SPANS
        if None not in span[:3] and timedelta(0) < span[2] - span[1] < timedelta(2)
    ]

    def has_overlap(key, start, end) -> bool:
        return sum(k == key and s < end and start < e for k, s, e in valid_spans) > 1

    expected = [
        (*span, count, has_overlap(*span))
        for span, count in Counter(valid_spans).items()
    ]
    assert {row[-1] for row in expected} == {True, False}
    assert_rows_equal(
        ops.flag_overlaps(
            spans.filter(col("e") - col("s") < timedelta(2)), ["k"], "s", "e"
        ),
        expected,
    )


def test_compute_midnight_census(spans):
    start_date, expected = date(2024, 1, 5), []
    for day in (start_date + timedelta(days=offset) for offset in range(30)):
        for label in ("a", "b", None):
            midnight = datetime.combine(day, time.min)
            keys = {
                span[0]
                for span in SPANS
                if span[3] == label
                and _span_contains_event(span, (span[0], midnight), False)
            }
            expected += [(label, day, len(keys))] if keys else []
    assert_rows_equal(
        ops.compute_midnight_census(
            spans, "label", "s", "e", {"keys": "k"}, start_date, date(2024, 2, 3)
        ),
        expected,
    )
