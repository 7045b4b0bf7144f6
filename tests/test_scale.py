"""Check that physical plans scale on a cluster. Automatic broadcast joins are disabled by default."""

import re
import string
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from cohortlake.jobs import get_all_jobs
from cohortlake.operators.cohorts import (
    build_anchored_cases,
    join_events_in_window,
    filter_to_cohort,
)
from cohortlake.operators.intervals import (
    Span,
    with_covering_interval,
    interval_join,
    aggregate_windows,
)
from cohortlake.operators.ordered import (
    Measure,
    dense_rank_timestamps,
    assign_run_numbers,
    with_running_aggregates,
)
from cohortlake.operators.rows import split_by_skew
from cohortlake.plans.clinical.labs import with_care_context
from cohortlake.session import temporary_settings
from cohortlake.sources.rosters import Case, load_roster
from cohortlake.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    parse_ts,
    create_df,
    plan_metric,
    make_records,
    get_sql_path,
    collect_tuples,
    write_warehouse,
)

JOBS = get_all_jobs()
# Jobs that materialize intermediate results return a plan that only reads them back.
MATERIALIZING_JOBS = {"bed_exposure_reach", "patient_journeys"}
LAZY_JOBS = [
    name
    for name, job in JOBS.items()
    if get_sql_path(job).exists()
    and "output" not in job.__annotations__
    and name not in MATERIALIZING_JOBS
]


@pytest.fixture(autouse=True)
def as_if_large(spark):
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.maxMetadataStringLength": "5000",
    }
    with temporary_settings(spark, large_scale_conf):
        yield


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_cross_join_forced_broadcast_global_window_or_row_udf(spark, sample, name):
    plan_text = plan(JOBS[name](spark, sample))
    assert not re.search("CartesianProduct|Broadcast|BatchEvalPython", plan_text)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan_text)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        (
            "labs_in_period",
            [
                "EqualTo(source,labs)",
                "EqualTo(lab_sap_ref,LAB110)",
                "LessThan(extrac_date,2025",
            ],
        ),
        (
            "yearly_volume_audit",
            [
                "EqualTo(category,6)",
                "EqualTo(level_2_ref,039)",
                "LessThan(start_date,2027",
            ],
        ),
        (
            "cohort_envelope_provisions",
            ["GreaterThanOrEqual(start_date,20", "LessThan(start_date,20"],
        ),
        (
            "vitals_during_episode",
            ["In(rc_sap_ref", "GreaterThanOrEqual(result_date,2024"],
        ),
        ("reports_last_30_days", ["GreaterThanOrEqual(creation_date,2026-06-01)"]),
        ("search_reports_by_type", ["In(type"]),
        ("ordered_section_concat", ["In(id"]),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample, name, pushed):
    plan_text = plan(JOBS[name](spark, sample))
    assert [predicate for predicate in pushed if predicate not in plan_text] == []


@pytest.mark.parametrize(
    "name", ["report_type_counts", "latest_report_version", "reports_with_episodes"]
)
def test_report_metadata_jobs_prune_text_columns(spark, sample, name):
    read_schema = " ".join(
        re.findall("ReadSchema: (.*)", plan(JOBS[name](spark, sample)))
    )
    assert (
        "id:string" in read_schema
        and "section_text" not in read_schema
        and "identifiable_data" not in read_schema
    )


def test_unioned_tables_scan_each_dataset_once(spark, sample):
    assert plan(JOBS["code_lookup"](spark, sample)).count("FileScan") == 6


@pytest.mark.parametrize(
    ("name", "facts"), [("cohort_timeline", 5), ("episode_context_join", 2)]
)
def test_fact_tables_are_scanned_once(spark, awkward, name, facts):
    df = JOBS[name](spark, awkward)
    df.collect()
    scanned = re.findall(
        r"(\w+)\.parquet\]", plan(df).partition("== Initial Plan ==")[0]
    )
    scanned = [table for table in scanned if table not in ("roster", "movements")]
    assert len(scanned) == len(set(scanned)) == facts


def test_downstream_filter_is_pushed_below_sort(spark, sample):
    assert "EqualTo(patient_ref,5)" in plan(
        JOBS["labs_in_period"](spark, sample).filter("patient_ref = 5")
    )


def test_diagnosis_pairs_counts_all_pairs_for_patients_with_many_codes(spark, tmp_path):
    codings = [
        {"source": "diagnostics", "patient_ref": n % 10, "code": f"{n // 10:03d}"}
        for n in range(3_000)
    ]
    pairs = JOBS["diagnosis_pairs"](
        spark, write_warehouse(tmp_path, codings=codings), min_patients=1
    )
    assert re.search(r"hashpartitioning\(patient_ref#\w+, first#", plan(pairs))
    assert collect_tuples(pairs.groupBy("patients_both").count()) == [
        (10, 300 * 299 // 2)
    ]


def test_diagnosis_pairs_avoids_pair_explosion_for_patient_with_every_code(
    spark, tmp_path
):
    categories = list(map("".join, product(string.ascii_letters, repeat=3)))
    rows = [(0, code) for code in categories] + [
        (1 + i // 2, code) for i, code in enumerate(categories)
    ]
    codings = [
        {"source": "diagnostics", "patient_ref": patient, "code": code}
        for patient, code in rows
    ]
    # Patient 0 alone has ten billion pairs.
    pairs = JOBS["diagnosis_pairs"](
        spark, write_warehouse(tmp_path, codings=codings), min_patients=2
    )
    assert collect_tuples(pairs.groupBy("patients_both").count()) == [
        (2, len(categories) // 2)
    ]


@pytest.mark.parametrize(
    ("end", "broadcast"), [("2024-01-02", True), ("9999-12-31", False)]
)
def test_interval_join_broadcasts_only_when_slice_count_is_small(
    spark, sample, end, broadcast
):
    stays = [
        (patient, parse_ts("2024-01-01"), parse_ts(end)) for patient in range(2_000)
    ]
    intervals = create_df(
        spark, "patient_ref bigint, s timestamp_ntz, e timestamp_ntz", stays
    )
    readings = Warehouse(spark, sample).table("rc")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        plan_text = plan(
            interval_join(
                intervals, readings, ["patient_ref"], Span("s", "e"), "result_date"
            )
        )
    assert ("Broadcast" in plan_text) == broadcast


@pytest.mark.parametrize("rarer", ["windows", "events"])
@pytest.mark.parametrize(("copies", "broadcast"), [(1, True), (3_000, False)])
def test_smaller_side_blocks_are_broadcast_only_below_threshold(
    spark, rarer, copies, broadcast
):
    base_df = create_df(
        spark,
        "patient_ref bigint, time timestamp_ntz",
        [(n, parse_ts("2024-01-01")) for n in range(1_000)],
    )
    df = base_df.withColumn("copy", explode(sequence(lit(1), lit(copies))))
    day = timedelta(days=1)
    measures = {"n": Measure(F.sum, lit(1))}
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        plan_text = plan(
            aggregate_windows(
                df, df, ["patient_ref"], "time", day, "time", measures, rarer=rarer
            )
        )
    assert ("Broadcast" in plan_text) == broadcast


def test_small_cohort_is_broadcast_and_date_range_is_pushed_down(spark, sample):
    source = Warehouse(spark, sample)
    cases = build_anchored_cases(load_roster(source, [Case(1, "2024-06-15")]))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        plan_text = plan(
            join_events_in_window(cases, source.table("provisions"), "start_date")
        )
    assert "BroadcastHashJoin" in plan_text
    assert (
        "GreaterThanOrEqual(start_date,2023-12-15" in plan_text
        and "LessThanOrEqual(start_date,2024-12-16" in plan_text
    )


@pytest.fixture
def one_patient(spark) -> DataFrame:
    """Return four years of hourly events for a single patient."""
    timestamps = lit("2020-01-01").cast("timestamp_ntz") + col("id") * lit(
        timedelta(hours=1)
    )
    events = spark.range(35_000).select(
        (col("id") % 1).alias("patient_ref"), timestamps.alias("time")
    )
    return filter_to_cohort(events, spark.range(5).toDF("nhc"))


def largest_partition_share(df: DataFrame) -> float:
    sizes = df.rdd.glom().map(len).collect()
    return max(sizes) / sum(sizes)


def test_single_patient_timeline_is_spread_across_partitions(one_patient):
    skewed_df = one_patient.repartition("patient_ref")
    counts_df = with_running_aggregates(
        skewed_df, ["patient_ref"], ["time"], before={"n": Measure(F.sum, lit(1))}
    )
    runs_df = assign_run_numbers(
        skewed_df, ["patient_ref"], ["time"], lambda a, b: lit(True), "run"
    )
    assert (
        largest_partition_share(counts_df) < 0.25
        and largest_partition_share(runs_df) < 0.25
    )
    assert (
        counts_df.agg(F.max("n")).first()[0] == 34_999
        and runs_df.agg(F.max("run")).first()[0] == 1
    )


def test_burst_within_one_week_is_spread_across_partitions(spark):
    timestamps = lit("2024-01-04").cast("timestamp_ntz") + col("id") * lit(
        timedelta(minutes=1)
    )
    events = spark.range(10_000).withColumns(
        {"patient_ref": col("id") % 1, "time": timestamps}
    )
    keys = ["patient_ref"]
    results = {
        "nvl(n, 0) = id": with_running_aggregates(
            events, keys, ["time"], before={"n": Measure(F.sum, lit(1))}
        ),
        "n = id DIV 7 + 1": assign_run_numbers(
            events, keys, ["time"], lambda _, row: row.id % 7 > 0, "n"
        ),
        "n = id + 1": dense_rank_timestamps(events, keys, "time", "n", "previous"),
    }
    for expected_condition, df in results.items():
        assert largest_partition_share(df) < 0.25
        assert df.filter(expected_condition).count() == 10_000


def test_cohort_join_uses_skew_join_even_when_followed_by_group_by_patient(
    spark, one_patient
):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with temporary_settings(spark, skew_join_conf):
        latest = one_patient.groupBy("patient_ref").agg(F.max("time"))
        latest.collect()
        assert "skew=true" in plan(latest)


def test_split_by_skew_isolates_only_largest_keys_and_preserves_all_rows(
    spark, monkeypatch
):
    monkeypatch.setattr("cohortlake.operators.rows.CROWDED_ROWS", 2)
    monkeypatch.setattr("cohortlake.operators.rows.CROWDED_KEYS", 2)
    df = create_df(
        spark,
        "k int",
        [
            (key,)
            for key, size in {1: 1, 2: 3, 3: 4, None: 5}.items()
            for _ in range(size)
        ],
    )
    regular_counts, skewed_counts = (
        dict(collect_tuples(part.groupBy("k").count()))
        for part in split_by_skew(df, ["k"])
    )
    assert regular_counts == {1: 1, 2: 3} and skewed_counts == {3: 4, None: 5}


def make_bed_movements(patients: list[int]) -> list[dict]:
    """Build one synthetic three-hour movement per entry in ``patients``, starting two hours apart."""
    starts = (
        parse_ts("2024-01-01") + timedelta(hours=2 * i) for i in range(len(patients))
    )
    movements = [
        (patient, patient, start, start + timedelta(hours=3))
        for patient, start in zip(patients, starts)
    ]
    return make_records(
        "patient_ref episode_ref start_date end_date",
        movements,
        ou_loc_ref="U",
        place_ref=1,
    )


def test_unit_activity_does_not_shuffle_an_aggregate_per_movement(spark, tmp_path):
    movements = make_bed_movements([i // 10 for i in range(2_000)])
    with plan_metric("Exchange", "shuffleRecordsWritten") as shuffle_counts:
        report = JOBS["annual_unit_activity"](
            spark, write_warehouse(tmp_path, movements=movements)
        )
    assert collect_tuples(report) == [(2024, "U", 200, 200, 0, 200 * 21 / 24, 2)]
    assert len(movements) <= sum(shuffle_counts) < 4 * len(movements)


@pytest.mark.parametrize(("rows", "keys"), [(0, 10_000), (1, 3)])
def test_unit_activity_is_independent_of_skew_thresholds(
    spark, awkward, monkeypatch, rows, keys
):
    monkeypatch.setattr("cohortlake.operators.rows.CROWDED_ROWS", rows)
    monkeypatch.setattr("cohortlake.operators.rows.CROWDED_KEYS", keys)
    job = JOBS["annual_unit_activity"]
    assert_matches_sql(
        job(spark, awkward), awkward, get_sql_path(job).read_text(encoding="utf-8")
    )


@pytest.mark.parametrize(("patients", "most_per_episode"), [(200, 16), (1, 5)])
def test_backfill_does_not_shuffle_a_row_per_episode_week(
    spark, tmp_path, monkeypatch, patients, most_per_episode
):
    monkeypatch.setattr("cohortlake.operators.intervals.UNSLICED_INTERVALS", 100)
    year_long_stay = {
        "episode_type_ref": "HOSP",
        "start_date": parse_ts("2024-01-01"),
        "end_date": parse_ts("2025-01-01"),
    }
    episodes = make_records(
        "episode_ref patient_ref",
        [(i, i % patients) for i in range(200)],
        **year_long_stay,
    )
    readings = make_records(
        "patient_ref result_date", [(0, parse_ts("2024-06-01"))], source="rc"
    )
    warehouse = write_warehouse(tmp_path, episodes=episodes, measurements=readings)
    with (
        temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}),
        plan_metric("Exchange", "shuffleRecordsWritten") as shuffle_counts,
        plan_metric("BroadcastExchange", "numOutputRows") as broadcast_counts,
    ):
        backfilled_df = JOBS["rc_episode_backfill"](spark, warehouse)
    assert collect_tuples(backfilled_df, "episode_ref", "n_candidates") == [
        (200 - patients, 200 // patients)
    ]
    assert 0 < sum(shuffle_counts) < most_per_episode * len(episodes)
    assert max(broadcast_counts, default=0) <= 1


AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "256k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def burst(spark) -> DataFrame:
    """Return one event per second for a single patient."""
    timestamps = lit("2024-01-04").cast("timestamp_ntz") + col("id") * lit(
        timedelta(seconds=1)
    )
    return spark.range(20_000, numPartitions=8).select(
        (col("id") % 1).alias("patient_ref"), timestamps.alias("time")
    )


def test_events_in_skewed_interval_are_spread_across_partitions(spark, burst):
    schema = "patient_ref bigint, s timestamp_ntz, e timestamp_ntz, unit string"
    stays = create_df(
        spark, schema, [(0, parse_ts("2024-01-01"), parse_ts("2024-02-01"), "U")]
    )
    with temporary_settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        enriched_df = with_covering_interval(
            burst, stays, ["patient_ref"], Span("s", "e"), "time", ["unit"]
        )
        assert largest_partition_share(enriched_df) < 0.25
        assert collect_tuples(enriched_df, "unit", "n_covering") == [("U", 1)] * 20_000


def test_lab_results_are_shuffled_once_and_skewed_episode_is_split(
    spark, tmp_path, burst
):
    episodes = make_records(
        "episode_ref patient_ref episode_type_ref", [(0, 0, "HOSP")]
    )
    source = Warehouse(
        spark,
        write_warehouse(
            tmp_path / "in", episodes=episodes, movements=make_bed_movements([0] * 50)
        ),
    )
    lab_results = burst.withColumn("episode_ref", col("patient_ref") * 2)
    with (
        temporary_settings(spark, AGGRESSIVE_SKEW_JOIN_CONF),
        plan_metric("Exchange", "shuffleRecordsWritten") as shuffle_counts,
    ):
        enriched_df = with_care_context(lab_results, "time", source, None)
        enriched_df.write.parquet(str(tmp_path / "out"))
        assert largest_partition_share(enriched_df) < 0.25
        assert not re.search(r"BroadcastHashJoin \[patient_ref", plan(enriched_df))
    assert 20_000 <= sum(shuffle_counts) < 21_000
