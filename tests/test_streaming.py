"""Test streaming jobs with late, duplicate and out-of-order rows, restarting the query for each input file."""

from datetime import date
from itertools import count

import pytest

from cohortlake.sources.rosters import Case
from cohortlake.streaming import imaging, notes, vitals
from cohortlake.streaming.feeds import STATE_STORE_CONF, Feed
from tests.support import (
    assert_rows_equal,
    parse_ts,
    note,
    write_dataset,
    write_warehouse,
)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Return a function that adds a file to the source directory and runs a stream until it has caught up."""
    file_ids = count()

    def write_and_run(job, dataset: str, rows: list[dict], **options) -> None:
        write_dataset(tmp_path / f"feed/{next(file_ids)}.parquet", dataset, rows)
        job(
            spark, Feed(str(tmp_path / "feed"), files_per_batch=1), output, **options
        ).awaitTermination()

    return write_and_run


@pytest.fixture
def lose_last_commit(tmp_path):
    """Return a function that simulates a crash after a batch is written but before its checkpoint commit."""

    def delete_last_commit() -> None:
        commit = max((tmp_path / "output/progress/commits").glob("[0-9]*"))
        commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)
        commit.unlink()

    return delete_last_commit


def test_daily_vitals(spark, deliver, output, lose_last_commit):
    def ingest_readings(*readings: tuple[str, float]) -> None:
        heart_rate = {"source": "rc", "patient_ref": 1, "rc_sap_ref": "FC"}
        rows = [
            heart_rate | {"result_date": parse_ts(time), "result_num": value}
            for time, value in readings
        ]
        deliver(vitals.maintain_daily_vitals, "measurements", rows)

    ingest_readings(
        ("2020-01-01 10:00", 60), ("2020-01-01 10:00", 60), ("2026-01-01", 0.0)
    )
    ingest_readings(
        ("2020-01-01 10:00", 60),
        ("2020-01-01 23:59", 90),
        ("2026-01-01", -0.0),
        ("2026-01-01", float("nan")),
    )
    lose_last_commit()
    ingest_readings()
    expected = [
        (1, "FC", date(2020, 1, 1), 2, 60.0, 90.0, 75.0),
        (1, "FC", date(2026, 1, 1), 1, 0.0, 0.0, 0.0),
    ]
    assert_rows_equal(vitals.read_daily_vitals(spark, output), expected)


def test_batch_does_not_rewrite_files_for_other_days(spark, deliver, output):
    files_after_batch = []
    for day in ("2020-01-01", "2020-01-02"):
        reading = {
            "source": "rc",
            "patient_ref": 1,
            "rc_sap_ref": "FC",
            "result_date": parse_ts(day),
            "result_num": 60.0,
        }
        deliver(vitals.maintain_daily_vitals, "measurements", [reading])
        files_after_batch.append(
            set(vitals.read_daily_vitals(spark, output).inputFiles())
        )
    assert files_after_batch[0] < files_after_batch[1]


def test_single_row_batch_writes_only_its_row_and_aggregate(spark, deliver, output):
    reading = {
        "source": "rc",
        "rc_sap_ref": "FC",
        "result_date": parse_ts("2020-01-01"),
        "result_num": 60.0,
    }
    deliver(
        vitals.maintain_daily_vitals,
        "measurements",
        [reading | {"patient_ref": n} for n in range(1_500)],
    )
    deliver(
        vitals.maintain_daily_vitals,
        "measurements",
        [reading | {"patient_ref": 7, "result_num": 80.0}],
    )
    assert [
        spark.read.parquet(f"{output}/{subdir}/v000003").count()
        for subdir in ("received", "table")
    ] == [1, 1]
    assert_rows_equal(
        vitals.read_daily_vitals(spark, output).groupBy("mean_value").count(),
        [(60.0, 1_499), (70.0, 1)],
    )


def test_imaging_matches(spark, deliver, output, tmp_path, lose_last_commit):
    codes = [{"set_name": "mri_abdominal", "kind": "provision", "code": "9530"}]
    static_warehouse = write_warehouse(tmp_path / "static", code_sets=codes)
    options = {"warehouse": static_warehouse, "cohort": [Case(1, "2024-06-15")] * 2}
    mri = {
        "patient_ref": 1,
        "category": 6,
        "level_1_ref": "DIM",
        "level_2_ref": "038",
        "prov_ref": "9530",
    }
    for accession_number, day in {
        "new": "2024-06-20",
        "late": "2023-12-15",
        "outside": "2023-12-14",
    }.items():
        study = mri | {
            "accession_number": accession_number,
            "start_date": parse_ts(day),
        }
        deliver(imaging.watch_imaging, "provisions", [study], **options)
        lose_last_commit()
    matches = imaging.read_imaging_matches(spark, output).select(
        "line_no", "accession_number", "dies_diferencia"
    )
    assert_rows_equal(
        matches,
        [(line, *study) for line in (1, 2) for study in (("new", 5), ("late", -183))],
    )


def test_latest_sections(spark, deliver, output, lose_last_commit):
    def ingest_and_read(*reports: dict):
        deliver(notes.maintain_latest_sections, "clinical_reports", list(reports))
        return notes.read_latest_sections(spark, output).select(
            "report_id", "version", "section_text"
        )

    original = note("a", "9", ("EVOL", "one"), ("EVOL", "two"))
    assert_rows_equal(
        ingest_and_read(original, original), [("a", "9", "one"), ("a", "9", "two")]
    )
    assert_rows_equal(
        ingest_and_read(note("a", "10", ("EVOL", "three")), note("b", "2")),
        [("a", "10", "three")],
    )
    lose_last_commit()
    assert_rows_equal(
        ingest_and_read(original, note("b", "1", ("EVOL", "outdated"))),
        [("a", "10", "three")],
    )
    assert_rows_equal(ingest_and_read(note("a", "11") | {"sections": None}), [])


def test_monthly_mentions(spark, deliver, output, lose_last_commit):
    def ingest_reports(*reports: tuple) -> None:
        rows = [
            note(report_id, version, ("EVOL", text))
            | {"creation_date": day, "patient_ref": patient}
            for report_id, version, day, patient, text in reports
        ]
        deliver(notes.maintain_monthly_mentions, "clinical_reports", rows)

    ingest_reports(
        ("a", "0", "2026-01-31", "1", "Febre i chest pain"),
        ("x", "0", "2026-02-30", "1", "febre"),
    )
    ingest_reports(
        ("a", "1", "2026-01-02", "1", "febre"), ("b", "0", "2026-01-02", "1", "FIEBRE")
    )
    lose_last_commit()
    ingest_reports(("c", "0", "2006-05-05", None, "infecció"))
    january = date(2026, 1, 1)
    expected = [
        ("infection", january, 2, 1),
        ("chest_pain", january, 1, 1),
        ("infection", date(2006, 5, 1), 1, 0),
    ]
    assert_rows_equal(notes.read_monthly_mentions(spark, output), expected)
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)


def test_processing_time_trigger_picks_up_new_files_and_uses_rocksdb_state_store(
    spark, tmp_path, output
):
    (tmp_path / "feed").mkdir()
    source = Feed(str(tmp_path / "feed"), every="100 milliseconds", state_partitions=2)
    query = notes.maintain_monthly_mentions(spark, source, output)
    try:
        for n in (1, 2):
            report = note(str(n), "0", ("EVOL", "febre")) | {
                "creation_date": "2026-01-05"
            }
            write_dataset(tmp_path / "next.parquet", "clinical_reports", [report])
            (tmp_path / "next.parquet").rename(tmp_path / f"feed/{n}.parquet")
            query.processAllAvailable()
            assert_rows_equal(
                notes.read_monthly_mentions(spark, output).select("reports"), [(n,)]
            )
        state_operator = query.lastProgress.stateOperators[0]
    finally:
        query.stop()
    assert state_operator.numShufflePartitions == 2 and any(
        name.startswith("rocksdb") for name in state_operator.customMetrics
    )
