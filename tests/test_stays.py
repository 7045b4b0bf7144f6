from datetime import date, timedelta

from cohortlake.plans.care.stays import care_level_runs, stay_rollup, ward_stays
from tests.support import assert_rows_equal, parse_ts, collect_tuples, write_warehouse

START = parse_ts("2024-05-01 08:00")


def move(
    episode: int,
    start: float,
    end: float | None,
    unit: str = "E073",
    level: str | None = "WARD",
) -> dict:
    """Build a movement record with ``start`` and ``end`` given as offsets in seconds from ``START``."""
    return {
        "patient_ref": 1,
        "episode_ref": episode,
        "place_ref": 1,
        "ou_loc_ref": unit,
        "care_level_type_ref": level,
        "start_date": START + timedelta(seconds=start),
        "end_date": None if end is None else START + timedelta(seconds=end),
    }


def test_stay_splits_at_six_minute_gap_or_overlap(spark, tmp_path):
    gaps = [359, 360, -359, -360]
    movements = [
        row
        for gap in gaps
        for row in (move(gap, 0, 3_600), move(gap, 3_600 + gap, 9_000))
    ]
    stays = ward_stays(
        spark,
        write_warehouse(tmp_path, movements=movements),
        require_prescription=False,
    )
    assert_rows_equal(
        stays.groupBy("episode_ref").count(), [(359, 1), (360, 2), (-359, 1), (-360, 2)]
    )


def test_minutes_are_truncated_per_movement_and_ties_resolve_to_first_unit(
    spark, tmp_path
):
    movements = [move(1, 0, 120, "I073"), move(1, 120, 239), move(1, 239, 358)]
    stays = ward_stays(
        spark,
        write_warehouse(tmp_path, movements=movements),
        require_prescription=False,
    )
    columns = [
        "ou_loc_ref",
        "minutes_e073",
        "minutes_i073",
        "minutes_stay",
        "had_transfer",
        "sex",
    ]
    assert collect_tuples(stays, *columns) == [("I073", 2, 2, 5, "Yes", "Not reported")]


def test_stay_end_is_inclusive_for_prescriptions_and_death(spark, tmp_path):
    def make_prescription(episode: int, offset_seconds: int) -> dict:
        start = START + timedelta(seconds=offset_seconds)
        return {
            "source": "prescriptions",
            "patient_ref": 1,
            "episode_ref": episode,
            "start_drug_date": start,
        }

    warehouse = write_warehouse(
        tmp_path,
        movements=[move(1, 0, 600), move(2, 0, 600)],
        medications=[
            make_prescription(1, 600),
            make_prescription(1, 600),
            make_prescription(2, 601),
        ],
        demographics=[
            {
                "patient_ref": 1,
                "birth_date": date(1950, 5, 2),
                "sex": 2,
                "exitus_date": START.date(),
            }
        ],
    )
    columns = ["episode_ref", "age_at_admission", "sex", "exitus_during_stay"]
    assert collect_tuples(ward_stays(spark, warehouse), *columns) == [
        (1, 73, "Female", "Yes")
    ]


def test_open_movement_after_closed_movement_extends_stay_to_as_of(spark, tmp_path):
    warehouse = write_warehouse(
        tmp_path, movements=[move(1, 0, 600), move(1, 600, None)]
    )
    now = START + timedelta(days=30)
    stays = ward_stays(spark, warehouse, require_prescription=False, as_of=now)
    assert collect_tuples(stays, "still_admitted", "effective_discharge_date") == [
        ("No", now)
    ]
    assert collect_tuples(
        stay_rollup(spark, warehouse, as_of=now), "has_open_movement", "days_stay"
    ) == [(True, 30)]


def test_care_level_runs_span_months_and_gaps(spark, tmp_path):
    month_seconds = 30 * 86_400
    levels = ["WARD", "WARD", "ICU", None, None, "WARD"]
    movements = [
        move(1, i * month_seconds, i * month_seconds + 60, level=level)
        for i, level in enumerate(levels)
    ]
    runs = care_level_runs(spark, write_warehouse(tmp_path, movements=movements))
    expected = [(1, "WARD", 2), (2, "ICU", 1), (3, None, 2), (4, "WARD", 1)]
    assert_rows_equal(
        runs.select("run_no", "care_level_type_ref", "n_movements"), expected
    )
