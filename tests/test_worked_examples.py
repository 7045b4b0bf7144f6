"""Tests for ties, nulls and boundary conditions in the analytical jobs, using synthetic rows and hand-computed results."""

import math
from datetime import date, datetime, timedelta

import pytest

from cohortlake import clock
from cohortlake.jobs import get_all_jobs
from tests.support import (
    assert_rows_equal,
    parse_ts,
    note,
    make_records,
    collect_tuples,
    write_warehouse,
)

JOBS = get_all_jobs()
EPISODE_COLUMNS = "episode_ref patient_ref episode_type_ref start_date end_date"
MOVEMENT_COLUMNS = "patient_ref episode_ref ou_loc_ref place_ref start_date end_date"
LINE_COLUMNS = "line_no nhc status data_donacio"


def hour(offset: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(hours=offset)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name: str, options: dict | None = None, **datasets):
        return JOBS[job_name](
            spark,
            write_warehouse(tmp_path / "warehouse", **datasets),
            **(options or {}),
        )

    return run_job


def test_baseline_lab_prefers_nearest_then_earlier_then_latest_loaded_result(run):
    lab_rows = [
        ("tie", parse_ts("2024-08-30"), hour(1), 1.0),
        ("tie", parse_ts("2024-08-30"), hour(2), 0.5),
        ("tie", parse_ts("2024-09-01"), hour(3), 3.0),
        ("tie", parse_ts("2024-08-31"), hour(3), math.nan),
        ("edge", parse_ts("2024-02-28 23:59:59"), None, 4.0),
        ("edge", parse_ts("2024-02-29"), None, 5.0),
        ("edge", parse_ts("2025-02-28 23:59:59"), None, 6.0),
        ("edge", parse_ts("2025-03-01"), None, 7.0),
    ]
    labs = make_records(
        "lab_sap_ref extrac_date load_date result_num",
        lab_rows,
        source="labs",
        patient_ref=1,
    )
    result = run(
        "labs_around_anchor",
        roster=make_records(LINE_COLUMNS, [(9, 1, None, "2024-08-31")]),
        measurements=labs,
    )
    expected = [
        (9, "tie", 1, 3, parse_ts("2024-08-30"), 0.5, None),
        (9, "edge", 1, 2, parse_ts("2025-02-28 23:59:59"), 6.0, None),
    ]
    assert_rows_equal(result, expected)


def test_readmission_starts_strictly_after_discharge_and_counts_calendar_days(run):
    day_30 = parse_ts("2024-01-31 23:59")
    day_61 = parse_ts("2024-03-02")
    episodes = [
        (1, 1, "HOSP", hour(-5), hour(1)),
        (2, 1, "HOSP", hour(1), None),
        (4, 1, "HOSP_IQ", day_30, day_30),
        (3, 1, "HOSP", day_30, None),
        (5, 1, "HOSP", day_61, hour(0)),
        (6, 1, "EM", hour(2), hour(3)),
    ]
    deaths = [{"patient_ref": 1, "exitus_date": date(2024, 3, 1)}]
    expected = [(1, 1, hour(1), 3, 30, True, False), (4, 1, day_30, 5, 31, False, True)]
    assert_rows_equal(
        run(
            "readmissions_30_days",
            episodes=make_records(EPISODE_COLUMNS, episodes),
            demographics=deaths,
        ),
        expected,
    )


def test_emergency_visit_links_to_nearest_admission_within_six_hours(run):
    visits = [(n, n, "EM", hour(-1), hour(0)) for n in (1, 2, 3)] + [
        (4, 1, "EM", hour(-1), None)
    ]
    admissions = [(12, 1, "HOSP", hour(-6), None), (11, 1, "HAH", hour(6), None)]
    admissions += [
        (21, 2, "HOSP", parse_ts("2024-01-01 06:00:01"), None),
        (31, 3, "HOSP", parse_ts("2023-12-31 23:58:01"), None),
    ]
    expected = [
        (1, 1, 11, "HAH", 360),
        (2, 2, None, None, None),
        (3, 3, 31, "HOSP", -1),
        (4, 1, None, None, None),
    ]
    assert_rows_equal(
        run(
            "emergency_admission_link",
            episodes=make_records(EPISODE_COLUMNS, visits + admissions),
        ),
        expected,
    )


def test_transplants_count_distinct_patients_per_year(run):
    procedures = [
        (1, "50.59", "2015-01-01"),
        (1, "0FY00Z0", "2015-06-01"),
        (1, "50.5", "2024-12-31 23:59:59"),
    ]
    procedures += [
        (2, "150.5", "2015-01-01"),
        (3, "50.5", "2025-01-01"),
        (None, "11.60", "2020-01-01"),
    ]
    codings = make_records(
        "patient_ref code start_date",
        [(*row, parse_ts(day)) for *row, day in procedures],
        source="procedures",
    )
    expected = [
        ("Trasplante de cornea", *[0] * 10),
        ("Trasplante hepatico", 1, *[0] * 8, 1),
    ]
    assert collect_tuples(run("transplants_by_year", codings=codings)) == expected


def test_survival_counts_patients_as_at_risk_on_censoring_day(run):
    transplants = [(1, 1), (1, 5), (2, 1), (3, 21), (4, 1), (5, 2)]
    codings = [(patient, datetime(2026, 6, day, 12)) for patient, day in transplants]
    deaths = [
        (1, date(2026, 6, 11)),
        (2, date(2026, 6, 21)),
        (3, None),
        (4, date(2026, 8, 1)),
        (5, date(2026, 6, 1)),
    ]
    result = run(
        "transplant_survival",
        codings=make_records(
            "patient_ref start_date", codings, source="procedures", code="37.51"
        ),
        demographics=make_records("patient_ref exitus_date", deaths),
    )
    assert_rows_equal(result, [("heart", 10, 4, 1, 0.75), ("heart", 20, 2, 1, 0.375)])


def test_resistance_rates_count_first_isolate_per_patient(run):
    antibiograms = [
        (1, hour(1), "b", "R"),
        (1, hour(1), "a", "S"),
        (1, hour(0), "c", "I"),
    ]
    antibiograms += [
        (2, hour(5), "d", "S"),
        (2, hour(5), "d", "R"),
        (2, hour(5), "d", "R"),
        (2, hour(-1), "e", "S"),
    ]
    common_fields = {
        "source": "antibiograms",
        "micro_ref": "coli",
        "antibiotic_ref": "amp",
    }
    antibiograms = make_records(
        "patient_ref extrac_date antibiogram_ref sensitivity",
        antibiograms,
        **common_fields,
    )
    result = run("resistance_rates", microbiology=antibiograms)
    assert_rows_equal(
        result, [(2024, "coli", "amp", 2, 1, 0.5), (2023, "coli", "amp", 1, 0, 0.0)]
    )


def test_treatment_chain_avoids_join_fan_out_of_doses_and_infusions(run):
    treatment_keys = {"patient_ref": 1, "treatment_ref": 7}
    segments = [(10, hour(0), hour(1.5)), (2, parse_ts("2026-06-30 22:00"), None)]
    segments += [(9, hour(1), hour(0)), (-1, hour(0), hour(1))]
    medications = [
        *make_records(
            "drug_ref",
            zip(["a", "a", "b", None]),
            source="prescriptions",
            **treatment_keys,
        ),
        *make_records(
            "given",
            zip(["X", "x", None, None]),
            source="administrations",
            **treatment_keys,
        ),
        *make_records(
            "infusion_rate start_date end_date",
            segments,
            source="perfusions",
            **treatment_keys,
        ),
        *make_records(
            "source patient_ref",
            [("prescriptions", 2), ("administrations", 3)],
            treatment_ref=7,
        ),
    ]
    assert_rows_equal(
        run("treatment_chain", medications=medications),
        [(1, 7, 2, 3, 1, 4, 19.0), (2, 7, 0, 0, 0, 0, 0.0)],
    )


def test_stay_started_today_is_included_unless_clock_is_frozen_in_the_past(run):
    movements = make_records(
        MOVEMENT_COLUMNS, [(1, 1, "U", 1, datetime.now() - timedelta(minutes=90), None)]
    )
    clock.freeze_time(None)
    assert collect_tuples(
        run("stay_rollup", movements=movements), "hours_stay", "has_open_movement"
    ) == [(1, True)]
    assert collect_tuples(
        run("survey_inpatients", movements=movements), "patient_ref"
    ) == [(1,)]
    clock.freeze_time(datetime(2020, 1, 1))
    assert run("stay_rollup", movements=movements).isEmpty()


def test_code_cohorts_match_by_prefix_substring_and_description(run):
    rows = [("E11.9", None, hour(2)), ("250", "P", hour(3)), ("V250", None, hour(1))]
    rows += [("e11", "P", None), (None, "P", None)]
    result = run(
        "diagnosis_code_cohort",
        codings=make_records("code class diag_date", rows, source="diagnostics"),
    )
    expected = [
        ("prefix", "250|E11.9", 2, hour(2), True),
        ("substring", "250|E11.9|V250", 3, hour(1), True),
    ]
    assert_rows_equal(result.drop("patient_ref", "episode_ref"), expected)

    rows = [
        ("50.59", "Hígado"),
        ("50.59", "Hígado"),
        ("150.5", None),
        ("5015", "de fetge"),
    ]
    result = run(
        "procedure_cohort",
        codings=make_records("code descr", rows, source="procedures"),
    )
    expected = [
        ("prefix", "50.59", 2),
        ("substring", "50.59", 2),
        ("substring", "150.5", 1),
    ]
    expected += [("description", "5015", 1)]
    assert_rows_equal(
        result.filter("NOT is_primary").select("match_mode", "code", "occurrences"),
        expected,
    )
    with pytest.raises(ValueError, match="match modes"):
        run("diagnosis_code_cohort", {"modes": ["description"]})


def test_unit_activity_splits_at_year_boundary_and_counts_overlaps_once(run):
    movement_rows = [
        (1, 1, "U", 1, hour(-12), hour(24)),
        (1, 2, "U", 2, hour(12), hour(36)),
    ]
    movement_rows += [
        (2, None, "U", 3, hour(36), hour(48)),
        (3, 3, "U", 4, hour(-6), hour(0)),
    ]
    result = run(
        "annual_unit_activity", movements=make_records(MOVEMENT_COLUMNS, movement_rows)
    )
    assert_rows_equal(
        result, [(2023, "U", 2, 2, 0, 0.75, 2), (2024, "U", 2, 2, 1, 2.0, 1)]
    )


def test_unit_activity_skips_incomplete_movements_and_resumes_without_counting_duplicates(
    run, tmp_path
):
    movement_rows = 3 * [(1, None, "U", 1, hour(-24), hour(12))] + [
        (1, 1, "U", 2, hour(-24), hour(6))
    ]
    movement_rows += [
        (2, 2, "U", 1, hour(12), hour(24)),
        (3, 3, "U", 1, hour(5), hour(5)),
        (3, 3, "U", 1, None, hour(5)),
    ]
    movement_rows += [
        (*keys, hour(0), hour(9))
        for keys in [(None, 4, "U", 1), (4, 4, None, 1), (4, 4, "U", None)]
    ]
    output_path = str(tmp_path / "report")
    movements = make_records(MOVEMENT_COLUMNS, movement_rows)
    run(
        "annual_unit_activity",
        {"output": output_path, "years": (2023, 2023)},
        movements=movements,
    )
    result = run("annual_unit_activity", {"output": output_path}, movements=movements)
    assert_rows_equal(
        result, [(2023, "U", 1, 1, 0, 1.0, 1), (2024, "U", 2, 2, 1, 1.0, 1)]
    )


def test_backfill_falls_back_to_enclosing_episode_and_keeps_unmatched_readings(run):
    intervals = [
        (1, 0, 100),
        (2, 10, 50),
        (3, 20, 25),
        (4, 20, 22),
        (5, 40, 60),
        (6, 55, 58),
        (7, 70, 70),
        (8, 90, 80),
    ]
    episodes = [
        (episode_ref, 1, "HOSP", hour(start), hour(end))
        for episode_ref, start, end in intervals
    ]
    episodes += [
        episodes[5],
        (9, None, "HOSP", hour(0), None),
        (10, 1, "HOSP", None, None),
    ]
    matches_by_hour = {
        21: (4, 4),
        22: (3, 3),
        25: (2, 2),
        50: (5, 2),
        55: (6, 4),
        58: (5, 2),
        70: (1, 1),
        100: (None, 0),
    }
    expected = [
        (1, hour(offset), *episode_match)
        for offset, episode_match in matches_by_hour.items()
    ]
    expected += [
        expected[0],
        (None, hour(21), None, 0),
        (1, None, None, 0),
        (2, hour(21), None, 0),
    ]
    readings = make_records(
        "patient_ref result_date",
        [row[:2] for row in expected],
        source="rc",
        episode_ref=99,
    )
    result = run(
        "rc_episode_backfill",
        episodes=make_records(EPISODE_COLUMNS, episodes),
        measurements=readings,
    )
    assert_rows_equal(result.drop("rc_sap_ref", "result_num"), expected)


@pytest.mark.parametrize("unsliced", [256, 1, 0])
def test_lab_results_keep_episode_type_without_matching_movement(
    run, monkeypatch, unsliced
):
    monkeypatch.setattr("cohortlake.operators.intervals.UNSLICED_INTERVALS", unsliced)
    episodes = [
        (1, 1, "HOSP"),
        (2, 1, "EM"),
        (4, None, "HAH"),
        (5, 1, "AM"),
        (5, 1, "AM"),
    ]
    stays = [
        (1, "A", 0, 10),
        (1, "A", 0, 10),
        (1, None, 2, 4),
        (1, "B", 900, 1_400),
        (3, "C", 0, 10),
        (5, "D", 0, 10),
    ]
    movement_rows = [
        (1, episode, unit, 1, hour(start), hour(end))
        for episode, unit, start, end in stays
    ]
    movement_rows += [
        (None, 4, "E", 1, hour(0), None),
        (1, 2, "F", 1, None, None),
        (1, 2, "F", 1, hour(9), hour(0)),
    ]
    units_by_hour = {
        -999_999: None,
        -1: None,
        0: "A",
        2: None,
        4: "A",
        10: None,
        500: None,
        1_100: "B",
        999_999: None,
    }
    expected_once = [
        (1, 1, hour(offset), "HOSP", unit) for offset, unit in units_by_hour.items()
    ]
    expected_once += [
        expected_once[2],
        (1, 1, None, "HOSP", None),
        (1, 2, hour(1), "EM", None),
        (1, 2, None, "EM", None),
    ]
    expected_once += [(1, 3, hour(1), None, "C"), (2, 1, hour(1), None, None)]
    expected_once += [(None, 4, hour(1), None, None), (1, None, hour(1), None, None)]
    expected_twice = [(1, 5, hour(1), "AM", "D"), (1, 5, hour(11), "AM", None)]
    result = run(
        "episode_context_join",
        episodes=make_records("episode_ref patient_ref episode_type_ref", episodes),
        movements=make_records(MOVEMENT_COLUMNS, movement_rows),
        measurements=make_records(
            "patient_ref episode_ref extrac_date",
            [row[:3] for row in expected_once + expected_twice],
            source="labs",
        ),
    )
    assert_rows_equal(
        result.drop("lab_sap_ref", "result_num", "care_level_type_ref"),
        expected_once + expected_twice * 2,
    )


def test_hourly_vitals_are_forward_filled_for_six_hours_within_episode(run):
    vitals = [
        ("FC", hour(0.5), 60),
        ("FC", hour(1.4), 70),
        ("TEMP", hour(9.5), 37),
        ("FC", hour(11), 99),
    ]
    readings = make_records(
        "rc_sap_ref result_date result_num", vitals, source="rc", patient_ref=1
    )
    episodes = make_records(EPISODE_COLUMNS, [(5, 1, "HOSP_RN", hour(0.5), hour(11))])
    result = run("hourly_vitals_grid", episodes=episodes, measurements=readings)
    expected = [(hour(n + 0.5), 65.0, None, 0 if n else 2) for n in range(7)]
    expected += [(hour(9.5), None, 37.0, 1), (hour(10.5), None, 37.0, 0)]
    assert_rows_equal(result.select("hour_start", "fc", "temp", "n_readings"), expected)


def test_survey_uses_latest_bed_and_inclusive_culture_window(run):
    movement_rows = [
        (1, 1, "old", 1, hour(-9), None),
        (1, 1, "new", 2, hour(0), None),
        (2, 2, "left", 3, hour(-9), hour(0)),
    ]
    prescriptions = [
        ("J01A", hour(0), None),
        ("J01A", hour(-1), None),
        ("J01B", hour(-1), hour(0)),
        ("AJ01", hour(-1), None),
    ]
    episode_keys = {"patient_ref": 1, "episode_ref": 1}
    result = run(
        "survey_inpatients",
        {"times": [hour(0), hour(1)]},
        movements=make_records(MOVEMENT_COLUMNS, movement_rows),
        medications=make_records(
            "atc_ref start_drug_date end_drug_date",
            prescriptions,
            source="prescriptions",
            **episode_keys,
        ),
        microbiology=make_records(
            "extrac_date positive",
            [(hour(-168), "X"), (hour(0), None)],
            source="micro",
            **episode_keys,
        ),
    )
    assert_rows_equal(
        result,
        [(hour(0), 1, 1, "new", 2, 1, True), (hour(1), 1, 1, "new", 2, 1, False)],
    )


def test_suspected_infection_window_bounds_are_inclusive(run):
    doses = [(1, hour(48), None), (1, hour(47.9), None), (2, hour(144), None)]
    doses += [(2, hour(73), "X"), (3, hour(144.1), None)]
    cultures = [(1, "X"), (1, None), (2, None), (3, "X")]
    common_fields = {"source": "administrations", "patient_ref": 1, "atc_ref": "J01C"}
    result = run(
        "suspected_infection_cohort",
        episodes=make_records(
            EPISODE_COLUMNS,
            [(episode_ref, 1, "HOSP", hour(0), None) for episode_ref in (1, 2, 3)],
        ),
        microbiology=make_records(
            "episode_ref positive",
            cultures,
            source="micro",
            patient_ref=1,
            extrac_date=hour(72),
        ),
        medications=make_records(
            "episode_ref administration_date given", doses, **common_fields
        ),
    )
    expected = [
        (1, hour(48), hour(48), True, False),
        (2, hour(72), hour(144), False, True),
    ]
    assert_rows_equal(result.drop("patient_ref", "culture_date", "atc_ref"), expected)


def test_baseline_table_compares_cohort_groups(run):
    roster_rows = [
        (n, n, " CRC" if n < 3 else "LynchP", "2024-01-01") for n in range(5)
    ] + [(9, 0, "LynchP", "2024-01-01")]
    admissions = [
        (0, "2023-01-01"),
        (0, "2023-12-31 23:59"),
        (1, "2022-12-31 23:59"),
        (1, "2024-01-01"),
        (2, "2023-05-05"),
    ]
    episodes = make_records(
        EPISODE_COLUMNS,
        [
            (n, patient, "HOSP", parse_ts(start), None)
            for n, (patient, start) in enumerate(admissions)
        ],
    )
    patients = make_records("patient_ref sex", [(0, 2), (1, 3), (2, -1), (3, 2)])
    result = run(
        "cohort_baseline_table",
        roster=make_records(LINE_COLUMNS, roster_rows),
        episodes=episodes,
        demographics=patients,
    )
    expected = [
        ("CRC", "admissions", 3, 0, 1.0, 1.0, 0.5, 1.0, 1.5, math.sqrt(2)),
        ("LynchP", "admissions", 2, 0, 0.0, 0.0, 0.0, 0.0, 0.0, -math.sqrt(2)),
        ("CRC", "female", 2, 1, 0.5, math.sqrt(0.5), 0.25, 0.5, 0.75, None),
        ("LynchP", "female", 1, 1, 1.0, None, 1.0, 1.0, 1.0, None),
    ]
    assert_rows_equal(result.filter("variable IN ('admissions', 'female')"), expected)


def test_section_catalog_reads_labels_from_csv(run, tmp_path):
    labels_csv = "kind,code,label\nsection,EVOL,Progress\nsection,EVOL,Story\nreport_type,EVOL,No\n"
    (tmp_path / "labels.csv").write_text(labels_csv)
    reports = [
        note("a", "1", ("EVOL", " "), ("EVOL", "")),
        note("b", "1", ("EVOL", ""), (None, "x")),
        note("c", "1"),
    ]
    result = run(
        "report_section_catalog",
        {"labels": str(tmp_path / "labels.csv")},
        clinical_reports=reports * 2,
    )
    assert_rows_equal(
        result,
        [
            (None, "EVOL", None, "Progress", 2, 1, 2 / 3),
            (None, None, None, None, 1, 1, 1 / 3),
        ],
    )
