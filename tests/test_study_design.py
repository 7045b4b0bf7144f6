"""Tests for control matching and study dataset export. All patient data is synthetic."""

import random
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from cohortlake.plans.cohort.controls import matched_controls
from cohortlake.plans.cohort.ct_extract import ct_cohort_extract
from cohortlake.plans.cohort.imaging import imaging_around_anchor
from cohortlake.plans.cohort.study_dataset import study_dataset_export
from cohortlake.plans.warehouse.access import schema_variant, sql_query
from cohortlake.session import temporary_settings
from cohortlake.sources.schemas import DATASETS, HOSPITAL_KEYS
from cohortlake.sources.warehouse import SchemaError
from tests.support import (
    assert_rows_equal,
    note,
    make_records,
    collect_tuples,
    write_warehouse,
)


def copy_warehouse_with_hospital_keys(warehouse: str, output_dir) -> str:
    output_dir.mkdir()
    for name in DATASETS:
        table = pq.read_table(f"{warehouse}/{name}.parquet")
        renamed = table.rename_columns(
            [HOSPITAL_KEYS.get(column, column) for column in table.column_names]
        )
        pq.write_table(renamed, output_dir / f"{name}.parquet")
    return str(output_dir)


def test_matched_controls_are_eligible_unique_and_fill_slots_when_available(
    spark, tmp_path
):
    rng = random.Random(1)

    def random_date(num_steps: int) -> date:
        return date(2000, 1, 1) + timedelta(days=60 * rng.randrange(num_steps))

    def random_demographics() -> tuple:
        return (
            rng.choice([1, 2, -1]),
            rng.choice([random_date(12)] * 9 + [None]),
            rng.choice([random_date(20), None]),
        )

    patients = {n: random_demographics() for n in range(400)}
    roster_rows = [
        (n, n, rng.choice(["CRC", "CRC ", "LynchP"]), str(random_date(20)))
        for n in range(-1, 150)
    ]
    datasets = {
        "demographics": make_records(
            "patient_ref sex birth_date exitus_date",
            [(n, *attrs) for n, attrs in patients.items()],
        ),
        "roster": make_records("line_no nhc status data_donacio", roster_rows),
    }
    rows = collect_tuples(
        matched_controls(spark, write_warehouse(tmp_path / "a", **datasets))
    )

    def is_eligible(
        candidate: int, anchor_date: date, sex: int | None, birth_year: int | None
    ) -> bool:
        candidate_sex, birth_date, death_date = patients[candidate]
        is_alive = birth_date and birth_date <= anchor_date < (death_date or date.max)
        return (
            candidate >= 150
            and candidate_sex == sex != -1
            and is_alive
            and birth_date.year == birth_year
        )

    controls_by_slot = {row[:2]: row[-1] for row in rows}
    assigned_controls = [
        control for control in controls_by_slot.values() if control is not None
    ]
    cases = [nhc for _, nhc, status, _ in roster_rows if status != "LynchP"]
    assert sorted(row[:2] for row in rows) == [
        (nhc, slot) for nhc in cases for slot in (1, 2)
    ]
    assert 30 < len(assigned_controls) == len(set(assigned_controls)) < len(rows)
    for nhc, _, *case_attrs, control in rows:
        if control is None:
            assert not any(
                is_eligible(candidate, *case_attrs)
                for candidate in patients.keys() - assigned_controls
            )
        else:
            assert (
                is_eligible(control, *case_attrs)
                and controls_by_slot[nhc, 1] is not None
            )

    reordered_warehouse = write_warehouse(
        tmp_path / "b", **{name: records[::-1] for name, records in datasets.items()}
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows_equal(matched_controls(spark, reordered_warehouse), rows)


def test_matched_controls_is_empty_without_cases(spark, empty):
    assert matched_controls(spark, empty).isEmpty()


def test_study_dataset_export_writes_cohort_rows_and_manifest(spark, tmp_path):
    reports = [
        note(key, "1") | {"patient_ref": key, "identifiable_data": {"dni": "x"}}
        for key in ("007", " 7", "8")
    ]
    warehouse = write_warehouse(
        tmp_path / "in",
        roster=make_records(
            "line_no nhc status", [(1, 7, "CRC"), (2, 7, "LynchP"), (3, 8, "other")]
        ),
        codings=make_records(
            "patient_ref episode_ref", [(7, 1), (7, 1), (7, None), (8, 2)], source="any"
        ),
        clinical_reports=reports,
    )
    renamed = copy_warehouse_with_hospital_keys(warehouse, tmp_path / "renamed")
    manifest = study_dataset_export(spark, renamed, output=str(tmp_path / "out"))
    assert_rows_equal(
        manifest.filter("n_rows > 0"),
        [("codings", "CRC", 3, 1, 1), ("clinical_reports", "CRC", 1, 1, 0)],
    )
    assert pq.read_table(tmp_path / "out/v000001/manifest.parquet").num_rows == 18
    exported = pq.read_table(tmp_path / "out/v000001/clinical_reports.parquet")
    assert (
        exported["patient_ref"].to_pylist() == ["007"]
        and "identifiable_data" not in exported.column_names
    )

    pq.write_table(
        pq.read_table(f"{renamed}/codings.parquet").drop_columns("poa"),
        f"{renamed}/codings.parquet",
    )
    with pytest.raises(SchemaError, match="poa of codings"):
        study_dataset_export(spark, renamed, output=str(tmp_path / "out"))
    assert not (tmp_path / "out/v000002").exists()
