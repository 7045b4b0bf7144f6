"""End-to-end tests for the export jobs, from input files to written output. All patient data is synthetic."""

import codecs
import csv
import logging
from datetime import date
from pathlib import Path

import pytest

from cohortlake.plans.cohort import ct_extract
from cohortlake.plans.cohort.ct_extract import (
    ct_cohort_extract,
    ct_coverage_summary,
    workbooks_to_ct_extract,
)
from cohortlake.plans.cohort.imaging import imaging_around_anchor
from cohortlake.plans.cohort.spreadsheets import clean_workbooks
from cohortlake.plans.cohort.validation import roster_reconciliation
from cohortlake.sources.rosters import Case
from cohortlake.sources.tables import read_table
from cohortlake.sources.versions import get_latest_version
from cohortlake.sources.warehouse import SchemaError
from cohortlake.sources.workbooks import read_sheet
from cohortlake.sources.xlsx_codec import write_cells
from tests.support import (
    assert_rows_equal,
    parse_ts,
    create_df,
    collect_tuples,
    write_warehouse,
)

ANA, BEA, CAI = 7001234, 7005678, 7009999
STUDIES = {
    "A1": (ANA, "2024-02-28 23:59:59"),
    "A2": (ANA, "2024-02-29 00:00:00"),
    "A3": (ANA, "2025-02-28 23:59:59"),
    "A4": (ANA, "2025-03-01 00:00:00"),
    "B1": (BEA, "2019-12-31 23:59:59"),
}


@pytest.fixture(autouse=True)
def logs_name_no_patient(caplog):
    caplog.set_level(logging.INFO, "cohortlake")
    yield
    messages = " ".join(record.getMessage() for record in caplog.get_records("call"))
    assert not any(str(patient_id) in messages for patient_id in (ANA, BEA, CAI))


@pytest.fixture
def hospital(tmp_path) -> str:
    ct_fields = {
        "category": 6,
        "level_1_ref": "DIM",
        "level_2_ref": "039",
        "prov_ref": "9632",
        "prov_descr": "TC abdomen",
    }
    return write_warehouse(
        tmp_path / "warehouse",
        provisions=[
            ct_fields
            | {
                "accession_number": accession_number,
                "patient_ref": patient_id,
                "start_date": parse_ts(start),
            }
            for accession_number, (patient_id, start) in STUDIES.items()
        ],
        demographics=[
            {"patient_ref": ANA, "birth_date": date(1965, 3, 5), "sex": 2},
            {"patient_ref": BEA},
        ],
        code_sets=[{"set_name": "ct_abdominal", "kind": "provision", "code": "9632"}],
    )


def read_latest_export(
    spark, export_dir: Path, byte_order_mark: bool = True
) -> list[list[str]]:
    """Return the header and all rows of the latest export, parsed with Python's ``csv`` module."""
    header, rows = None, []
    for part_file in sorted(
        Path(get_latest_version(spark, str(export_dir)).path).glob("*.csv")
    ):
        assert part_file.read_bytes().startswith(codecs.BOM_UTF8) == byte_order_mark
        with part_file.open(encoding="utf-8-sig", newline="") as file:
            header, *part_rows = csv.reader(file)
        rows += part_rows
    return [header, *rows]


def write_list_file(path: Path, rows: list[list]) -> None:
    path.parent.mkdir(exist_ok=True)
    cells = (
        (
            "Hoja1",
            row_no,
            col_no,
            "text" if isinstance(value, str) else "number",
            str(value),
        )
        for row_no, row in enumerate(rows)
        for col_no, value in enumerate(row)
        if value is not None
    )
    with path.open("wb") as file:
        write_cells(file, cells)


def test_workbooks_are_unioned_by_column_name_and_cleaned(spark, tmp_path):
    rows_a = [
        ["SAP", "Empty", "Date of Birth", "Nota"],
        [ANA + 0.4, None, " 5/3/65", "\tsí "],
        [],
        [None, None, " "],
    ]
    write_list_file(tmp_path / "in/a.xlsx", rows_a)
    write_list_file(
        tmp_path / "in/b.xlsx",
        [["nota", "Nota?", "nota 2", "Row no", "S.A.P."], ["w", "x", "y", "z", BEA]],
    )
    clean_workbooks(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert read_latest_export(spark, tmp_path / "out") == [
        [
            "workbook",
            "row_no",
            "sap",
            "nota",
            "nota_2",
            "date_of_birth",
            "nota_2__2",
            "row_no__3",
        ],
        ["a.xlsx", "1", str(ANA), "sí", "", "1965-03-05", "", ""],
        ["a.xlsx", "3", "", "", "", "", "", ""],
        ["b.xlsx", "1", str(BEA), "w", "x", "", "y", "z"],
    ]


def test_inspect_mode_writes_no_output_and_omits_cell_values(spark, tmp_path):
    write_list_file(tmp_path / "in/a.xlsx", [["SAP", "Empty"], [ANA, None, "x"]])
    profile_df = clean_workbooks(
        spark, str(tmp_path / "in/a.xlsx"), str(tmp_path / "out"), inspect=True
    )
    assert collect_tuples(profile_df) == [("a.xlsx", "Hoja1", 1, 2, "SAP|Unnamed: 2")]
    assert not (tmp_path / "out").exists()


def test_clean_workbooks_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Cannot find the workbooks: .*nowhere"):
        clean_workbooks(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))


def test_anchor_window_is_clamped_to_month_ends(spark, hospital, tmp_path, caplog):
    cases = [
        Case(ANA, date(2024, 8, 31), "007", "d'origen"),
        Case(BEA, "31/12/2019"),
        Case(CAI),
        Case(None, ""),
    ]
    imaging_around_anchor(spark, hospital, cases, str(tmp_path / "out"))
    header, *rows = read_latest_export(spark, tmp_path / "out", byte_order_mark=False)
    assert header[:3] == ["codi_cas", "nhc", "diagnostic"] and rows[0][:3] == [
        "007",
        str(ANA),
        "d'origen",
    ]
    assert [row[-3:] for row in rows] == [
        ["A2", "2024-02-29", "-184"],
        ["A3", "2025-02-28", "181"],
    ]
    assert (
        "1 lines are skipped" in caplog.text
        and "TC: 2 studies of 1 patients" in caplog.text
    )


def test_handles_min_and_max_anchor_dates(spark, hospital):
    cases = [Case(ANA, date.min), Case(ANA, date.max), Case(BEA, "2020-01-01")]
    assert collect_tuples(
        imaging_around_anchor(spark, hospital, cases), "accession_number"
    ) == [("B1",)]


def test_ct_extract_from_csv_file(spark, hospital, tmp_path, caplog):
    cohort_path = tmp_path / "cohort.csv"
    cohort_path.write_text(
        f"status,sap\nLynchP,{BEA}\nLynchP\t,{ANA}.0\nCRC,{ANA}\nCRC,{CAI}\nCRC,\nOther,5\n"
    )
    ct_cohort_extract(
        spark,
        hospital,
        str(cohort_path),
        str(tmp_path / "csv"),
        xlsx_output=str(tmp_path / "xlsx"),
    )
    ana_fields = ["LynchP", str(ANA), "1965-03-05", "Mujer", ""]
    assert read_latest_export(spark, tmp_path / "csv")[1:] == [
        ["CRC", str(CAI), *[""] * 8],
        [*ana_fields, "2024-02-28", "23:59:59", "9632", "TC abdomen", "A1"],
        [*ana_fields, "2024-02-29", "00:00:00", "9632", "TC abdomen", "A2"],
        ["LynchP", str(BEA), *[""] * 8],
    ]
    cells_df = read_sheet(
        spark, get_latest_version(spark, str(tmp_path / "xlsx")).path, "Sheet1"
    )
    ids_df = cells_df.filter("header = 'nhc'").orderBy("workbook", "row_no")
    assert collect_tuples(ids_df, "number_value") == [(CAI,), (ANA,), (ANA,), (BEA,)]
    assert (
        collect_tuples(cells_df.filter("header = 'fecha_nacimiento'"), "date_value")
        == [(parse_ts("1965-03-05"),)] * 2
    )
    assert (
        "1 lines repeat a patient" in caplog.text
        and "LynchP: 2 studies, in 1 of 2 patients" in caplog.text
    )


def test_cohort_can_be_dataframe_with_line_numbers(spark, hospital):
    cohort_df = create_df(
        spark,
        "nhc int, status string, line_no int",
        [(ANA, "LynchP", 2), (ANA, "CRC", 1)],
    )
    assert collect_tuples(ct_coverage_summary(spark, hospital, cohort_df)) == [
        ("CRC", 4, 1, 1)
    ]
    assert collect_tuples(
        ct_coverage_summary(spark, hospital, cohort_df, {"CRC": (2025, 2025)})
    ) == [("CRC", 2, 1, 1)]
    with pytest.raises(SchemaError, match="line_no"):
        ct_coverage_summary(spark, hospital, cohort_df.drop("line_no"))


def test_ct_extract_writes_header_for_empty_cohort(spark, hospital, tmp_path):
    ct_cohort_extract(spark, hospital, [], str(tmp_path / "out"))
    (header,) = read_latest_export(spark, tmp_path / "out")
    assert len(header) == 10


def test_pipeline_resumes_after_interruption_and_detects_new_input(
    spark, hospital, tmp_path, monkeypatch
):
    def run_pipeline() -> list[tuple]:
        return sorted(
            collect_tuples(
                workbooks_to_ct_extract(
                    spark, hospital, str(tmp_path / "in"), str(tmp_path / "out")
                )
            )
        )

    def get_stage_versions() -> list[int]:
        return [
            get_latest_version(spark, str(tmp_path / "out" / stage)).number
            for stage in ("list", "extract")
        ]

    def fail_after_partial_write(df, output_dir, *args, **kwargs):
        Path(output_dir, "v000001").mkdir(parents=True)
        Path(output_dir, "v000001/part-0.csv").write_text("estado,nhc\nCRC,1")
        raise InterruptedError

    write_list_file(tmp_path / "in/b.xlsx", [["SAP", "Status"], [ANA, "LynchP"]])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ct_extract, "export_csv", fail_after_partial_write)
        run_pipeline()
    resumed_rows = run_pipeline()
    assert [row[3] for row in resumed_rows] == [
        "A1",
        "A2",
    ] and get_stage_versions() == [1, 2]
    assert run_pipeline() == resumed_rows and get_stage_versions() == [1, 2]

    write_list_file(tmp_path / "in/a.xlsx", [["SAP", "Status"], [ANA, "CRC"]])
    assert [row[3] for row in run_pipeline()] == [
        "A1",
        "A2",
        "A3",
        "A4",
    ] and get_stage_versions() == [2, 3]


def test_rejected_rows_are_quarantined_unchanged(spark, hospital, tmp_path):
    cases = [
        Case(ANA, "2024-01-01"),
        Case(ANA, "2024-01-01"),
        Case(BEA, " soon "),
        Case(BEA),
        Case(CAI),
        Case(None),
    ]
    roster_reconciliation(spark, hospital, cases, str(tmp_path / "out"))
    assert collect_tuples(
        read_table(spark, str(tmp_path / "out")), "line_no", "verdict"
    ) == [(1, "ok")]
    quarantine_df = spark.read.parquet(
        str(tmp_path / "out/v000001/screening=quarantine")
    )
    assert_rows_equal(
        quarantine_df.select("line_no", "data_donacio", "verdict"),
        [
            (2, "2024-01-01", "repeated_case"),
            (3, " soon ", "bad_anchor"),
            (4, None, "missing_anchor"),
            (5, None, "unknown_patient"),
            (6, None, "missing_id"),
        ],
    )


def test_workbook_nhc_column_does_not_override_sap_ids(spark, tmp_path):
    rows_by_workbook = {
        "a.xlsx": [["SAP", "Status"], ["1", "CRC"], ["2", "CRC"]],
        "b.xlsx": [["SAP", "Status", "NHC"], ["3", "CRC", "999"]],
    }
    cells = [
        {
            "workbook": name,
            "sheet": "Hoja1",
            "row_no": row_no,
            "col_no": col_no,
            "cell_type": "text",
            "cell_value": value,
        }
        for name, rows in rows_by_workbook.items()
        for row_no, row in enumerate(rows)
        for col_no, value in enumerate(row)
    ]
    extract_df = workbooks_to_ct_extract(
        spark, write_warehouse(tmp_path, workbook_cells=cells)
    )
    assert_rows_equal(extract_df.select("nhc"), [(1,), (2,), (3,)])


@pytest.mark.parametrize(
    ("job", "column"),
    [(ct_cohort_extract, "status"), (imaging_around_anchor, "data_donacio")],
)
def test_roster_missing_required_column_raises_schema_error(
    spark, hospital, tmp_path, job, column
):
    (tmp_path / "ids.csv").write_text(f"nhc\n{ANA}\n")
    with pytest.raises(SchemaError, match=column):
        job(spark, hospital, str(tmp_path / "ids.csv"))
