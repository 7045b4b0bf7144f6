"""Tests for the file readers and writers. All file contents, including the deliberately corrupt ones, are synthetic."""

import json
import re
from datetime import date
from pathlib import Path
from zipfile import ZipFile

import pytest

from cohortlake.sources.csv_files import export_csv, read_csv
from cohortlake.sources.reports_json import load_reports
from cohortlake.sources.responses import decode_studies, load_responses
from cohortlake.sources.rosters import load_cohort, read_roster
from cohortlake.sources.schemas import TABLES
from cohortlake.sources.tables import read_table
from cohortlake.sources.warehouse import SchemaError, Warehouse
from cohortlake.sources.workbooks import read_sheet, read_workbooks, write_workbooks
from cohortlake.sources.xlsx_codec import PACKAGE_NS, RELATIONSHIPS_NS, SPREADSHEET_NS
from tests.support import assert_rows_equal, parse_ts, create_df, collect_tuples

EDGE_CASE_STRINGS = [
    "039",
    " a ",
    'q"q',
    "a,b",
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "#c",
    "ñ😀",
    "null",
    "x" * 40_000,
]


def test_csv_round_trip_preserves_strings_and_row_order(spark, tmp_path):
    rows = [(f"{i:03d}", value) for i, value in enumerate([*EDGE_CASE_STRINGS, None])]
    version = export_csv(
        create_df(spark, "n string, value string", rows).repartition(4),
        str(tmp_path / "a b%"),
        ["n"],
    )
    assert (
        collect_tuples(
            read_csv(spark, version.path, "line").orderBy("line"), "n", "value"
        )
        == rows
    )


def test_load_cohort_keeps_first_row_per_patient_across_files(spark, tmp_path):
    header = "nhc,status,data_donacio,codi_cas\r\n"
    (tmp_path / "1 (còpia).csv").write_bytes(
        f"\ufeff{header}5, CRC ,2024-02-29,007\r\n5,late,,\r\n".encode()
    )
    (tmp_path / "2.csv").write_bytes(
        (header + "5,later,,\r\n" * 500 + '6,"",2023-02-29,\r\n,none,,\r\n').encode()
    )
    expected = [(5, "CRC", date(2024, 2, 29), "007", None), (6, None, None, None, None)]
    assert_rows_equal(load_cohort(spark, str(tmp_path)), expected)


def test_load_cohort_raises_on_missing_id_column(spark, tmp_path):
    (tmp_path / "list.csv").write_text("name,status\nx,CRC\n")
    with pytest.raises(SchemaError, match="nhc or sap"):
        load_cohort(spark, str(tmp_path))


def test_headers_are_case_insensitive_and_ambiguous_or_missing_columns_raise(
    spark, tmp_path
):
    (tmp_path / "list.csv").write_text("SAP,nhc,Status\n1,999,CRC\n")
    assert collect_tuples(
        load_cohort(spark, str(tmp_path), "sap"), "nhc", "status"
    ) == [(1, "CRC")]
    with pytest.raises(SchemaError, match="both nhc and sap"):
        load_cohort(spark, str(tmp_path))
    with pytest.raises(SchemaError, match="needs a column data_donacio"):
        read_roster(spark, str(tmp_path), "sap", needs=["status", "data_donacio"])


def test_workbook_round_trip_preserves_cell_values_and_positions(spark, tmp_path):
    texts = [*EDGE_CASE_STRINGS, "", " ", "<&>", "_x0041_", "\x00\x1f"]
    timestamps = [
        "1850-01-01T00:00:00",
        "1900-02-28T12:00:00",
        "1900-03-01T00:00:00",
        "9999-12-31T23:59:59",
    ]
    values = (
        [("text", text) for text in texts]
        + [("date", ts) for ts in timestamps]
        + [("number", "1.5E3")]
    )
    cells = [
        (name, sheet, 3 * i, 40 * i, cell_type, value)
        for name in ("a+b 100%.xlsx", "còpia.XLSX")
        for sheet in ("Hoja1", 'R&D "2"')
        for i, (cell_type, value) in enumerate(values)
    ]
    write_workbooks(
        create_df(spark, TABLES["workbook_cells"].columns, cells),
        str(tmp_path / "out put"),
    )
    assert_rows_equal(read_workbooks(spark, str(tmp_path / "out put")), cells)


def write_office_style_workbook(
    path: Path, rows_xml: str, properties_xml: str = "", sheet: str = "Hoja1"
) -> None:
    """Write a workbook with shared strings and number formats, which this package's own writer does not use."""
    parts = {
        "worksheet": "worksheets/sheet7.xml",
        "sharedStrings": "sharedStrings.xml",
        "styles": "styles.xml",
    }
    rels_xml = "".join(
        f'<Relationship Id="{rel_type}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_type, target in parts.items()
    )
    contents = {
        "workbook.xml": (
            "workbook",
            f'{properties_xml}<sheets><sheet name="{sheet}" r:id="worksheet"/></sheets>',
        ),
        "sharedStrings.xml": (
            "sst",
            "<si><t>SAP</t></si><si><r><t>two </t></r><r><t>runs</t></r><rPh><t>x</t></rPh></si>",
        ),
        "styles.xml": (
            "styleSheet",
            '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
            '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>',
        ),
        "worksheets/sheet7.xml": ("worksheet", f"<sheetData>{rows_xml}</sheetData>"),
    }
    with ZipFile(path, "w") as archive:
        relationships = f'<Relationships xmlns="{PACKAGE_NS}/relationships">{rels_xml}</Relationships>'
        archive.writestr("xl/_rels/workbook.xml.rels", relationships)
        for name, (root, body) in contents.items():
            archive.writestr(
                f"xl/{name}",
                f'<{root} xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{body}</{root}>',
            )


def test_read_sheet_handles_shared_strings_number_formats_and_title_row(
    spark, tmp_path
):
    write_office_style_workbook(
        tmp_path / "a.xlsx",
        '<row r="1"><c r="A1" t="s"><v>1</v></c></row><row r="3"><c r="B3" t="s"><v>0</v></c></row>'
        '<row><c r="B4" s="2"><v>12</v></c><c s="1"><v>23806.5</v></c><c t="s"><v>1</v></c>'
        '<c t="b"><v>1</v></c><c t="str"><f>A1</f><v>formula</v></c><c s="1"/><c s="1"><v>1</v></c></row>',
    )
    write_office_style_workbook(
        tmp_path / "b.xlsx",
        '<row r="4"><c s="1"><v>1</v></c></row>',
        '<workbookPr date1904="1"/>',
    )
    assert_rows_equal(
        read_sheet(spark, str(tmp_path), "Hoja1", header_row=2),
        [
            ("a.xlsx", 3, 1, "SAP", None, 12.0, None),
            ("a.xlsx", 3, 2, None, None, None, parse_ts("1965-03-05 12:00")),
            ("a.xlsx", 3, 3, None, "two runs", None, None),
            ("a.xlsx", 3, 4, None, "TRUE", None, None),
            ("a.xlsx", 3, 5, None, "formula", None, None),
            ("a.xlsx", 3, 7, None, None, None, parse_ts("1900-01-01")),
            ("b.xlsx", 3, 0, None, None, None, parse_ts("1904-01-02")),
        ],
    )


def test_invalid_workbooks_are_logged_and_skipped(spark, tmp_path, caplog):
    row_xml = "<row><c><v>1</v></c></row>"
    write_office_style_workbook(tmp_path / "good.xlsx", row_xml * 2)
    write_office_style_workbook(tmp_path / "blank.xlsx", "")
    write_office_style_workbook(tmp_path / "other.xlsx", row_xml * 2, sheet="Full1")
    # Synthetic corrupt files.
    write_office_style_workbook(tmp_path / "cut.xlsx", row_xml * 5_000 + "<row><c>")
    write_office_style_workbook(
        tmp_path / "wild.xlsx", '<row r="99999999999"><c><v>1</v></c></row>'
    )
    (tmp_path / "text.xlsx").write_text("not a workbook")
    (tmp_path / "zero.xlsx").touch()
    assert collect_tuples(read_sheet(spark, str(tmp_path), "Hoja1"), "workbook") == [
        ("good.xlsx",)
    ]
    assert (
        "5 workbooks skipped: cut.xlsx (unreadable); other.xlsx (no sheet Hoja1); text.xlsx (unr"
        in caplog.text
    )


def test_load_reports_preserves_records_and_logs_malformed_files(
    spark, awkward, tmp_path, caplog
):
    reports = Warehouse(spark, awkward).table("clinical_reports").toArrow()
    records = reports.to_pylist()
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "a.json").write_text(
        json.dumps(records[:50], indent=2, ensure_ascii=False), encoding="utf-8-sig"
    )
    (input_dir / "b.json").write_text(json.dumps(records[50:]))
    # Synthetic corrupt files.
    (input_dir / "cut.json").write_text(json.dumps(records[:3])[:-20])
    (input_dir / "mistyped.json").write_text(
        '[{"id": "fine"}, {"id": "odd", "sections": "text"}]'
    )
    (input_dir / "zero.json").touch()
    (input_dir / "none.json").write_text("[]")
    assert load_reports(spark, str(input_dir), str(tmp_path / "table")).count() == len(
        records
    )
    assert_rows_equal(
        read_table(spark, str(tmp_path / "table")).drop("source_file"),
        collect_tuples(reports),
    )
    assert re.findall(r"(\w+)\.json \(does not parse\)", caplog.text) == [
        "cut",
        "mistyped",
        "zero",
    ]


def test_report_file_is_fully_loaded_or_recorded_in_problems_table(spark, tmp_path):
    record, input_dir = '{"id": "1"}', tmp_path / "in"
    # Synthetic malformed JSON.
    malformed = [
        f"[{record}][{record}]",
        f"{record}\n{record}",
        f"[{record}] garbage",
        f"[{record}]]",
        f"[{record}],[{record}]",
    ] * 5
    input_dir.mkdir()
    for name, text in {
        **dict(enumerate(malformed)),
        "good": f" [{record},{record}]\n",
        "empty": f"[{' ' * 5_000}]",
    }.items():
        (input_dir / f"{name} file.json").write_text(text)
    assert load_reports(spark, str(input_dir), str(tmp_path / "out")).count() == 2
    rejected_files = collect_tuples(
        read_table(spark, str(tmp_path / "out/problems")), "file"
    )
    assert sorted(
        int(Path(file).name.partition("%")[0]) for (file,) in rejected_files
    ) == list(range(25))


def make_json_response(columns: list[str], *rows: list) -> str:
    return json.dumps(
        {
            "data": {
                "cols": [{"name": name, "type": "any"} for name in columns],
                "rows": rows,
            }
        }
    )


def test_load_responses_decodes_by_column_name_and_logs_failures(
    spark, tmp_path, caplog
):
    payloads = {
        "a": make_json_response(["id", "text"], [2**60 + 1, 'ñ "q"'], [None, "null"]),
        "b": make_json_response(["extra", "text", "id"], [True, None, 7]),
        "c": make_json_response(["id"], [8]),
        "empty": make_json_response(["id", "text"]),
        # Synthetic error and malformed responses.
        "error": '{"error": "timeout"}',
        "cut": make_json_response(["id", "text"], [1, "a"], [2, "b"])[:-9],
        "page": "<html></html>",
        "space": " ",
        "zero": "",
    }
    (tmp_path / "in").mkdir()
    for name, payload in payloads.items():
        (tmp_path / "in" / name).write_text(payload)
    result_df = load_responses(
        spark, str(tmp_path / "in"), "id bigint, text string", str(tmp_path / "table")
    )
    assert_rows_equal(
        result_df, [(2**60 + 1, 'ñ "q"'), (None, "null"), (7, None), (8, None)]
    )
    for message in (
        "5 responses skipped",
        "cut (malformed)",
        "error (no data)",
        "page (malformed)",
    ):
        assert message in caplog.text


def test_decode_studies_preserves_local_time(spark, tmp_path):
    rows = [["A", "2024-07-01T00:30:00+02:00"], ["B", "2024-01-01"], ["C", None]]
    payload = make_json_response(["accession_number", "start_date"], *rows)
    payloads_df = create_df(spark, "file string, payload string", [("a", payload)])
    studies_df = decode_studies(payloads_df, str(tmp_path)).select(
        "accession_number", "fecha_prueba", "hora_prueba"
    )
    assert_rows_equal(
        studies_df,
        [
            ("A", date(2024, 7, 1), "00:30:00"),
            ("B", date(2024, 1, 1), None),
            ("C", None, None),
        ],
    )
