"""Minimal XLSX (ECMA-376) reader and writer for cell values. Runs on executors, one file at a time."""

import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from xml.etree.ElementTree import Element, fromstring, iterparse
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

# Sheet name, zero-based row and column indexes, type (text, number, date or blank) and the value as a string.
Cell = tuple[str, int, int, str, str | None]
VALID_INDEX_RANGE = range(2**31)

# Dates are stored as serial days. Up to 1900-02-28 they are off by one, as the format treats 1900 as a leap year.
EPOCH_1900 = datetime(1899, 12, 30)
EPOCH_1904 = datetime(1904, 1, 1)
FIRST_REGULAR_DAY = 61
BUILT_IN_DATE_FORMATS = {str(number) for number in (*range(14, 23), 45, 46, 47)}
FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
ESCAPE_SEQUENCE_PATTERN = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
NEEDS_ESCAPE_PATTERN = re.compile(
    r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
# Style 0 is the default and style 1 applies a date format.
STYLES_XML = (
    f'<styleSheet xmlns="{SPREADSHEET_NS}"><fonts><font/></fonts><fills><fill><patternFill/></fill></fills>'
    "<borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs>"
    '<cellXfs><xf/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>'
)


def _iter_elements(archive: ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Yield the XML elements with the given tag, clearing each after use to free memory."""
    with archive.open(part) as stream:
        for _, element in iterparse(stream):
            if element.tag.endswith("}" + tag):
                yield element
                element.clear()


def _encode_text(text: str) -> str:
    """Escape characters that XML cannot represent as ``_xHHHH_``."""
    return NEEDS_ESCAPE_PATTERN.sub(lambda match: f"_x{ord(match[0]):04X}_", text)


def _decode_text(text: str) -> str:
    return ESCAPE_SEQUENCE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _extract_text(item: Element) -> str:
    runs = item.findall("{*}t") or item.findall("{*}r/{*}t")
    return _decode_text("".join(run.text or "" for run in runs))


def _find_date_styles(styles: Element) -> set[str]:
    """Return the indexes of the cell styles that format a number as a date or time."""
    date_format_ids = BUILT_IN_DATE_FORMATS | {
        custom_format.get("numFmtId")
        for custom_format in styles.findall("{*}numFmts/{*}numFmt")
        if set(
            FORMAT_LITERAL_PATTERN.sub("", custom_format.get("formatCode", "")).lower()
        )
        & set("ymdhs")
    }
    cell_styles = enumerate(styles.findall("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if style.get("numFmtId") in date_format_ids
    }


def _column_letters_to_index(letters: str) -> int:
    return (
        (_column_letters_to_index(letters[:-1]) + 1) * 26 + ord(letters[-1]) - ord("A")
        if letters
        else -1
    )


def _column_index_to_letters(number: int) -> str:
    return (
        _column_index_to_letters(number // 26 - 1) + chr(ord("A") + number % 26)
        if number >= 0
        else ""
    )


def read_cells(file: BinaryIO, sheet_name: str | None = None) -> Iterator[Cell]:
    """Stream the cells of a workbook. An empty sheet yields one blank placeholder cell to show that it exists."""
    archive = ZipFile(file)
    workbook = fromstring(archive.read("xl/workbook.xml"))
    parts, shared_strings, date_styles = {}, [], set()
    for rel in fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        target = rel.attrib["Target"]
        part = parts[rel.attrib["Id"]] = (
            target[1:] if target.startswith("/") else f"xl/{target}"
        )
        if rel.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _extract_text(item) for item in _iter_elements(archive, part, "si")
            ]
        elif rel.attrib["Type"].endswith("/styles"):
            date_styles = _find_date_styles(fromstring(archive.read(part)))
    uses_1904_epoch = any(
        props.get("date1904") in ("1", "true")
        for props in workbook.findall("{*}workbookPr")
    )

    def parse_cell(cell: Element) -> tuple[str, str | None]:
        xlsx_type = cell.get("t", "n")
        inline_string = cell.find("{*}is")
        raw_value = cell.findtext("{*}v")
        if inline_string is not None:
            return "text", _extract_text(inline_string)
        if not raw_value:
            return "blank", None
        if xlsx_type == "s":
            return "text", shared_strings[int(raw_value)]
        if xlsx_type == "b":
            return "text", "TRUE" if raw_value == "1" else "FALSE"
        if xlsx_type == "d":
            return "date", datetime.fromisoformat(raw_value).replace(
                tzinfo=None
            ).isoformat(timespec="seconds")
        if xlsx_type == "n" and cell.get("s", "0") in date_styles:
            days = float(raw_value)
            epoch = (
                EPOCH_1904
                if uses_1904_epoch
                else EPOCH_1900 + timedelta(days=days < FIRST_REGULAR_DAY - 1)
            )
            if 0 <= days < (datetime.max - epoch).days + 0.99999:
                return (
                    "date",
                    (epoch + timedelta(seconds=round(days * 86_400))).isoformat(),
                )
        return "number" if xlsx_type == "n" else "text", raw_value

    for sheet in workbook.findall("{*}sheets/{*}sheet"):
        name = _decode_text(sheet.attrib["name"])
        row_no = -1
        is_empty = True
        if sheet_name not in (None, name):
            continue
        rel_id = next(
            value for key, value in sheet.attrib.items() if key.endswith("}id")
        )
        for row in _iter_elements(archive, parts[rel_id], "row"):
            # A row or cell without an explicit reference takes the position after the previous one.
            row_no = int(row.get("r", row_no + 2)) - 1
            col_no = -1
            for cell in row.findall("{*}c"):
                letters = cell.get("r", "").rstrip("0123456789")
                col_no = _column_letters_to_index(letters) if letters else col_no + 1
                is_empty = False
                if row_no not in VALID_INDEX_RANGE or col_no not in VALID_INDEX_RANGE:
                    raise ValueError("A cell lies outside the sheet")
                yield name, row_no, col_no, *parse_cell(cell)
        if is_empty:
            yield name, 0, 0, "blank", None


def _cell_xml(cell: Cell) -> str:
    _, row_no, col_no, cell_type, value = cell
    ref_attr = f'r="{_column_index_to_letters(col_no)}{row_no + 1}"'
    if value is None:
        return f"<c {ref_attr}/>"
    if cell_type == "number":
        return f"<c {ref_attr}><v>{value}</v></c>"
    if cell_type == "date":
        days = (datetime.fromisoformat(value) - EPOCH_1900) / timedelta(days=1)
        cell_type, raw_value = (
            ("n", days) if days >= FIRST_REGULAR_DAY else ("d", value)
        )
        return f'<c {ref_attr} s="1" t="{cell_type}"><v>{raw_value}</v></c>'
    return f'<c {ref_attr} t="inlineStr"><is><t xml:space="preserve">{escape(_encode_text(value))}</t></is></c>'


def _relationships_xml(targets: dict[str, str]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="/{part}"/>'
        for rel_id, (part, rel_type) in enumerate(targets.items(), 1)
    )
    return f'<Relationships xmlns="{PACKAGE_NS}/relationships">{relationships}</Relationships>'


def write_cells(file: BinaryIO, cells: Iterable[Cell]) -> None:
    """Stream cells into a workbook. The cells must be sorted by sheet, row and column."""
    with ZipFile(file, "w", ZIP_DEFLATED) as archive:
        parts, sheets_xml = {}, ""
        for sheet_id, (name, sheet_cells) in enumerate(
            groupby(cells, itemgetter(0)), 1
        ):
            part = f"xl/worksheets/sheet{sheet_id}.xml"
            parts[part] = "worksheet"
            sheets_xml += f'<sheet name={quoteattr(_encode_text(name))} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
            with archive.open(part, "w") as stream:
                stream.write(
                    f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>'.encode()
                )
                for row_no, row in groupby(sheet_cells, itemgetter(1)):
                    stream.write(
                        f'<row r="{row_no + 1}">{"".join(map(_cell_xml, row))}</row>'.encode()
                    )
                stream.write(b"</sheetData></worksheet>")

        parts["xl/styles.xml"] = "styles"
        types_xml = '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        for part, part_type in (parts | {"xl/workbook.xml": "sheet.main"}).items():
            types_xml += f'<Override PartName="/{part}" ContentType="{CONTENT_TYPE_PREFIX}.{part_type}+xml"/>'
        workbook_xml = f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/styles.xml", STYLES_XML)
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr("xl/_rels/workbook.xml.rels", _relationships_xml(parts))
        archive.writestr(
            "_rels/.rels", _relationships_xml({"xl/workbook.xml": "officeDocument"})
        )
        archive.writestr(
            "[Content_Types].xml",
            f'<Types xmlns="{PACKAGE_NS}/content-types">{types_xml}</Types>',
        )
