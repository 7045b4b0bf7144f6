"""Convert uploaded spreadsheets to a typed patient roster. Logs contain counts, never cell values."""

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from cohortlake.functions.parsing import european_date, local_date, rounded_id
from cohortlake.functions.text import strip
from cohortlake.operators import sheets
from cohortlake.sources.csv_files import export_csv
from cohortlake.sources.files import materialize, new_checkpoint_path
from cohortlake.sources.warehouse import Warehouse
from cohortlake.sources.workbooks import load_cells

log = logging.getLogger(__name__)

ROSTER_SHEET = "Hoja1"
ROSTER_COLUMNS = ("sap", "date_of_birth", "status")


def _clean_rows(cells: DataFrame, column_names: list[str]) -> DataFrame:
    """Pivot trimmed cells to one row per non-empty sheet row, and parse the patient ID and birth date."""
    trimmed_value = strip("cell_value")
    is_birth_date = (col("column_name") == "date_of_birth") & (
        col("cell_type") == "date"
    )
    trimmed_cells = cells.withColumn(
        "cell_value",
        coalesce(
            when(is_birth_date, local_date(trimmed_value).cast("string")), trimmed_value
        ),
    )
    rows = sheets.cells_to_rows(
        trimmed_cells, list(dict.fromkeys([*column_names, *ROSTER_COLUMNS]))
    )
    return rows.withColumns(
        {"sap": rounded_id("sap"), "date_of_birth": european_date("date_of_birth")}
    )


def export_roster(
    cells: DataFrame,
    output: str,
    sheet: str = ROSTER_SHEET,
    header_row: int = 0,
    notes: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Export the patient lists in a cell table as one CSV roster, and return each row's ID, birth date and status.

    Columns are matched across workbooks by their normalised header. The export contains the ID and every
    non-empty column, sorted by workbook and row.
    """
    columns = materialize(
        sheets.resolve_table_columns(cells, sheet, header_row), "list-columns"
    )
    column_names = list(dict.fromkeys(["sap", *sheets.column_names(columns)]))
    rows = materialize(
        _clean_rows(
            sheets.get_named_cells(cells, columns, sheet, header_row), column_names
        ),
        "clean-list",
    )
    exported = export_csv(
        rows.select(*sheets.ROW_KEYS, *column_names),
        output,
        sheets.ROW_KEYS,
        notes=notes,
    )
    log.info(
        "Wrote %d rows and %d list columns to %s",
        rows.count(),
        len(column_names),
        exported.path,
    )
    return rows.select(*sheets.ROW_KEYS, *ROSTER_COLUMNS)


def clean_workbooks(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    sheet: str = ROSTER_SHEET,
    header_row: int = 0,
    inspect: bool = False,
) -> DataFrame:
    """Combine the patient lists in XLSX files or a cell table into one typed roster and export it as CSV.

    With ``inspect``, skip the export and return a profile of sheets, used columns and row counts, with no patient data.
    """
    if inspect:
        return sheets.profile_sheets(load_cells(spark, path), header_row)
    return export_roster(
        load_cells(spark, path, sheet),
        output or new_checkpoint_path(spark, "roster"),
        sheet,
        header_row,
    )


def clean_roster(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Convert the spreadsheets uploaded to the warehouse to a typed patient roster and export it as CSV."""
    return clean_workbooks(
        spark, Warehouse(spark, warehouse).path("workbook_cells"), output
    )


def workbook_profile(spark: SparkSession, warehouse: str) -> DataFrame:
    """List the uploaded workbooks' sheets with their used columns and row counts, without exposing patient data."""
    return clean_workbooks(
        spark, Warehouse(spark, warehouse).path("workbook_cells"), inspect=True
    )


def workbook_header_map(
    spark: SparkSession, warehouse: str, sheet: str = ROSTER_SHEET, header_row: int = 0
) -> DataFrame:
    """Return the mapping from headers to column names, showing which columns are dropped as empty."""
    return sheets.assign_column_names(
        Warehouse(spark, warehouse).table("workbook_cells"), sheet, header_row
    )
