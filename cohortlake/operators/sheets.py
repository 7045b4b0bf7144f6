"""Operators on spreadsheets stored as a table of cells: workbook, sheet, row_no, col_no, cell_type and cell_value.

A sheet's rows are never collected into one task. Its columns are, since the file format limits their number.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    format_string,
    lit,
    map_from_entries,
    nullif,
    row_number,
    struct,
    when,
)

from cohortlake.functions.parsing import parse_iso_timestamp
from cohortlake.functions.predicates import present
from cohortlake.functions.text import column_name
from cohortlake.operators.rows import collect_bounded

# Maximum number of columns supported by spreadsheet applications.
MAX_COLUMNS = 16_384
ROW_KEYS = ("workbook", "row_no")


def _filter_non_empty_cells(cells: DataFrame, sheet: str) -> DataFrame:
    return cells.filter((col("sheet") == sheet) & present("cell_value"))


def _profile_columns(cells: DataFrame, header_row: int) -> DataFrame:
    """Return each column's ``header`` and a ``kept`` flag that is true if it has data below the header row."""
    header = F.max(when(col("row_no") == header_row, col("cell_value")))
    return (
        cells.filter(present("cell_value") & (col("row_no") >= header_row))
        .groupBy("workbook", "sheet", "col_no")
        .agg(
            coalesce(header, format_string("Unnamed: %d", "col_no")).alias("header"),
            (F.max("row_no") > header_row).alias("kept"),
        )
    )


def profile_sheets(cells: DataFrame, header_row: int = 0) -> DataFrame:
    """Return each sheet's non-empty row and column counts and those columns' headers, without any data values."""
    sheet_keys = ["workbook", "sheet"]
    is_data = present("cell_value") & (col("row_no") > header_row)
    row_counts = cells.groupBy(*sheet_keys).agg(
        count_distinct(when(is_data, col("row_no"))).alias("n_rows")
    )
    headers = array_sort(collect_list(struct("col_no", "header")))["header"]
    column_stats = (
        _profile_columns(cells, header_row)
        .filter("kept")
        .groupBy(*sheet_keys)
        .agg(count("*").alias("n_columns"), array_join(headers, "|").alias("headers"))
    )
    return row_counts.join(column_stats, sheet_keys, "left").fillna(
        {"n_columns": 0, "headers": ""}
    )


def assign_column_names(cells: DataFrame, sheet: str, header_row: int = 0) -> DataFrame:
    """Assign a ``column_name`` to each used column, suffixing duplicates with ``_2``, ``_3`` from left to right."""
    columns = _profile_columns(
        _filter_non_empty_cells(cells, sheet), header_row
    ).withColumn("base", column_name("header"))
    occurrence = row_number().over(
        Window.partitionBy("workbook", "base").orderBy("col_no")
    )
    name = concat_ws("_", "base", nullif(occurrence, lit(1)))
    return columns.select(
        "workbook", "col_no", "header", name.alias("column_name"), "kept"
    )


def get_typed_cells(cells: DataFrame, sheet: str, header_row: int = 0) -> DataFrame:
    """Return the non-empty cells below the header row, each with its header and a text, number or date value."""
    non_empty_cells = _filter_non_empty_cells(cells, sheet)
    cell_type = col("cell_type")
    value = col("cell_value")
    headers = non_empty_cells.filter(col("row_no") == header_row).select(
        "workbook", "col_no", value.alias("header")
    )
    return (
        non_empty_cells.filter(col("row_no") > header_row)
        .join(headers, ["workbook", "col_no"], "left")
        .select(
            *ROW_KEYS,
            "col_no",
            "header",
            when(cell_type == "text", value).alias("text_value"),
            when(cell_type == "number", value.try_cast("double")).alias("number_value"),
            when(cell_type == "date", parse_iso_timestamp(value)).alias("date_value"),
        )
    )


def resolve_table_columns(
    cells: DataFrame, sheet: str, header_row: int = 0
) -> DataFrame:
    """Return the columns that hold data as (workbook, col_no, column_name), with names unique within a table.

    A literal header can still collide with a suffixed duplicate or with the row keys. Such a column is suffixed
    with a double underscore, which no other name contains, and its position.
    """
    name = col("column_name")
    occurrence = row_number().over(
        Window.partitionBy("workbook", "column_name").orderBy("col_no")
    )
    unique_name = when(
        (occurrence > 1) | name.isin(*ROW_KEYS), concat_ws("__", name, "col_no")
    ).otherwise(name)
    columns = assign_column_names(cells, sheet, header_row).withColumn(
        "column_name", unique_name
    )
    return columns.filter("kept").select("workbook", "col_no", "column_name")


def get_named_cells(
    cells: DataFrame, columns: DataFrame, sheet: str, header_row: int = 0
) -> DataFrame:
    """Return the non-empty cells below the header row with their ``column_name`` from ``resolve_table_columns``."""
    return (
        _filter_non_empty_cells(cells, sheet)
        .filter(col("row_no") > header_row)
        .join(columns, ["workbook", "col_no"])
    )


def column_names(columns: DataFrame) -> list[str]:
    """Collect the distinct column names across all workbooks, ordered by their leftmost position."""
    names = (
        columns.groupBy("column_name")
        .agg(F.min("col_no").alias("col_no"))
        .select("col_no", "column_name")
    )
    return [
        name
        for _, name in sorted(
            collect_bounded(names, MAX_COLUMNS, "different column names")
        )
    ]


def cells_to_rows(cells: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pivot named cells into one row per sheet row, with a string column for each of ``names``."""
    value_map = map_from_entries(collect_list(struct("column_name", "cell_value")))
    rows = cells.groupBy(*ROW_KEYS).agg(value_map.alias("__values"))
    return rows.select(
        *ROW_KEYS, *(col("__values")[name].alias(name) for name in names)
    )
