"""Convert between directories of XLSX workbooks and a DataFrame with one row per cell.

A workbook is a single compressed stream, so the file is the unit of parallelism. Tasks only decode or encode
cells; all other sheet processing runs on the cell table (see ``operators.sheets``).
"""

import io
import uuid
import zlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from urllib.parse import quote
from xml.etree.ElementTree import ParseError
from zipfile import BadZipFile

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    format_string,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, NumericType, StructField

from cohortlake.functions.parsing import DECIMAL_NUMBER, parse_iso_timestamp
from cohortlake.functions.predicates import is_finite
from cohortlake.operators.rows import sort_for_export
from cohortlake.operators.sheets import get_typed_cells
from cohortlake.sources import files, xlsx_codec
from cohortlake.sources.schemas import TABLES
from cohortlake.sources.tables import report_file_errors
from cohortlake.sources.versions import Version, new_version
from cohortlake.sources.xlsx_codec import read_cells, write_cells

# Pickle the codec by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx_codec)

CELLS_PER_BATCH = 10_000
# A power of two, so each partition's row IDs start a new workbook, and well below the XLSX row limit per sheet.
ROWS_PER_WORKBOOK = 2**19
UNREADABLE_REASON = "unreadable"
CORRUPT_FILE_ERRORS = (
    BadZipFile,
    EOFError,
    LookupError,
    OSError,
    ParseError,
    RuntimeError,
    ValueError,
    zlib.error,
)


def read_workbooks(
    spark: SparkSession,
    path: str,
    sheet: str | None = None,
    problems_output: str | None = None,
) -> DataFrame:
    """Read the cells of an XLSX file or a directory of XLSX files, optionally limited to one ``sheet``.

    Files that are unreadable or lack the sheet are skipped and recorded in the ``problems_output`` table.
    """
    scan = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.[xX][lL][sS][xX]"
    )
    scan = scan.load(files.require_path(spark, path, "the workbooks"))
    schema = TABLES["workbook_cells"].schema
    arrow_schema = to_arrow_schema(schema)

    def iter_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            try:
                yield from (
                    (file["name"], *cell)
                    for cell in read_cells(io.BytesIO(file["content"]), sheet)
                )
            except CORRUPT_FILE_ERRORS:
                yield file["name"], None, None, None, UNREADABLE_REASON, None

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = iter_cells(batches)
        while chunk := list(islice(cells, CELLS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    binary_files = scan.select(
        substring_index("path", "/", -1).alias("name"), "content"
    )
    cells = files.materialize(
        binary_files.mapInArrow(decode_partition, schema), "workbook-cells"
    )

    is_corrupt = col("cell_type") == UNREADABLE_REASON
    file_status = cells.groupBy(col("workbook").alias("file")).agg(
        F.max(is_corrupt).alias("broken")
    )
    error_reason = when(col("broken"), UNREADABLE_REASON).otherwise(
        f"no sheet {sheet}" if sheet else "no sheet"
    )
    input_files = files.list_input_files(scan).select(
        files.file_name("file").alias("file")
    )
    failed_files = input_files.join(file_status, "file", "left").where(
        ~col("broken").eqNullSafe(False)
    )
    errors_path = problems_output or files.new_checkpoint_path(
        spark, "workbook-problems"
    )
    if report_file_errors(
        failed_files.withColumn("problem", error_reason), "workbooks", errors_path
    ):
        # Corruption can be detected after some of a file's cells were emitted, so drop those partial results.
        return cells.join(
            cells.where(is_corrupt).select("workbook"), "workbook", "left_anti"
        )
    return cells


def load_cells(spark: SparkSession, path: str, sheet: str | None = None) -> DataFrame:
    """Load cells from XLSX files, or from a pre-extracted cell table if ``path`` ends in ``.parquet``."""
    if not path.rstrip("/").endswith(".parquet"):
        return read_workbooks(spark, path, sheet)
    return spark.read.schema(TABLES["workbook_cells"].schema).parquet(
        files.require_path(spark, path, "the cell table")
    )


def read_sheet(
    spark: SparkSession,
    path: str,
    sheet: str,
    header_row: int = 0,
    problems_output: str | None = None,
) -> DataFrame:
    """Read a named sheet of every workbook as typed cells, each with its column's header."""
    return get_typed_cells(
        read_workbooks(spark, path, sheet, problems_output), sheet, header_row
    )


def write_workbooks(cells: DataFrame, output_dir: str) -> None:
    """Write a cell table as one file per ``workbook`` to a new directory on a filesystem PyArrow can access.

    Values that cannot be parsed as their declared type are written as text.
    """
    cell_type = col("cell_type")
    value = col("cell_value")
    is_number = (
        (cell_type == "number")
        & value.rlike(DECIMAL_NUMBER)
        & is_finite(value.try_cast("double"))
    )
    is_date = (cell_type == "date") & parse_iso_timestamp(value).isNotNull()
    key_cols = ["workbook", "sheet", "row_no", "col_no"]
    validated = cells.select(
        *key_cols,
        when(is_number | is_date, cell_type).otherwise("text").alias("cell_type"),
        value,
    )
    output_uri = quote(files.qualify_path(cells.sparkSession, output_dir), safe=":/@")
    files.create_folder(cells.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(output_uri)
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for name, workbook_rows in groupby(rows, lambda row: row[0]):
            if "/" in name:
                raise ValueError("A workbook's name must be a plain file name")
            # Write to a temporary file and rename it, so a failed or retried task cannot leave a partial workbook.
            temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
            with fs.open_output_stream(temp_path) as file:
                write_cells(file, (row[1:] for row in workbook_rows))
            fs.move(temp_path, f"{root}/{name}")
            yield pa.record_batch({"workbook": [name]})

    validated.repartition("workbook").sortWithinPartitions(*key_cols).mapInArrow(
        write_partition, "workbook string"
    ).count()


def _to_cell_struct(field: StructField) -> Column:
    text = col(field.name).cast("string")
    cell_type = lit("text")
    if isinstance(field.dataType, DateType):
        text = concat(text, lit("T00:00:00"))
        cell_type = lit("date")
    elif isinstance(field.dataType, NumericType):
        # Spreadsheet applications have 15 digits of precision, so longer IDs are written as text.
        cell_type = when(text.rlike(r"^-?\d{16}"), cell_type).otherwise("number")
    return struct(cell_type.alias("cell_type"), text.alias("cell_value"))


def export_xlsx(
    df: DataFrame, output_dir: str, order_by: Sequence[str], sheet: str = "Sheet1"
) -> Version:
    """Write a new version of an XLSX export.

    Each workbook has a header row. Rows are sorted by ``order_by`` across the workbooks in file name order.
    """
    # Materialize before use, because row IDs are nondeterministic and could change on a task retry.
    sorted_df = sort_for_export(df, *order_by).withColumn(
        "_id", monotonically_increasing_id()
    )
    sorted_df = files.materialize(sorted_df, "spreadsheet-rows")
    workbook_index = call_function("div", col("_id"), lit(ROWS_PER_WORKBOOK))
    data_rows = sorted_df.select(
        format_string("part-%012d.xlsx", workbook_index).alias("workbook"),
        (col("_id") % ROWS_PER_WORKBOOK + 1).alias("row_no"),
        array(*map(_to_cell_struct, df.schema)).alias("cells"),
    )
    header_cells = (
        struct(lit("text").alias("cell_type"), lit(name).alias("cell_value"))
        for name in df.columns
    )
    header_rows = data_rows.where(col("row_no") == 1).withColumns(
        {"row_no": lit(0), "cells": array(*header_cells)}
    )
    cells = data_rows.unionByName(header_rows).select(
        "*", posexplode("cells").alias("col_no", "cell")
    )
    with new_version(df.sparkSession, output_dir) as version:
        write_workbooks(
            cells.select("*", "cell.*", lit(sheet).alias("sheet")), version.path
        )
    return version
