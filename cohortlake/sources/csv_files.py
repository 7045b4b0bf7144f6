"""Spreadsheet-compatible CSV I/O: UTF-8, a header row, quotes escaped by doubling and multiline quoted fields."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    input_file_name,
    monotonically_increasing_id,
    shiftleft,
)

from cohortlake.operators.rows import sort_for_export
from cohortlake.sources import files
from cohortlake.sources.versions import Version, get_latest_version, new_version

BYTE_ORDER_MARK = "\ufeff"
# Number of low bits in which ``monotonically_increasing_id`` stores the row number within a partition.
ROW_BITS = 33


def read_csv(spark: SparkSession, path: str, order_column: str) -> DataFrame:
    """Read a CSV file, a folder of files with the same header, or a versioned export. A byte order mark is optional.

    All fields are read as strings, since schema inference would turn the code ``039`` into 39. Empty fields are null.
    ``order_column`` increases monotonically across rows and files, in file name order; for a single file it is
    the record number. Multiline CSV is not splittable, so large inputs should be supplied as multiple files.
    """
    latest_version = get_latest_version(
        spark, files.require_path(spark, path, "the CSV input")
    )
    df = spark.read.csv(
        latest_version.path if latest_version else path,
        header=True,
        escape='"',
        multiLine=True,
        enforceSchema=False,
    )
    row_number = monotonically_increasing_id().bitwiseAND((1 << ROW_BITS) - 1) + 1
    sort_key = shiftleft("_file_no", ROW_BITS) + col(order_column)
    return (
        df.withColumns({"_file": input_file_name(), order_column: row_number})
        .join(files.list_input_files(df).toDF("_file", "_file_no"), "_file", "left")
        .withColumn(order_column, sort_key)
        .drop("_file", "_file_no")
    )


def export_csv(
    df: DataFrame,
    folder: str,
    order: Sequence[str] = (),
    byte_order_mark: bool = True,
    notes: Mapping[str, Any] | None = None,
) -> Version:
    """Write a new version of a CSV export, with ISO dates and empty fields for nulls.

    Each part file includes the header and can be opened independently. Across parts in file name order, rows are
    sorted by ``order``, nulls last. The byte order mark makes spreadsheet programs decode accents correctly.
    """
    if order:
        df = sort_for_export(df, *order)
    if byte_order_mark:
        df = df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
    with new_version(df.sparkSession, folder) as version:
        df.write.csv(
            version.path,
            header=True,
            escape='"',
            emptyValue="",
            dateFormat="yyyy-MM-dd",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        version.notes.update(notes or {})
    return version
