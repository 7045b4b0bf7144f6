"""Ingest raw clinical notes from files that each contain one JSON array of reports."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get_json_object,
    input_file_name,
    lit,
    ltrim,
)

from cohortlake.operators.notes import summarize_reports
from cohortlake.sources import files
from cohortlake.sources.csv_files import BYTE_ORDER_MARK
from cohortlake.sources.schemas import TABLES
from cohortlake.sources.tables import report_file_errors, save_table


def _find_empty_or_malformed_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``file`` that contains an empty array (flagged ``empty``) or is not exactly one JSON array.

    Spark's reader stops after a file's first JSON value, so it would silently ignore trailing arrays, lines or garbage.
    """
    text = ltrim(col("content").cast("string"), lit(BYTE_ORDER_MARK))
    # In [<text>, <sentinel>], the sentinel is the second element only if the text is exactly one JSON value.
    sentinel = uuid.uuid4().hex
    second_element = get_json_object(
        concat(lit("["), text, lit(f',"{sentinel}"]')), "$[1]"
    )
    is_single_array = text.rlike(r"^\s*\[") & second_element.eqNullSafe(sentinel)
    is_empty = text.rlike(r"^\s*\[\s*\]\s*\z")
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.filter(is_empty | ~is_single_array).select(
        input_file_name().alias("file"), is_empty.alias("empty")
    )


def load_reports(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Load all report files into a nested table at ``output`` and return a summary of each record.

    A file that is not exactly one array matching the declared schema is skipped entirely and listed in the
    ``output/problems`` table. Each saved row includes its ``source_file``.
    """
    excluded_files_df = files.materialize(
        _find_empty_or_malformed_files(
            spark, files.require_path(spark, path, "the report files")
        ),
        "odd-files",
    )
    # Files with type mismatches are detected by yielding no rows. A corrupt-record column would repeat the whole file per record.
    raw_df = spark.read.json(
        path,
        schema=TABLES["clinical_reports"].schema,
        multiLine=True,
        mode="DROPMALFORMED",
    )
    records_df = raw_df.withColumn("source_file", input_file_name())
    saved_df = save_table(
        records_df.join(
            excluded_files_df, col("source_file") == col("file"), "left_anti"
        ),
        output,
    )
    parsed_files_df = (
        excluded_files_df.filter("empty")
        .select("file")
        .union(saved_df.select("source_file").distinct())
    )
    unparsed_files_df = files.list_input_files(raw_df).join(
        parsed_files_df, "file", "left_anti"
    )
    report_file_errors(
        unparsed_files_df.withColumn("problem", lit("does not parse")),
        "report files",
        f"{output}/problems",
    )
    return summarize_reports(saved_df)
