"""Parse saved SQL gateway responses: ``{"data": {"cols": [{"name": ...}], "rows": [[...]]}}``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    from_json,
    get,
    inline,
    input_file_name,
    lit,
    nvl2,
    when,
)
from pyspark.sql.types import StructType

from cohortlake.functions.parsing import local_date, local_time
from cohortlake.operators.rows import add_unmatched_parents
from cohortlake.sources import files
from cohortlake.sources.tables import report_file_errors, save_with_quarantine

RESPONSE_SCHEMA = "data struct<cols: array<struct<name: string>>, rows: array<array<string>>>, _corrupt_record string"
STUDY_SCHEMA = (
    "accession_number string, nhc bigint, prov_descr string, start_date string"
)


def decode_responses(responses_df: DataFrame, schema: str, output: str) -> DataFrame:
    """Parse (file, payload) responses and save their rows as a table with the DDL ``schema``.

    Columns are resolved by name, so their order may differ between responses. A response that is not valid
    JSON or has no result set, such as a gateway error, is quarantined and reported rather than treated as
    an empty result.
    """
    target_schema = StructType.fromDDL(schema)
    response = from_json(
        "payload", RESPONSE_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record"}
    )
    # The inline generator blocks predicate pushdown, which would otherwise parse the JSON twice.
    parsed_df = responses_df.select("file", inline(array(response)))
    error_reason = when(col("_corrupt_record").isNotNull(), "malformed").when(
        col("data.cols").isNull() | col("data.rows").isNull(), "no data"
    )
    column_indexes = array(
        *(
            array_position("data.cols.name", name).cast("int") - 1
            for name in target_schema.names
        )
    )
    rows_df = parsed_df.select(
        "file",
        error_reason.alias("problem"),
        column_indexes.alias("places"),
        "data.rows",
    )
    placeholder = array(lit(None))
    rows_df = rows_df.withColumn("row", explode(nvl2("problem", placeholder, "rows")))
    typed_columns = (
        get("row", col("places")[index]).try_cast(field.dataType).alias(field.name)
        for index, field in enumerate(target_schema)
    )
    decoded_df = rows_df.select(
        *typed_columns, col("file").alias("_file"), col("problem").alias("_problem")
    )
    result = save_with_quarantine(decoded_df, output, col("_problem").isNull())
    errors_df = result.quarantine.select("_file", "_problem").toDF("file", "problem")
    report_file_errors(errors_df, "responses", f"{output}/problems")
    return result.accepted.select(*target_schema.names)


def load_responses(
    spark: SparkSession, path: str, schema: str, output: str
) -> DataFrame:
    """Decode a folder with one saved gateway response per file into a table with the DDL ``schema``."""
    files_df = spark.read.format("binaryFile").load(
        files.require_path(spark, path, "the saved responses")
    )
    responses_df = files_df.select(
        input_file_name().alias("file"), col("content").cast("string").alias("payload")
    )
    # The scan skips zero-byte files, which are failed downloads and must be reported too.
    return decode_responses(
        add_unmatched_parents(responses_df, files.list_input_files(files_df), ["file"]),
        schema,
        output,
    )


def decode_studies(responses_df: DataFrame, output: str) -> DataFrame:
    """Decode saved study lists. Start times mix standard and DST offsets, so the local wall-clock time is used."""
    studies_df = decode_responses(responses_df, STUDY_SCHEMA, output)
    date_time_columns = {
        "fecha_prueba": local_date("start_date"),
        "hora_prueba": local_time("start_date"),
    }
    return studies_df.withColumns(date_time_columns).drop("start_date")
