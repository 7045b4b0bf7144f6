"""Streaming job that matches incoming imaging studies to each case's anchor window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortlake.operators.cohorts import (
    ANCHOR_COLUMN,
    WINDOW_MONTHS,
    build_anchored_cases,
)
from cohortlake.operators.imaging import (
    ABDOMINAL_CT,
    ABDOMINAL_MRI,
    imaging_studies,
    join_studies_in_window,
)
from cohortlake.sources.rosters import Cohort, load_roster
from cohortlake.sources.warehouse import Warehouse
from cohortlake.streaming.feeds import Feed

MATCH_SCHEMA = """line_no bigint, accession_number string, nhc bigint, modalitat string, data_prova date,
    dies_diferencia int"""


def watch_imaging(
    spark: SparkSession,
    feed: Feed,
    output: str,
    warehouse: str,
    cohort: Cohort = None,
    months: int = WINDOW_MONTHS,
) -> StreamingQuery:
    """Append one row per incoming abdominal CT or MRI study and case whose anchor window contains it.

    The query is stateless, and the file sink's metadata log ensures that each batch is committed exactly once.
    """
    source = Warehouse(spark, warehouse)
    studies = imaging_studies(
        feed.read(spark, "provisions"), source.codes(ABDOMINAL_CT, ABDOMINAL_MRI)
    )
    matches = join_studies_in_window(
        build_anchored_cases(load_roster(source, cohort, ANCHOR_COLUMN), months),
        studies,
    )
    writer = matches.select(*StructType.fromDDL(MATCH_SCHEMA).names).writeStream.format(
        "parquet"
    )
    return feed.start(spark, writer.option("path", f"{output}/matches"), output)


def read_imaging_matches(spark: SparkSession, output: str) -> DataFrame:
    """Read the matches written so far by ``watch_imaging``."""
    return spark.read.schema(MATCH_SCHEMA).parquet(f"{output}/matches")
