"""Laboratory results. Values are never converted between units."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, percentile_approx

from cohortlake.functions.predicates import is_finite, present
from cohortlake.functions.times import effective_end, in_period
from cohortlake.operators.intervals import Span, with_covering_interval
from cohortlake.operators.rows import sort_nulls_last
from cohortlake.sources.warehouse import Warehouse
from cohortlake.vocabulary import EPISODE_KEYS

LOINC_DICTIONARY = "lab_loinc"
RESULT_COLUMNS = (*EPISODE_KEYS, "extrac_date", "lab_sap_ref", "result_num")
QUANTILES = {"p025": 0.025, "p500": 0.5, "p975": 0.975}


def labs_in_period(
    spark: SparkSession,
    warehouse: str,
    analytes: Sequence[str] = ("LAB110",),
    start: datetime = datetime(2024, 1, 1),
    end: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Extract the results for ``analytes`` sampled from ``start`` up to ``end``, sorted by patient and time."""
    labs = Warehouse(spark, warehouse).table("labs")
    filtered_labs = labs.filter(
        col("lab_sap_ref").isin(*analytes) & in_period("extrac_date", start, end)
    )
    results = filtered_labs.select(
        *EPISODE_KEYS, "lab_sap_ref", "lab_descr", "result_num", "units", "extrac_date"
    )
    return sort_nulls_last(results, "patient_ref", "extrac_date")


def loinc_join(spark: SparkSession, warehouse: str) -> DataFrame:
    """Add the LOINC code and canonical unit to every lab result, and flag unit mismatches."""
    source = Warehouse(spark, warehouse)
    loinc_lookup = (
        source.table("code_sets")
        .filter(col("set_name") == LOINC_DICTIONARY)
        .select(
            col("code").alias("lab_sap_ref"),
            "loinc_code",
            col("units").alias("canonical_units"),
        )
    )
    units_differ = (col("units") != col("canonical_units")).alias("units_differ")
    mapped_labs = source.table("labs").join(loinc_lookup, "lab_sap_ref", "left")
    return mapped_labs.select(
        *RESULT_COLUMNS, "units", "loinc_code", "canonical_units", units_differ
    )


def with_care_context(
    events: DataFrame, time_col: str, source: Warehouse, as_of: datetime | None
) -> DataFrame:
    """Enrich events with their episode type and the unit and care level at ``time_col``.

    ``events`` must have both ``EPISODE_KEYS`` columns. If movements overlap, the latest to start is used.
    """
    movements = source.table("movements").withColumn(
        "end_date", effective_end("end_date", as_of)
    )
    context_cols = ["ou_loc_ref", "care_level_type_ref"]
    span = Span("start_date", "end_date")
    episodes = source.table("episodes").select(*EPISODE_KEYS, "episode_type_ref")
    enriched_events = with_covering_interval(
        events, movements, EPISODE_KEYS, span, time_col, context_cols, per_key=episodes
    )
    return enriched_events.select(*events.columns, "episode_type_ref", *context_cols)


def episode_context_join(
    spark: SparkSession, warehouse: str, as_of: datetime | None = None
) -> DataFrame:
    """Enrich every lab result with its episode type and the unit and care level at sampling time."""
    source = Warehouse(spark, warehouse)
    return with_care_context(
        source.table("labs").select(*RESULT_COLUMNS), "extrac_date", source, as_of
    )


def approx_lab_percentiles(
    spark: SparkSession, warehouse: str, accuracy: int = 1_000
) -> DataFrame:
    """Estimate the median and central 95% range per analyte and unit, with relative rank error 1/``accuracy``."""
    numeric_labs = (
        Warehouse(spark, warehouse)
        .table("labs")
        .filter(present("lab_sap_ref") & is_finite("result_num"))
    )
    percentiles = percentile_approx("result_num", list(QUANTILES.values()), accuracy)
    return numeric_labs.groupBy("lab_sap_ref", "units").agg(
        count("*").alias("n_results"),
        F.min("result_num").alias("min_value"),
        F.max("result_num").alias("max_value"),
        *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def loinc_coverage(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report each analyte's LOINC code and counts of mismatched or missing units, to check before pooling results."""
    return (
        loinc_join(spark, warehouse)
        .groupBy("lab_sap_ref", "loinc_code", "canonical_units")
        .agg(
            count("*").alias("n_results"),
            count_if("units_differ").alias("in_other_units"),
            count_if(isnull("units")).alias("without_units"),
        )
    )
