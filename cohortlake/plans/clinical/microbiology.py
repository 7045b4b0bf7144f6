"""Cultures and their susceptibility tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, year

from cohortlake.functions.predicates import is_marked, present
from cohortlake.operators.rows import first_per_key
from cohortlake.sources.warehouse import Warehouse
from cohortlake.vocabulary import EPISODE_KEYS, RESISTANT, SENSITIVE


def cultures_with_antibiograms(spark: SparkSession, warehouse: str) -> DataFrame:
    """Join positive cultures to their antibiograms, returning one row per susceptibility result."""
    source = Warehouse(spark, warehouse)
    join_keys = ["patient_ref", "antibiogram_ref"]
    culture_cols = [
        *EPISODE_KEYS,
        "extrac_date",
        "micro_ref",
        "micro_descr",
        "antibiogram_ref",
    ]
    test_cols = ["antibiotic_descr", "sensitivity"]
    cultures = source.table("micro").filter(is_marked("positive")).select(*culture_cols)
    return cultures.join(
        source.table("antibiograms").select(*join_keys, *test_cols), join_keys
    ).select(*culture_cols, *test_cols)


def resistance_rates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report the share of patients with a resistant isolate per year, organism and antibiotic.

    Isolates are deduplicated to the first one tested per patient, organism and year, since resistant infections
    are cultured repeatedly and would otherwise inflate the rate.
    """
    tests = (
        Warehouse(spark, warehouse)
        .table("antibiograms")
        .filter(
            col("sensitivity").isin(SENSITIVE, RESISTANT)
            & present(
                "patient_ref",
                "extrac_date",
                "antibiogram_ref",
                "micro_ref",
                "antibiotic_ref",
            )
        )
    )
    tests = tests.withColumn("sample_year", year("extrac_date"))
    infection_keys = ["sample_year", "micro_ref", "patient_ref"]
    isolate_keys = [*infection_keys, "antibiogram_ref"]
    first_isolates = first_per_key(
        tests, infection_keys, ["extrac_date", "antibiogram_ref"]
    ).select(*isolate_keys)
    results = (
        tests.groupBy(*isolate_keys, "antibiotic_ref")
        .agg(bool_or(col("sensitivity") == RESISTANT).alias("is_resistant"))
        .join(first_isolates, isolate_keys, "left_semi")
    )
    rates = results.groupBy("sample_year", "micro_ref", "antibiotic_ref").agg(
        count("*").alias("tested"), count_if("is_resistant").alias("resistant")
    )
    return rates.withColumn("resistant_share", col("resistant") / col("tested"))
