"""Episode-level tables with patient demographics and clinical event counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when, zeroifnull

from cohortlake.functions.predicates import is_marked, present
from cohortlake.operators.imaging import IMAGING_CATEGORY
from cohortlake.sources.warehouse import TableSelection, Warehouse
from cohortlake.vocabulary import EPISODE_KEYS

PRIMARY_DIAGNOSIS = "P"


def episodes_with_demographics(spark: SparkSession, warehouse: str) -> DataFrame:
    """List the episodes of known patients with the patient's birth date, sex and nationality."""
    source = Warehouse(spark, warehouse)
    episodes = source.table("episodes").select(
        *EPISODE_KEYS, "episode_type_ref", "start_date", "end_date"
    )
    demographics = source.table("demographics").select(
        "patient_ref", "birth_date", "sex", "natio_descr"
    )
    return episodes.join(demographics, "patient_ref")


def episode_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build one analysis row per episode from its diagnoses, treatments, procedures, labs, imaging and cultures.

    The event tables are unioned and aggregated together, which avoids join fan-out between event types.
    """
    source = Warehouse(spark, warehouse)
    distinct_count_sources = {
        "diagnosis_codes": TableSelection(
            "diagnostics", code="code", is_primary=col("class") == PRIMARY_DIAGNOSIS
        ),
        "treatments": TableSelection("prescriptions", treatment="treatment_ref"),
    }
    row_count_sources = {
        "n_procedures": TableSelection("procedures"),
        "lab_results": TableSelection("labs"),
        "imaging_studies": TableSelection(
            "provisions", col("category") == IMAGING_CATEGORY
        ),
        "positive_cultures": TableSelection("micro", is_marked("positive")),
    }
    event_counts = (
        source.stack(
            "kind", distinct_count_sources | row_count_sources, keep=EPISODE_KEYS
        )
        .filter(present(*EPISODE_KEYS))
        .groupBy(*EPISODE_KEYS, "kind", "code", "treatment")
        .agg(count("*").alias("rows"), bool_or("is_primary").alias("is_primary"))
    )
    totals = event_counts.groupBy(*EPISODE_KEYS).agg(
        F.min(when(col("is_primary"), col("code"))).alias("primary_code"),
        count("code").alias("diagnosis_codes"),
        count("treatment").alias("treatments"),
        *(
            F.sum(when(col("kind") == name, col("rows"))).alias(name)
            for name in row_count_sources
        ),
    )
    count_cols = (
        zeroifnull(name).alias(name)
        for name in (*distinct_count_sources, *row_count_sources)
    )
    episodes = source.table("episodes").join(totals, list(EPISODE_KEYS), "left")
    return episodes.select(
        "episode_ref", "patient_ref", "episode_type_ref", "primary_code", *count_cols
    )
