"""Patient and episode cohorts selected by ICD code or description."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    sort_array,
)

from cohortlake.functions.predicates import (
    any_of,
    contains_any,
    starts_with_any,
    matching_labels,
)
from cohortlake.plans.clinical.diagnoses import DIABETES_CODES
from cohortlake.sources.warehouse import Warehouse
from cohortlake.vocabulary import EPISODE_KEYS

# ICD-9 and ICD-10 liver transplant codes, and the Spanish and Catalan terms for "liver".
LIVER_TRANSPLANT_CODES = ("50.5", "0FY0")
LIVER_TERMS = ("hígado", "fetge")


def _build_code_predicates(patterns: Sequence[str]) -> dict[str, Column]:
    return {
        "prefix": starts_with_any("code", patterns),
        "substring": contains_any("code", patterns),
    }


def _match_by_mode(
    df: DataFrame, predicates: Mapping[str, Column], modes: Sequence[str]
) -> DataFrame:
    """Return one row per input row and matching ``match_mode``, using a single scan."""
    if not modes or set(modes) - predicates.keys():
        raise ValueError(f"The match modes must be among {', '.join(predicates)}")
    selected_predicates = {mode: predicates[mode] for mode in modes}
    return df.filter(any_of(selected_predicates.values())).withColumn(
        "match_mode", explode(matching_labels(selected_predicates))
    )


def _is_primary() -> Column:
    return bool_or(col("class").eqNullSafe("P")).alias("is_primary")


def diagnosis_code_cohort(
    spark: SparkSession,
    warehouse: str,
    codes: Sequence[str] = DIABETES_CODES,
    modes: Sequence[str] = ("prefix", "substring"),
) -> DataFrame:
    """List the patients and episodes with a diagnosis code that matches ``codes`` by prefix or substring."""
    matches = _match_by_mode(
        Warehouse(spark, warehouse).table("diagnostics"),
        _build_code_predicates(codes),
        modes,
    )
    return matches.groupBy("match_mode", *EPISODE_KEYS).agg(
        array_join(sort_array(collect_set("code")), "|").alias("codes"),
        count("*").alias("occurrences"),
        F.min("diag_date").alias("first_diag_date"),
        _is_primary(),
    )


def procedure_cohort(
    spark: SparkSession,
    warehouse: str,
    codes: Sequence[str] = LIVER_TRANSPLANT_CODES,
    terms: Sequence[str] = LIVER_TERMS,
    modes: Sequence[str] = ("prefix", "substring", "description"),
) -> DataFrame:
    """List the patients and dates of procedures that match ``codes`` or have literal ``terms`` in the description."""
    predicates = _build_code_predicates(codes) | {
        "description": contains_any("descr", terms)
    }
    matches = _match_by_mode(
        Warehouse(spark, warehouse).table("procedures"), predicates, modes
    )
    procedures = matches.groupBy(
        "match_mode", *EPISODE_KEYS, "start_date", "code", "descr"
    )
    return procedures.agg(count("*").alias("occurrences"), _is_primary())
