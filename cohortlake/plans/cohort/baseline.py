"""Baseline characteristics of a study's groups at their anchor date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnull,
    lag,
    lead,
    percentile,
    sqrt,
    stddev,
    struct,
    try_divide,
    zeroifnull,
)

from cohortlake.functions.predicates import (
    decode,
    present,
    keys_equal_without_copartitioning,
    starts_with_any,
)
from cohortlake.functions.times import midnight
from cohortlake.operators.cohorts import ANCHOR_COLUMN, deduplicate_roster
from cohortlake.plans.clinical.diagnoses import DIABETES_CODES
from cohortlake.sources.rosters import Cohort, load_roster
from cohortlake.sources.warehouse import Warehouse
from cohortlake.vocabulary import INPATIENT_TYPES, STUDY_GROUPS

DAYS_PER_YEAR = 365.25
IS_FEMALE = {1: 0, 2: 1, 3: 0}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _compute_baseline_variables(
    source: Warehouse,
    members: DataFrame,
    diabetes_codes: Sequence[str],
    lookback_days: int,
) -> DataFrame:
    """Return the baseline variables in long format, with one ``value`` per member and ``variable``."""
    diagnoses = source.table("diagnostics").filter(
        starts_with_any("code", diabetes_codes)
    )
    first_diagnoses = diagnoses.groupBy(col("patient_ref").alias("nhc")).agg(
        F.min("diag_date").alias("diagnosed")
    )
    inpatient_episodes = source.table("episodes").filter(
        col("episode_type_ref").isin(*INPATIENT_TYPES)
    )
    member_episodes = inpatient_episodes.join(
        members, keys_equal_without_copartitioning("patient_ref", "nhc")
    )
    admission_counts = (
        member_episodes.filter(
            datediff(ANCHOR_COLUMN, "start_date").between(1, lookback_days)
        )
        .groupBy("nhc")
        .count()
    )
    for features in (
        source.table("demographics").withColumnRenamed("patient_ref", "nhc"),
        first_diagnoses,
        admission_counts,
    ):
        members = members.join(features, "nhc", "left")
    variables = {
        "age": datediff(ANCHOR_COLUMN, "birth_date") / DAYS_PER_YEAR,
        "female": decode("sex", IS_FEMALE),
        "diabetes": (col("diagnosed") < midnight(ANCHOR_COLUMN))
        .eqNullSafe(True)
        .cast("int"),
        "admissions": zeroifnull("count"),
    }
    return members.withColumns(variables).unpivot(
        "estado", list(variables), "variable", "value"
    )


def cohort_baseline_table(
    spark: SparkSession,
    warehouse: str,
    cohort: Cohort = None,
    groups: tuple[str, str] = STUDY_GROUPS,
    diabetes_codes: Sequence[str] = DIABETES_CODES,
    lookback_days: int = 365,
) -> DataFrame:
    """Summarise and compare two groups at their anchor date by age, sex, diabetes and recent admissions.

    ``smd`` is the standardised mean difference from the other group. Quartiles are exact, which is cheap because
    every variable has low cardinality.
    """
    source = Warehouse(spark, warehouse)
    patients = deduplicate_roster(
        load_roster(source, cohort, "status", ANCHOR_COLUMN)
    ).withColumnRenamed("status", "estado")
    members = patients.filter(
        col("estado").isin(*groups) & present(ANCHOR_COLUMN)
    ).select("nhc", "estado", ANCHOR_COLUMN)
    quartiles = percentile("value", list(QUARTILES.values()))
    summary = (
        _compute_baseline_variables(source, members, diabetes_codes, lookback_days)
        .groupBy("estado", "variable")
        .agg(
            count("value").alias("n"),
            count_if(isnull("value")).alias("missing"),
            avg("value").alias("mean"),
            stddev("value").alias("sd"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        )
    )
    variable_window = Window.partitionBy("variable").orderBy("estado")
    group_stats = struct("mean", "sd")
    other_stats = coalesce(
        lag(group_stats).over(variable_window), lead(group_stats).over(variable_window)
    )
    return summary.withColumn(
        "smd",
        try_divide(
            group_stats["mean"] - other_stats["mean"],
            sqrt((group_stats.sd**2 + other_stats.sd**2) / 2),
        ),
    )
