"""Diagnosis cohorts, counts and co-occurrence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    substring,
    when,
)

from cohortlake.functions.parsing import padded_key
from cohortlake.functions.predicates import (
    contains_any,
    present,
    starts_with_any,
    matching_labels,
)
from cohortlake.operators.counts import count_by_grain
from cohortlake.operators.notes import Search
from cohortlake.sources.files import materialize
from cohortlake.sources.warehouse import TableSelection, Warehouse
from cohortlake.vocabulary import DIABETES, DIABETES_NEGATION_PATTERN, EPISODE_KEYS

# ICD-9 and ICD-10 diabetes codes, and the ATC class of diabetes drugs.
DIABETES_CODES = ("250", "E10", "E11")
DIABETES_DRUGS = ("A10",)

MAX_SKEWED_PATIENTS = 16
CATEGORIES_PER_CHUNK = 64


def diagnosis_cohort(
    spark: SparkSession, warehouse: str, terms: Sequence[str] = ("diabetes",)
) -> DataFrame:
    """Find the patients and episodes with a diagnosis whose description contains one of the terms."""
    diagnoses = Warehouse(spark, warehouse).table("diagnostics")
    return (
        diagnoses.filter(contains_any("diag_descr", terms))
        .select(*EPISODE_KEYS, "diag_descr")
        .distinct()
    )


def diagnosis_count_grains(
    spark: SparkSession, warehouse: str, codes: Sequence[str] = DIABETES_CODES
) -> DataFrame:
    """Count occurrences, episodes and patients for a condition's codes, grouped by present-on-admission status.

    Prefix and substring matches are counted separately to show the false positives of substring matching.
    """
    predicates = {
        "prefix": starts_with_any("code", codes),
        "substring": contains_any("code", codes),
    }
    matches = (
        Warehouse(spark, warehouse).table("diagnostics").filter(predicates["substring"])
    )
    labelled_matches = matches.withColumn(
        "match_mode", explode(matching_labels(predicates))
    )
    return count_by_grain(
        labelled_matches, ["match_mode", "poa"], ["occurrences", "episodes", "patients"]
    )


def diabetes_evidence(
    spark: SparkSession,
    warehouse: str,
    codes: Sequence[str] = DIABETES_CODES,
    drug_classes: Sequence[str] = DIABETES_DRUGS,
    pattern: str = DIABETES,
    negation_pattern: str | None = DIABETES_NEGATION_PATTERN,
) -> DataFrame:
    """Build a diabetes cohort from codes, prescriptions and notes, with one flag per evidence source."""
    sources = {
        "coded": TableSelection(
            "diagnostics", starts_with_any("code", codes), patient_ref="patient_ref"
        ),
        "treated": TableSelection(
            "prescriptions",
            starts_with_any("atc_ref", drug_classes),
            patient_ref="patient_ref",
        ),
        "mentioned": TableSelection(
            "clinical_reports",
            Search(pattern, unless=negation_pattern).in_any_section(),
            patient_ref=padded_key("patient_ref"),
        ),
    }
    evidence = (
        Warehouse(spark, warehouse)
        .stack("evidence", sources)
        .filter(present("patient_ref"))
    )
    flags = evidence.groupBy("patient_ref").agg(
        *(bool_or(col("evidence") == name).alias(name) for name in sources)
    )
    return flags.withColumn("n_sources", sum(col(name).cast("int") for name in sources))


def _count_category_pairs(patient_categories: DataFrame) -> DataFrame:
    """Count patients per category pair. The ICD catalogues bound the size of each patient's category array.

    The left side of the pairs is split into chunks, so that a patient with many categories is spread across tasks.
    """
    category_arrays = patient_categories.groupBy("patient_ref").agg(
        sort_array(collect_list("category")).alias("categories")
    )
    num_categories = size("categories")
    chunks = category_arrays.withColumn(
        "first", explode(sequence(lit(1), num_categories, lit(CATEGORIES_PER_CHUNK)))
    )
    chunks = chunks.withColumn(
        "categories", F.slice("categories", "first", num_categories)
    )
    # An explicit partition count stops AQE from coalescing these few but expensive rows into a single task.
    chunks = chunks.repartition(
        int(patient_categories.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "patient_ref",
        "first",
    )
    category_a = posexplode(F.slice("categories", 1, CATEGORIES_PER_CHUNK)).alias(
        "position", "category_a"
    )
    category_b = explode(
        F.slice("categories", col("position") + 2, num_categories)
    ).alias("category_b")
    return (
        chunks.select("categories", category_a)
        .select("category_a", category_b)
        .groupBy("category_a", "category_b")
        .count()
    )


def diagnosis_pairs(
    spark: SparkSession, warehouse: str, min_patients: int = 5
) -> DataFrame:
    """Find pairs of three-character diagnosis categories that co-occur in patients, with their lift.

    Pair generation skips rare categories and, to limit skew, the few patients with the most categories, such as
    a placeholder patient with all of them. Those patients are too few to reach ``min_patients`` on their own, so
    adding them back only to the pairs found in other patients still gives exact results.
    """
    diagnoses = (
        Warehouse(spark, warehouse)
        .table("diagnostics")
        .filter(present("patient_ref", "code"))
    )
    patient_categories = materialize(
        diagnoses.select(
            "patient_ref", substring("code", 1, 3).alias("category")
        ).distinct(),
        "categories",
    )
    patients = patient_categories.groupBy("patient_ref").count()
    skewed_patients = patients.orderBy(desc("count"), "patient_ref").take(
        min(min_patients - 1, MAX_SKEWED_PATIENTS)
    )
    is_skewed = col("patient_ref").isin([row.patient_ref for row in skewed_patients])

    frequent_categories = patient_categories.groupBy("category").agg(
        count("*").alias("patients"),
        collect_list(when(is_skewed, col("patient_ref"))).alias("aside"),
    )
    frequent_categories = frequent_categories.filter(col("patients") >= min_patients)
    pairs = _count_category_pairs(
        patient_categories.filter(~is_skewed).join(
            frequent_categories, "category", "left_semi"
        )
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            frequent_categories.toDF(
                *(f"{name}_{side}" for name in frequent_categories.columns)
            ),
            f"category_{side}",
        )

    patients_both = col("count") + size(array_intersect("aside_a", "aside_b"))
    total_patients = patients.agg(count("*").cast("double")).scalar()
    lift = (
        patients_both
        * total_patients
        / (col("patients_a").cast("double") * col("patients_b"))
    )
    return pairs.filter(patients_both >= min_patients).select(
        "category_a",
        "category_b",
        patients_both.alias("patients_both"),
        "patients_a",
        "patients_b",
        lift.alias("lift"),
    )
