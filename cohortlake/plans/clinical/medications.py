"""Prescriptions, doses and infusions. A set ``given`` flag means that the dose was *not* given."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    row_number,
    when,
    zeroifnull,
)

from cohortlake.functions.predicates import (
    contains_any,
    is_finite,
    is_marked,
    present,
    starts_with_any,
)
from cohortlake.functions.times import SECONDS_PER_UNIT, effective_end, seconds_between
from cohortlake.operators.counts import most_frequent
from cohortlake.sources.warehouse import TableSelection, Warehouse
from cohortlake.vocabulary import ANTIBACTERIALS, EPISODE_KEYS

TREATMENT_KEYS = ["patient_ref", "treatment_ref"]


def drug_administrations(
    spark: SparkSession, warehouse: str, atc: Sequence[str] = ANTIBACTERIALS
) -> DataFrame:
    """List the recorded doses of treatments with a prescribed product whose ATC code contains one of ``atc``.

    Each product is joined to all doses of its treatment, including withheld doses and doses of other products.
    """
    source = Warehouse(spark, warehouse)
    product_cols = [
        *EPISODE_KEYS,
        "treatment_ref",
        "drug_ref",
        "drug_descr",
        "atc_ref",
        "dose",
        "unit",
    ]
    dose_cols = ["administration_date", "quantity"]
    products = (
        source.table("prescriptions")
        .filter(contains_any("atc_ref", atc))
        .select(*product_cols)
    )
    return products.join(
        source.table("administrations").select(*TREATMENT_KEYS, *dose_cols),
        TREATMENT_KEYS,
    ).select(*product_cols, *dose_cols)


def treatment_chain(
    spark: SparkSession, warehouse: str, as_of: datetime | None = None
) -> DataFrame:
    """Aggregate the products, given and withheld doses and infused volume of each prescribed treatment.

    The three tables are unioned rather than joined to avoid fan-out between doses and infusions.
    """
    rate = col("infusion_rate").cast("double")
    hours = (
        seconds_between("start_date", effective_end("end_date", as_of)).cast("double")
        / SECONDS_PER_UNIT["hour"]
    )
    selections = [
        TableSelection("prescriptions", product="drug_ref"),
        TableSelection("administrations", withheld=is_marked("given")),
        TableSelection(
            "perfusions",
            ml=when(is_finite(rate) & (rate > 0) & (hours > 0), rate * hours).otherwise(
                0.0
            ),
        ),
    ]
    events = Warehouse(spark, warehouse).stack(
        "kind",
        {selection.table: selection for selection in selections},
        keep=TREATMENT_KEYS,
    )
    treatments = (
        events.filter(present(*TREATMENT_KEYS))
        .groupBy(*TREATMENT_KEYS)
        .agg(
            bool_or(col("kind") == "prescriptions").alias("prescribed"),
            count_distinct("product").alias("products"),
            count_if(~col("withheld")).alias("doses_given"),
            count_if("withheld").alias("doses_withheld"),
            count("ml").alias("perfusion_segments"),
            zeroifnull(F.sum("ml")).alias("infused_ml"),
        )
    )
    return treatments.filter("prescribed").drop("prescribed")


def withheld_doses(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the withheld rate and most frequent reason per drug class, for scheduled and as-needed doses."""
    is_withheld = is_marked("given")
    reason_counts = (
        Warehouse(spark, warehouse)
        .table("administrations")
        .groupBy(
            "atc_ref",
            is_marked("prn").alias("as_needed"),
            when(is_withheld, col("not_given_reason_ref")).alias("reason"),
        )
        .agg(count("*").alias("doses"), count_if(is_withheld).alias("withheld"))
    )
    return reason_counts.groupBy("atc_ref", "as_needed").agg(
        F.sum("doses").alias("doses"),
        F.sum("withheld").alias("withheld"),
        (F.sum("withheld") / F.sum("doses")).alias("withheld_share"),
        most_frequent("reason", "withheld").alias("top_reason"),
    )


def antibiotic_courses(
    spark: SparkSession, warehouse: str, atc: Sequence[str] = ANTIBACTERIALS
) -> DataFrame:
    """Group given doses matching the ``atc`` prefixes into courses: consecutive days on the same ATC code."""
    course_keys = ["patient_ref", "atc_ref"]
    given_doses = (
        Warehouse(spark, warehouse)
        .table("administrations")
        .filter(
            present("patient_ref", "administration_date")
            & starts_with_any("atc_ref", atc)
            & ~is_marked("given")
        )
    )
    # One row per day bounds the window size. Gaps and islands: day minus row number is constant within a run.
    daily_doses = given_doses.groupBy(
        *course_keys, col("administration_date").cast("date").alias("day")
    ).count()
    run_id = date_sub(
        "day", row_number().over(Window.partitionBy(*course_keys).orderBy("day"))
    )
    courses = (
        daily_doses.withColumn("run", run_id)
        .groupBy(*course_keys, "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("therapy_days"),
            F.sum("count").alias("doses"),
        )
    )
    return courses.drop("run")
