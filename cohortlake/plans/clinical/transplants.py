"""Transplant activity and survival."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    least,
    lit,
    product,
)

from cohortlake.clock import now
from cohortlake.functions.predicates import (
    code_categories,
    decode,
    present,
    starts_with_any,
)
from cohortlake.functions.times import in_years
from cohortlake.operators.counts import pivot_patients_by_year
from cohortlake.sources.warehouse import Warehouse

# ICD-9 and ICD-10 procedure code prefixes for each transplant type, and its label in the activity report.
TRANSPLANT_CODES = {
    "heart": ("37.51", "02YA"),
    "cornea": ("11.6",),
    "bone_marrow": ("41.0",),
    "pancreas": ("52.8", "0FYG"),
    "liver": ("50.5", "0FY0"),
    "kidney": ("55.6", "0TY0", "0TY1"),
}
TRANSPLANT_TITLES = {
    "heart": "Trasplante cardiaco",
    "cornea": "Trasplante de cornea",
    "bone_marrow": "Trasplante de medula osea/celulas madre",
    "pancreas": "Trasplante de pancreas",
    "liver": "Trasplante hepatico",
    "kidney": "Trasplante renal",
}


def _read_transplants(
    source: Warehouse, codes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Read transplant procedures that have a start date, with one row per procedure and matching ``organ``."""
    is_dated_transplant = present("start_date") & starts_with_any(
        "code", chain(*codes.values())
    )
    return (
        source.table("procedures")
        .filter(is_dated_transplant)
        .withColumn("organ", explode(code_categories("code", codes)))
    )


def transplants_by_year(
    spark: SparkSession,
    warehouse: str,
    years: tuple[int, int] = (2015, 2024),
    codes: Mapping[str, Sequence[str]] = TRANSPLANT_CODES,
) -> DataFrame:
    """Count transplant recipients per transplant type, pivoted to one column per year.

    Patients are counted rather than rows, because one operation is often coded several times and in both ICD versions.
    """
    transplants = _read_transplants(Warehouse(spark, warehouse), codes).filter(
        in_years("start_date", *years)
    )
    labelled_transplants = transplants.withColumn(
        "tipo_trasplante", decode("organ", TRANSPLANT_TITLES, col("organ"))
    )
    yearly_counts = pivot_patients_by_year(
        labelled_transplants,
        "tipo_trasplante",
        "start_date",
        range(years[0], years[1] + 1),
    )
    return yearly_counts.orderBy("tipo_trasplante")


def kaplan_meier(follow_ups: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's survival curve from one row per subject with follow-up ``days`` and a ``died`` flag.

    Subjects are pre-aggregated by day, so each window partition has at most one row per day.
    """
    daily_counts = follow_ups.groupBy(group_col, "days").agg(
        count("*").alias("leaving"), count_if("died").alias("deaths")
    )
    group_window = Window.partitionBy(group_col)
    risk_table = daily_counts.withColumn(
        "at_risk", F.sum("leaving").over(group_window.orderBy(desc("days")))
    )
    survival = product(1 - col("deaths") / col("at_risk")).over(
        group_window.orderBy("days")
    )
    return risk_table.filter(col("deaths") > 0).select(
        group_col, "days", "at_risk", "deaths", survival.alias("survival")
    )


def transplant_survival(
    spark: SparkSession,
    warehouse: str,
    organs: Sequence[str] = ("heart", "liver", "kidney"),
    as_of: datetime | None = None,
) -> DataFrame:
    """Estimate survival after a patient's first transplant of each organ, censored at ``as_of``."""
    source = Warehouse(spark, warehouse)
    censor_date = lit(now(as_of).date())
    first_transplants = (
        _read_transplants(source, {organ: TRANSPLANT_CODES[organ] for organ in organs})
        .groupBy("patient_ref", "organ")
        .agg(F.min("start_date").alias("transplanted"))
    )
    follow_ups = first_transplants.join(
        source.table("demographics"), "patient_ref"
    ).select(
        "organ",
        datediff(least("exitus_date", censor_date), "transplanted").alias("days"),
        (col("exitus_date") <= censor_date).alias("died"),
    )
    return kaplan_meier(follow_ups.filter(col("days") >= 0), "organ")
