"""Counts at an explicit grain. Row counts mislead, as codes repeat within episodes and sections within reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
    year,
)

from cohortlake.functions import ColumnOrName

# The key column whose distinct values are counted for each grain.
GRAIN_KEYS = {
    "patients": "patient_ref",
    "episodes": "episode_ref",
    "reports": "report_id",
}


def count_by_grain(
    df: DataFrame, group_cols: Sequence[ColumnOrName], grains: Sequence[str]
) -> DataFrame:
    """Count ``occurrences`` (rows) and distinct ``patients``, ``episodes`` or ``reports`` per group."""
    counts = {"occurrences": count("*")} | {
        name: count_distinct(key) for name, key in GRAIN_KEYS.items()
    }
    return df.groupBy(*group_cols).agg(
        *(counts[grain].alias(grain) for grain in grains)
    )


def fill_missing_groups(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Left-join ``counts`` onto ``groups``, filling missing counts with zero."""
    measure_cols = [name for name in counts.columns if name not in groups.columns]
    return groups.join(counts, groups.columns, "left").fillna(0, measure_cols)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the non-null value with the highest count, breaking ties by the smallest value."""
    sort_key = struct((-col(count_col)).alias("rarity"), col(value_col))
    return F.min(when(col(value_col).isNotNull(), sort_key))[value_col]


def pivot_patients_by_year(
    df: DataFrame, label_col: str, time_col: str, years: Sequence[int]
) -> DataFrame:
    """Count distinct patients per label, with one column for each of ``years`` and 0 for missing counts."""
    counts = count_by_grain(df, [label_col, year(time_col).alias("year")], ["patients"])
    return (
        counts.groupBy(label_col).pivot("year", list(years)).sum("patients").fillna(0)
    )


def compute_attrition(df: DataFrame, criteria: Mapping[str, Column]) -> DataFrame:
    """Apply inclusion criteria in order and count the rows ``remaining`` and ``removed`` at each step, in one pass."""
    steps, included_before = [], lit(True)
    for step_no, (name, criterion) in enumerate(criteria.items(), 1):
        included_after = included_before & criterion
        counts = count_if(included_after).alias("remaining"), (
            count_if(included_before) - count_if(included_after)
        ).alias("removed")
        steps.append(
            struct(lit(step_no).alias("step_no"), lit(name).alias("step"), *counts)
        )
        included_before = included_after
    return df.agg(array(*steps).alias("steps")).select(inline("steps"))
