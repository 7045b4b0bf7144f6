"""Identify imaging studies in the provisions table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff

from cohortlake.functions.predicates import all_of, decode
from cohortlake.operators.cohorts import ANCHOR_COLUMN, join_events_in_window

# Provision classes: the imaging category, its level-1 code, and the level-2 codes for CT and MRI with their labels.
IMAGING_CATEGORY = 6
IMAGING_LEVEL = "DIM"
CT, MRI = "039", "038"
MODALITIES = {CT: "TC", MRI: "RMN"}
# Names of the code sets for abdominal examinations.
ABDOMINAL_CT = "ct_abdominal"
ABDOMINAL_MRI = "mri_abdominal"


def build_class_predicates(modalities: Sequence[str] = (CT, MRI)) -> dict[str, Column]:
    """Return the class predicates a provision must satisfy to be a study of one of the given modalities."""
    return {
        "category": col("category") == IMAGING_CATEGORY,
        "level_1": col("level_1_ref") == IMAGING_LEVEL,
        "level_2": col("level_2_ref").isin(*modalities),
    }


def imaging_studies(
    provisions: DataFrame, codes: DataFrame, modalities: Sequence[str] = (CT, MRI)
) -> DataFrame:
    """Return studies of the given modalities whose ``prov_ref`` matches a ``code``, labelled in ``modalitat``.

    The label comes from the provision's class, regardless of which code set matched. Inferred classes are ignored.
    """
    imaging = provisions.filter(all_of(build_class_predicates(modalities).values()))
    matched_studies = imaging.join(codes, col("prov_ref") == col("code"), "left_semi")
    return matched_studies.withColumn("modalitat", decode("level_2_ref", MODALITIES))


def join_studies_in_window(cases: DataFrame, studies: DataFrame) -> DataFrame:
    """Join each case to the studies in its window, adding the study date and its signed day offset from the anchor."""
    matches = join_events_in_window(cases, studies, "start_date")
    study_date = col("start_date").cast("date")
    return matches.withColumns(
        {
            "data_prova": study_date,
            "dies_diferencia": datediff(study_date, ANCHOR_COLUMN),
        }
    )
