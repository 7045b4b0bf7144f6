"""Risk of a long hospital stay, predicted at admission."""

import logging
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    zeroifnull,
)

from cohortlake.functions.predicates import present
from cohortlake.functions.times import age_in_years, instant
from cohortlake.operators.ordered import Measure, with_running_aggregates
from cohortlake.sources.files import materialize
from cohortlake.sources.warehouse import Warehouse
from cohortlake.vocabulary import INPATIENT_TYPES

log = logging.getLogger(__name__)

FEATURES = ("age", "age_unknown", "female", "surgical", "earlier_admissions")
# Imputed for a missing age, so the predicted risk stays plausible even if the training set has no missing ages.
IMPUTED_AGE = 65
MAX_AGE = 105
PRIOR_ADMISSIONS_CAP = 8


def _build_admission_features(source: Warehouse) -> DataFrame:
    """Return inpatient episodes with the features available at admission. Every feature is a small integer."""
    episodes = source.table("episodes").filter(
        col("episode_type_ref").isin(*INPATIENT_TYPES) & present("start_date")
    )
    admission_keys = ["patient_ref", "start_date"]
    admissions = (
        episodes.select(*admission_keys).filter(present(*admission_keys)).distinct()
    )
    history = with_running_aggregates(
        admissions,
        ["patient_ref"],
        ["start_date"],
        before={"earlier": Measure(F.sum, lit(1))},
    )
    demographics = source.table("demographics").select(
        "patient_ref", "birth_date", "sex"
    )
    age = age_in_years("birth_date", "start_date")
    return (
        episodes.join(history, admission_keys, "left")
        .join(demographics, "patient_ref", "left")
        .withColumns(
            {
                "age": least(
                    greatest(coalesce(age, lit(IMPUTED_AGE)), lit(0)), lit(MAX_AGE)
                ),
                "age_unknown": age.isNull().cast("int"),
                "female": col("sex").eqNullSafe(2).cast("int"),
                "surgical": (col("episode_type_ref") == "HOSP_IQ").cast("int"),
                "earlier_admissions": least(
                    zeroifnull("earlier"), lit(PRIOR_ADMISSIONS_CAP)
                ),
            }
        )
    )


def _fit_risk_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression."""
    class_counts = dict(train_df.groupBy("long_stay").count().collect())
    if len(class_counts) < 2:
        return lit((class_counts.get(True, 0) + 1) / (sum(class_counts.values()) + 2))
    # Aggregating to counts per feature combination is lossless and yields at most a few thousand rows. Fitting
    # them in a fixed order makes the model independent of the input partitioning.
    group_cols = [*FEATURES, "long_stay"]
    group_counts = (
        train_df.groupBy(*group_cols)
        .count()
        .repartition(1)
        .sortWithinPartitions(*group_cols)
    )
    examples = group_counts.select(
        array_to_vector(array(*FEATURES)).alias("features"),
        col("long_stay").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-5).fit(examples)
    score = sum(
        float(weight) * col(name)
        for weight, name in zip(model.coefficients.toArray(), FEATURES)
    )
    return 1 / (1 + exp(-(score + model.intercept)))


def long_stay_model(
    spark: SparkSession,
    warehouse: str,
    learn_before: datetime = datetime(2025, 1, 1),
    hours: int = 168,
) -> DataFrame:
    """Predict at admission whether a stay will exceed ``hours``, for stays starting on or after ``learn_before``.

    The model is trained on completed stays that started earlier, using age, sex, admission type and the
    number of prior admissions. The ROC AUC on the returned stays is logged.
    """
    length_of_stay = col("end_date") - col("start_date")
    stays = (
        _build_admission_features(Warehouse(spark, warehouse))
        .filter(length_of_stay >= timedelta(0))
        .select(
            "episode_ref",
            *FEATURES,
            (length_of_stay > timedelta(hours=hours)).alias("long_stay"),
            (col("start_date") >= instant(learn_before)).alias("held_out"),
        )
    )
    stays = materialize(stays, "stay-features")
    risk = _fit_risk_model(stays.filter(~col("held_out")))
    predictions = stays.filter("held_out").select(
        "episode_ref", "long_stay", risk.alias("risk")
    )

    prediction_counts = predictions.groupBy(
        "risk", col("long_stay").cast("double").alias("label")
    ).count()
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="count", numBins=0
    ).evaluate(prediction_counts)
    log.info("Area under the ROC curve on the held-out stays: %.3f", auc)
    return predictions
