"""Structured forms, where each save stores a full snapshot of the answers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from cohortlake.functions.predicates import is_finite, present
from cohortlake.sources.warehouse import Warehouse
from cohortlake.vocabulary import EPISODE_KEYS


def pivot_latest_answers(answers: DataFrame, questions: Sequence[str]) -> DataFrame:
    """Pivot the latest snapshot to one row per episode and form, with a lower-case column per question.

    ``answers`` has form_ref, form_date, question_ref and value_num. A question missing from the latest snapshot
    is null, since it may have been cleared on purpose. Multiple answers to a question resolve to the maximum.
    """
    form_keys = [*EPISODE_KEYS, "form_ref"]
    question = col("question_ref")
    value = col("value_num")
    answer_aggs = {
        code.lower(): F.max(when((question == code) & is_finite(value), value))
        for code in questions
    }
    snapshots = (
        answers.filter(present(*form_keys, "form_date", question))
        .groupBy(*form_keys, "form_date")
        .agg(
            struct(
                "form_date",
                count_distinct(question).alias("n_questions"),
                *(answer.alias(name) for name, answer in answer_aggs.items()),
            ).alias("save")
        )
    )
    latest_snapshots = snapshots.groupBy(*form_keys).agg(
        count("*").alias("n_saves"), F.max("save").alias("save")
    )
    answer_cols = (col("save")[name].alias(name) for name in answer_aggs)
    return latest_snapshots.select(
        *form_keys, "save.form_date", "n_saves", "save.n_questions", *answer_cols
    )


def latest_form_answers(
    spark: SparkSession, warehouse: str, questions: Sequence[str]
) -> DataFrame:
    """Pivot the ``dynamic_forms`` table to one row per episode and form, using the latest snapshot."""
    return pivot_latest_answers(
        Warehouse(spark, warehouse).table("dynamic_forms"), questions
    )
