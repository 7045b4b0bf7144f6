from pathlib import Path

import pytest
from pyspark.sql.functions import col, least, lit, when

from cohortlake.llm import frames
from cohortlake.llm.frames import lookup, staging
from cohortlake.operators.rows import assign_row_numbers
from cohortlake.session import temporary_settings
from tests.support import assert_rows_equal, create_df


@pytest.fixture(autouse=True)
def as_if_large(spark):
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, large_table_conf):
        yield


@pytest.fixture
def one_hot_key(spark):
    return spark.range(8_000, numPartitions=4).withColumn(
        "key", when(col("id") > 0, least("id", lit(2)))
    )


def largest_partition_fraction(df):
    sizes = df.rdd.glom().map(len).collect()
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("limit", [-1, frames.BROADCAST_BYTES])
def test_lookup_handles_skew_and_broadcasts_only_below_threshold(
    spark, one_hot_key, monkeypatch, limit
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", limit)
    joined_df = lookup(
        one_hot_key,
        create_df(spark, "key long, salt string", [(2, "found"), (9, "unused")]),
        "key",
        "id",
    )
    assert (
        "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == (limit > 0)
    assert largest_partition_fraction(joined_df) < 0.4
    assert_rows_equal(
        joined_df.groupBy("key", "salt").count(),
        [(None, None, 1), (1, None, 1), (2, "found", 7_998)],
    )


def test_row_numbering_spreads_hot_key_across_partitions(one_hot_key):
    numbered_df = assign_row_numbers(one_hot_key, "key", ["id"], "n").filter("key = 2")
    assert largest_partition_fraction(numbered_df) < 0.4
    assert_rows_equal(numbered_df.select("n"), zip(range(7_998)))


def test_staged_tables_are_removed_on_context_exit(spark):
    with staging(spark) as stage:
        file = Path(stage(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.parent.exists()
