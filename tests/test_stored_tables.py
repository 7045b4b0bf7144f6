"""Tests for overwriting, resuming and merging stored tables."""

import logging
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from cohortlake.plans.clinical.current_labs import labs_incremental_merge, merge_load
from cohortlake.plans.clinical.vitals import rc_episode_backfill
from cohortlake.plans.warehouse.codes import code_dictionary
from cohortlake.plans.warehouse.yearly import yearly_extract
from cohortlake.sources.files import staged, new_checkpoint_path
from cohortlake.sources.tables import (
    LayeredTable,
    PartitionedTable,
    Partitioning,
    read_table,
    save_table,
    list_superseded_versions,
)
from cohortlake.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    parse_ts,
    create_df,
    get_sql_path,
    interrupt_at_call,
    collect_tuples,
    write_warehouse,
)


def test_checkpoint_path_is_under_session_checkpoint_dir(spark):
    assert new_checkpoint_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_checkpoint_path(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_staged_copy_is_deleted_on_context_exit(spark):
    with staged(spark, spark.range(3)) as df:
        staging_dir = Path(df.inputFiles()[0].removeprefix("file://")).parent
        assert df.count() == 3 and staging_dir.exists()
    assert not staging_dir.exists() and staging_dir.parent.exists()


def test_failed_write_preserves_table_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    save_table(spark.range(2), str(tmp_path))
    with pytest.raises(PySparkException):
        save_table(
            spark.range(9).filter(assert_true(col("id") < 8).isNull()), str(tmp_path)
        )
    assert_rows_equal(read_table(spark, str(tmp_path)), [(0,), (1,)])
    save_table(spark.range(0), str(tmp_path))
    assert (
        read_table(spark, str(tmp_path)).dtypes == [("id", "bigint")]
        and read_table(spark, str(tmp_path)).isEmpty()
    )
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    def make_df(*pairs):
        return create_df(spark, "key int, value string", pairs)

    table = PartitionedTable(
        spark, str(tmp_path), make_df().schema, Partitioning("tens", "key div 10")
    )
    table.upsert(make_df((1, "a"), (2, "b"), (-11, "c")), ["key"])
    untouched_files = table.read([-1]).inputFiles()
    table.upsert(make_df((2, "B"), (3, "d")), ["key"])
    table.upsert(make_df((3, "D")), ["key"])
    assert_rows_equal(
        read_table(spark, str(tmp_path)), [(1, "a"), (2, "B"), (3, "D"), (-11, "c")]
    )
    assert table.read([-1]).inputFiles() == untouched_files
    assert [
        Path(path).name for path in list_superseded_versions(spark, str(tmp_path))
    ] == ["v000001", "v000003"]


def test_layered_table_replaces_whole_groups_and_compacts_layers(spark, tmp_path):
    def make_df(pairs):
        return create_df(spark, "key int, value int", pairs)

    table = LayeredTable(
        spark, str(tmp_path), make_df([]).schema, Partitioning("part", "0"), ["key"]
    )
    expected = {}
    layer_counts = []
    for update in range(17):
        key = update % 5
        expected[key] = [(key, update)] * (1 + update % 3)
        table.add(make_df(expected[key]), [0])
        layer_counts.append(len(table.notes["folders"]))
    assert layer_counts == [1, 2, 3, 1, 2, 3, 4, 2, 3, 4, 5, 3, 4, 5, 6, 1, 2]
    assert_rows_equal(read_table(spark, str(tmp_path)), sum(expected.values(), []))
    assert len(list_superseded_versions(spark, str(tmp_path))) == 16


def test_table_rejects_partitioning_mismatch_and_stale_writer(spark, tmp_path):
    df = spark.range(3)
    partitioning = Partitioning("part", "id % 2")
    writer, stale_writer = (
        PartitionedTable(spark, str(tmp_path), df.schema, partitioning)
        for _ in range(2)
    )
    writer.upsert(df, ["id"])
    with pytest.raises(FileExistsError):
        stale_writer.upsert(df, ["id"])
    with pytest.raises(ValueError, match="divided by id % 2"):
        PartitionedTable(
            spark, str(tmp_path), df.schema, Partitioning("part", "id % 3")
        )


@pytest.mark.parametrize("job", [code_dictionary, rc_episode_backfill])
def test_rerun_overwrites_table(spark, awkward, empty, tmp_path, job):
    assert (
        job(spark, awkward, str(tmp_path)).count()
        == read_table(spark, str(tmp_path)).count()
        > 0
    )
    job(spark, empty, str(tmp_path))
    assert read_table(spark, str(tmp_path)).isEmpty()


def test_yearly_extract_backfills_missing_years_and_reprocesses_requested_years(
    spark, empty, tmp_path, caplog
):
    def run_extract(tag: str, years: list[int], **options) -> list[tuple]:
        df = create_df(
            spark,
            "tag string, start_date timestamp_ntz",
            [(tag, parse_ts(f"{year}-12-31")) for year in years],
        )
        stored_df = yearly_extract(
            spark,
            empty,
            str(tmp_path),
            (2020, 2023),
            lambda _: df,
            years_per_pass=2,
            **options,
        )
        return sorted(collect_tuples(stored_df, "extract_year", "tag"))

    caplog.set_level(logging.INFO, "cohortlake")
    with interrupt_at_call(PartitionedTable, "replace", 2), pytest.raises(
        InterruptedError
    ):
        run_extract("first", [2019, 2020, 2022])
    assert run_extract("second", [2020, 2021, 2022, 2023]) == [
        (2020, "first"),
        (2022, "second"),
        (2023, "second"),
    ]
    assert (
        "3 rows" in caplog.text
        and "{2020: 1, 2021: 0, 2022: 1, 2023: 1}" in caplog.text
    )
    assert run_extract("third", [2020, 2021], redo=[2021, 2022]) == [
        (2020, "first"),
        (2021, "third"),
        (2023, "second"),
    ]


def test_yearly_extract_passes_year_and_rejects_output_of_different_extraction(
    spark, empty, tmp_path
):
    def make_extraction(month: int):
        def extraction(source: Warehouse, year: int):
            return source.spark.sql(
                f"SELECT {year} AS told, TIMESTAMP_NTZ '{year}-{month}-01' AS start_date"
            )

        return extraction

    for end_year in (2020, 2021):
        stored_df = yearly_extract(
            spark, empty, str(tmp_path), (2020, end_year), make_extraction(1)
        )
    assert_rows_equal(stored_df.drop("start_date"), [(2020, 2020), (2021, 2021)])
    with pytest.raises(ValueError, match="another extraction"):
        yearly_extract(spark, empty, str(tmp_path), (2021, 2021), make_extraction(2))


def test_redelivered_load_with_changed_value_is_merged(spark, tmp_path):
    lab_result = {
        "source": "labs",
        "patient_ref": 1,
        "extrac_date": parse_ts("2024-01-05"),
        "lab_sap_ref": "LAB110",
    }
    for value in (1.0, 2.0):
        warehouse = write_warehouse(
            tmp_path / str(value), measurements=[lab_result | {"result_num": value}]
        )
        assert collect_tuples(
            labs_incremental_merge(spark, warehouse, str(tmp_path / "out"), []),
            "result_num",
        ) == [(value,)]


def test_lab_loads_merge_in_any_order_and_invalid_rows_are_quarantined(spark, tmp_path):
    lab_result = {
        "source": "labs",
        "patient_ref": 1,
        "extrac_date": parse_ts("2024-01-05"),
        "lab_sap_ref": "LAB110",
    }
    measurements = [
        lab_result
        | {
            "result_num": 90.0,
            "load_date": parse_ts("2024-01-06"),
            "units": "original",
        },
        lab_result
        | {
            "result_num": 9.0,
            "load_date": parse_ts("2024-03-01"),
            "units": "correction",
        },
        lab_result | {"patient_ref": None, "units": "correction"},
    ]
    labs = Warehouse(
        spark, write_warehouse(tmp_path / "in", measurements=measurements)
    ).table("labs")
    output = str(tmp_path / "out")
    loads = ["correction", "original", "correction"]
    assert [
        merge_load(labs.filter(col("units") == name), output, name) for name in loads
    ] == [True, True, False]
    assert collect_tuples(read_table(spark, f"{output}/current"), "result_num") == [
        (9.0,)
    ]
    quarantine_df = spark.read.parquet(
        f"{output}/loads/correction/v000001/screening=quarantine"
    )
    assert collect_tuples(quarantine_df, "patient_ref", "lab_sap_ref") == [
        (None, "LAB110")
    ]


def test_lab_merge_resumes_after_interruption(spark, awkward, tmp_path):
    with interrupt_at_call(PartitionedTable, "replace", 2), pytest.raises(
        InterruptedError
    ):
        labs_incremental_merge(spark, awkward, str(tmp_path))
    committed_df = read_table(spark, str(tmp_path / "current"))
    assert (
        not committed_df.isEmpty()
        and committed_df.filter(F.year("load_date") >= 2024).isEmpty()
    )
    result = labs_incremental_merge(spark, awkward, str(tmp_path))
    assert_matches_sql(
        result, awkward, get_sql_path(labs_incremental_merge).read_text()
    )
    assert len(list(tmp_path.glob("loads/open-*/v*"))) == 1
