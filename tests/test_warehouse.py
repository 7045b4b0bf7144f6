"""Tests for schema validation, schema-qualified SQL and optional warehouse tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from cohortlake.plans.clinical.forms import latest_form_answers
from cohortlake.plans.clinical.surgery import pathology_pairs, surgery_detail
from cohortlake.plans.warehouse.access import sql_query, table_scan
from cohortlake.plans.warehouse.codes import code_lookup
from cohortlake.sources.catalog import PRIMARY_SCHEMA, VALIDATION_SCHEMA, resolve_schema
from cohortlake.sources.warehouse import SchemaError, Warehouse
from tests.support import (
    assert_rows_equal,
    parse_ts,
    create_df,
    collect_tuples,
    write_warehouse,
)


@pytest.fixture
def add_table(spark, tmp_path):
    def write_table(name: str, schema: str, *rows: tuple) -> None:
        pq.write_table(
            create_df(spark, schema, rows).toArrow(), tmp_path / f"{name}.parquet"
        )

    return write_table


@pytest.mark.parametrize(
    ("dataset", "damage", "message"),
    [
        (
            "episodes",
            lambda df: df.drop("end_date"),
            "end_date of episodes should be timestamp_ntz but is missing",
        ),
        (
            "codings",
            lambda df: df.withColumn("code", lit(1)),
            "code of codings should be string but is int",
        ),
        (
            "clinical_reports",
            lambda df: df.withColumn(
                "demographic_data", col("demographic_data").dropFields("sex")
            ),
            "demographic_data.sex",
        ),
    ],
)
def test_schema_error_names_invalid_column(
    spark, empty, tmp_path, dataset, damage, message
):
    warehouse = write_warehouse(tmp_path)
    pq.write_table(
        damage(Warehouse(spark, empty).dataset(dataset)).toArrow(),
        tmp_path / f"{dataset}.parquet",
    )
    with pytest.raises(SchemaError, match=message):
        table_scan(spark, warehouse)


def test_reads_dataset_partitioned_by_source(spark, awkward, tmp_path):
    unpartitioned = Warehouse(spark, awkward)
    partitioned = Warehouse(spark, str(tmp_path))
    unpartitioned.dataset("measurements").write.partitionBy("source").parquet(
        partitioned.path("measurements")
    )
    partitioned.verify(partitioned.table_names())
    assert_rows_equal(
        partitioned.table("rc"), collect_tuples(unpartitioned.table("rc"))
    )


def test_published_tables_exclude_rows_and_columns_of_other_sources(spark, awkward):
    row_counts = dict(
        collect_tuples(
            table_scan(spark, awkward, schema="published"), "table_name", "n_rows"
        )
    )
    perfusions = spark.table("published.perfusions")
    assert perfusions.count() == row_counts["perfusions"]
    assert "infusion_rate" in perfusions.columns and not {
        "source",
        "dose",
        "given",
    } & set(perfusions.columns)


def test_does_not_overwrite_externally_created_view(spark, awkward):
    spark.sql("CREATE DATABASE shared")
    spark.sql("CREATE VIEW shared.episodes AS SELECT 'theirs' AS owner")
    with pytest.raises(ValueError, match="choose another schema"):
        sql_query(spark, awkward, "SELECT * FROM shared.episodes", schema="shared")
    assert collect_tuples(spark.table("shared.episodes")) == [("theirs",)]


def test_bound_parameters_prevent_sql_injection(spark, awkward):
    statement = "SELECT accession_number, category FROM Clinical.PROVISIONS WHERE prov_descr = :text"
    assert not sql_query(spark, awkward, statement, {"text": "d'alta"}).isEmpty()
    result = sql_query(spark, awkward, statement, {"text": "x' OR '1' = '1"})
    assert result.isEmpty() and result.dtypes == [
        ("accession_number", "string"),
        ("category", "int"),
    ]


def test_schema_falls_back_only_from_primary_to_validation(
    spark, awkward, empty, tmp_path
):
    schemas = {PRIMARY_SCHEMA: awkward, VALIDATION_SCHEMA: empty}
    missing_path = str(tmp_path / "missing")
    assert [
        resolve_schema(spark, schemas, name).warehouse.folder for name in schemas
    ] == [awkward, empty]
    assert (
        resolve_schema(spark, schemas | {PRIMARY_SCHEMA: missing_path}).used_fallback
        and not resolve_schema(spark, schemas).used_fallback
    )
    with pytest.raises(LookupError, match="These exist: archive, clinical$"):
        resolve_schema(
            spark,
            schemas | {VALIDATION_SCHEMA: missing_path, "archive": empty},
            VALIDATION_SCHEMA,
        )


def test_schema_fallback_renames_key_columns_but_not_literals(spark, awkward):
    statement = "SELECT episode_ref, 'patient_ref' AS text FROM clinical.episodes WHERE episode_ref = 5"
    result = sql_query(spark, awkward, statement, stored_as=VALIDATION_SCHEMA)
    assert result.columns == ["episode_sap", "text"] and collect_tuples(result) == [
        (5, "patient_ref")
    ]
    direct_result = sql_query(
        spark,
        awkward,
        f"SELECT count(nhc) FROM {VALIDATION_SCHEMA}.demographics",
        schema=VALIDATION_SCHEMA,
    )
    assert collect_tuples(direct_result) == [(11,)]


def test_surgery_tables(spark, tmp_path, add_table):
    day = parse_ts("2024-01-01")
    times = [parse_ts(f"2024-01-01 0{hour}:00") for hour in (1, 2, 3)]
    add_table(
        "surgery",
        "surgery_ref int, patient_ref bigint, start_date timestamp_ntz, end_date timestamp_ntz,"
        "surgery_code string, surgery_code_descr string",
        (1, 10, day, None, "Q1", "tx ronyó"),
        (2, 20, day, None, "Q2", "cataracta"),
        (None, 30, day, None, "Q3", "tx ronyo robot"),
    )
    add_table(
        "surgery_team",
        "surgery_ref int, task_descr string",
        (1, "a"),
        (1, "b"),
        (9, "c"),
        (None, "d"),
    )
    events = [(1, "step", time) for time in reversed(times)]
    add_table(
        "surgery_timestamps",
        "surgery_ref int, event_descr string, event_timestamp timestamp_ntz",
        *events,
    )
    rows = collect_tuples(
        surgery_detail(spark, str(tmp_path)),
        "patient_ref",
        "event_timestamp",
        "task_descr",
    )
    assert rows == [
        *((10, time, task) for time in times for task in "ab"),
        (20, None, None),
        (30, None, None),
    ]
    matches_df = code_lookup(
        spark, str(tmp_path), {"surgery": ["^tx rony[oó]"]}, regex=True
    )
    assert_rows_equal(matches_df.select("code"), [("Q1",), ("Q3",)])
    assert collect_tuples(
        sql_query(spark, str(tmp_path), "SELECT count(*) FROM clinical.surgery_team")
    ) == [(4,)]


def test_pathology_tables(spark, tmp_path, add_table):
    add_table(
        "pathology_sample",
        "case_ref string, sample_ref string",
        ("c", "1"),
        ("c", "1"),
        ("c", "2"),
        ("c", None),
    )
    findings = [
        ("c", "1", "L", "recte"),
        ("c", "1", "L", "còlon"),
        ("c", "1", "L", "recte"),
        ("c", "1", "M", None),
    ]
    schema = "case_ref string, sample_ref string, diag_type string, diag_descr string"
    add_table("pathology_diagnostic", schema, *findings, ("c", "3", "M", "orphan"))
    assert_rows_equal(
        pathology_pairs(spark, str(tmp_path)),
        [("c", "1", "còlon|recte", None), ("c", "2", None, None)],
    )


def test_latest_form_answers_does_not_forward_fill_from_earlier_saves(
    spark, tmp_path, add_table
):
    first_save = parse_ts("2024-01-01")
    last_save = parse_ts("2024-01-02")
    answers = [
        (first_save, "PES", 70.0),
        (first_save, "EVA", 8.0),
        (last_save, "EVA", 2.0),
        (last_save, "EVA", float("nan")),
    ]
    answer_schema = "form_date timestamp_ntz, question_ref string, value_num double"
    key_schema = "patient_ref bigint, episode_ref bigint, form_ref string"
    add_table(
        "dynamic_forms",
        f"{key_schema}, {answer_schema}",
        *((1, 2, "F", *answer) for answer in answers),
    )
    assert collect_tuples(
        latest_form_answers(spark, str(tmp_path), ["PES", "EVA"])
    ) == [(1, 2, "F", last_save, 2, 1, None, 2.0)]
