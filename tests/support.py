"""Test helpers for building small warehouses and comparing results."""

import inspect
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlake.sources.schemas import DATASETS, dataset_schema

parse_ts = datetime.fromisoformat

# Extraction time of the sample warehouses.
SNAPSHOT_TIME = datetime(2026, 7, 1)


def get_sample_warehouse_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_records(
    columns: str, rows: Iterable[Sequence], **defaults: object
) -> list[dict]:
    """Build dataset records from space-separated column names, row values and defaults shared by all rows."""
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_dataset(path: Path, dataset: str, rows: Iterable[Mapping]) -> None:
    """Write rows to Parquet using the dataset's declared schema. Omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(dataset_schema(dataset))), path
    )


def write_warehouse(warehouse_dir: Path, **datasets: Iterable[Mapping]) -> str:
    """Write a complete warehouse and return its path. Omitted datasets are written empty."""
    assert set(datasets) <= DATASETS
    for name in DATASETS:
        write_dataset(warehouse_dir / f"{name}.parquet", name, datasets.get(name, []))
    return str(warehouse_dir)


def note(
    report_id: str, version: str, *sections: tuple[str | None, str | None]
) -> dict:
    """Build the record for one report version from (code, text) section pairs."""
    section_records = [
        {"section_id": code, "section_index": 0, "section_text": text}
        for code, text in sections
    ]
    return {"id": report_id, "version": version, "sections": section_records}


def interrupt_at_call(
    target: type, method: str, call_number: int
) -> AbstractContextManager:
    """Patch a method so that call ``call_number`` (1-based) raises ``InterruptedError`` instead of running."""
    original = getattr(target, method)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call_number:
            raise InterruptedError
        return original(*args, **kwargs)

    return patch.object(target, method, wrapper)


@contextmanager
def plan_metric(operator: str, metric: str) -> Iterator[list[int]]:
    """Collect ``metric`` from every ``operator`` node in the physical plans of Parquet writes within the block."""
    values = []
    original_write = DataFrameWriter.parquet

    def visit(node) -> None:
        name, children = node.nodeName(), node.children()
        if name == operator:
            values.append(node.metrics().apply(metric).value())
        elif name == "AdaptiveSparkPlan":
            visit(node.executedPlan())
        elif name.endswith("QueryStage"):
            visit(node.plan())
        for i in range(children.size()):
            visit(children.apply(i))

    def write_with_metrics(writer: DataFrameWriter, path: str) -> None:
        execution = writer._df._jdf.queryExecution()
        execution.toRdd().count()
        visit(execution.executedPlan())
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", write_with_metrics):
        yield values


def collect_tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and optionally selecting a subset of columns."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(
        zip(
            *(
                column.to_pylist()
                for column in (table.select(columns) if columns else table).columns
            )
        )
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in a deterministic, null-safe order so that two multisets of rows can be compared."""

    def to_sort_key(value: object) -> str:
        return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)

    return sorted(map(tuple, rows), key=lambda row: list(map(to_sort_key, row)))


def _same(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the result contains exactly the expected rows, including duplicates, in any order."""
    actual_rows = sort_rows(collect_tuples(result))
    expected_rows = sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_same, got, want)
        ), f"{got} instead of {want}"
    assert len(actual_rows) == len(expected_rows)


def get_sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def run_sql(warehouse: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in DATASETS:
            connection.read_parquet(f"{warehouse}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: DataFrame, warehouse: str, statement: str) -> None:
    """Assert that the result has the same column names, types and rows as the statement run in DuckDB."""
    actual = result.toArrow()
    expected = run_sql(warehouse, statement)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_rows_equal(actual, collect_tuples(expected))
