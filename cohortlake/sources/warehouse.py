"""Read access to the hospital warehouse, a folder of ``<dataset>.parquet`` files or folders."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when
from pyspark.sql.types import ArrayType, DataType, StructType

from cohortlake.functions import ColumnOrName, as_column
from cohortlake.functions.predicates import any_of, present
from cohortlake.operators.notes import normalize_reports
from cohortlake.operators.rows import union_by_name
from cohortlake.sources import files
from cohortlake.sources.schemas import (
    DATASETS,
    HOSPITAL_KEYS,
    TABLES,
    dataset_schema,
    resolve_table,
)


class SchemaError(ValueError):
    """Raised when data does not match the declared schema."""


class TableSelection:
    """A row filter (``where``) and column projection on one table, used by ``Warehouse.stack``."""

    def __init__(
        self, table: str, where: Column | None = None, **columns: ColumnOrName
    ):
        self.table = table
        self.dataset, table_filter = resolve_table(table)
        self.rows = expr(table_filter) if where is None else expr(table_filter) & where
        self.columns = {name: as_column(column) for name, column in columns.items()}


def _flatten_column_types(data_type: DataType, field_path: str = "") -> dict[str, str]:
    """Map the full path of every leaf column, including nested fields, to its data type."""
    if isinstance(data_type, ArrayType):
        return _flatten_column_types(data_type.elementType, f"{field_path}[]")
    if isinstance(data_type, StructType):
        nested_types = (
            _flatten_column_types(
                child.dataType, f"{field_path}.{child.name}".lstrip(".")
            )
            for child in data_type
        )
        return {
            leaf_path: type_name
            for child_types in nested_types
            for leaf_path, type_name in child_types.items()
        }
    return {field_path: data_type.simpleString()}


@lru_cache
def _read_file_schema(
    spark: SparkSession, path: str, stamp: tuple[int, int]
) -> StructType:
    """Read a Parquet file's schema. This triggers a Spark job, so it is cached by file signature (``stamp``)."""
    return spark.read.parquet(path).schema


@dataclass(frozen=True)
class Warehouse:
    """Table reader that exposes keys as ``patient_ref`` and ``episode_ref``, even if stored as ``nhc`` and ``episode_sap``."""

    spark: SparkSession
    folder: str
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, compare=False, repr=False
    )

    def path(self, dataset: str) -> str:
        return f"{self.folder}/{dataset}.parquet"

    def _stored(self, dataset: str) -> DataFrame:
        if dataset not in self._opened:
            path = files.require_path(
                self.spark, self.path(dataset), f"the dataset {dataset}"
            )
            signature = files.get_file_signature(self.spark, path)
            reader = (
                self.spark.read.schema(_read_file_schema(self.spark, path, signature))
                if signature
                else self.spark.read
            )
            self._opened[dataset] = reader.parquet(path)
        return self._opened[dataset]

    def stored_keys(self, dataset: str) -> dict[str, str]:
        """Map canonical key names to their stored column names, for keys whose names differ in this dataset."""
        columns = self._stored(dataset).columns
        keys = (
            HOSPITAL_KEYS.keys() & dataset_schema(dataset).names
            if dataset in DATASETS
            else HOSPITAL_KEYS
        )
        return {
            key: HOSPITAL_KEYS[key]
            for key in keys
            if key not in columns and HOSPITAL_KEYS[key] in columns
        }

    def dataset(self, name: str, undeclared: bool = False) -> DataFrame:
        """Read a dataset with the rows of all its tables. Set ``undeclared`` to include columns outside its schema.

        Raises ``SchemaError`` if a declared column is missing or has a different type.
        """
        df = self._stored(name)
        for key, stored_name in self.stored_keys(name).items():
            df = df.withColumnRenamed(stored_name, key)
        if name not in DATASETS:
            return df
        schema = dataset_schema(name)
        actual_types = _flatten_column_types(df.schema)
        for column, expected_type in _flatten_column_types(schema).items():
            if actual_types.get(column) != expected_type:
                actual_type = actual_types.get(column, "missing")
                raise SchemaError(
                    f"Column {column} of {name} should be {expected_type} but is {actual_type}"
                )
        return df if undeclared else df.selectExpr(*schema.names)

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Undeclared tables, such as ``surgery``, keep all stored columns."""
        if name not in TABLES:
            return self.dataset(name)
        spec = TABLES[name]
        return (
            self.dataset(spec.dataset).filter(spec.rows).selectExpr(*spec.schema.names)
        )

    def table_names(self) -> list[str]:
        """List the tables available in this warehouse."""
        children = files.list_child_names(
            self.spark, files.require_path(self.spark, self.folder, "the warehouse")
        )
        stored_datasets = {
            name.removesuffix(".parquet")
            for name in children
            if name.endswith(".parquet")
        }
        return [
            name for name, spec in TABLES.items() if spec.dataset in stored_datasets
        ] + sorted(stored_datasets - DATASETS)

    def verify(self, tables: Iterable[str]) -> None:
        """Validate the tables' schemas eagerly rather than on first use."""
        for dataset in sorted(
            {TABLES[name].dataset for name in tables if name in TABLES}
        ):
            self.dataset(dataset)

    def notes(self) -> DataFrame:
        """Return the clinical reports without identifying fields, normalized for ``operators.notes``."""
        return normalize_reports(self.table("clinical_reports"))

    def codes(self, *set_names: str) -> DataFrame:
        """Return the ``code`` column of the named code sets, for use in a semi-join."""
        return (
            self.table("code_sets")
            .filter(col("set_name").isin(*set_names))
            .select("code")
        )

    def stack(
        self,
        label_column: str,
        selections: Mapping[str, TableSelection],
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Union selections from several tables, scanning each dataset only once.

        The result has the ``keep`` columns, each selection's name in ``label_column``, and all selected columns,
        which are null for selections that do not define them.
        """
        column_names = list(
            dict.fromkeys(
                name for selection in selections.values() for name in selection.columns
            )
        )
        projections_by_dataset = defaultdict(list)
        for label, selection in selections.items():
            columns = (
                selection.columns.get(name, lit(None)).alias(name)
                for name in column_names
            )
            projections_by_dataset[selection.dataset].append(
                (selection.rows, struct(lit(label).alias(label_column), *columns))
            )
        return union_by_name(
            self.dataset(dataset)
            .filter(any_of(predicate for predicate, _ in projections))
            .select(
                *keep,
                inline(
                    array(
                        *(
                            when(predicate, projection)
                            for predicate, projection in projections
                        )
                    )
                ),
            )
            .filter(present(label_column))
            for dataset, projections in projections_by_dataset.items()
        )
