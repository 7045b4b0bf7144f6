"""Schema-qualified access to warehouse tables, supporting both key naming conventions.

The primary schema names its keys ``patient_ref`` and ``episode_ref``. The validation schema names them
``nhc`` and ``episode_sap``. Only column names are mapped, never values, so do not join across the two schemas.
"""

import logging
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortlake.functions.times import instant
from cohortlake.sources.files import exists, qualify_path, new_checkpoint_path
from cohortlake.sources.schemas import HOSPITAL_KEYS, resolve_table
from cohortlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PRIMARY_SCHEMA = "clinical"
VALIDATION_SCHEMA = "clinical_validation"
KEY_NAMES_BY_SCHEMA = {VALIDATION_SCHEMA: HOSPITAL_KEYS}
# View property that records which warehouse owns the view.
OWNER_PROPERTY = "cohortlake.warehouse"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _can_replace_view(spark: SparkSession, view: str, folder: str) -> bool:
    """Return whether a view can be safely created or replaced.

    It can if the name is unused or this warehouse owns the view. In an in-memory catalog, which no other process
    can see, a view owned by any warehouse can be replaced.
    """
    if not spark.catalog.tableExists(view):
        return True
    owner = dict(spark.sql(f"SHOW TBLPROPERTIES {view}").collect()).get(OWNER_PROPERTY)
    return owner == folder or (
        owner is not None
        and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    )


@dataclass(frozen=True)
class ResolvedSchema:
    """The schema selected for a request: the ``requested`` schema if it exists, otherwise its fallback."""

    name: str
    requested: str
    warehouse: Warehouse

    @property
    def used_fallback(self) -> bool:
        return self.name != self.requested

    def with_own_keys(self, df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed(KEY_NAMES_BY_SCHEMA.get(self.name, {}))

    def key(self, primary_name: str) -> str:
        return KEY_NAMES_BY_SCHEMA.get(self.name, {}).get(primary_name, primary_name)

    def table(self, name: str) -> DataFrame:
        return self.with_own_keys(self.warehouse.table(name))

    def _query(self, table: str) -> str:
        dataset, row_filter = resolve_table(table)
        stored_keys = self.warehouse.stored_keys(dataset)
        view_keys = KEY_NAMES_BY_SCHEMA.get(self.requested, {})
        columns = ", ".join(
            f"{_quote_identifier(stored_keys.get(column, column))} AS {_quote_identifier(view_keys.get(column, column))}"
            for column in self.warehouse.table(table).columns
        )
        path = _quote_identifier(
            qualify_path(self.warehouse.spark, self.warehouse.path(dataset))
        )
        return f"SELECT {columns} FROM parquet.{path} WHERE {row_filter}"

    def publish(self, tables: Iterable[str]) -> None:
        """Validate tables and create views of them in the requested schema, using its key column names.

        Nothing is created if any name conflicts with a table or view that has a different owner.
        """
        spark = self.warehouse.spark
        database = _quote_identifier(self.requested)
        folder = qualify_path(spark, self.warehouse.folder)
        views = {
            f"{database}.{_quote_identifier(name)}": self._query(name)
            for name in tables
        }
        if conflicts := [
            view for view in views if not _can_replace_view(spark, view, folder)
        ]:
            raise ValueError(
                f"{', '.join(conflicts)} does not belong to {folder}; choose another schema name"
            )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION ?",
            [new_checkpoint_path(spark, "views")],
        )
        for view, query in views.items():
            spark.sql(
                f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('{OWNER_PROPERTY}' = {_quote_literal(folder)}) AS {query}"
            )

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run Spark SQL written against the requested schema, binding ``parameters`` to ``:name`` markers.

        On fallback, the statement runs unchanged and the key columns in its result are renamed to match
        the fallback schema.
        """
        tokens = set(re.findall(r"\w+", statement.lower()))
        self.publish(name for name in self.warehouse.table_names() if name in tokens)
        bind_values = {
            name: instant(value) if isinstance(value, datetime) else value
            for name, value in (parameters or {}).items()
        }
        result = self.warehouse.spark.sql(statement, bind_values)
        return self.with_own_keys(result) if self.used_fallback else result


def resolve_schema(
    spark: SparkSession, folders: Mapping[str, str], requested: str = PRIMARY_SCHEMA
) -> ResolvedSchema:
    """Resolve the requested schema from a mapping of schema name to folder. A schema exists if its folder does.

    A missing primary schema falls back to the validation schema, but not vice versa.
    """
    existing = sorted(name for name, folder in folders.items() if exists(spark, folder))
    candidates = (
        [requested, VALIDATION_SCHEMA] if requested == PRIMARY_SCHEMA else [requested]
    )
    name = next((candidate for candidate in candidates if candidate in existing), None)
    if name is None:
        raise LookupError(
            f"No schema {requested}. These exist: {', '.join(existing) or 'none'}"
        )
    if name != requested:
        log.warning("No schema %s; using %s", requested, name)
    return ResolvedSchema(name, requested, Warehouse(spark, folders[name]))
