"""Load a job's cohort from any supported source into the schema of the warehouse's ``roster`` table."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.pandas.types import to_arrow_schema

from cohortlake.functions.parsing import rounded_id
from cohortlake.functions.text import strip
from cohortlake.operators.cohorts import deduplicate_roster
from cohortlake.operators.rows import conform_to_schema
from cohortlake.sources.csv_files import read_csv
from cohortlake.sources.files import materialize
from cohortlake.sources.schemas import TABLES
from cohortlake.sources.warehouse import SchemaError, Warehouse

log = logging.getLogger(__name__)

ID_COLUMNS = ("nhc", "sap")


class Case(NamedTuple):
    """A cohort record defined in code: patient ID, anchor date, case code, diagnosis and group label."""

    nhc: int | None
    data_donacio: date | str | None = None
    codi_cas: str | None = None
    diagnostic: str | None = None
    status: str | None = None


# A CSV path, a DataFrame or a list of cases. None selects the warehouse's roster table.
Cohort = str | DataFrame | Sequence[Case] | None


def _normalize_roster(
    df: DataFrame, needs: Sequence[str], id_column: str | None = None
) -> DataFrame:
    available_columns = {name.lower() for name in df.columns}
    if id_column is None:
        id_candidates = [name for name in ID_COLUMNS if name in available_columns]
        if not id_candidates:
            raise SchemaError(
                "The cohort needs a column nhc or sap with the patient numbers"
            )
        if len(id_candidates) > 1:
            raise SchemaError(
                "The cohort has both nhc and sap; choose one as the id_column of read_roster"
            )
        id_column = id_candidates[0]
    if missing_columns := [
        name for name in (id_column, *needs) if name.lower() not in available_columns
    ]:
        raise SchemaError(f"The cohort needs a column {missing_columns[0]}")
    return conform_to_schema(
        df.withColumn("nhc", rounded_id(strip(id_column))), TABLES["roster"].columns
    )


def read_roster(
    spark: SparkSession,
    path: str,
    id_column: str | None = None,
    needs: Sequence[str] = (),
) -> DataFrame:
    """Read cohort CSV files into the declared roster schema, matching headers case-insensitively.

    Patient IDs come from ``id_column``, which defaults to whichever of ``nhc`` and ``sap`` is present. Other
    columns are optional unless listed in ``needs``. ``line_no`` records the row order in the files.
    """
    return materialize(
        _normalize_roster(read_csv(spark, path, "line_no"), needs, id_column),
        "roster-lines",
    )


def load_roster(warehouse: Warehouse, cohort: Cohort, *needs: str) -> DataFrame:
    """Return the roster rows for ``cohort``, which must have the required columns listed in ``needs``.

    A DataFrame must also have a unique ``line_no``, since it has no inherent row order.
    """
    if cohort is None:
        return warehouse.table("roster")
    if isinstance(cohort, str):
        return read_roster(warehouse.spark, cohort, needs=needs)
    if isinstance(cohort, DataFrame):
        return _normalize_roster(cohort, ["line_no", *needs])
    records = [
        case._asdict()
        | {
            "line_no": line_no,
            "data_donacio": case.data_donacio and str(case.data_donacio),
        }
        for line_no, case in enumerate(cohort, 1)
    ]
    # Spark has size statistics for an Arrow table but not for a list, which lets it broadcast a small cohort.
    return warehouse.spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(TABLES["roster"].schema))
    )


def warn_on_duplicate_patients(roster_df: DataFrame) -> None:
    """Log the number of duplicate patient rows without exposing any patient IDs."""
    duplicate_count = roster_df.agg(count("nhc") - count_distinct("nhc")).first()[0]
    if duplicate_count:
        log.warning(
            "%d lines repeat a patient number; each patient's first line is kept",
            duplicate_count,
        )


def load_cohort(
    spark: SparkSession, path: str, id_column: str | None = None
) -> DataFrame:
    """Load cohort CSV files as typed rows, deduplicated to the first row for each patient."""
    roster_df = read_roster(spark, path, id_column)
    warn_on_duplicate_patients(roster_df)
    return deduplicate_roster(roster_df).drop("line_no")
