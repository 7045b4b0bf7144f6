"""Versioned Parquet result tables. The latest version's metadata (``notes``) lists the table's data folders."""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, when
from pyspark.sql.types import StructType

from cohortlake.operators.rows import collect_bounded
from cohortlake.sources import files
from cohortlake.sources.versions import (
    Version,
    list_versions,
    get_latest_version,
    new_version,
)

log = logging.getLogger(__name__)

MAX_PARTITIONS = 100_000
MAX_LOGGED_FILES = 20
LAYER_COLUMN = "_layer"
LAYERS_PER_COMPACTION = 4


def _read_folders(
    spark: SparkSession, version: Version, folders: Iterable[str | None]
) -> DataFrame:
    paths = [f"{version.folder}/{folder}" for folder in folders if folder]
    return spark.read.schema(StructType.fromJson(version.notes["schema"])).parquet(
        *paths
    )


def _keep_latest_layer_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest_layers_df = rows.groupBy(*keys).agg(F.max(LAYER_COLUMN).alias(LAYER_COLUMN))
    return rows.join(latest_layers_df, latest_layers_df.columns, "left_semi").select(
        *rows.columns
    )


def _read_layers(
    spark: SparkSession, version: Version, layer_stacks: Collection[Sequence]
) -> DataFrame:
    """Read partitions, each given as a stack of (folder, tier) layers. Single-layer partitions skip merge-on-read."""
    keys = version.notes["keys"]
    stacks_to_merge = [stack for stack in layer_stacks if keys and len(stack) > 1]
    df = _read_folders(
        spark,
        version,
        (
            folder
            for stack in layer_stacks
            if not keys or len(stack) == 1
            for folder, _ in stack
        ),
    )
    if stacks_to_merge:
        df = df.union(
            _keep_latest_layer_per_key(
                _read_folders(
                    spark,
                    version,
                    (folder for stack in stacks_to_merge for folder, _ in stack),
                ),
                keys,
            )
        )
    return df.drop(LAYER_COLUMN)


def _write_partitions(
    rows: DataFrame, version: Version, partition_column: str
) -> dict[str, str]:
    """Write ``rows`` partitioned by ``partition_column`` and return a mapping of partition value to folder."""
    rows.write.partitionBy(partition_column).parquet(version.path)
    version.notes["schema"] = rows.drop(partition_column).schema.jsonValue()
    partition_names = (
        name
        for name in files.list_child_names(rows.sparkSession, version.path)
        if "=" in name
    )
    return {
        name.partition("=")[2]: f"{version.name}/{name}" for name in partition_names
    }


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read a snapshot of a table's latest committed version. Later writes do not affect the returned DataFrame."""
    version = get_latest_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"No finished table in {folder}")
    if "layers" in version.notes:
        return _read_layers(spark, version, version.notes["layers"].values())
    return _read_folders(spark, version, version.notes["folders"].values())


def list_superseded_versions(spark: SparkSession, folder: str) -> list[str]:
    """List the older version folders that a table or export no longer references, for a retention job to delete."""
    latest = get_latest_version(spark, folder)
    if latest is None:
        return []
    referenced_versions = {
        path.partition("/")[0]
        for path in latest.notes.get("folders", {}).values()
        if path
    }
    older_versions = (
        version
        for version in list_versions(spark, folder)
        if version.number < latest.number
    )
    return [
        version.path
        for version in older_versions
        if version.name not in referenced_versions
    ]


def save_table(
    rows: DataFrame, folder: str, notes: Mapping[str, Any] | None = None
) -> DataFrame:
    """Overwrite the table by committing ``rows`` as a new version, and read it back."""
    with new_version(rows.sparkSession, folder) as version:
        rows.write.parquet(version.path)
        version.notes.update(
            notes or {}, schema=rows.schema.jsonValue(), folders={"all": version.name}
        )
    return _read_folders(rows.sparkSession, version, [version.name])


def report_file_errors(errors_df: DataFrame, description: str, folder: str) -> int:
    """Save the (``file``, ``problem``) pairs of skipped input files as a table and return their count.

    If there are any, log a warning with the table's location and the first few files.
    """
    saved_df = save_table(errors_df.select("file", "problem"), folder)
    if error_count := saved_df.count():
        examples = "; ".join(
            f"{file} ({problem})"
            for file, problem in saved_df.orderBy("file").take(MAX_LOGGED_FILES)
        )
        log.warning(
            "%d %s skipped: %s. The table %s lists them all",
            error_count,
            description,
            examples,
            folder,
        )
    return error_count


class QuarantineResult(NamedTuple):
    accepted: DataFrame
    quarantine: DataFrame


def save_with_quarantine(
    rows: DataFrame, folder: str, accept: Column
) -> QuarantineResult:
    """In one pass, store the accepted rows as the table and the rest in ``screening=quarantine`` beside it."""
    labelled_df = rows.withColumn(
        "screening", when(accept, "accepted").otherwise("quarantine")
    )
    with new_version(rows.sparkSession, folder) as version:
        written_folders = _write_partitions(labelled_df, version, "screening")
        version.notes["folders"] = {"all": written_folders.get("accepted")}
    return QuarantineResult(
        *(
            _read_folders(rows.sparkSession, version, [written_folders.get(status)])
            for status in QuarantineResult._fields
        )
    )


class Partitioning(NamedTuple):
    """A partition spec: the partition column ``name`` and the SQL ``expression`` that computes its integer value."""

    name: str
    expression: str

    @classmethod
    def by_period(cls, time_column: str, period: str) -> Self:
        """Partition by the ``year``, ``month`` or ``day`` of a column, encoded as 2024, 202403 or 20240315."""
        month_expr = f"year({time_column}) * 100 + month({time_column})"
        period_exprs = {
            "year": f"year({time_column})",
            "month": month_expr,
            "day": f"({month_expr}) * 100 + day({time_column})",
        }
        if period not in period_exprs:
            raise ValueError(f"The period must be one of {', '.join(period_exprs)}")
        return cls(period, period_exprs[period])

    @classmethod
    def by_neighbourhood(cls, key: str, num_buckets: int) -> Self:
        """Hash-partition by key prefix (all but the last four characters).

        Keys are sequential and a batch mostly contains recent ones, so it touches few buckets.
        """
        return cls(
            "bucket",
            f"pmod(xxhash64(left(string({key}), length(string({key})) - 4)), {num_buckets})",
        )

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it to coalesce small partitions and split skewed ones."""
        return rows.withColumn(self.name, expr(self.expression)).hint(
            "rebalance", self.name
        )


class _BasePartitionedTable:
    """Base class for tables with one or more folders per partition. Creates an empty table if none exists."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        partitioning: Partitioning,
    ):
        self.spark = spark
        self.folder = folder
        self.partitioning = partitioning
        expression = partitioning.expression
        self._version = get_latest_version(spark, folder)
        if self._version is None:
            with new_version(spark, folder) as initial_version:
                initial_version.notes.update(
                    schema=schema.jsonValue(), divided_by=expression, folders={}
                )
            self._version = initial_version
        if self.notes.get("divided_by") != expression:
            raise ValueError(
                f"{folder} is divided by {self.notes.get('divided_by')}, not by {expression}"
            )

    @property
    def notes(self) -> dict[str, Any]:
        return self._version.notes

    def partitions_of(self, rows: DataFrame) -> list[int]:
        partitions_df = rows.selectExpr(self.partitioning.expression).distinct()
        return [
            row[0]
            for row in collect_bounded(
                partitions_df, MAX_PARTITIONS, "table partitions"
            )
        ]


class PartitionedTable(_BasePartitionedTable):
    """A copy-on-write table that rewrites only the partitions affected by an update."""

    @property
    def partitions(self) -> set[int]:
        """The partitions written so far, including empty ones."""
        return set(map(int, self.notes["folders"]))

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        selected_partitions = self.partitions if partitions is None else partitions
        return _read_folders(
            self.spark,
            self._version,
            (self.notes["folders"].get(str(value)) for value in selected_partitions),
        )

    def replace(self, partitions: Iterable[int], rows: DataFrame, **notes: Any) -> None:
        """Overwrite ``partitions`` with ``rows``, committing the data and the ``notes`` metadata atomically."""
        with new_version(self.spark, self.folder, based_on=self._version) as version:
            version.notes.update(self.notes, **notes)
            written_folders = _write_partitions(
                self.partitioning.arrange(rows), version, self.partitioning.name
            )
            version.notes["folders"] = (
                self.notes["folders"]
                | dict.fromkeys(map(str, partitions))
                | written_folders
            )
        self._version = version

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        **notes: Any,
    ) -> None:
        """Overwrite the partitions affected by ``updates_df`` with ``merge_fn`` applied to their existing rows."""
        affected_partitions = self.partitions_of(updates_df)
        if affected_partitions or notes:
            self.replace(
                affected_partitions, merge_fn(self.read(affected_partitions)), **notes
            )

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``updates_df``, replacing all existing rows with matching keys. The keys must determine the partition."""
        updated_keys_df = updates_df.select(*keys)
        self.merge(
            updates_df,
            lambda existing_df: updates_df.unionByName(
                existing_df.join(updated_keys_df, list(keys), "left_anti")
            ),
        )


class LayeredTable(_BasePartitionedTable):
    """A merge-on-read table for frequent small updates, each written as a delta layer.

    With ``keys``, a layer's rows replace all earlier rows with matching keys; without, layers are append-only. When a
    partition reaches ``LAYERS_PER_COMPACTION`` layers in one tier, they are compacted into one layer in the next tier.
    Layer count and write amplification therefore grow only logarithmically with the number of updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        partitioning: Partitioning,
        keys: Sequence[str] = (),
    ):
        super().__init__(spark, folder, schema, partitioning)
        if self.notes["folders"] and self.notes.get("keys") != list(keys):
            raise ValueError(
                f"{folder} is not a layered table with the keys {list(keys)}"
            )
        self.keys = list(keys)

    def read(self, partitions: Iterable[int]) -> DataFrame:
        layers = self.notes.get("layers")
        if layers is None:
            return _read_folders(self.spark, self._version, [])
        return _read_layers(
            self.spark,
            self._version,
            [layers.get(str(value), []) for value in partitions],
        )

    def add(self, rows: DataFrame, partitions: Iterable[int]) -> None:
        """Write ``rows`` as a new layer in the ``partitions`` they belong to, compacting any full tiers."""
        layers = dict(self.notes.get("layers", {}))
        tiers = {}
        folders_to_compact = []
        for partition in map(str, partitions):
            stack, tier, max_tier_layers = (
                layers.get(partition, []),
                0,
                LAYERS_PER_COMPACTION - 1,
            )
            while len(stack) >= max_tier_layers and stack[-max_tier_layers][1] == tier:
                folders_to_compact += [folder for folder, _ in stack[-max_tier_layers:]]
                stack, tier = stack[:-max_tier_layers], tier + 1
            layers[partition], tiers[partition] = stack, tier

        with new_version(self.spark, self.folder, based_on=self._version) as version:
            rows = rows.withColumn(LAYER_COLUMN, lit(version.number))
            if folders_to_compact:
                rows = rows.unionByName(
                    _read_folders(self.spark, self._version, folders_to_compact)
                )
                rows = (
                    _keep_latest_layer_per_key(rows, self.keys) if self.keys else rows
                )
            # Sorting enables data skipping, so a lookup of a few keys avoids reading most of a large layer.
            sorted_df = self.partitioning.arrange(rows).sortWithinPartitions(
                self.partitioning.name, rows.columns[0]
            )
            version.notes.update(self.notes)
            for partition, folder in _write_partitions(
                sorted_df, version, self.partitioning.name
            ).items():
                layers[partition] = [*layers[partition], (folder, tiers[partition])]
            folders = {
                folder: folder for stack in layers.values() for folder, _ in stack
            }
            version.notes.update(keys=self.keys, layers=layers, folders=folders)
        self._version = version
