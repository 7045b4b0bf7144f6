"""File system utilities for any Spark-accessible path, and staging in the shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    concat_ws,
    count,
    lit,
    replace,
    substring_index,
    url_decode,
    xxhash64,
)

from cohortlake.functions import ColumnOrName


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return ``path`` if it exists; otherwise raise ``FileNotFoundError`` naming the missing input."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Cannot find {description}: {path}")
    return path


def get_file_signature(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return a file's modification time and size, or None for a directory, whose metadata does not track its content."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return (status.getModificationTime(), status.getLen()) if status.isFile() else None


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{folder} already exists")
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another run has already written {path}")


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a hash that changes when a file under ``paths`` is added, removed or rewritten. Reads only metadata."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(concat_ws("-", count("*"), F.hex(digest))).first()[0]


def list_input_files(df: DataFrame) -> DataFrame:
    """List each input ``file`` of ``df`` in ``input_file_name`` format, with a ``file_no`` assigned in name order."""
    paths = sorted(df.inputFiles())
    columns = {
        "file": pa.array(paths, pa.string()),
        "file_no": pa.array(range(len(paths)), pa.int64()),
    }
    return df.sparkSession.createDataFrame(pa.table(columns))


def file_name(uri: ColumnOrName) -> Column:
    """Extract the decoded base name from a percent-encoded file URI."""
    return url_decode(replace(substring_index(uri, "/", -1), lit("+"), lit("%2B")))


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir``, which every executor can reach and which outlives them."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back.

    This truncates the lineage, survives executor loss, and gives the optimiser accurate size statistics, so it
    broadcasts the result only if it is small.
    """
    checkpoint_path = new_checkpoint_path(rows.sparkSession, prefix)
    rows.write.parquet(checkpoint_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(checkpoint_path)


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but read the data back in the ``spark`` session and delete the staged copy on exit."""
    staging_path = new_checkpoint_path(spark, "staged")
    try:
        rows.write.parquet(staging_path)
        yield spark.read.schema(rows.schema).parquet(staging_path)
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, staging_path)
        fs.delete(hadoop_path, True)
