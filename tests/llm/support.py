"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, get_sample_warehouse_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One",
    "ÉCOLE école İ ß",
    "a\xa0b\u2028c 😀😀 漢字かな",
    "\ufeffx\x00y\x1fz\r\n",
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    key keys hits salt winner entry part before member group item row block shard slot size rank count identity
    found spans figures kept n_words host path rule verdict offset sequence_id fingerprint holder pos col others
""".split()


def documents(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 3
) -> DataFrame:
    return create_df(spark, "doc_id long, text string", enumerate(texts)).repartition(
        num_partitions
    )


def make_edge_case_documents(spark: SparkSession, text: str) -> DataFrame:
    """Build documents with a duplicate row (ID 1), a null ID, a null text (ID 2) and conflicting column names."""
    rows = [(1, text), (1, text), (None, text), (2, None)]
    return with_conflicting_columns(create_df(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("mine")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words_of(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def read_sample_column(table: str, column: str, scale_factor: str = "sf0.001") -> list:
    return pq.read_table(f"{get_sample_warehouse_path(scale_factor)}/{table}.parquet")[
        column
    ].to_pylist()


def spark_xxhash64(*values: str | int | bytes) -> int:
    """Compute Spark's ``xxhash64`` of strings, longs and raw bytes as an unsigned integer."""
    digest = 42
    for value in values:
        digest = xxhash.xxh64_intdigest(_to_bytes(value), digest)
    return digest


def _to_bytes(value: str | int | bytes) -> bytes:
    if isinstance(value, int):
        return value.to_bytes(8, "little")
    return value.encode() if isinstance(value, str) else value
