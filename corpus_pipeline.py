"""Build packed training sequences from raw documents: quality filtering, deduplication, PII masking and packing.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from cohortlake.llm.frames import read_corpus
from cohortlake.llm.jaccard_join import drop_near_duplicates
from cohortlake.llm.packing import build_packing_manifest
from cohortlake.llm.quality import keep_good
from cohortlake.llm.sanitisation import sanitise
from cohortlake.sources.files import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return keep_good(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster. Texts with no words never count as duplicates."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in ``text`` and update ``n_chars``, preserving all rows and all other columns."""
    masked = sanitise(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))
    )
    updated_cols = {"text": col("sanitised")}
    if "n_chars" in docs.columns:
        updated_cols["n_chars"] = when(
            size("spans") > 0, length("sanitised")
        ).otherwise(col("others.n_chars"))
    return masked.select(
        *(
            updated_cols.get(name, col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a sequence and an offset. Null text contributes only the end-of-text token."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output in the shared working directory."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
