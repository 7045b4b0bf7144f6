"""SentencePiece encoding and decoding of DataFrame columns, without a shuffle. See ``piece_codec`` for details."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, sha2, size

from cohortlake.functions import ColumnOrName, as_column
from cohortlake.llm.batches import split_batch, iter_text_blocks
from cohortlake.llm.columns import coalesce_to_empty
from cohortlake.llm.frames import read_corpus
from cohortlake.llm.piece_codec import PieceCodec
from cohortlake.llm.word_cache import broadcast_model, get_tokenizer_path

PIECE_MODEL = "piece_bpe_32k.model"
BLOCK_BYTES = 3 << 20
BLOCK_IDS = 1 << 20


class DistributedPieceCodec:
    """SentencePiece codec backed by a unigram or BPE model file that is broadcast to the executors."""

    def __init__(self, spark: SparkSession, model_path: str) -> None:
        self._codec = broadcast_model(spark, model_path, PieceCodec)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as an array of token ids. Null or empty text returns an empty array.

        Out-of-vocabulary characters fall back to byte pieces, or to the unknown id if the model has none. Ties
        between equally scored segmentations go to the one with the longer final piece.
        """
        get_codec = self._codec

        @arrow_udf("array<int>")
        def encode_pieces(texts: pa.Array) -> pa.Array:
            blocks = iter_text_blocks([pa.record_batch({"text": texts})], BLOCK_BYTES)
            return pa.concat_arrays(
                [get_codec().encode(block["text"]) for block in blocks]
            )

        return encode_pieces(coalesce_to_empty(text))

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode an array of token ids to text. A null array returns an empty string.

        Control ids are skipped, null and unknown ids decode to U+2047, and invalid UTF-8 byte pieces to U+FFFD.
        """
        get_codec = self._codec

        @arrow_udf("string")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            blocks = split_batch(
                pa.record_batch({"ids": id_lists}), id_lists.value_lengths(), BLOCK_IDS
            )
            return pa.concat_arrays(
                [get_codec().decode(block["ids"]) for block in blocks]
            )

        return decode_pieces(as_column(ids).cast("array<int>"))

    def encode_and_decode(self, documents_df: DataFrame) -> DataFrame:
        """Round-trip each text and return ``doc_id``, ``ids``, the ``decoded`` text and a ``lossless`` flag.

        The round trip is lossy if the model normalises the text or the text contains the model's whitespace marker.
        Null text is treated as empty. Duplicate rows and null document ids are preserved, other columns are ignored,
        and empty input returns an empty result.
        """
        get_codec = self._codec

        def round_trip_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches, BLOCK_BYTES):
                ids = get_codec().encode(block["text"])
                decoded = get_codec().decode(ids)
                lossless = pc.equal(decoded, block["text"])
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        "ids": ids,
                        "decoded": decoded,
                        "lossless": lossless,
                    }
                )

        texts_df = documents_df.select(
            col("doc_id").cast("long"), coalesce_to_empty("text").alias("text")
        )
        return texts_df.mapInArrow(
            round_trip_batches,
            "doc_id long, ids array<int>, decoded string, lossless boolean",
        )


def encoded_documents(
    spark: SparkSession, corpus: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids, token count, SHA-256 of the decoded text and a lossless round-trip flag."""
    encoded_df = DistributedPieceCodec(
        spark, model_path or get_tokenizer_path(PIECE_MODEL)
    ).encode_and_decode(read_corpus(spark, corpus))
    token_count = size("ids").cast("long")
    digest = sha2("decoded", 256)
    return encoded_df.select(
        "doc_id",
        "ids",
        token_count.alias("n_tokens"),
        digest.alias("decoded_sha256"),
        "lossless",
    )
