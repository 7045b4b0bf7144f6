"""Score documents with an arbitrarily large trigram language model stored as a sharded Elias-Fano trie.

The model contains every word, bigram and trigram in the training data, so it is never collected or broadcast. Instead,
each block of documents queries the shards for its distinct words, then for its distinct trigrams, and interpolates
the results. Words are partitioned by hash and trigrams by their first two words. To limit skew, trigrams whose
leading bigram is too frequent for one shard are salted with their third word.
"""

import json
import logging
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit

from cohortlake.llm.array_files import open_arrays, write_arrays
from cohortlake.llm.batches import (
    hash_to_bucket,
    find_sorted,
    mix64,
    pack_integers,
    dense_rank_rows,
    unpack_and_concat,
)
from cohortlake.llm.frames import Stage, read_corpus, compute_shard_count, staging
from cohortlake.llm.messages import map_shards
from cohortlake.llm.ngram_trie import (
    CODE_OF_ONE,
    CODE_OF_ZERO,
    NO_WORD,
    DEQUANTISATION_TABLE,
    Trie,
    build_trie,
    backoff_weight,
)
from cohortlake.llm.token_blocks import (
    BLOCK_SCHEMA,
    Arrays,
    Block,
    serve_lookups,
    reorder_replies,
    map_blocks,
    scatter_to_shards,
    build_token_blocks,
    count_tokens,
    map_blocks_with_replies,
)
from cohortlake.sources import files

log = logging.getLogger(__name__)

TOKENS_PER_SHARD = 1_200_000
MAX_FREQUENT_PAIRS = 2**18
LOOKUP_BATCH_SIZE = 2**15
PSEUDO_COUNT = 0.5
FOLDS, HELD_OUT_FOLD = 5, 1
METADATA_FILE = "model.json"
SCORES_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double"""


def _pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(mix64(first) + second)


def _extract_trigrams(
    block: Block, token_mask: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the distinct (previous, current, next) trigrams at the selected tokens, and each token's index into them.

    The trigrams are three arrays of word ids, followed by an array of first-word counts. Each text's end token also
    serves as the start token of the next text.
    """
    ids, counts = (np.append(column, NO_WORD) for column in block.words)
    unique_indices, ranks = dense_rank_rows(ids)
    ids = ids[unique_indices]
    counts = counts[unique_indices]
    tokens = ranks[block.codes]
    next_tokens = np.roll(tokens, -1)
    next_tokens[np.cumsum(block.lengths) - 1] = ranks[-1]
    windows = [
        column[token_mask] for column in (np.roll(tokens, 1), tokens, next_tokens)
    ]
    unique_indices, inverse = dense_rank_rows(*windows)
    first, second, third = (column[unique_indices] for column in windows)
    return [ids[first], ids[second], ids[third], counts[first]], inverse


@dataclass(frozen=True)
class _ShardedModel:
    """The model location and metadata needed by every task. Methods implement the training and scoring steps."""

    address: str
    shards: int
    tokens: int = 0
    words: int = 0
    frequent_pairs: tuple[tuple[int, int, int], ...] = ()

    def _file(self, kind: str, shard: int) -> str:
        return f"{self.address}/{kind}-{shard:08d}.arrow"

    @cached_property
    def _frequent(self) -> tuple[np.ndarray, np.ndarray]:
        first, second, counts = np.array(self.frequent_pairs, np.int64).reshape(-1, 3).T
        hashes, index = np.unique(_pair_hash(first, second), return_index=True)
        return hashes, counts[index]

    def _route(
        self, first: np.ndarray, second: np.ndarray, third: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each trigram's shard and the count of its leading bigram (0 unless the trigram is salted)."""
        hashes = _pair_hash(first, second)
        pair_counts = np.zeros_like(first)
        salted, index = find_sorted(self._frequent[0], hashes)
        hashes[salted], pair_counts[salted] = (
            mix64(hashes[salted] + third[salted]),
            self._frequent[1][index],
        )
        return hash_to_bucket(hashes, self.shards), pair_counts

    def word_counts(self, block: Block) -> Arrays:
        counts = np.bincount(
            block.codes[block.training_tokens()], minlength=len(block.words[0])
        )
        hashes = block.words[0][counts > 0]
        return hash_to_bucket(hashes, self.shards), hashes, counts[counts > 0]

    def store_words(
        self, shard: int, hashes: np.ndarray, partial_counts: np.ndarray
    ) -> tuple[int, int]:
        """Write a shard's vocabulary. Frequent words get small ids to keep messages and tries compact."""
        hashes, inverse = np.unique(hashes, return_inverse=True)
        counts = np.bincount(inverse, partial_counts, len(hashes)).astype(np.int64)
        ids = np.empty_like(counts)
        ids[np.argsort(-counts, kind="stable")] = (
            np.arange(len(ids)) * self.shards + shard + 1
        )
        write_arrays(
            self._file("words", shard), {"hashes": hashes, "ids": ids, "counts": counts}
        )
        return len(hashes), counts.sum()

    def word_questions(self, block: Block) -> Arrays:
        return hash_to_bucket(block.words[0], self.shards), block.words[0]

    def look_up_words(self, shard: int, hashes: np.ndarray) -> Arrays:
        vocabulary = open_arrays(self._file("words", shard))
        known, index = find_sorted(vocabulary["hashes"], hashes)
        ids = np.full_like(hashes, NO_WORD)
        counts = np.zeros_like(hashes)
        ids[known], counts[known] = (
            vocabulary["ids"][index],
            vocabulary["counts"][index],
        )
        return ids, counts

    def identify_words(self, block: Block, replies: pa.Table) -> pa.Table:
        return block.with_words(
            *reorder_replies(replies, self.word_questions(block)[0], 2)
        )

    def trigram_counts(self, block: Block) -> Arrays:
        (*trigrams, first_counts), inverse = _extract_trigrams(
            block, block.training_tokens()
        )
        shards, pair_counts = self._route(*trigrams)
        return shards, *trigrams, np.bincount(inverse), first_counts, pair_counts

    def store_trie(self, shard: int, *columns: np.ndarray) -> tuple[int, int]:
        trie = build_trie(*columns)
        write_arrays(self._file("trie", shard), trie)
        return len(trie["triple_shares"]), sum(array.nbytes for array in trie.values())

    @staticmethod
    def _known_pairs(block: Block) -> np.ndarray:
        is_known = (block.words[0] != NO_WORD)[block.codes]
        return is_known & np.roll(is_known, 1)

    def trigram_questions(self, block: Block) -> Arrays:
        (*trigrams, _), _ = _extract_trigrams(block, self._known_pairs(block))
        return self._route(*trigrams)[0], *trigrams

    def look_up_trigrams(
        self, shard: int, first: np.ndarray, second: np.ndarray, third: np.ndarray
    ) -> Arrays:
        trie = Trie(open_arrays(self._file("trie", shard)))
        codes = np.empty((3, len(first)), np.uint8)
        # Sort by leading bigram so that lookups scan the trie in order and share prefixes.
        order = np.argsort(first << 32 ^ second)
        for batch_indices in np.array_split(order, len(order) // LOOKUP_BATCH_SIZE + 1):
            codes[:, batch_indices] = trie.look_up(
                first[batch_indices], second[batch_indices], third[batch_indices]
            )
        return codes

    def scores(self, block: Block, replies: pa.Table) -> pa.Table:
        query_mask = self._known_pairs(block)
        (*trigrams, _), inverse = _extract_trigrams(block, query_mask)
        reply_codes = reorder_replies(replies, self._route(*trigrams)[0], 3).astype(
            np.uint8
        )

        def dequantise_per_token(codes: np.ndarray, default_code: int) -> np.ndarray:
            token_codes = np.full(len(query_mask), default_code, np.uint8)
            token_codes[query_mask] = codes[inverse]
            return DEQUANTISATION_TABLE[token_codes]

        discounted_bigram_prob, bigram_backoff, discounted_trigram_prob = map(
            dequantise_per_token, reply_codes, (CODE_OF_ZERO, CODE_OF_ONE, CODE_OF_ZERO)
        )
        counts = block.words[1]
        unigram_prob = (counts + PSEUDO_COUNT) / (
            self.tokens + PSEUDO_COUNT * (self.words + 1)
        )
        bigram_prob = (
            discounted_bigram_prob
            + np.roll(backoff_weight(counts)[block.codes], 1)
            * unigram_prob[block.codes]
        )
        trigram_prob = (
            np.roll(discounted_trigram_prob, 1)
            + np.roll(bigram_backoff, 1) * bigram_prob
        )
        return pa.table(
            {
                "doc_id": pa.array(block.row["doc_ids"], pa.int64()),
                "held_out": ~block.training,
                "n_tokens": block.lengths,
                "n_known": block.per_document(np.sign(counts)[block.codes]),
                "train_tokens": np.full_like(block.lengths, self.tokens),
                "base_score": block.per_document(np.log10(unigram_prob)[block.codes]),
                "score": block.per_document(np.log10(trigram_prob)),
            }
        )


def _write_shards(
    messages: DataFrame,
    num_shards: int,
    num_arrays: int,
    write_fn: Callable[..., tuple[int, int]],
) -> tuple[int, int]:
    """Call ``write_fn`` on the ``num_arrays`` arrays sent to each shard, even if empty, and sum the returned statistics."""

    def write_shard(shard: int, shard_messages: pa.Table) -> Iterator[pa.RecordBatch]:
        num_entries, size = write_fn(
            shard, *unpack_and_concat(data.as_py() for data in shard_messages["data"])
        )
        yield pa.record_batch({"entries": [int(num_entries)], "weight": [int(size)]})

    empty_payload = lit(pack_integers(*np.zeros((num_arrays, 0))))
    placeholder_messages = messages.sparkSession.range(
        num_shards, numPartitions=1
    ).select(col("id").cast("int"), "id", empty_payload)
    shard_stats = map_shards(
        messages.union(placeholder_messages),
        num_shards,
        write_shard,
        "entries long, weight long",
    )
    return tuple(shard_stats.agg(F.sum("entries"), F.sum("weight")).first())


def _find_frequent_pairs(
    blocks: DataFrame, model: _ShardedModel
) -> tuple[tuple[int, int, int], ...]:
    """Return the bigrams frequent enough to fill a quarter of a shard, with their counts (at most ``MAX_FREQUENT_PAIRS``)."""
    min_count = model.tokens // min(4 * model.shards, MAX_FREQUENT_PAIRS) + 1

    def count_pairs(block: Block) -> pa.RecordBatch:
        ids, counts = block.words
        is_frequent = (counts >= min_count)[block.codes]
        positions = np.flatnonzero(
            is_frequent & np.roll(is_frequent, 1) & block.training_tokens()
        )
        first = ids[block.codes[positions - 1]]
        second = ids[block.codes[positions]]
        unique_indices, inverse = dense_rank_rows(first, second)
        return pa.record_batch(
            {
                "first": first[unique_indices],
                "second": second[unique_indices],
                "n": np.bincount(inverse),
            }
        )

    partial_counts = map_blocks(blocks, count_pairs, "first long, second long, n long")
    total_counts = partial_counts.groupBy("first", "second").agg(F.sum("n").alias("n"))
    return tuple(map(tuple, total_counts.filter(col("n") >= min_count).collect()))


def _resolve_word_ids(
    blocks: DataFrame, model: _ShardedModel, num_tasks: int
) -> DataFrame:
    """Replace each word hash in the blocks with its vocabulary id and count."""
    replies = serve_lookups(
        scatter_to_shards(blocks, model.word_questions),
        model.shards,
        num_tasks,
        model.look_up_words,
    )
    return map_blocks_with_replies(
        blocks, replies, num_tasks, model.identify_words, BLOCK_SCHEMA
    )


def _score_blocks(
    blocks: DataFrame, model: _ShardedModel, num_tasks: int, stage: Stage
) -> DataFrame:
    replies = stage(
        serve_lookups(
            scatter_to_shards(blocks, model.trigram_questions),
            model.shards,
            num_tasks,
            model.look_up_trigrams,
        )
    )
    return files.materialize(
        map_blocks_with_replies(
            blocks, replies, num_tasks, model.scores, SCORES_SCHEMA
        ),
        "text-scores",
    )


def _get_folder_uri(spark: SparkSession, folder: str) -> str:
    return quote(files.qualify_path(spark, folder), safe=":/@")


def train_and_score(
    documents: DataFrame,
    training: Column,
    folder: str | None = None,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Train a model on the documents where ``training`` is true, then score all documents as in ``score``.

    The model is written to a new ``folder`` accessible to all executors, by default under the shared work folder.
    ``held_out`` flags documents excluded from training. With no training data, every document scores 0.
    """
    spark = documents.sparkSession
    folder = folder or files.new_checkpoint_path(spark, "language-model")
    files.create_folder(spark, folder)
    with staging(spark) as stage:
        with staging(spark) as temp_stage:
            hashed_blocks = temp_stage(build_token_blocks(documents, training))
            model = _ShardedModel(
                _get_folder_uri(spark, folder),
                compute_shard_count(
                    spark, count_tokens(hashed_blocks), tokens_per_shard
                ),
            )
            vocab_size, num_tokens = _write_shards(
                scatter_to_shards(hashed_blocks, model.word_counts),
                model.shards,
                2,
                model.store_words,
            )
            model = replace(model, words=vocab_size, tokens=num_tokens)
            blocks = stage(_resolve_word_ids(hashed_blocks, model, model.shards))
        model = replace(model, frequent_pairs=_find_frequent_pairs(blocks, model))
        num_trigrams, trie_bytes = _write_shards(
            scatter_to_shards(blocks, model.trigram_counts),
            model.shards,
            6,
            model.store_trie,
        )
        files.write_text_atomically(
            spark, f"{folder}/{METADATA_FILE}", json.dumps(asdict(model))
        )
        log.info(
            "Stored %d words and %d trigrams in %d bytes of trie: %s",
            vocab_size,
            num_trigrams,
            trie_bytes,
            folder,
        )
        return _score_blocks(blocks, model, model.shards, stage)


def score(documents: DataFrame, folder: str) -> DataFrame:
    """Score each row's full ``text`` with a saved model.

    Text is ASCII-lowercased and split on ASCII whitespace, and an end token is appended. Each output row contains
    ``doc_id``, ``held_out``, ``n_tokens``, the in-vocabulary token count (``n_known``), the model's ``train_tokens``,
    and the text's log10 probability under the unigram model (``base_score``) and the trigram model (``score``).

    Null or empty text is scored as just the end token, and out-of-vocabulary words share one smoothed count. Duplicate
    rows and rows with null ids are each scored, other columns are ignored, and empty input produces empty output.
    Words are identified by 64-bit hashes.
    """
    spark = documents.sparkSession
    metadata_json = files.read_text(
        spark,
        files.require_path(spark, f"{folder}/{METADATA_FILE}", "a finished model"),
    )
    model = _ShardedModel(
        **json.loads(metadata_json) | {"address": _get_folder_uri(spark, folder)}
    )
    with staging(spark) as stage:
        with staging(spark) as temp_stage:
            hashed_blocks = temp_stage(build_token_blocks(documents, lit(False)))
            num_tasks = compute_shard_count(
                spark, count_tokens(hashed_blocks), TOKENS_PER_SHARD
            )
            blocks = stage(_resolve_word_ids(hashed_blocks, model, num_tasks))
        return _score_blocks(blocks, model, num_tasks, stage)


def document_scores(
    spark: SparkSession, corpus: str, model: str | None = None
) -> DataFrame:
    """Train on about 80% of the corpus, selected by the CRC32 of ``doc_id``, and score all documents."""
    is_training = crc32(col("doc_id").cast("string")) % FOLDS != HELD_OUT_FOLD
    return train_and_score(read_corpus(spark, corpus), is_training, model)
