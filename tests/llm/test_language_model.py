import json
import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cohortlake.llm.language_model import document_scores, score, train_and_score
from cohortlake.llm.ngram_trie import DEQUANTISATION_TABLE, quantise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    tokenize_lowercase,
    read_sample_column,
)
from tests.support import assert_rows_equal, get_sample_warehouse_path, collect_tuples

END = None


class ReferenceLanguageModel:
    """Dictionary-based reference implementation of the trigram language model."""

    def __init__(
        self,
        texts,
        stored=lambda p: DEQUANTISATION_TABLE[quantise(np.array(p))] if p else 0.0,
    ):
        sequences = [[END, *tokenize_lowercase(text), END] for text in texts]
        self.words = Counter(word for tokens in sequences for word in tokens[1:])
        self.pairs = Counter(
            bigram for tokens in sequences for bigram in pairwise(tokens)
        )
        self.triples = Counter(
            trigram
            for tokens in sequences
            for trigram in zip(tokens, tokens[1:], tokens[2:])
        )
        self.total = self.words.total()
        self.stored = stored

    def alone(self, word):
        return (self.words[word] + 0.5) / (self.total + 0.5 * (len(self.words) + 1))

    def probability(self, context, word):
        result = self.alone(word)
        if context_count := self.words[context[-1]]:
            prior = 4 * context_count**0.75
            result = (
                self.stored(self.pairs[context[-1], word] / (context_count + prior))
                + prior / (context_count + prior) * result
            )
        if len(context) == 2 and (context_count := self.pairs[context]):
            prior = 4 * context_count**0.75
            trigram_term = self.stored(
                self.triples[*context, word] / (context_count + prior)
            )
            result = (
                trigram_term + self.stored(prior / (context_count + prior)) * result
            )
        return result

    def row(self, text):
        tokens = (END, *tokenize_lowercase(text), END)
        probabilities = [
            self.probability(tokens[max(0, i - 2) : i], tokens[i])
            for i in range(1, len(tokens))
        ]
        base_score = sum(math.log10(self.alone(word)) for word in tokens[1:])
        num_in_vocab = sum(word in self.words for word in tokens[1:])
        return (
            len(probabilities),
            num_in_vocab,
            self.total,
            base_score,
            sum(map(math.log10, probabilities)),
        )


def generate_sentences(seed, count):
    rng = random.Random(seed)
    parts = [
        ["the cat", "a dog", "The nurse"],
        ["sees", "is fond of"],
        ["the"],
        [f"thing{n}" for n in range(40)],
    ]
    return " ".join(rng.choice(options) for _ in range(count) for options in parts)


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceLanguageModel([generate_sentences(1, 30), "", "the"], stored=float)
    for context in [
        (END,),
        (END, "the"),
        ("of", "the"),
        ("unseen", "the"),
        ("the", "unseen"),
    ]:
        assert sum(
            model.probability(context, word) for word in [*model.words, "unseen"]
        ) == pytest.approx(1)


def test_scores_match_reference_before_and_after_model_reload(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "END end",
        generate_sentences(0, 20_000),
        *(generate_sentences(n, n) for n in range(1, 30)),
    ]
    model = ReferenceLanguageModel(
        text for doc_id, text in enumerate(texts) if doc_id % 3
    )
    model_dir = str(tmp_path / "a model")
    scores_df = train_and_score(
        documents(spark, texts),
        col("doc_id") % 3 != 0,
        model_dir,
        tokens_per_shard=10_000,
    )
    assert_rows_equal(
        scores_df,
        [
            (doc_id, doc_id % 3 == 0, *model.row(text))
            for doc_id, text in enumerate(texts)
        ],
    )
    assert json.loads((tmp_path / "a model" / "model.json").read_text())[
        "frequent_pairs"
    ]

    fluent_text = generate_sentences(99, 50)
    new_texts = [
        fluent_text,
        " ".join(reversed(fluent_text.split())),
        "nothing known here",
    ]
    new_scores_df = score(documents(spark, new_texts), model_dir).orderBy("doc_id")
    assert_rows_equal(
        new_scores_df,
        [(doc_id, True, *model.row(text)) for doc_id, text in enumerate(new_texts)],
    )
    (base_score, fluent_score), (_, reversed_score), _ = collect_tuples(
        new_scores_df, "base_score", "score"
    )
    assert fluent_score > base_score > reversed_score


def test_sample_corpus_scores_match_reference(spark):
    rows = list(
        zip(
            read_sample_column("documents", "doc_id"),
            read_sample_column("documents", "text"),
        )
    )
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in rows}
    model = ReferenceLanguageModel(
        text for doc_id, text in rows if not held_out[doc_id]
    )
    expected = [(doc_id, held_out[doc_id], *model.row(text)) for doc_id, text in rows]
    assert_rows_equal(
        document_scores(spark, get_sample_warehouse_path("sf0.001")), expected
    )


def test_edge_case_rows_with_empty_training_set(spark):
    scores_df = train_and_score(
        make_edge_case_documents(spark, "a b"), lit(None).cast("boolean")
    )
    assert_rows_equal(
        scores_df.select("doc_id", "n_tokens", "score"),
        [(1, 3, 0.0), (1, 3, 0.0), (None, 3, 0.0), (2, 1, 0.0)],
    )


def test_empty_input(spark):
    assert train_and_score(documents(spark, []), lit(True)).count() == 0
