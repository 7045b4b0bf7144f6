import hashlib
import random
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor

from cohortlake.llm.piece_codec import Segmenter
from cohortlake.llm.sentence_pieces import (
    PIECE_MODEL,
    DistributedPieceCodec,
    encoded_documents,
)
from cohortlake.llm.word_cache import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    make_random_text,
    read_sample_column,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    get_sample_warehouse_path,
    collect_tuples,
)

FRAGMENTS = [
    *"aetn .-=*1\n\té😀漢ла▁",
    "  ",
    "        ",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "----",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def pieces(spark):
    return DistributedPieceCodec(spark, get_tokenizer_path(PIECE_MODEL))


def enumerate_segmentations(word, vocabulary):
    if not word:
        yield []
    for piece in vocabulary:
        if word.startswith(piece):
            yield from (
                [piece, *rest]
                for rest in enumerate_segmentations(word[len(piece) :], vocabulary)
            )


def test_unigram_model_finds_highest_scoring_segmentation():
    rng = random.Random(1)
    scores = {
        piece: -rng.uniform(1, 9)
        for piece in ["a", "b", "ab", "ba", "aa", "aab", "bab", "abab", "bbb"]
    }
    segmenter = Segmenter(scores, merges=False)
    for word in map("".join, product("ab", repeat=8)):
        segments = segmenter.segment(word)
        best_score = max(
            sum(map(scores.get, path)) for path in enumerate_segmentations(word, scores)
        )
        assert "".join(segments) == word and sum(
            map(scores.get, segments)
        ) == pytest.approx(best_score)


def test_encode_and_decode_match_sentencepiece(spark, pieces, library):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, make_random_text(1, 30_000), "a" * 20_001, " " * 999]
    texts += ["".join(rng.choices(FRAGMENTS, k=14)) for _ in range(3_000)]
    encoded_df = documents(spark, texts).withColumn("ids", pieces.encode("text"))
    expected = [library.encode(text or "") for text in texts]
    actual_df = encoded_df.select("doc_id", "ids", pieces.decode("ids"))
    assert_rows_equal(
        actual_df,
        [
            (doc_id, ids, library.decode(ids) or "")
            for doc_id, ids in enumerate(expected)
        ],
    )


def test_sample_documents_round_trip(spark, library):
    expected = [
        (
            ids := library.encode(text),
            len(ids),
            hashlib.sha256(text.encode()).hexdigest(),
            True,
        )
        for text in read_sample_column("documents", "text")
    ]
    assert_rows_equal(
        encoded_documents(spark, get_sample_warehouse_path("sf0.001")).drop("doc_id"),
        expected,
    )


def test_decodes_null_special_and_invalid_ids(spark, pieces, library):
    word_id = library.piece_to_id("▁the")
    utf8_lead_byte_id = library.piece_to_id("<0xC3>")
    ids_df = create_df(
        spark,
        "ids array<int>",
        zip(
            [
                None,
                [],
                [1, word_id, 2],
                [word_id, utf8_lead_byte_id],
                [word_id, None, 10**6],
            ]
        ),
    )
    assert [
        text for (text,) in collect_tuples(ids_df.select(pieces.decode("ids")))
    ] == ["", "", "the", "the\ufffd", "the ⁇  ⁇ "]


def test_edge_case_rows(spark, pieces):
    decoded_df = pieces.encode_and_decode(make_edge_case_documents(spark, "a▁b")).drop(
        "ids"
    )
    assert_rows_equal(
        decoded_df,
        [(1, "a b", False), (1, "a b", False), (None, "a b", False), (2, "", True)],
    )
    assert pieces.encode_and_decode(documents(spark, [])).count() == 0
