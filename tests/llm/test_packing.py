import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlake.llm.packing import (
    WORD_TOKENIZER,
    assemble_sequences,
    pack_sequences,
    packed_documents,
    build_packing_manifest,
)
from cohortlake.llm.tokens import tokenise_into_pieces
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
    *"aZé ÉΣßİ×.,'!|<>1\n\t\xa0\x1c\u0301\u0338😀漢",
    " ",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "the",
]


def reference_pieces(texts, tokenizer_name, limit):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), limit)):
            piece_ids = ids[start : start + limit]
            yield doc_id, piece_index, start, len(piece_ids), piece_ids.tobytes()


def validate_bin_fills(packed_df, capacity):
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df.fillna(0), "sequence_id", "offset", "length")
    ):
        assert offset == fills[sequence_id] and offset + length <= capacity
        fills[sequence_id] += length
    return list(fills.values())


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_piece_token_ids_match_reference_tokenizer(spark, name, by_word):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(1, 30_000),
        "x" * 5_000,
        *("".join(rng.choices(FRAGMENTS, k=12)) for _ in range(3_000)),
    ]
    pieces_df = tokenise_into_pieces(
        documents(spark, texts), get_tokenizer_path(name), 1, 16, by_word
    )
    assert_rows_equal(pieces_df, reference_pieces(enumerate(texts), name, 16))


def test_sample_documents_pack_into_near_minimal_sequence_count(spark):
    packed_df = packed_documents(spark, get_sample_warehouse_path("sf0.01"))
    texts = zip(
        *(
            read_sample_column("documents", name, "sf0.01")
            for name in ("doc_id", "text")
        )
    )
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_pieces(texts, WORD_TOKENIZER, 4_096)
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    fills = validate_bin_fills(packed_df, 4_096)
    assert len(fills) <= 1.015 * sum(fills) / 4_096 + 1


def test_underfull_bins_are_merged_across_partitions(spark):
    pieces_df = create_df(spark, "length long", [(5,)] * 16).repartition(16)
    fills = validate_bin_fills(
        pack_sequences(pieces_df, capacity=80, items_per_task=4), 80
    )
    assert fills == [80]


def test_large_partition_is_packed_in_bounded_batches(spark):
    lengths = random.Random(2).choices(range(1, 60), k=3_000)
    packed_df = pack_sequences(
        create_df(spark, "length long", zip(lengths)).coalesce(1),
        capacity=100,
        items_per_task=300,
    )
    fills = validate_bin_fills(packed_df, 100)
    assert sum(fills) == sum(lengths) and len(fills) < 1.02 * sum(lengths) / 100


def test_assembled_sequences_split_into_original_pieces(spark):
    pieces_df = tokenise_into_pieces(
        documents(spark, [make_random_text(n, n) for n in range(30)]),
        get_tokenizer_path(WORD_TOKENIZER),
        1,
        32,
    )
    recovered_pieces = [
        (doc_id, piece_ids.tobytes())
        for _, ids, doc_ids, offsets in collect_tuples(
            assemble_sequences(pack_sequences(pieces_df, 32))
        )
        for doc_id, piece_ids in zip(
            doc_ids, np.split(np.frombuffer(ids, "<u4"), offsets[1:])
        )
    ]
    assert_rows_equal(pieces_df.select("doc_id", "ids"), recovered_pieces)


def test_edge_case_rows(spark):
    manifest_df = build_packing_manifest(make_edge_case_documents(spark, "a b"))
    assert_rows_equal(
        manifest_df.select("doc_id", "length"), [(1, 3), (1, 3), (None, 3), (2, 1)]
    )
    assert validate_bin_fills(manifest_df, 4_096) == [10]
    assert build_packing_manifest(documents(spark, [])).count() == 0

    pieces_df = create_df(
        spark,
        "length int, item string, offset string",
        [(None, "mine", "old"), (4, "mine", None)],
    )
    packed_df = pack_sequences(pieces_df, 5)
    assert validate_bin_fills(packed_df.filter("item = 'mine'"), 5) == [4]
    with pytest.raises(Exception, match="from 0 to 3"):
        pack_sequences(pieces_df, 3)
