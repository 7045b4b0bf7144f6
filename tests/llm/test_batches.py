import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlake.llm.batches import (
    pack_integers,
    dense_rank_rows,
    split_words,
    iter_text_blocks,
    unpack_integers,
)
from cohortlake.llm.best_fit import OpenBinTreap
from cohortlake.llm.elias_fano import EliasFano, encode
from cohortlake.llm.word_cache import WordCache
from tests.llm.support import EDGE_CASE_TEXTS, words_of

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1)), max_size=4))
def test_pack_integers_round_trip(columns):
    packed = pack_integers(*(np.array(column, np.int64) for column in columns))
    assert [column.tolist() for column in unpack_integers(packed)] == columns


@hypothesis_settings
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 7, 2**40, 2**40 + 1])] * 3)))
def test_dense_rank_follows_sort_order_for_any_key_width(rows):
    distinct, rank = dense_rank_rows(*np.array(rows, np.int64).reshape(-1, 3).T)
    assert [rows[index] for index in distinct] == sorted(set(rows))
    assert [rows[index] for index in distinct[rank]] == rows


@hypothesis_settings
@given(
    st.lists(
        st.one_of(st.integers(0, 3), st.integers(0, 2**40)), min_size=1, max_size=300
    )
)
def test_elias_fano_indexing_and_search_match_numpy(gaps):
    values = np.cumsum(gaps)
    encoded = EliasFano(encode(values))
    assert encoded[np.arange(len(encoded))].tolist() == values.tolist()
    targets = np.concatenate(
        [values, values + 1, np.maximum(values - 1, 0), [0, 2**55]]
    )
    index, exact = encoded.successor(targets)
    assert index.tolist() == np.searchsorted(values, targets).tolist()
    assert exact.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    assert encode(np.arange(100_000) * 1_000).nbytes * 8 < 12.1 * 100_000


@hypothesis_settings
@given(st.lists(st.integers(0, 30)), st.lists(st.integers(0, 31)))
def test_treap_returns_best_fit_bin(free_capacities, sizes):
    bins = OpenBinTreap()
    reference_bins = {
        (free_capacity, bin_id) for bin_id, free_capacity in enumerate(free_capacities)
    }
    for free_capacity, bin_id in reference_bins:
        bins.add(free_capacity, bin_id)
    for size in sizes:
        expected = min(
            (entry for entry in reference_bins if entry[0] >= size), default=None
        )
        assert bins.take_tightest(size) == expected
        reference_bins.discard(expected)


def test_treap_stays_balanced_with_sorted_inserts():
    bins = OpenBinTreap()
    for bin_id in range(20_000):
        bins.add(bin_id, bin_id)
    assert bins.take_emptiest() == (19_999, 19_999)


def test_words_are_split_on_ascii_whitespace_only():
    words, offsets = split_words(pa.array(["skipped", *EDGE_CASE_TEXTS]).slice(1))
    assert [
        words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(words_of, EDGE_CASE_TEXTS))


def test_texts_are_not_split_across_blocks():
    texts = ["x" * 500, None, "", *["y" * 10] * 30, "z" * 500]
    blocks = list(iter_text_blocks([pa.record_batch({"text": texts})], 100))
    assert [text for block in blocks for text in block["text"].to_pylist()] == texts
    assert len(blocks) > 3 and all(block.num_rows for block in blocks)


def test_word_cache_returns_correct_ids_when_full():
    cache = WordCache(lambda words: [[len(word)] for word in words], capacity=4)
    words = ["x" * length for length in (*range(100), *range(100))]
    for _ in range(2):
        actual = cache.ids(pa.array(words)).to_pylist()
        assert [int.from_bytes(ids, "little") for ids in actual] == list(
            map(len, words)
        )
