import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cohortlake.llm import frames, jaccard_join
from cohortlake.llm.batches import mix64
from cohortlake.llm.jaccard_join import drop_near_duplicates, similar_groups
from cohortlake.llm.partenum import PartEnum
from cohortlake.llm.shingles import Sets, compute_shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    tokenize_lowercase,
    make_random_text,
    read_sample_column,
)
from tests.support import assert_rows_equal


def shingles(text, length):
    words = tokenize_lowercase(text)
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def brute_force_jaccard_groups(texts, shingle_length=5, threshold_percent=80):
    sets, groups = [shingles(text, shingle_length) for text in texts], list(
        range(len(texts))
    )
    for (left_id, left), (right_id, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if (
            overlap
            and groups[left_id] != groups[right_id]
            and 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
        ):
            low, high = sorted((groups[left_id], groups[right_id]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingle_set), group)
        for doc_id, (shingle_set, group) in enumerate(zip(sets, groups))
    ]


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.choices(
            ["x", "y"], k=rng.randint(0, 1)
        )
    return " ".join(words)


def test_shingle_set_sizes_are_exact():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c d e",
        "a a a a a a a",
        "a b " * 9,
        make_random_text(1, 50),
    ]
    assert compute_shingle_sets(pa.array(texts), 5).sizes.tolist() == [
        len(shingles(text, 5)) for text in texts
    ]


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_sets_at_the_threshold_share_a_signature(percent):
    scheme = PartEnum(percent)
    rng = random.Random(percent)
    for union_size in [*range(1, 120), 999, 5_000]:
        overlap = -(-union_size * percent // 100)
        num_left_only = rng.choice([0, rng.randint(0, union_size - overlap)])
        elements = mix64(np.arange(union_size) + rng.getrandbits(40))
        left, right = elements[: num_left_only + overlap], elements[num_left_only:]
        keys = [
            set(scheme.signatures(Sets(side, np.array([len(side)]))).keys)
            for side in (left, right)
        ]
        assert keys[0] & keys[1]


def test_groups_match_brute_force(spark):
    base_words = make_random_text(1, 104).split()
    passage = make_random_text(2, 80)
    long_text = make_random_text(3, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(" ".join(base_words[:length]) for length in (104, 84, 67)),
        *(f"{make_random_text(100 + i, i)} {passage}" for i in range(40)),
        *(apply_random_edits(make_random_text(4, 60), i, i % 6) for i in range(150)),
        *[make_random_text(5, 30)] * 50,
        long_text,
        apply_random_edits(long_text, 1, 500),
        *read_sample_column("documents", "text"),
    ]
    assert_rows_equal(
        similar_groups(documents(spark, texts)), brute_force_jaccard_groups(texts)
    )


def test_dense_small_sets_match_brute_force_with_small_tiles_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(jaccard_join, "TILE_MEMBERS", 4)
    rng = random.Random(7)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(1, 13)))
        for _ in range(400)
    ]
    assert_rows_equal(
        similar_groups(documents(spark, texts), words=1, percent=75),
        brute_force_jaccard_groups(texts, 1, 75),
    )


def test_large_near_duplicate_group_with_outliers_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    def make_variant(*edits):
        words = make_random_text(1, 100).split()
        for position, variant in edits:
            words[10 * position] = f"variant{variant}"
        return " ".join(words)

    # Each edit in an outlier also occurs in some near-duplicate, but four edits put it below the similarity threshold.
    near_duplicates = [make_variant((1 + i % 9, i // 9)) for i in range(1_800)]
    outliers = [
        make_variant(*((position, i) for position in (1, 3, 5, 7))) for i in range(200)
    ]
    texts = near_duplicates + outliers
    pair_counts = []
    original_links = jaccard_join._links

    def links_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    groups_df = similar_groups(documents(spark, texts))
    assert_rows_equal(
        groups_df.select("component_id"), zip([0] * 1_800 + list(range(1_800, 2_000)))
    )
    assert sum(pair_counts) < 10 * len(texts)


def test_edge_case_rows(spark):
    df = make_edge_case_documents(spark, "a b c")
    assert_rows_equal(
        similar_groups(df), [(1, 1, 1), (1, 1, 1), (None, 1, 1), (2, 0, 2)]
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "identity"),
        [(1, "a b c", "mine"), (2, None, "mine")],
    )


def test_empty_input(spark):
    assert similar_groups(documents(spark, [])).count() == 0
