from collections import Counter

from pyspark.sql.functions import lit

from cohortlake.llm.fingerprints import (
    POSITION_MASK,
    fingerprint_similarity,
    order_minhash,
    with_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    make_random_text,
    spark_xxhash64,
)
from tests.support import assert_rows_equal, create_df, collect_tuples


def reference_order_minhash(text):
    """Compute Order MinHash naively, with one full sort per permutation."""
    words = text.split()
    occurrences = Counter()
    hashed_kmers = []
    for position in range(max(len(words) - 2, 1)):
        kmer = spark_xxhash64(*words[position : position + 3]) & ~POSITION_MASK
        hashed_kmers.append(
            (
                position,
                kmer,
                spark_xxhash64(kmer, occurrences[kmer].to_bytes(4, "little"))
                & ~POSITION_MASK,
            )
        )
        occurrences[kmer] += 1
    entries = []
    for origin in range(-(2**63), 2**63, 2**58):
        sorted_kmers = (
            sorted(hashed_kmers, key=lambda item: (item[2] - origin - 1) % 2**64) * 2
        )
        entries.append(
            spark_xxhash64(*(kmer for _, kmer, _ in sorted(sorted_kmers[:2]))) >> 32
        )
    return "-".join(f"{entry:08X}" for entry in entries)


def compute_similarities(spark, text, other_texts):
    pairs_df = create_df(
        spark, "one string, other string", [(text, other) for other in other_texts]
    )
    return [
        value
        for (value,) in collect_tuples(
            pairs_df.select(
                fingerprint_similarity(order_minhash("one"), order_minhash("other"))
            )
        )
    ]


def test_fingerprints_match_reference(spark):
    texts = [
        "",
        "a",
        "a b c",
        "a b c d",
        "a a a a a a a",
        "a b " * 40,
        make_random_text(1, 500),
    ]
    actual_df = with_fingerprints(documents(spark, texts)).select("text", "fingerprint")
    assert_rows_equal(
        actual_df, [(text, reference_order_minhash(text)) for text in texts]
    )


def test_similarity_decreases_with_edits(spark):
    words = make_random_text(1, 2_000).split()
    replacements = make_random_text(2, 2_000).split()
    similarities = compute_similarities(
        spark,
        " ".join(words),
        [" ".join(words[:n] + replacements[n:]) for n in (2_000, 1_900, 1_000, 0)],
    )
    assert (
        1
        == similarities[0]
        > similarities[1]
        > 0.6
        > similarities[2]
        > similarities[3]
        == 0
    )


def test_similarity_is_sensitive_to_order_and_repetition(spark):
    passages = [make_random_text(seed, 100) for seed in range(20)]
    reordered, repeated = compute_similarities(
        spark, " ".join(passages), [" ".join(passages[::-1]), " ".join(passages * 2)]
    )
    # Two sampled k-mers keep their order only within a passage (p = 1/20), and are both first occurrences with p = 1/4.
    assert reordered < 0.2 and 0.1 < repeated < 0.45


def test_long_texts_are_not_truncated(spark):
    prefix = make_random_text(1, 100_000)
    assert (
        0
        < compute_similarities(
            spark,
            f"{prefix} {make_random_text(2, 50_000)}",
            [f"{prefix} {make_random_text(3, 50_000)}"],
        )[0]
        < 0.5
    )


def test_edge_case_texts_and_rows(spark):
    assert compute_similarities(spark, None, EDGE_CASE_TEXTS) == [
        1,
        1,
        1,
        0,
        0,
        0,
        0,
        0,
    ]
    df = make_edge_case_documents(spark, "a b")
    assert with_fingerprints(df).columns == df.columns
    counts_df = with_fingerprints(df).groupBy("fingerprint").count()
    assert_rows_equal(
        counts_df,
        [(reference_order_minhash("a b"), 3), (reference_order_minhash(""), 1)],
    )
    assert with_fingerprints(documents(spark, [])).count() == 0
    assert (
        spark.range(1)
        .select(fingerprint_similarity(lit(None).cast("string"), lit("0")))
        .first()[0]
        is None
    )
