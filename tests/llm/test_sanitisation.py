"""PII sanitisation tests. All names, addresses and numbers in the test data are fictitious."""

import hashlib
import random
import re

import pytest

from cohortlake.llm import sanitisation
from cohortlake.llm.sanitisation import personal_data_report, sanitise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    make_random_text,
    read_sample_column,
)
from tests.support import assert_rows_equal, plan_metric, collect_tuples

CARD_NUMBER = "4111 1111-1111 1111"
FRAGMENTS = [
    *"..--  ++@()_é😀\n",
    "a",
    "b.c",
    "x@y.z",
    "1",
    "25",
    "007",
    "256",
    "1.2.3",
    "+34 6",
    "5550100",
    CARD_NUMBER,
]


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_terms = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(match)))
    )
    return (
        16 <= len(extract_digits(match)) <= 19
        and sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_pii_report(text):
    spans = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
    ]
    return (
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def sanitised(spark, texts, **options):
    return [
        text
        for (text,) in collect_tuples(
            sanitise(documents(spark, texts), **options).orderBy("doc_id"), "sanitised"
        )
    ]


def test_detected_identifiers_match_reference_patterns(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *read_sample_column("documents", "text", "sf0.01"),
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=15)) for _ in range(3_000)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report = personal_data_report(spark, str(tmp_path)).toArrow()
    assert_rows_equal(
        report.select(range(6)),
        [(doc_id, *reference_pii_report(text)) for doc_id, text in enumerate(texts)],
    )
    for digest, spans in collect_tuples(report, "base_sha256", "spans"):
        assert (
            hashlib.sha256(spans.partition(",term")[0].encode()).hexdigest() == digest
        )


def test_masks_identifiers_and_preserves_other_text(spark):
    long_text = "1 " * 200_000 + "x" * 200_000
    cases = {
        "😀 ann@example.com\ufeff, 10.0.0.1 or 10.0.0.256": "😀 [EMAIL]\ufeff, [IP] or 10.0.0.256",
        f"{CARD_NUMBER}; +1 (555) 555-0100": "[CARD]; [PHONE]",
        "root@10.0.0.1.example.com!": "[EMAIL]!",
        "+1 555 555.1.2.3@example.com!": "[PHONE][EMAIL]!",
        f"{long_text} z@example.com": f"{long_text} [EMAIL]",
        "z@example.com " * 20_000: "[EMAIL] " * 20_000,
    } | {text: text for text in EDGE_CASE_TEXTS}
    # Words that also occur in a text without identifiers disclose none, so they are not masked.
    non_pii_text = f"{long_text} or 10.0.0.256"
    assert sanitised(spark, [*cases, non_pii_text]) == [*cases.values(), non_pii_text]

    expected = list(cases.values())
    expected[0] = "😀 [EMAIL]\ufeff, [IP] o* 1*.[REMOVED].[REMOVED].[REMOVED]"
    expected[4] = "1 " * 200_000 + "[REMOVED] [EMAIL]"
    assert sanitised(spark, cases) == expected


def test_quasi_identifiers_are_generalised_or_removed(spark):
    pii_texts = [f"Sandoval of Quixby wrote note {i}: s@example.com" for i in range(3)]
    non_pii_texts = [f"someone of rank wrote note {i}" for i in range(60)]
    duplicates = ["Only Xavier knows x@example.com"] * 10
    masked = [f"s* of [REMOVED] wrote note {i}: [EMAIL]" for i in range(3)]
    assert (
        sanitised(spark, pii_texts + non_pii_texts + duplicates)
        == masked + non_pii_texts + ["o* [REMOVED] [REMOVED] [EMAIL]"] * 10
    )

    # Half of the texts containing "Quixby" now lack the address, so its disclosure is log(0.5 * 22) / log(22) = 0.78.
    diluted_corpus = pii_texts + non_pii_texts + ["Quixby", "Quixby!", "Quixby?"]
    assert (
        sanitised(spark, diluted_corpus, max_disclosure=0.8)[0]
        == "s* of Quixby wrote note 0: [EMAIL]"
    )
    # Each note number also co-occurs with the address in half of its texts, and is adjacent to it.
    masked = ["s* of [REMOVED] wrote note [REMOVED]: [EMAIL]"] * 3
    assert (
        sanitised(spark, diluted_corpus, max_disclosure=0.75)
        == masked + diluted_corpus[3:]
    )


def test_entities_in_only_one_or_two_texts_are_masked(spark):
    non_pii_texts = [f"someone of rank wrote note {i}" for i in range(60)]
    filler = "of rank " * 10
    cases = {
        "Sandoval wrote a@example.com": "s* wrote [EMAIL]",
        f"b@example.com of Rowntree {filler} Rowntree": f"[EMAIL] of r* {filler} r*",
        f"Winslow {filler} c@example.com": f"w* {filler} [EMAIL]",
        f"c@example.com {filler} Winslow": f"[EMAIL] {filler} w*",
        "Norcott wrote norcott@example.com": "n* wrote [EMAIL]",
        "someone wrote norcott@example.com": "someone wrote [EMAIL]",
        f"Serendipity {filler} d@example.com": f"Serendipity {filler} [EMAIL]",
    }
    assert sanitised(spark, [*cases, *non_pii_texts]) == [
        *cases.values(),
        *non_pii_texts,
    ]


def test_duplicates_do_not_affect_results(spark):
    def collect_distinct_results(texts):
        results_df = (
            sanitise(documents(spark, texts))
            .select("text", "sanitised", "spans")
            .distinct()
        )
        return collect_tuples(results_df.orderBy("text"))

    filler = "of rank " * 10
    pii_texts = [f"Sandoval {filler}{mark} a@example.com" for mark in ".!?"] + [
        f"Serendipity {filler} b@example.com"
    ]
    corpus = pii_texts + [f"someone of rank wrote note {i}" for i in range(12)]
    baseline = collect_distinct_results(corpus)
    masked = [f"s* {filler}{mark} [EMAIL]" for mark in "!.?"] + [
        f"Serendipity {filler} [EMAIL]"
    ]
    assert [text for _, text, _ in baseline[:4]] == masked
    assert collect_distinct_results(corpus * 100) == baseline
    assert collect_distinct_results(corpus + pii_texts * 1_000) == baseline


def run_shuffle_with_metric(spark, directory, texts, metric):
    documents(spark, texts).write.parquet(str(directory / "texts"))
    with plan_metric("Exchange", metric) as values:
        result_df = sanitise(spark.read.parquet(str(directory / "texts")))
    return sum(values), [
        text for (text,) in collect_tuples(result_df.orderBy("doc_id"), "sanitised")
    ]


def test_unique_texts_without_identifiers_are_not_shuffled(spark, tmp_path):
    non_pii_texts = [f"{i} {'someone of rank wrote ' * 500}" for i in range(200)]
    shuffle_bytes, texts = run_shuffle_with_metric(
        spark, tmp_path, ["Sandoval wrote a@example.com", *non_pii_texts], "dataSize"
    )
    assert texts == ["s* wrote [EMAIL]", *non_pii_texts]
    assert 0 < shuffle_bytes < sum(map(len, non_pii_texts)) / 10


def test_non_sensitive_words_around_identifiers_are_not_shuffled_individually(
    spark, tmp_path
):
    filler = "of rank " * 10_000
    non_pii_texts = [f"someone of rank wrote note {i}" for i in range(60)]
    shuffle_records, texts = run_shuffle_with_metric(
        spark,
        tmp_path,
        [f"{filler}Sandoval a@example.com", *non_pii_texts],
        "shuffleRecordsWritten",
    )
    assert texts == [f"{filler}s* [EMAIL]", *non_pii_texts]
    assert 0 < shuffle_records < 2_000


@pytest.mark.parametrize("common_terms", [1, 200])
def test_broadcast_table_sizes_do_not_affect_results(spark, monkeypatch, common_terms):
    rng = random.Random(2)
    words = make_random_text(1, 400).split()
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    texts = [" ".join(rng.choices(words, weights, k=12)) for _ in range(200)]
    texts[:60] = [
        f"{text} Name{n % 3} user{n % 3}@example.com 10.0.0.{n}"
        for n, text in enumerate(texts[:60])
    ]
    texts += texts[::4]
    expected = sanitised(spark, texts)
    assert not any("Name" in text for text in expected)
    monkeypatch.setattr(sanitisation, "COMMON_TERMS", common_terms)
    monkeypatch.setattr(sanitisation, "COPY_FILTER_ROWS", 1)
    assert sanitised(spark, texts) == expected


def test_edge_case_rows(spark):
    df = make_edge_case_documents(spark, "é a@example.com")
    result_df = sanitise(df)
    assert result_df.columns == [*df.columns, "sanitised"]
    masked = [{"kind": "email", "start": 2, "end": 15}], "é [EMAIL]", "mine"
    expected = [(1, *masked), (1, *masked), (None, *masked), (2, [], None, "mine")]
    assert_rows_equal(result_df.select("doc_id", "spans", "sanitised", "key"), expected)


def test_empty_input(spark):
    assert sanitised(spark, []) == []
