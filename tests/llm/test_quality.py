import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import length, raise_error, repeat, sha2

from cohortlake.llm.quality import (
    METRICS,
    RULES,
    QualityRule,
    with_quality_metrics,
    first_failed_rule,
    keep_good,
    profile_rules,
    quality_report,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    make_random_text,
    read_sample_column,
    words_of,
)
from tests.support import assert_rows_equal, get_sample_warehouse_path, collect_tuples


def reference_quality_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\n \nx\n \nx \nx\r\n<#>",
        "a b c d a b c",
    ]
    texts.append(make_random_text(1, 100_000) + " a b" * 9)
    metrics_df = with_quality_metrics(documents(spark, texts)).select(
        "doc_id", *METRICS
    )
    assert_rows_equal(
        metrics_df,
        [
            (doc_id, *reference_quality_metrics(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_each_rule_rejects_matching_low_quality_text(spark):
    words = make_random_text(1, 100).split()
    texts_by_rule = {
        None: make_random_text(1, 50),
        "too_short": make_random_text(1, 49),
        "repeated_phrases": " ".join(words[:30] * 2 + words[41:]),
        "odd_word_length": " ".join(word * 5 for word in words),
        "many_symbols": "## ".join(words),
        "repeated_lines": "\nsubscribe-today\n".join(words),
        "shouting": " ".join(words).upper(),
        "few_letters": " ".join(map(str, range(100, 200))),
    }
    failed_rules_df = (
        documents(spark, texts_by_rule.values())
        .orderBy("doc_id")
        .select(first_failed_rule(RULES))
    )
    assert [name for (name,) in collect_tuples(failed_rules_df)] == list(texts_by_rule)


def test_rules_are_ordered_by_rejection_rate_per_cost(spark):
    rules = [
        QualityRule("useless", lambda text: text["n_words"] < 0),
        QualityRule(
            "slow", lambda text: length(sha2(repeat(text.whole, 100_000), 512)) > 0
        ),
        QualityRule("quick", lambda text: text["n_words"] < 20),
    ]
    profiles = profile_rules(
        documents(spark, [make_random_text(n, 10 + n % 20) for n in range(40)]), rules
    )
    assert [(profile.rule.name, profile.selectivity) for profile in profiles] == [
        ("quick", 0.5),
        ("slow", 1.0),
        ("useless", 0.0),
    ]


def test_rule_evaluation_short_circuits_on_first_failure(spark):
    raising_rule = QualityRule("failing", lambda text: raise_error(text.whole).isNull())
    assert collect_tuples(
        documents(spark, ["short"]).select(first_failed_rule([RULES[0], raising_rule]))
    ) == [("too_short",)]


def test_quality_report_agrees_with_sample_labels(spark):
    report_df = quality_report(spark, get_sample_warehouse_path("sf0.01"))
    assert "Python" not in report_df._jdf.queryExecution().executedPlan().toString()
    rows = collect_tuples(
        report_df, "doc_id", "n_words", "n_repeat_words", "base_failed", "kept"
    )
    for _, n_words, n_repeat_words, base_failed, kept in rows:
        assert base_failed == (n_words < 50 or 2 * n_repeat_words > n_words) and not (
            base_failed and kept
        )
    labels = dict(
        zip(
            *(
                read_sample_column("labels", name, "sf0.01")
                for name in ("doc_id", "quality")
            )
        )
    )
    # The labels ignore length, so exclude texts that are too short from the comparison.
    label_matches = [
        kept == labels[doc_id]
        for doc_id, n_words, *_, kept in rows
        if doc_id in labels and n_words >= 50
    ]
    assert np.mean(label_matches) > 0.99


def test_edge_case_rows(spark):
    df = make_edge_case_documents(spark, make_random_text(1, 60))
    assert_rows_equal(keep_good(df), collect_tuples(df.filter("text IS NOT NULL")))
    expected = [(1, 60, True, "mine")] * 2 + [
        (None, 60, True, "mine"),
        (2, 0, False, "mine"),
    ]
    assert_rows_equal(
        with_quality_metrics(df).select("doc_id", "n_words", "kept", "figures"),
        expected,
    )


def test_empty_input(spark):
    assert (
        keep_good(documents(spark, [])).count()
        == with_quality_metrics(documents(spark, [])).count()
        == 0
    )
