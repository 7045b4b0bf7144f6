"""Text quality rules evaluated as a short-circuit cascade, using only native Spark expressions.

A text is rejected by the first rule it fails, so rule order affects the cost but never the result.
Each rule is profiled on a sample, and the rules that reject the most texts per unit of time run first.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    reflect,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from cohortlake.llm.columns import index_range, let, coalesce_to_empty
from cohortlake.llm.frames import read_corpus
from cohortlake.operators.rows import unique_column_name

log = logging.getLogger(__name__)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
PHRASE_WORDS = 3
SAMPLE_ROWS = 1_000


@dataclass(frozen=True)
class TextContext:
    """The input to a rule: the full text, its words, and any of the ``METRICS`` via ``text[name]``."""

    whole: Column
    words: Column
    measured: Collection[str] = ()

    def __getitem__(self, name: str) -> Column:
        return col(name) if name in self.measured else METRICS[name](self).cast("long")

    @property
    def lines(self) -> Column:
        return F.filter(split(self.whole, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def count(self, pattern: str) -> Column:
        return regexp_count(self.whole, lit(pattern)).cast("long")


def _count_characters(strings: Column) -> Column:
    return length(concat_ws("", strings)).cast("long")


def _count_words_in_repeated_phrases(text: TextContext) -> Column:
    def build_phrase(start: Column) -> Column:
        words = (text.words[start + offset] for offset in range(PHRASE_WORDS))
        return struct(concat_ws(" ", *words).alias("words"), start.alias("start"))

    def filter_repeated(phrases: Column) -> Column:
        return F.filter(
            phrases,
            lambda phrase, i: (phrase.words == get(phrases, i - 1).words)
            | (phrase.words == get(phrases, i + 1).words),
        )

    phrases = sort_array(
        transform(index_range(size(text.words) - PHRASE_WORDS + 1), build_phrase)
    )
    positions = transform(
        let(phrases, filter_repeated),
        lambda phrase: sequence(phrase.start, phrase.start + PHRASE_WORDS - 1),
    )
    return size(array_distinct(flatten(positions)))


def _has_repeated_lines(text: TextContext) -> Column:
    return let(
        text.lines,
        lambda lines: 100 * _count_characters(array_distinct(lines))
        < 70 * _count_characters(lines),
    )


METRICS: dict[str, Callable[[TextContext], Column]] = {
    "n_words": lambda text: size(text.words),
    "word_chars": lambda text: _count_characters(text.words),
    "n_symbols": lambda text: text.count(SYMBOL_PATTERN),
    "n_dup_lines": lambda text: let(
        text.lines, lambda lines: size(lines) - size(array_distinct(lines))
    ),
    "n_repeat_words": _count_words_in_repeated_phrases,
}


@dataclass(frozen=True)
class QualityRule:
    name: str
    rejects: Callable[[TextContext], Column]


BASE_RULES = (
    QualityRule("too_short", lambda text: text["n_words"] < 50),
    QualityRule(
        "repeated_phrases",
        lambda text: 100 * text["n_repeat_words"] > 50 * text["n_words"],
    ),
)
RULES = (
    *BASE_RULES,
    QualityRule(
        "odd_word_length",
        lambda text: ~text["word_chars"].between(
            2 * text["n_words"], 12 * text["n_words"]
        ),
    ),
    QualityRule("many_symbols", lambda text: 10 * text["n_symbols"] > text["n_words"]),
    QualityRule("repeated_lines", _has_repeated_lines),
    QualityRule(
        "shouting", lambda text: 2 * text.count(r"\p{Lu}{2,}") > text["n_words"]
    ),
    QualityRule(
        "few_letters", lambda text: 10 * text.count(r"\p{L}\S*") < 6 * text["n_words"]
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """A rule with its rejection rate on the sample and its mean evaluation time per text."""

    rule: QualityRule
    selectivity: float
    nanoseconds: float

    @property
    def rejection_per_cost(self) -> float:
        return self.selectivity / max(self.nanoseconds, 1.0)


def _with_text_context(
    build_expr: Callable[[TextContext], Column], precomputed: Collection[str] = ()
) -> Column:
    text = coalesce_to_empty("text")
    return let(
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda words: build_expr(TextContext(text, words, precomputed)),
    )


def profile_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleProfile]:
    """Profile every rule on about ``sample_rows`` texts and return the profiles, highest rejection per cost first.

    Timestamps are taken on the executors between rules, so scan and scheduling overhead does not distort the costs.
    """

    def time_rules(text: TextContext) -> Column:
        fields = []
        for index, is_rejected in enumerate(
            [lit(False), *(rule.rejects(text) for rule in rules)]
        ):
            timestamp = reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")
            fields += is_rejected.cast("int").alias(
                f"rejects_{index}"
            ), timestamp.alias(f"clock_{index}")
        return struct(*fields)

    def aggregate_stats(index: int) -> Column:
        elapsed = col(f"trial.clock_{index}") - col(f"trial.clock_{index - 1}")
        return array(
            zeroifnull(avg(f"trial.rejects_{index}")), zeroifnull(avg(elapsed))
        )

    sample = documents.select("text").sample(
        min(1.0, sample_rows / max(documents.count(), 1)), seed=0
    )
    trials = sample.select(_with_text_context(time_rules).alias("trial"))
    rule_stats = trials.agg(
        array(*map(aggregate_stats, range(1, len(rules) + 1)))
    ).first()[0]
    profiles = [RuleProfile(rule, *stats) for rule, stats in zip(rules, rule_stats)]
    return sorted(
        profiles, key=lambda profile: (-profile.rejection_per_cost, profile.nanoseconds)
    )


def first_failed_rule(
    rules: Sequence[QualityRule], precomputed: Collection[str] = ()
) -> Column:
    """Return the name of the first rule that rejects the ``text`` column, or null. Later rules are not evaluated.

    ``precomputed`` names the metrics that are already available as columns.
    """

    def evaluate_rules(text: TextContext) -> Column:
        return coalesce(
            *(when(rule.rejects(text), rule.name) for rule in rules),
            lit(None).cast("string"),
        )

    return _with_text_context(evaluate_rules, precomputed)


def _optimise_rule_order(
    documents: DataFrame, rules: Sequence[QualityRule], sample_rows: int
) -> list[QualityRule]:
    ordered_rules = [
        profile.rule for profile in profile_rules(documents, rules, sample_rows)
    ]
    log.info(
        "Quality rules run in this order: %s",
        ", ".join(rule.name for rule in ordered_rules),
    )
    return ordered_rules


def keep_good(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows whose full ``text`` passes every rule, unchanged.

    A null text is treated as empty, which the default rules reject, and there is no length limit. A rule that
    evaluates to null does not reject. Duplicate rows get the same result, and empty input gives empty output.
    """
    return documents.filter(
        first_failed_rule(_optimise_rule_order(documents, rules, sample_rows)).isNull()
    )


def with_quality_metrics(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add or replace a column for each of the ``METRICS`` and a ``kept`` flag for rows that pass ``keep_good``."""
    ordered_rules = _optimise_rule_order(documents, rules, sample_rows)
    metrics_col = unique_column_name("figures", documents)
    metrics = _with_text_context(
        lambda text: struct(*(text[name].alias(name) for name in METRICS))
    )
    with_metrics = documents.withColumn(metrics_col, metrics).withColumns(
        {name: col(metrics_col)[name] for name in METRICS}
    )
    return with_metrics.withColumn(
        "kept", first_failed_rule(ordered_rules, METRICS).isNull()
    ).drop(metrics_col)


def quality_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's metrics, whether it fails a base rule, and whether it passes all rules."""
    text = TextContext(lit(None), lit(None), METRICS)
    base_failed = greatest(*(rule.rejects(text) for rule in BASE_RULES))
    return with_quality_metrics(read_corpus(spark, corpus)).select(
        "doc_id", *METRICS, base_failed.alias("base_failed"), "kept"
    )
