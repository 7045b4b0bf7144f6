"""Detect direct identifiers (PII) in text and replace spans using only native Spark expressions.

Offsets are zero-based code point positions, and span ends are exclusive. The patterns avoid backtracking over runs of
characters, so matching takes linear time and constant stack space on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    encode,
    exists,
    greatest,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from cohortlake.llm.columns import ascii_lower, let

OCTET_PATTERN = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
UTF32_BOM = b"\x00\x00\xfe\xff"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_valid_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(split(reverse(_extract_digits(match)), ""), luhn_value)
    checksum = aggregate(values, lit(0), lambda acc, value: acc + value)
    return F.length(_extract_digits(match)).between(16, 19) & (checksum % 10 == 0)


@dataclass(frozen=True)
class IdentifierRule:
    """A detection rule for one kind of identifier.

    ``valid`` filters the matches of ``pattern``, and ``spelling`` normalises them. Matches with the same normalised
    value identify the same entity.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    spelling: Callable[[Column], Column]


IDENTIFIER_RULES = (
    IdentifierRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        ascii_lower,
    ),
    IdentifierRule(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda match: match.rlike(rf"^{OCTET_PATTERN}(\.{OCTET_PATTERN}){{3}}$"),
        lambda match: match,
    ),
    IdentifierRule(
        "card", r"[0-9](?:[ -]?[0-9])++", _is_valid_card_number, _extract_digits
    ),
    IdentifierRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(8, 15),
        _extract_digits,
    ),
)


def has_identifier(text: Column) -> Column:
    rule_conditions = (
        exists(regexp_extract_all(text, lit(rule.pattern), 0), rule.valid)
        for rule in IDENTIFIER_RULES
    )
    return when(text.rlike("[0-9@]"), reduce(or_, rule_conditions)).otherwise(False)


def find_pattern_matches(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Find each pattern's leftmost non-overlapping matches in (``key``, ``text``) rows. Keys must be unique.

    Returns (``key``, ``kind``, ``match``, ``start``, ``end``). Offsets are computed as a running sum of the lengths
    of the matches and the gaps between them.
    """

    def extract_matches_with_gaps(kind: str, pattern: str) -> Column:
        return zip_with(
            regexp_extract_all("text", lit(pattern), 0),
            split("text", pattern),
            lambda match, gap: struct(
                lit(kind).alias("kind"),
                match.alias("match"),
                F.length(gap).alias("gap"),
            ),
        )

    matches_df = texts.select(
        "key",
        posexplode(
            concat(*map(extract_matches_with_gaps, patterns, patterns.values()))
        ),
    )
    matches_df = matches_df.select("key", "pos", "col.*").filter(
        col("match").isNotNull()
    )
    running_window = (
        Window.partitionBy("key", "kind")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = matches_df.withColumn(
        "end", F.sum(col("gap") + F.length("match")).over(running_window).cast("int")
    )
    return offsets_df.select(
        "key", "kind", "match", (col("end") - F.length("match")).alias("start"), "end"
    )


def find_identifiers(texts: DataFrame) -> DataFrame:
    """Return the valid identifiers in (``key``, ``text``) rows as (``key``, ``kind``, ``start``, ``end``, ``entity``)."""
    kind, match = col("kind"), col("match")
    normalised_match = coalesce(
        *(
            when((kind == rule.kind) & rule.valid(match), rule.spelling(match))
            for rule in IDENTIFIER_RULES
        )
    )
    matches_df = find_pattern_matches(
        texts, {rule.kind: rule.pattern for rule in IDENTIFIER_RULES}
    )
    return (
        matches_df.withColumn("entity", concat(kind, lit(":"), normalised_match))
        .dropna(subset="entity")
        .drop("match")
    )


def collect_spans(spans: DataFrame) -> DataFrame:
    """Aggregate (``key``, ``kind``, ``start``, ``end``, ``replacement``) rows into a sorted ``spans`` array per key.

    Each span also has a ``covered`` field: the maximum end offset of the preceding spans, or 0 if there are none.
    """
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", "end", "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("covered", zeroifnull(F.max("end").over(preceding_window)))
    span = struct("start", "end", "kind", "replacement", "covered")
    return spans.groupBy("key").agg(sort_array(collect_list(span)).alias("spans"))


def replace_spans(
    text: Column,
    spans: Column,
    replacement: Callable[[Column], Column] = lambda span: span.replacement,
) -> Column:
    """Replace the spans from ``collect_spans`` in the text. Every covered character is removed, even if spans overlap."""

    # UTF-32 uses four bytes per code point, so a substring can be sliced without scanning the preceding text.
    def apply_replacements(encoded: Column) -> Column:
        def slice_text(start: Column, length: Column) -> Column:
            return decode(
                concat(lit(UTF32_BOM), substring(encoded, 4 * start + 1, 4 * length)),
                "UTF-32",
            )

        def build_segment(span: Column) -> Column:
            segment = concat(
                slice_text(span.covered, greatest(span.start - span.covered, lit(0))),
                replacement(span),
            )
            return when(span.end > span.covered, segment)

        max_end = array_max(spans.end)
        return concat_ws(
            "",
            transform(spans, build_segment),
            slice_text(max_end, F.length(text) - max_end),
        )

    return when(
        size(spans) > 0, let(encode(text, "UTF-32"), apply_replacements)
    ).otherwise(text)
