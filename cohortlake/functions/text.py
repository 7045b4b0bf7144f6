"""Column expressions for trimming, normalising and searching text."""

from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    levenshtein,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
)

from cohortlake.functions import ColumnOrName
from cohortlake.functions.predicates import contains_any

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SNIPPET_LENGTH = 1_000


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace, including the tabs and non-breaking spaces that ``trim`` leaves."""
    return btrim(text, lit(WHITE_SPACE))


def snippet(text: ColumnOrName, length: int = SNIPPET_LENGTH) -> Column:
    """Truncate text for display only. Searches always use the full text."""
    return substring(text, 1, length)


def lower_preserving_offsets(text: ColumnOrName) -> Column:
    """Lowercase text, preserving character offsets. Plain ``lower`` expands a dotted I to two characters."""
    return lower(replace(text, lit("İ"), lit("I")))


def matches_pattern(
    text: ColumnOrName, pattern: str, unless: str | None = None
) -> Column:
    """Check that the lowercased text contains a match for ``pattern`` and none for ``unless``."""
    is_match = lower_preserving_offsets(text).rlike(pattern)
    return (
        is_match
        if unless is None
        else is_match & ~lower_preserving_offsets(text).rlike(unless)
    )


def words(text: ColumnOrName) -> Column:
    """Tokenise the lowercased text into runs of Unicode letters."""
    return regexp_extract_all(lower_preserving_offsets(text), lit(r"\p{L}+"), 0)


def within_edit_distance(word: ColumnOrName, term: str, max_edits: int) -> Column:
    """Check that the Levenshtein distance between the word and ``term`` is at most ``max_edits``."""
    # Cheap prefilter that rejects most words: a match must contain one of the term's ``max_edits + 1`` segments intact.
    boundaries = [len(term) * i // (max_edits + 1) for i in range(max_edits + 2)]
    contains_segment = contains_any(
        word, (term[start:end] for start, end in pairwise(boundaries))
    )
    similar_length = F.abs(F.length(word) - len(term)) <= max_edits
    return (
        similar_length & contains_segment & (levenshtein(word, lit(term)) <= max_edits)
    )


def column_name(header: ColumnOrName) -> Column:
    """Normalise a header such as ``Date of Birth:`` to ``date_of_birth``, or to ``column`` if the result is empty."""

    # Spark has no Unicode normalisation. NFKD separates accents from letters and converts full-width forms.
    @arrow_udf("string")
    def normalize_nfkd(headers: pa.Array) -> pa.Array:
        return pc.utf8_normalize(headers, "NFKD")

    ascii_header = regexp_replace(normalize_nfkd(header), r"[^A-Za-z0-9_\s]", "")
    name = regexp_replace(lower(strip(ascii_header)), r"[\s_]+", "_")
    return coalesce(nullif(name, lit("")), lit("column"))
