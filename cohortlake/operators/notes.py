"""Operators on clinical notes: one row per report version, with its text in an array of sections."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    array_size,
    array_sort,
    asc_nulls_last,
    bool_or,
    col,
    collect_list,
    concat,
    desc_nulls_last,
    exists,
    explode,
    flatten,
    get,
    length,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
    zeroifnull,
)

from cohortlake.functions import ColumnOrName, as_column
from cohortlake.functions.parsing import integer, iso_date
from cohortlake.functions.predicates import all_of, any_of
from cohortlake.functions.text import matches_pattern, snippet
from cohortlake.operators.rows import first_per_key

COLUMN_RENAMES = {"id": "report_id", "type": "report_type"}
REPORT_COLUMNS = (
    "report_id",
    "creation_date",
    "report_type",
    "patient_ref",
    "episode_ref",
)
# Grouping key: versions with the same values in these columns are shown as one note.
NOTE_COLUMNS = ("report_id", "creation_date", "patient_ref", "episode_ref")
SECTION_KEY = ("report_id", "version", "section_pos")
TIE_BREAKERS = (
    "report_id",
    "section_id",
    "section_snippet",
    "report_type",
    "patient_ref",
    "episode_ref",
)
LISTING_SIZE = 100


class Search(NamedTuple):
    """A regex for lowercased text, the sections to search (default: all) and an optional exclusion pattern."""

    pattern: str
    sections: Sequence[str] = ()
    unless: str | None = None

    def matches(
        self, code: ColumnOrName = "section_id", text: ColumnOrName = "section_text"
    ) -> Column:
        is_match = matches_pattern(text, self.pattern, self.unless)
        return (
            as_column(code).isin(*self.sections) & is_match
            if self.sections
            else is_match
        )

    def in_any_section(self) -> Column:
        """Check whether any section matches without exploding the array, short-circuiting on the first match."""
        has_match = exists(
            "sections",
            lambda section: self.matches(section.section_id, section.section_text),
        )
        return has_match.eqNullSafe(True)


def normalize_reports(reports: DataFrame) -> DataFrame:
    """Prepare reports for the other operators: rename columns, parse ``creation_date`` and drop identifying fields.

    The free text itself is not de-identified.
    """
    renamed = reports.withColumnsRenamed(COLUMN_RENAMES)
    return renamed.withColumn("creation_date", iso_date("creation_date")).drop(
        "identifiable_data"
    )


def filter_by_creation_date(
    reports: DataFrame, start_date: date, end_date: date = date.max
) -> DataFrame:
    """Return normalized notes with a valid creation date between ``start_date`` and ``end_date``, inclusive."""
    # ISO dates sort lexicographically, and filtering on the raw string allows predicate pushdown.
    in_range = reports.filter(
        col("creation_date").between(start_date.isoformat(), end_date.isoformat())
    )
    return normalize_reports(in_range).filter(col("creation_date").isNotNull())


def explode_sections(notes: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per section, with a 1-based ``section_pos``, ``section_id`` and ``section_text``.

    With ``keep_empty``, a report without sections keeps one row in which all three are null.
    """
    explode_fn = posexplode_outer if keep_empty else posexplode
    section_columns = {
        "section_pos": col("section_pos") + 1,
        "section_id": col("section.section_id"),
        "section_text": col("section.section_text"),
    }
    exploded = notes.select("*", explode_fn("sections").alias("section_pos", "section"))
    return exploded.withColumns(section_columns).drop("sections", "section")


def with_snippet(sections: DataFrame) -> DataFrame:
    return sections.withColumn("section_snippet", snippet("section_text"))


def section_count() -> Column:
    """Return the number of sections without reading the section text."""
    return array_size("sections.section_id")


def summarize_reports(reports: DataFrame) -> DataFrame:
    """Return the keys, metadata and text size of every stored record."""
    char_count = aggregate(
        "sections.section_text",
        lit(0).cast("bigint"),
        lambda acc, text: acc + zeroifnull(length(text)),
    )
    return normalize_reports(reports).select(
        "report_id",
        "version",
        *REPORT_COLUMNS[1:],
        "demographic_data.postal_code",
        section_count().alias("n_sections"),
        get("sections.section_id", 0).alias("first_section_id"),
        zeroifnull(char_count).alias("text_chars"),
    )


def version_sort_key(version_col: str = "version") -> Column:
    """Build a numeric sort key (10 after 9). Non-numeric versions rank lowest; ties are broken by the raw string."""
    return struct(integer(version_col).alias("number"), col(version_col).alias("text"))


def deduplicate_versions(notes: DataFrame) -> DataFrame:
    """Keep one row per (report_id, version). Rows that share both are treated as duplicates."""
    return first_per_key(notes, ["report_id", "version"], ["version"])


def get_latest_versions(notes: DataFrame) -> DataFrame:
    """Return each report's highest version as (report_id, version). Join to this to avoid ranking full-text rows."""
    return notes.groupBy("report_id").agg(
        F.max(version_sort_key())["text"].alias("version")
    )


def get_most_recent_rows(df: DataFrame, limit: int | None = LISTING_SIZE) -> DataFrame:
    """Return the ``limit`` most recent rows (all if None), with null dates last and deterministic tie-breaking."""
    tie_breakers = (asc_nulls_last(name) for name in TIE_BREAKERS if name in df.columns)
    sorted_df = df.orderBy(desc_nulls_last("creation_date"), *tie_breakers)
    return sorted_df if limit is None else sorted_df.limit(limit)


def find_matching_sections(notes: DataFrame, search: Search) -> DataFrame:
    """Search the full text of each section and return the matches, with a ``section_snippet`` for display."""
    return with_snippet(explode_sections(notes).filter(search.matches()))


def find_notes_matching_all(notes: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """Return the notes where every search matches at least one section, in any version."""
    match_flags = {
        f"_met_{index}": search.in_any_section()
        for index, search in enumerate(searches)
    }
    candidates = notes.withColumns(match_flags).filter(any_of(map(col, match_flags)))
    note_matches = candidates.groupBy(*NOTE_COLUMNS).agg(
        all_of(map(bool_or, match_flags)).alias("_met")
    )
    return note_matches.filter("_met").drop("_met")


def find_concept_mentions(notes: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return one row per report version and ``concept`` mentioned in any of its sections."""
    concepts = (
        when(Search(pattern).in_any_section(), concept)
        for concept, pattern in patterns.items()
    )
    return notes.withColumn("concept", explode(array(*concepts))).filter(
        col("concept").isNotNull()
    )


def concat_sections(sections: DataFrame, output_col: str) -> DataFrame:
    """Concatenate each note's sections into ``output_col`` as ``[code] text`` lines, sorted by position and text."""
    line = concat(lit("["), "section_id", lit("] "), "section_text")
    # Pre-aggregate duplicate lines so that each is shuffled once, with its count.
    line_counts = sections.groupBy(
        *NOTE_COLUMNS, "section_pos", line.alias("piece")
    ).count()
    sorted_items = array_sort(collect_list(struct("section_pos", "piece", "count")))
    lines = flatten(
        transform(
            sorted_items,
            lambda item: array_repeat(item.piece, item["count"].cast("int")),
        )
    )
    return line_counts.groupBy(*NOTE_COLUMNS).agg(
        array_join(lines, "\n").alias(output_col)
    )
