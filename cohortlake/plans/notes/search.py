"""Text search in notes.

Patterns are regular expressions matched anywhere in the full lowercased text. Accents are not folded, so a
pattern must list each variant. Listings return the ``limit`` most recent rows, or all rows if it is None.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    get,
    greatest,
    length,
    levenshtein,
    lit,
    posexplode,
    regexp_count,
    regexp_substr,
    split,
    struct,
    substr,
)

from cohortlake import vocabulary
from cohortlake.functions.predicates import any_of, matching_labels
from cohortlake.functions.text import (
    lower_preserving_offsets,
    within_edit_distance,
    words,
)
from cohortlake.operators import notes
from cohortlake.operators.counts import count_by_grain
from cohortlake.operators.notes import (
    LISTING_SIZE,
    NOTE_COLUMNS,
    REPORT_COLUMNS,
    SECTION_KEY,
    Search,
)
from cohortlake.sources.warehouse import Warehouse

HIT_COLUMNS = (*REPORT_COLUMNS, "section_id", "section_snippet")

# Section codes: reason for consultation, history, plan, and the narrative from complaint to conclusion.
REASON_SECTIONS = ("MOTIV_CONS", "MOTIV_CON2")
HISTORY_SECTIONS = ("ANTEC", "OTR_ANTPER")
PLAN_SECTIONS = ("PLAN_TER", "PLAN_TERA", "IND_ALTA", "SEGUIMN")
NARRATIVE_SECTIONS = (
    "MOTIV_CONS",
    "PROC_ACTL",
    "PROC_ACTL2",
    "TXT_DIAGN",
    "ORI_DIAG",
    "CONCL",
)


def search_reports(
    spark: SparkSession,
    warehouse: str,
    pattern: str = vocabulary.ENDOPHTHALMITIS_PATTERN,
    sections: Sequence[str] = (),
    types: Sequence[str] = (),
    limit: int | None = LISTING_SIZE,
) -> DataFrame:
    """Find the most recent matching sections across all versions, optionally filtered by ``sections`` and ``types``.

    Results are deduplicated. The snippet comes from the start of the section and may not contain the match.
    """
    reports = Warehouse(spark, warehouse).notes()
    if types:
        reports = reports.filter(col("report_type").isin(*types))
    hits = notes.find_matching_sections(reports, Search(pattern, sections))
    return notes.get_most_recent_rows(hits.select(*HIT_COLUMNS).distinct(), limit)


def search_report_sections(
    spark: SparkSession,
    warehouse: str,
    pattern: str = vocabulary.HEARING_LOSS_PATTERN,
    limit: int | None = LISTING_SIZE,
) -> DataFrame:
    """Find the most recent notes whose reason for consultation matches the pattern."""
    return search_reports(
        spark, warehouse, pattern, sections=REASON_SECTIONS, limit=limit
    )


def search_reports_by_type(
    spark: SparkSession,
    warehouse: str,
    pattern: str = vocabulary.PSYCHOSIS_PATTERN,
    limit: int | None = LISTING_SIZE,
) -> DataFrame:
    """Find the most recent matching sections in discharge reports."""
    return search_reports(
        spark, warehouse, pattern, types=vocabulary.DISCHARGE_REPORT_TYPES, limit=limit
    )


def search_latest_reports(
    spark: SparkSession,
    warehouse: str,
    pattern: str = vocabulary.KIDNEY_FILTRATION_PATTERN,
    limit: int | None = LISTING_SIZE,
) -> DataFrame:
    """Find the most recent matching sections, using only each report's latest version to exclude retracted text."""
    reports = Warehouse(spark, warehouse).notes()
    hits = notes.find_matching_sections(reports, Search(pattern)).select(
        *HIT_COLUMNS, "version", "section_pos"
    )
    latest_hits = hits.distinct().join(
        notes.get_latest_versions(reports), ["report_id", "version"]
    )
    return notes.get_most_recent_rows(latest_hits.select(*HIT_COLUMNS), limit)


def search_in_context(
    spark: SparkSession,
    warehouse: str,
    pattern: str = vocabulary.ENDOPHTHALMITIS_PATTERN,
    margin: int = 80,
) -> DataFrame:
    """Return the context around each section's first match for review, since a leading snippet may omit the match."""
    hits = notes.find_matching_sections(
        Warehouse(spark, warehouse).notes(), Search(pattern)
    )
    text = lower_preserving_offsets("section_text")
    regex = lit(pattern)
    matched_text = regexp_substr(text, regex)
    # Avoid ``regexp_instr``, which counts an emoji as two characters.
    match_start = length(get(split(text, regex, 2), 0)) + 1
    context_start = greatest(match_start - margin, lit(1))
    return hits.select(
        *SECTION_KEY,
        "section_id",
        regexp_count(text, regex).alias("n_matches"),
        match_start.alias("match_start"),
        substr(
            "section_text",
            context_start,
            match_start + length(matched_text) + margin - context_start,
        ).alias("context"),
    ).distinct()


def text_negation_search(
    spark: SparkSession,
    warehouse: str,
    pattern: str = vocabulary.DIABETES,
    unless: str = vocabulary.DIABETES_NEGATION_PATTERN,
) -> DataFrame:
    """Find all sections that match ``pattern`` but not the negation pattern ``unless``."""
    hits = notes.find_matching_sections(
        Warehouse(spark, warehouse).notes(), Search(pattern, unless=unless)
    )
    return hits.select(
        *SECTION_KEY, *vocabulary.EPISODE_KEYS, "section_id", "section_snippet"
    ).distinct()


def history_and_plan(
    spark: SparkSession,
    warehouse: str,
    history: str = vocabulary.DIABETES,
    plan: str = "insulin",
    limit: int | None = LISTING_SIZE,
) -> DataFrame:
    """Find the most recent notes that match ``history`` in a history section and ``plan`` in a plan section."""
    searches = [Search(history, HISTORY_SECTIONS), Search(plan, PLAN_SECTIONS)]
    return notes.get_most_recent_rows(
        notes.find_notes_matching_all(Warehouse(spark, warehouse).notes(), searches),
        limit,
    )


def ordered_section_concat(
    spark: SparkSession,
    warehouse: str,
    pattern: str = vocabulary.INFECTION_PATTERN,
    sections: Sequence[str] = NARRATIVE_SECTIONS,
    limit: int | None = LISTING_SIZE,
) -> DataFrame:
    """Return the most recent matching notes, one row each, with the full matching sections concatenated in order."""
    reports = Warehouse(spark, warehouse).notes()
    search = Search(pattern, sections)
    if limit is not None:
        # Select the top notes using only their keys, then filter on their IDs to prune the scan for the full text.
        note_key = struct(*NOTE_COLUMNS)
        top_keys = notes.get_most_recent_rows(
            reports.filter(search.in_any_section()).select(*NOTE_COLUMNS).distinct(),
            limit,
        )
        collected_keys = top_keys.toArrow()
        reports = reports.filter(
            col("report_id").isin(collected_keys["report_id"].to_pylist())
        )
        top_keys = spark.createDataFrame(collected_keys, top_keys.schema)
        reports = reports.join(
            top_keys.select(note_key.alias("shown")),
            note_key == col("shown"),
            "left_semi",
        )
    concatenated = notes.concat_sections(
        notes.find_matching_sections(reports, search), "relevant_sections_text"
    )
    return notes.get_most_recent_rows(concatenated, limit)


def search_term_variants(
    spark: SparkSession,
    warehouse: str,
    terms: Sequence[str] = ("diabetes", "insulina", "hipoacusia", "endoftalmitis"),
    max_distance: int = 2,
) -> DataFrame:
    """Find spelling variants and typos of the search terms in the notes, to help broaden a pattern."""
    sections = notes.explode_sections(Warehouse(spark, warehouse).notes())
    tokens = sections.select(
        *SECTION_KEY, posexplode(words("section_text")).alias("word_pos", "word")
    )
    fuzzy_conditions = {
        term: within_edit_distance("word", term, max_distance) for term in terms
    }
    # Tokens with the same section key and position come from duplicate source rows, so count them once.
    hits = tokens.filter(any_of(fuzzy_conditions.values())).distinct()
    counts = count_by_grain(hits, ["word"], ["occurrences", "reports"])
    return counts.withColumn("term", explode(matching_labels(fuzzy_conditions))).select(
        "term",
        "word",
        levenshtein("term", "word").alias("distance"),
        "occurrences",
        "reports",
    )
