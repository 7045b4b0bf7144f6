"""Tests for clinical note search. All text and personal details are synthetic."""

from collections import Counter

import pytest

from cohortlake.plans.notes import reports, search
from tests.support import note, run_sql, collect_tuples, write_warehouse


@pytest.fixture
def store(tmp_path):
    return lambda *rows: write_warehouse(tmp_path, clinical_reports=rows)


def test_match_beyond_snippet_is_found_and_returned_with_context(spark, store):
    warehouse = store(
        note(
            "1",
            "0",
            ("EVOL", "😀" * 25_000 + "İ" + "😀" * 24_999 + " ENDOFTALMITIS greu"),
        )
    )
    assert collect_tuples(
        search.search_reports(spark, warehouse), "section_snippet"
    ) == [("😀" * 1_000,)]
    context_df = search.search_in_context(spark, warehouse, margin=3)
    assert collect_tuples(context_df, "match_start", "context") == [
        (50_002, "😀😀 ENDOFTALMITIS gr")
    ]


def test_only_latest_version_is_searched(spark, store):
    retracted = [
        note("1", "9", ("EVOL", "FG 40")),
        note("1", "10", ("EVOL", "ok")),
        note("1", "x", ("EVOL", "FG")),
    ]
    duplicate = note("2", "1", ("EVOL", "FG 50"), ("EVOL", "FG 50"))
    matches = search.search_latest_reports(
        spark,
        store(*retracted, duplicate, duplicate, note("2", "01", ("EVOL", "FG 5"))),
    )
    assert (
        collect_tuples(matches, "report_id", "section_snippet") == [("2", "FG 50")] * 2
    )


def test_history_and_plan_require_separate_sections_but_may_span_versions(spark, store):
    single_section = note("1", "0", ("ANTEC", "Diabetes amb insulina"))
    multi_version = [
        note("2", "0", ("ANTEC", "Diabetes")),
        note("2", "1", ("SEGUIMN", "Insulina")),
    ]
    assert collect_tuples(
        search.history_and_plan(spark, store(single_section, *multi_version)),
        "report_id",
    ) == [("2",)]


@pytest.mark.parametrize("limit", [1, None])
def test_matching_sections_are_concatenated_in_array_order(spark, store, limit):
    warehouse = store(
        note(
            "1", "0", ("PROC_ACTL", "Febre"), ("ORI_DIAG", "res"), ("CONCL", "Infecció")
        )
    )
    result = search.ordered_section_concat(spark, warehouse, limit=limit)
    assert collect_tuples(result, "relevant_sections_text") == [
        ("[PROC_ACTL] Febre\n[CONCL] Infecció",)
    ]


def test_search_without_limit_returns_all_matches(spark, store):
    warehouse = store(
        *(
            note(str(report_id), "0", ("EVOL", "endoftalmitis"))
            for report_id in range(130)
        )
    )
    assert [
        search.search_reports(spark, warehouse, limit=limit).count()
        for limit in (100, None)
    ] == [100, 130]


def test_preview_returns_subset_of_stored_sections(spark, warehouse):
    query = """SELECT id, creation_date, type, patient_ref, episode_ref, section.section_id, section.section_text
        FROM (SELECT *, unnest(sections) AS section FROM clinical_reports)"""
    stored = Counter(collect_tuples(run_sql(warehouse, query)))
    preview = Counter(collect_tuples(reports.sections_preview(spark, warehouse)))
    assert preview <= stored and preview.total() == min(100, stored.total())
