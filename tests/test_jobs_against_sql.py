"""Check that every job with a sibling ``.sql`` file matches that query's result on typical, edge-case and empty data."""

import pytest

from cohortlake.jobs import get_all_jobs
from tests.support import assert_matches_sql, get_sql_path, collect_tuples

JOBS = get_all_jobs()
JOBS_WITH_SQL = sorted(name for name, job in JOBS.items() if get_sql_path(job).exists())


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, warehouse, name):
    job = JOBS[name]
    assert_matches_sql(
        job(spark, warehouse), warehouse, get_sql_path(job).read_text(encoding="utf-8")
    )


@pytest.mark.parametrize(
    ("name", "columns", "descending"),
    [
        ("labs_in_period", ["patient_ref", "extrac_date"], False),
        ("vitals_during_episode", ["patient_ref", "episode_ref", "result_date"], False),
        ("ward_stays", ["admission_date"], False),
        ("transplants_by_year", ["tipo_trasplante"], False),
        ("section_mention_trend", ["month"], False),
        ("report_type_counts", ["reports"], True),
        ("roster_status_counts", ["patients"], True),
    ],
)
def test_output_is_sorted_in_documented_order(
    spark, awkward, name, columns, descending
):
    sort_keys = collect_tuples(JOBS[name](spark, awkward), *columns)
    assert len(sort_keys) > 1
    assert sort_keys == sorted(
        sort_keys,
        key=lambda key: [(value is None, value) for value in key],
        reverse=descending,
    )
