import inspect

import pytest

from cohortlake.cli import main
from cohortlake.jobs import get_all_jobs
from cohortlake.sources.tables import read_table
from tests.support import parse_ts


def test_every_job_has_docstring_and_appears_in_help(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    for name, job in get_all_jobs().items():
        assert inspect.getdoc(job) and name.replace("_", "-") in help_text


def test_options_are_passed_to_job_with_correct_types(spark, awkward, tmp_path):
    options = "--units G093 E073 --year 2023 --no-require-prescription --as-of 2024-06-01".split()
    assert (
        main(
            [
                "ward-stays",
                "--warehouse",
                awkward,
                *options,
                "--to-table",
                str(tmp_path),
            ]
        )
        == 0
    )
    stays_df = read_table(spark, str(tmp_path))
    assert "minutes_g093" in stays_df.columns
    assert [
        row.year_admission
        for row in stays_df.select("year_admission").distinct().collect()
    ] == [2023]


def test_rows_are_printed_only_with_show_option(awkward, capsys):
    statement = "SELECT accession_number FROM clinical.provisions WHERE accession_number = :wanted"
    command = [
        "sql-query",
        "--warehouse",
        awkward,
        "--statement",
        statement,
        "--parameters",
        '{"wanted": "A77"}',
    ]
    assert main(command) == 0 and capsys.readouterr().out == "1 rows\n"
    assert main([*command, "--show", "5"]) == 0 and "A77" in capsys.readouterr().out


def test_missing_input_exits_with_error_message(tmp_path, capsys):
    assert (
        main(
            [
                "clean-workbooks",
                "--path",
                str(tmp_path / "lists"),
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert capsys.readouterr().err.startswith("Error: Cannot find the workbooks")
