import random
from datetime import date
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql.functions import lit

from cohortlake.functions import parsing, predicates, text, times
from tests.support import parse_ts, create_df, collect_tuples


@pytest.fixture
def check(spark):
    """Return a helper that asserts a single-column function maps each input to its expected output."""

    def assert_outputs(func, cases: dict, data_type: str = "string"):
        input_df = create_df(spark, f"value {data_type}", [(value,) for value in cases])
        assert (
            dict(
                collect_tuples(input_df.select("value", func("value").alias("result")))
            )
            == cases
        )

    return assert_outputs


def test_rounded_id(check):
    check(
        parsing.rounded_id,
        {
            "007": 7,
            "12.0": 12,
            "12.5": 12,
            "13.5": 14,
            "-2.5": -2,
            "+.5": 0,
            "5.": 5,
            "2.00019E5": 200019,
        }
        | {
            "0.5" + "0" * 40 + "1": 1,
            "9007199254740993.0": 9007199254740993,
            "5e-2": 0,
            "0e999": 0,
            "1e-9999999999": 0,
        }
        | {"9223372036854775807.4": 2**63 - 1, "-9223372036854775808.5": -(2**63)}
        | dict.fromkeys(
            [
                "9223372036854775807.5",
                "9" * 24,
                "1e9999999999",
                "1,5",
                "1e",
                ".",
                "",
                "NaN",
                "１２",
                None,
            ]
        ),
    )


def test_rounded_id_matches_decimal_arithmetic(check):
    rng = random.Random(0)

    def random_digits() -> str:
        return "".join(rng.choices("0001459", k=rng.choice([1, 1, 2, 5, 19, 25])))

    numbers = [
        f"{rng.choice('+-0')}{random_digits()}.{random_digits()}e{rng.randint(-21, 21)}"
        for _ in range(2_000)
    ]
    expected = {
        number: int(Decimal(number).to_integral_value(ROUND_HALF_EVEN))
        for number in numbers
    }
    check(
        parsing.rounded_id,
        {
            number: value if -(2**63) <= value < 2**63 else None
            for number, value in expected.items()
        },
    )


def test_european_date(check):
    valid = dict.fromkeys(
        ["5/3/65", "05-03-1965", "5.3/65", "1965-03-05"], date(1965, 3, 5)
    )
    century_pivot = {
        "1/1/29": date(2029, 1, 1),
        "1/1/30": date(1930, 1, 1),
        "29.2.00": date(2000, 2, 29),
    }
    invalid = dict.fromkeys(
        ["31/02/90", "5/13/65", "5/3/965", "0/3/65", "1965/03/05", "5 3 65", "", None]
    )
    check(parsing.european_date, valid | century_pivot | invalid)


def test_strict_parsers_reject_values_accepted_by_cast(check):
    invalid_dates = [
        "2024-3-1",
        "2024",
        " 2024-03-01",
        "2024-03-01\n",
        "2024-03-01T00:00:00",
        "2023-02-29",
        "0000-01-01",
    ]
    check(
        parsing.iso_date,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates),
    )
    check(
        parsing.dotted_date,
        {"5.3.1965": date(1965, 3, 5), "5.3.65": None, "5/3/1965": None},
    )
    check(
        parsing.integer,
        {"+01": 1, "-3": -3} | dict.fromkeys(["1.5", " 1", "2147483648"]),
    )
    check(
        parsing.padded_key,
        {"0" * 30 + "42": 42} | dict.fromkeys(["-1", "+1", "1 ", "9" * 19]),
    )


def test_local_date_and_time_ignore_utc_offset(check):
    check(
        parsing.local_date,
        {"2024-07-01T00:30:00+02:00": date(2024, 7, 1), "2024-07-01": date(2024, 7, 1)},
    )
    check(
        parsing.local_time,
        {"2024-07-01T00:30:00.25+02:00": "00:30:00", "2024-07-01": None, None: None},
    )


def test_timestamps_in_dst_gap_are_not_shifted(check):
    dst_gap_ts = parse_ts("2024-03-31 02:30")
    check(parsing.local_time, {dst_gap_ts: "02:30:00"}, "timestamp_ntz")
    end = times.instant(parse_ts("2024-03-31 04:00"))
    check(
        lambda start: times.elapsed_units("minute", start, end),
        {dst_gap_ts: 90},
        "timestamp_ntz",
    )


def test_elapsed_units_truncates_toward_zero_and_ignores_date_boundaries(check):
    start = times.instant(parse_ts("2024-01-01 23:00"))
    expected_minutes = {
        parse_ts("2024-01-01 23:05:59"): 5,
        parse_ts("2024-01-01 22:54:01"): -5,
    }
    check(
        lambda end: times.elapsed_units("minute", start, end),
        expected_minutes,
        "timestamp_ntz",
    )
    check(
        lambda end: times.elapsed_units("day", start, end),
        {parse_ts("2024-01-02 01:00"): 0},
        "timestamp_ntz",
    )


def test_age_in_years(check):
    ages = {
        date(2023, 2, 28): 22,
        date(2023, 3, 1): 23,
        date(2024, 2, 29): 24,
        date(1999, 6, 1): 0,
        None: None,
    }
    check(lambda as_of: times.age_in_years(lit(date(2000, 2, 29)), as_of), ages, "date")


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(check):
    check(
        text.strip,
        {"\t a\xa0b\u3000\r\n": "a\xa0b", " ": "", "\u200ba": "\u200ba", None: None},
    )


def test_column_name(check):
    names = {
        "Date\xa0of\nbirth:": "date_of_birth",
        "Diagnòstic": "diagnostic",
        "a-b": "ab",
        "ＳＡＰ": "sap",
    }
    check(
        text.column_name,
        names
        | {"Nº _ ﬁtxa ": "no_fitxa", "_a__": "_a_", "¿?": "column", " ": "column"},
    )


def test_matches_pattern_rejects_text_with_any_negated_mention(check):
    cases = {
        "DIABETES": True,
        "diabetes; padre sin diabetes": False,
        "x" * 5_000 + " diabetis": True,
    }
    check(
        lambda value: text.matches_pattern(value, "diabet", unless="sin diabet"), cases
    )


def test_within_edit_distance_allows_edits_at_any_position(check):
    fuzzy_matches = dict.fromkeys(
        [
            "diabetes",
            "abetes",
            "dxabxtes",
            "dixbetxs",
            "diaxetex",
            "diabètis",
            "xdiabetesx",
        ],
        True,
    )
    check(
        lambda word: text.within_edit_distance(word, "diabetes", 2),
        fuzzy_matches | {"betes": False, "dxaxetxs": False},
    )


def test_code_predicates(check):
    check(
        lambda code: predicates.starts_with_any(code, ["50.5"]),
        {"50.59": True, "150.51": False, "5015": False},
    )
    check(
        lambda code: predicates.contains_any(code, ["50.5", "%"]),
        {"150.51": True, "5015": False},
    )
    check(
        lambda code: predicates.code_categories(code, {"a": ["1"], "b": ["12"]}),
        {"123": ["a", "b"], None: []},
    )
    check(predicates.is_marked, {"X": True, "x": False, None: False})
    check(
        lambda sex: predicates.decode(sex, {1: "Male"}, "?"),
        {1: "Male", 4: "?", None: "?"},
        "int",
    )
