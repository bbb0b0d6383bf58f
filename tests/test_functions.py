"""Column expression tests for edge-case values. The malformed strings are synthetic."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pandas import DateOffset, Timestamp
from pyspark.sql import functions as F

from marketheat.functions import cleaning, dates, formatting, text
from marketheat.runtime import literal_table


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases: dict, data_type: str = "string"):
        df = literal_table(spark, list(enumerate(cases)), f"id int, value {data_type}")
        actual = df.repartition(2).select("id", expression(F.col("value"))).collect()
        assert dict(zip(cases, (value for _, value in sorted(actual)))) == cases

    return assert_cases


def test_parse_month_requires_exactly_six_digits(check):
    invalid = [
        "202613",
        "202600",
        "2026-05",
        "202605.5",
        "202605.00",
        "20265",
        "2026055",
        " 02605",
    ]
    invalid += [
        "+02605",
        "-02605",
        "20 605",
        "2e2605",
        "20205 ",
        "202605\n",
        "000005",
        "２０２６05",
    ]
    valid = {
        "202605": date(2026, 5, 1),
        "202612.0": date(2026, 12, 1),
        "000101": date(1, 1, 1),
    }
    check(cleaning.parse_month, valid | dict.fromkeys([*invalid, "total", "", None]))


def test_parse_number_accepts_only_finite_decimals(check):
    invalid = [
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1,000",
        ".",
        "-",
        "",
        "\t1",
        "1\n",
        None,
    ]
    valid = {" 4.5 ": 4.5, "-1": -1.0, "+.5": 0.5, "5.": 5.0, "1E3": 1000.0}
    check(cleaning.parse_number, valid | dict.fromkeys(invalid))


def test_parse_bracketed_number_does_not_treat_parentheses_as_negative(check):
    cases = {
        "( 6.05)": 6.05,
        "(-6.05)": -6.05,
        "( 0.00)": 0.0,
        "2.5": 2.5,
        "-": None,
        "()": None,
    }
    check(cleaning.parse_bracketed_number, cases)


def test_parse_date_rejects_invalid_and_malformed_dates(check):
    invalid = [
        "2026-06-31",
        "2025-02-29",
        "2026-6-1",
        "2026-06-01 ",
        "2026-06-01T00",
        "0000-01-01",
    ]
    check(
        cleaning.parse_date, {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    )


def test_parse_iso_timestamp_requires_utc_offset(check):
    cases = {
        "1970-01-01T00:00:01.000002+00:00": 1_000_002,
        "1970-01-01T02:00:00+02:00": 0,
        "1970-01-01T02:00:00+0200": 0,
        "1970-01-01T00:01Z": 60_000_000,
        "1970-01-01T00:00:00": None,
        "1970-02-30T00:00:00Z": None,
        "unknown": None,
    }
    check(lambda value: F.unix_micros(cleaning.parse_iso_timestamp(value)), cases)


def test_non_finite_values_become_null(check):
    cases = {
        0.0: 0.0,
        -2.5: -2.5,
        float("inf"): None,
        float("-inf"): None,
        float("nan"): None,
    }
    check(lambda _: cleaning.finite_or_null("value"), cases, "double")


def test_pad_zip_pads_without_truncating(check):
    cases = {
        "501": "00501",
        "12345": "12345",
        "12345-6789": "12345-6789",
        "": None,
        None: None,
    }
    check(cleaning.pad_zip, cases)


def test_zip_in_label_extracts_first_long_digit_sequence(check):
    cases = {
        "Zone 12, Zip Code: 01234-5678": "01234",
        "Zip: 1234567": "1234567",
        "Zip: 123": None,
    }
    check(cleaning.zip_in_label, cases)


def test_state_is_extracted_after_last_separator(check):
    check(
        cleaning.state_of, {"a, b,  el ": "el", "a,el": None, "town, ": "", None: None}
    )


def test_money_and_change_formats_round_half_to_even(check):
    money = {1204300.4: "$1,204,300", 2.5: "$2", 3.5: "$4", 2.5000001: "$2", None: "—"}
    check(formatting.money_text, money, "double")
    changes = {
        0.0425: "+4.2%",
        0.0435: "+4.4%",
        -0.0004: "-0.0%",
        -1e-12: "+0.0%",
        None: "—",
    }
    check(formatting.change_text, changes | {123.456: "+12345.6%"}, "double")


def test_indicators_are_formatted_by_unit(check):
    values = {"percent": "1318.45%", "usd": "$1,318", "index": "1,318.4", "": "1,318"}
    check(lambda units: formatting.format_indicator(F.lit(1318.45), units), values)
    for change, cases in {
        1200.0: {"percent": "+1200.00pp", "usd": "+$1,200", "months": "+1,200.0"},
        -1200.0: {"percent": "-1200.00pp", "usd": "$-1,200", "months": "-1,200.0"},
    }.items():
        expected = {units: f"{amount} vs 1y ago" for units, amount in cases.items()}
        check(
            lambda units: formatting.format_indicator_change(F.lit(change), units),
            expected,
        )
    null_change = F.lit(None).cast("double")
    check(
        lambda units: formatting.format_indicator_change(null_change, units),
        {"usd": ""},
    )


def test_parse_header_unquotes_column_names(check):
    cases = {
        'a,"b,c",,"d""e"\r\n1,2': ["a", "b,c", "", 'd"e'],
        "": [""],
        " a,": [" a", ""],
    }
    check(lambda value: text.parse_header(text.extract_header(value), ","), cases)


def test_record_count_excludes_header_and_empty_lines(check):
    check(text.record_count, {"h\r\n\r\na\r\n \n\nb": 3, "h\n": 0, "": 0, "\na": 1})


def test_malformed_json_parses_to_null(check):
    malformed = [
        '{"a": 1, "b"',
        '{"a": 1} more',
        '{"a": 1}}',
        "{'a': 1}",
        '{"a": 1, "b": "x"}',
    ]
    cases = {'{"a": 1}': {"a": 1}, " {}\n": {}} | dict.fromkeys(
        [*malformed, "[]", "", None]
    )
    check(lambda value: text.parse_json_strict(value, "map<string, int>"), cases)


def test_quarter_label_is_formatted_or_null_when_out_of_range(check):
    cases = {1: "Q1 2024", 3: "Q3 2024", 0: None, 5: None}
    check(
        lambda value: dates.format_quarter(dates.quarter_start(F.lit(2024), value)),
        cases,
        "int",
    )


def test_month_index_round_trips_to_month_start(check):
    cases = {date(1969, 12, 31): date(1969, 12, 1), date(2026, 5, 17): date(2026, 5, 1)}
    check(lambda day: dates.month_from_index(dates.month_index(day)), cases, "date")


@given(st.dates(date(1900, 1, 1), date(2200, 1, 1)), st.integers(0, 500))
def test_subtract_months_clamps_day_to_month_end(day, months):
    assert (
        dates.subtract_months(day, months)
        == (Timestamp(day) - DateOffset(months=months)).date()
    )
