"""Tests for macro observations, as-of lookups and metro movers on calendar edge cases."""

from datetime import date

import pytest

from marketheat.operators import indicators
from marketheat.runtime import literal_table
from marketheat.sources.price_index import parse_metro_index
from tests.support import collect_by_key, input_frame, month, sorted_tuples


def macro(spark, **values_by_series: list[tuple[str, float | None]]):
    rows = [
        (series_id, date.fromisoformat(day), value)
        for series_id, values in values_by_series.items()
        for day, value in values
    ]
    return literal_table(spark, rows, "series_id string, date date, value double")


def test_latest_observation_skips_nulls_and_averages_duplicates(spark):
    series_a = [
        ("2025-01-01", 10),
        ("2025-06-01", 12),
        ("2026-01-01", 15),
        ("2026-03-01", None),
    ]
    df = macro(
        spark,
        A=[*series_a, ("2026-02-01", 14), ("2026-02-01", 18)],
        B=[("2026-01-01", 1)],
    )
    assert sorted_tuples(indicators.get_latest_observations(df)) == [
        ("A", date(2026, 2, 1), 16.0, 1.0, 6.0),
        ("B", date(2026, 1, 1), 1.0, None, None),
    ]


def test_year_ago_lookup_maps_leap_day_to_february_28(spark):
    days = ["2023-02-28", "2023-03-01", "2024-02-29", "2025-02-28", "2025-03-01"]
    df = indicators.with_year_ago_value(macro(spark, A=list(zip(days, range(5)))))
    assert collect_by_key(df, "value", "year_ago_value") == {
        0: None,
        1: None,
        2: 0,
        3: 1,
        4: 2,
    }


def test_rate_sensitivity_uses_rate_as_of_month_start(spark):
    rates = [("2020-01-02", 9), ("2020-02-01", 2), ("2020-05-02", 3), ("2020-05-02", 5)]
    as_of_rates = [None, 2, 2, 2, 2, *[4] * 20]
    rows = [
        ("falls", month(i), 10.0 - 2 * (rate or 99))
        for i, rate in enumerate(as_of_rates)
    ]
    rows += [("steady", month(i), 0.1) for i in range(13)]
    rows += [("one rate", month(i), float(i)) for i in range(5, 20)]
    rows += [("short", month(i), float(i)) for i in range(12)]
    demand_df = literal_table(spark, rows, "zip string, ds date, y double")
    assert sorted_tuples(
        indicators.compute_rate_sensitivity(demand_df, macro(spark, MORTGAGE30US=rates))
    ) == [
        ("falls", 24, pytest.approx(-2), pytest.approx(-1)),
        ("one rate", 15, None, None),
        ("steady", 12, 0.0, None),
    ]


def test_metro_movers_use_latest_quarter_with_non_null_changes(spark):
    lines = [
        "a,1,2026,1,9,-",
        "b,2,2025,4,9,(-1)",
        "a,10,2025,4,9,(-1)",
        "c,3,2025,3,9,(50)",
    ]
    lines_df = input_frame(
        spark, "hpi_metro_lines", [dict(csv_line=line) for line in lines]
    )
    movers_df = indicators.fastest_metros(parse_metro_index(lines_df))
    assert sorted_tuples(movers_df, "position", "place_id", "quarter_label") == [
        (1, "10", "Q4 2025"),
        (2, "2", "Q4 2025"),
    ]
