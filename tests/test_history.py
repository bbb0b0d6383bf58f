"""Tests for the stored score history and the momentum computed from it."""

from dataclasses import replace
from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marketheat.jobs import history
from marketheat.operators.momentum import compute_latest_momentum, build_movers_table
from marketheat.plans import history as history_plans
from marketheat.runtime import literal_table
from marketheat.settings import DEFAULTS
from marketheat.sources.panels import ZipFeed
from tests.support import (
    data_files,
    input_frame,
    make_listing,
    month,
    make_release,
    sorted_tuples,
)

MARCH, APRIL, MAY = (date(2026, number, 1) for number in (3, 4, 5))


def apply_release_rows(results, rows, keep=120):
    feed = ZipFeed(input_frame(results.spark, "listing_releases", rows))
    history_df = history.apply_releases(
        feed, results, replace(DEFAULTS, max_snapshots=keep)
    )
    return sorted_tuples(history_df, "data_through", "zip")


def stored_months(results) -> list[date]:
    """Return the data month of every non-empty data file under the results folder."""
    tables = map(pq.read_table, data_files(results.folder))
    return sorted(table["data_through"][0].as_py() for table in tables)


def test_correction_fully_overwrites_only_its_own_month(results):
    april = make_release(1, ["202603", "202604"], aaaaa=1)
    may = make_release(2, ["202604", "202605"], aaaaa=1, bbbbb=2)
    assert apply_release_rows(results, april + may) == [
        (APRIL, "aaaaa"),
        (MAY, "aaaaa"),
        (MAY, "bbbbb"),
    ]
    corrected = make_release(3, ["202604", "202605"], ccccc=1)
    without_markets = make_release(4, ["202605"], ddddd=1)
    assert apply_release_rows(results, corrected + without_markets) == [
        (APRIL, "aaaaa"),
        (MAY, "ccccc"),
    ]


def test_retention_uses_data_month_and_leaves_no_expired_files(results):
    recent = make_release(1, ["202603", "202604"], aaaaa=1) + make_release(
        2, ["202604", "202605"], aaaaa=1
    )
    retained = apply_release_rows(results, recent, keep=2)
    assert (
        apply_release_rows(
            results, make_release(3, ["202602", "202603"], aaaaa=1), keep=2
        )
        == retained
    )
    assert stored_months(results) == [APRIL, MAY]
    corrected = apply_release_rows(
        results, make_release(4, ["202604", "202605"], bbbbb=1), keep=2
    )
    assert corrected == [(APRIL, "aaaaa"), (MAY, "bbbbb")]


def test_sample_releases_overwrite_one_month_and_evict_another(
    spark, tiny_folder, monkeypatch
):
    replace_months = history.replace_months
    states = [{}]

    def spy_replace_months(table, *args):
        slots = replace_months(table, *args)
        files = data_files(table.path.removeprefix("file:"))
        first_rows = (pq.read_table(path).to_pylist()[0] for path in files)
        states.append({row["data_through"]: row["snapshot_at"] for row in first_rows})
        return slots

    monkeypatch.setattr(history, "replace_months", spy_replace_months)
    summary = history_plans.snapshot_retention(spark, tiny_folder).collect()
    transitions = list(pairwise(states))
    assert len(transitions) == sum(row.releases for row in summary)
    assert max(map(len, states)) == 3
    assert any(before.keys() - after.keys() for before, after in transitions)
    assert any(
        after.get(key, ts) > ts
        for before, after in transitions
        for key, ts in before.items()
    )


def test_new_month_evicts_oldest_without_rewriting_others(spark, results):
    table = results.score_history

    def write_months(indexes, keep=120):
        keys_df = literal_table(
            spark, [[month(index)] for index in indexes], "data_through date"
        )
        empty_df = literal_table(spark, [], table.schema)
        history.write_snapshots(
            table, empty_df.unionByName(keys_df, allowMissingColumns=True), keep
        )
        return data_files(results.folder)

    files_before = write_months(range(120))
    files_after = write_months([125])
    assert len(files_before & files_after) == 119
    assert stored_months(results) == [*map(month, range(1, 120)), month(125)]
    assert write_months([], keep=118) < files_after
    assert stored_months(results)[0] == month(3)


def test_backfill_has_no_lookahead_and_rerun_adds_no_duplicates(spark, results):
    def backfill(num_months: int):
        rows = [
            make_listing(
                f"1000{market}", f"{month(i):%Y%m}", level=float((i + 1) * market % 5)
            )
            for i in range(num_months)
            for market in range(4)
        ]
        feed = ZipFeed(input_frame(spark, "zip_listings", rows))
        return sorted_tuples(
            history.backfill_history(feed, results).drop("snapshot_at")
        )

    shorter, longer = backfill(3), backfill(5)
    assert (len(shorter), len(longer)) == (8, 16)
    assert longer[:8] == shorter


def test_momentum_report_is_empty_until_second_snapshot(results):
    assert history.report_momentum(results).isEmpty()
    assert not Path(results.folder).exists()
    apply_release_rows(results, make_release(1, ["202603", "202604"], aaaaa=1))
    assert history.report_momentum(results).isEmpty()


def make_snapshots_df(spark, rows):
    df = literal_table(spark, rows, "data_through date, zip string, a double")
    return df.selectExpr("*", "string(data_through) AS zip_name")


def test_unchanged_market_has_zero_momentum_regardless_of_other_markets(spark):
    rows = [(date(2025, 1, 1), "same", 999), (MARCH, "gone", 10), (MARCH, "blank", 5)]
    rows += [(MARCH, "same", 5), (MAY, "same", 5), (MARCH, "up", 0), (MAY, "up", 4)]
    momentum_df = compute_latest_momentum(
        make_snapshots_df(spark, [*rows, (MAY, "blank", None)]), {"a": 1.0}
    )
    assert set(sorted_tuples(momentum_df, "zip_name", "prev_date", "latest_date")) == {
        (str(MAY), MARCH, MAY)
    }
    assert sorted_tuples(momentum_df, "zip", "delta") == [
        ("blank", None),
        ("same", 0.0),
        ("up", pytest.approx(100 * (4 - 0.2) / (9.75 - 0.2))),
    ]


@pytest.mark.parametrize("count, places", [(2, [1, 2, 4, 5]), (4, [1, 2, 3, 4, 5])])
def test_movers_preserve_global_rank(spark, count, places):
    deltas = {"a": 3.25, "b": 0.0, "c": 0.0, "d": 0.0, "e": -1.0, "f": None}
    rows = [(zip_code, None, 0.0, delta, delta) for zip_code, delta in deltas.items()]
    schema = "zip string, zip_name string, heat_prev double, heat_latest double, delta double"
    movers_df = build_movers_table(literal_table(spark, rows, schema), count)
    assert sorted_tuples(movers_df, "position", "zip") == [
        (rank, "abcde"[rank - 1]) for rank in places
    ]
    assert movers_df.filter("zip = 'a'").first().delta == 3.2
