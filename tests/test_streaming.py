"""Test that streams match batch results regardless of arrival order, restarts and replays."""

import os
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import DEFAULT, Mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketheat import Inputs
from marketheat.operators import snapshots
from marketheat.plans import economy_sql, fetching_sql, history_sql
from marketheat.settings import DEFAULTS
from marketheat.sources.tables import Table
from marketheat.streaming import intake, macro, panel, releases
from marketheat.streaming.batches import TriggerOptions, run_file_stream
from tests.support import (
    assert_same_table,
    collect_by_key,
    data_files,
    input_frame,
    input_table,
    make_release,
    run_sql,
    sorted_tuples,
    write_inputs,
)

APRIL, MAY, JUNE = (date(2026, month, 1) for month in (4, 5, 6))


@pytest.fixture
def inputs(spark, tmp_path) -> Inputs:
    return Inputs(spark, tmp_path / "inputs")


def write_delivery(inputs: Inputs, table_name: str, rows) -> None:
    folder = Path(inputs.folder, f"{table_name}.parquet")
    folder.mkdir(parents=True, exist_ok=True)
    sequence_number = len(list(folder.iterdir())) + 1
    path = folder / f"delivery-{sequence_number}.parquet"
    pq.write_table(
        input_table(table_name, rows) if isinstance(rows, list) else rows, path
    )
    os.utime(path, (sequence_number, sequence_number))


@pytest.fixture
def interrupted_run(inputs, results, sample_folder, monkeypatch):
    """Return a runner that streams shuffled chunks, fails after the second batch, and restarts.

    The failure is injected after the batch's writes but before its commit.
    """

    def run(table_name: str, module, handler_name: str, job):
        table = pq.read_table(f"{sample_folder}/{table_name}.parquet")
        *early_chunks, late_chunk = np.array_split(
            np.random.default_rng(0).permutation(table.num_rows), 3
        )
        for chunk in early_chunks:
            write_delivery(inputs, table_name, table.take(chunk))
        apply_batch = getattr(module, handler_name)
        batch_ids = []

        def apply_and_fail_once(*args):
            apply_batch(*args)
            batch_ids.append(args[-1])
            if batch_ids == [0, 1]:
                raise OSError("stopped before the commit")

        monkeypatch.setattr(module, handler_name, apply_and_fail_once)
        with pytest.raises(StreamingQueryException):
            job(inputs, results, pace=TriggerOptions(files_per_batch=1))
        write_delivery(inputs, table_name, table.take(late_chunk))
        job(inputs, results)
        result_df = job(inputs, results)
        assert batch_ids == [0, 1, 1, 2]
        return result_df

    return run


def test_release_stream_matches_batch_after_restart(
    interrupted_run, sample_folder, results
):
    result_df = interrupted_run(
        "listing_releases", releases, "apply_release_batch", releases.follow_releases
    )
    history_query = history_sql.RELEASE_HISTORY
    assert_same_table(
        result_df.drop("is_current"), run_sql(history_query, sample_folder)
    )
    latest_query = (
        f"FROM ({history_query}) QUALIFY snapshot_at = max(snapshot_at) OVER ()"
    )
    assert_same_table(
        results.current_scores.read(), run_sql(latest_query, sample_folder)
    )


def test_panel_stream_matches_batch_after_restart(interrupted_run, sample_folder):
    result_df = interrupted_run(
        "listing_releases", panel, "apply_panel_batch", panel.follow_panel
    )
    assert_same_table(result_df, run_sql(history_sql.MERGED_PANEL, sample_folder))


def test_intake_stream_matches_batch_after_restart(
    interrupted_run, sample_folder, results
):
    totals_df = interrupted_run(
        "source_files", intake, "apply_intake_batch", intake.follow_intake
    )
    assert_same_table(totals_df, run_sql(fetching_sql.INTAKE_TOTALS, sample_folder))
    expected_rejected = run_sql(fetching_sql.REJECTED_FILES, sample_folder)
    assert_same_table(intake.rejected_files(results), expected_rejected)


def test_macro_stream_matches_batch_after_restart(
    interrupted_run, inputs, sample_folder
):
    write_delivery(
        inputs, "macro_catalog", pq.read_table(f"{sample_folder}/macro_catalog.parquet")
    )
    result_df = interrupted_run(
        "macro_files", macro, "apply_macro_batch", macro.follow_macro
    )
    assert_same_table(
        result_df, run_sql(economy_sql.LATEST_OBSERVATIONS, sample_folder)
    )


def test_polling_stream_ingests_files_added_while_running(inputs, results):
    processed_rows = []

    def add_file_then_fail_next_batch(batch_df, batch_id):
        processed_rows.extend(sorted_tuples(batch_df, "series_id"))
        if batch_id:
            raise OSError("enough")
        write_delivery(inputs, "macro_files", [dict(series_id="later")])

    write_delivery(inputs, "macro_files", [dict(series_id="first")])
    with pytest.raises(StreamingQueryException, match="enough"):
        run_file_stream(
            inputs,
            "macro_files",
            add_file_then_fail_next_batch,
            results,
            "x",
            TriggerOptions(poll_seconds=1),
        )
    assert processed_rows == [("first",), ("later",)]


def test_superseded_snapshot_is_restored_when_partial_release_moves_to_later_month(
    inputs, results
):
    def ingest_and_collect(rows) -> list[tuple]:
        write_delivery(inputs, "listing_releases", rows)
        result_df = releases.follow_releases(inputs, results)
        return sorted_tuples(result_df, "data_through", "zip", "is_current")

    first_release = make_release(1, ["202603", "202604"], first=1)
    assert ingest_and_collect(
        first_release + make_release(2, ["202603", "202604"], later=1)
    ) == [(APRIL, "later", True)]
    assert ingest_and_collect(make_release(2, ["202605"], later=1)) == [
        (APRIL, "first", False),
        (MAY, "later", True),
    ]
    assert ingest_and_collect(make_release(2, ["202612"], later=1)) == [
        (APRIL, "first", True)
    ]


def test_batch_does_not_reread_earlier_input_or_unaffected_releases(inputs, results):
    months = ["202604", "202605"]
    write_delivery(
        inputs, "listing_releases", make_release(1, ["202603", "202604"], aaaaa=1)
    )
    write_delivery(
        inputs, "listing_releases", make_release(2, months, aaaaa=1, bbbbb=2) * 300
    )
    releases.follow_releases(inputs, results)
    totals_path = Path(results.folder, "streams/releases/totals")
    totals_files = data_files(totals_path)
    assert sum(pq.read_metadata(path).num_rows for path in totals_files) == 6

    # Corrupt these files so the next batch fails if it rereads any of them.
    [unaffected_file] = (
        path for path in totals_files if pq.read_metadata(path).num_rows == 2
    )
    for path in [*data_files(inputs.folder), unaffected_file]:
        path.write_text("made-up damage")
        os.utime(path, (1, 1))
    write_delivery(inputs, "listing_releases", make_release(2, months, aaaaa=9) * 100)
    releases.follow_releases(inputs, results)
    assert sorted_tuples(results.current_scores.read(), "zip", "pending_ratio") == [
        ("aaaaa", 3.0),
        ("bbbbb", 2.0),
    ]
    state_df = inputs.spark.read.load(
        f"{results.folder}/streams/releases/checkpoint", "statestore"
    )
    assert state_df.count() == 6


@pytest.mark.parametrize("has_empty_batches", ["true", "false"])
def test_expired_state_is_evicted_and_late_rows_are_still_aggregated(
    inputs, results, monkeypatch, session_settings, has_empty_batches
):
    session_settings(
        {"spark.sql.streaming.noDataMicroBatches.enabled": has_empty_batches}
    )
    monkeypatch.setattr(releases, "_ARRIVAL_WINDOW", "100 milliseconds")
    months = ["202604", "202605"]
    for values_by_zip in ({"early": 7, "twice": 1}, {"other": 5}, {"twice": 3}):
        write_delivery(
            inputs, "listing_releases", make_release(1, months, **values_by_zip)
        )
    result_df = releases.follow_releases(
        inputs, results, pace=TriggerOptions(files_per_batch=1)
    )
    assert collect_by_key(result_df, "zip", "pending_ratio") == {
        "early": 7,
        "other": 5,
        "twice": 2,
    }
    state_df = inputs.spark.read.load(
        f"{results.folder}/streams/releases/checkpoint", "statestore"
    )
    state_zips = [code for [code] in state_df.select("key.zip").collect()]
    assert "early" not in state_zips and state_zips.count("twice") == len(months)


def test_batch_interrupted_between_releases_replays_without_double_counting(
    inputs, results, monkeypatch
):
    def make_two_releases(**values_by_zip) -> list[dict]:
        april_release = make_release(1, ["202603", "202604"], **values_by_zip)
        return april_release + make_release(2, ["202604", "202605"], **values_by_zip)

    # Shorten the arrival window so the replay falls in a later window than the original batch.
    monkeypatch.setattr(releases, "_ARRIVAL_WINDOW", "100 milliseconds")
    write_delivery(inputs, "listing_releases", make_two_releases(aaaaa=1, bbbbb=7))
    releases.follow_releases(inputs, results)
    write_delivery(inputs, "listing_releases", make_two_releases(aaaaa=3))
    monkeypatch.setattr(releases, "_RELEASES_AT_ONCE", 1)
    failing_outcomes = Mock(
        wraps=snapshots.release_outcomes, side_effect=[DEFAULT, OSError("stop")]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stop"
    ):
        patch.setattr(snapshots, "release_outcomes", failing_outcomes)
        releases.follow_releases(inputs, results)
    result_df = releases.follow_releases(inputs, results)
    assert (
        sorted_tuples(result_df, "zip", "pending_ratio")
        == [("aaaaa", 2)] * 2 + [("bbbbb", 7)] * 2
    )


def test_release_stream_retains_latest_data_months(inputs, results):
    settings = replace(DEFAULTS, max_snapshots=1)
    release_months = [["202604", "202605"], ["202605", "202606"], ["202603", "202604"]]
    for day, months in enumerate(release_months, start=1):
        write_delivery(inputs, "listing_releases", make_release(day, months, aaaaa=1))
    result_df = releases.follow_releases(
        inputs, results, settings, TriggerOptions(files_per_batch=1)
    )
    assert sorted_tuples(result_df, "data_through", "is_current") == [(JUNE, True)]


@pytest.mark.parametrize("pace", [TriggerOptions(), TriggerOptions(files_per_batch=1)])
def test_new_series_file_replaces_observation_unless_fetch_failed(
    inputs, results, pace
):
    write_inputs(
        Path(inputs.folder), macro_catalog=[dict(series_id="A"), dict(series_id="B")]
    )
    old_csv = "DATE,X\n2026-01-01,5"
    new_csv = "DATE,X\n2026-01-01,1"
    for contents in [{"A": old_csv, "B": old_csv}, {"A": new_csv, "B": None}]:
        files = [
            dict(series_id=name, file_text=text) for name, text in contents.items()
        ]
        write_delivery(inputs, "macro_files", files)
    result_df = macro.follow_macro(inputs, results, pace)
    assert collect_by_key(result_df, "series_id", "value") == {"A": 1.0, "B": 5.0}


@pytest.mark.parametrize("pace", [TriggerOptions(), TriggerOptions(files_per_batch=1)])
def test_macro_changes_use_only_latest_file_even_if_shorter(inputs, results, pace):
    write_inputs(Path(inputs.folder), macro_catalog=[dict(series_id="A")])
    shorter_csv = "DATE,A\n2025-04-01,4\n2025-05-01,5\n2026-03-01,8\n2026-04-01,10"
    for text in (f"{shorter_csv}\n2026-05-01,11", shorter_csv):
        write_delivery(inputs, "macro_files", [dict(series_id="A", file_text=text)])
    result_df = macro.follow_macro(inputs, results, pace)
    assert sorted_tuples(result_df, "date", "change", "change_1y") == [
        (APRIL, 2.0, 6.0)
    ]


@pytest.mark.parametrize("pace", [TriggerOptions(), TriggerOptions(files_per_batch=1)])
def test_corrected_file_replaces_previous_validation_result(inputs, results, pace):
    for text in ("postal_code\n1", "postal_code,zip_name,median_listing_price\n1\n\n2"):
        write_delivery(
            inputs,
            "source_files",
            [dict(source_name="s", feed="zip_current", file_text=text)],
        )
    totals_df = intake.follow_intake(inputs, results, pace)
    assert sorted_tuples(totals_df, "accepted", "rejected", "records") == [(1, 0, 2)]


def test_older_release_does_not_overwrite_newer_panel_values(inputs, results):
    write_delivery(
        inputs, "listing_releases", make_release(2, ["202605"], blank=None, split=1)
    )
    write_delivery(
        inputs, "listing_releases", make_release(1, ["000101", "202605"], blank=7)
    )
    write_delivery(inputs, "listing_releases", make_release(2, ["202605"], split=4) * 2)
    write_delivery(inputs, "listing_releases", [])
    result_df = panel.follow_panel(inputs, results, TriggerOptions(files_per_batch=1))
    actual_df = result_df.selectExpr(
        "zip", "period", "pending_ratio", "day(first_published_at)"
    )
    assert sorted_tuples(actual_df) == [
        ("blank", date(1, 1, 1), 7.0, 1),
        ("blank", MAY, None, 1),
        ("split", MAY, 3.0, 2),
    ]


def test_panel_file_io_stays_constant_across_batches(spark, results, monkeypatch):
    original_read = Table._read
    files_read = []
    io_counts = []

    def spy_read(*args):
        df = original_read(*args)
        files_read.extend(df.inputFiles())
        return df

    monkeypatch.setattr(Table, "_read", spy_read)
    for batch_id in range(6):
        files_before, files_read[:] = data_files(results.folder), []
        rows = make_release(
            batch_id + 1, ["202601", f"20250{batch_id + 1}"], aaaaa=batch_id
        )
        panel.apply_panel_batch(
            results, input_frame(spark, "listing_releases", rows), batch_id
        )
        io_counts.append(
            (len(files_read), len(data_files(results.folder) - files_before))
        )
    assert len(set(io_counts[1:])) == 1
    assert results.merged_panel.read().count() == 7
