"""Tests for change detection and the fetch job. All file contents are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from marketheat import Inputs
from marketheat.jobs.fetch import land_changed_sources, sync_sources
from marketheat.operators.manifest import compute_freshness, plan_fetch
from marketheat.runtime import literal_table
from tests.support import (
    collect_by_key,
    data_files,
    input_frame,
    sorted_tuples,
    write_inputs,
)

NOW = datetime(2026, 6, 20, 6, tzinfo=UTC)
VALID_CSV = "postal_code,zip_name,median_listing_price\n1,é,2\n"


def probe(name, **overrides) -> dict:
    defaults = dict(feed="zip_current", probed_at=NOW, probe_ok=True, has_local=True)
    return defaults | overrides | {"source_name": name}


def test_plan_fetch_applies_first_matching_rule(spark, results):
    cases = [
        (probe("down", probe_ok=False, etag="other"), "unchanged", "probe_failed"),
        (probe("lost", probe_ok=False, has_local=False), "error", "probe_failed"),
        (probe("no copy", has_local=False, etag="e"), "changed", "no_local_copy"),
        (probe("same tag", etag="e", content_length="2"), "unchanged", "etag"),
        (probe("other tag", etag="E", last_modified="m"), "changed", "etag"),
        (
            probe("other time", last_modified="n", content_length="1"),
            "changed",
            "last_modified",
        ),
        (probe("same size", content_length="1"), "unchanged", "content_length"),
        (probe("silent"), "changed", "unverifiable"),
    ]
    state_rows = [(case["source_name"], "e", "m", "1", NOW) for case, *_ in cases]
    state_rows.append(("blank", None, None, None, None))
    cases += [
        (probe(name, etag="e"), "changed", "no_state") for name in ("blank", "new")
    ]
    probes_df = input_frame(spark, "source_probes", [case for case, *_ in cases])
    state_df = literal_table(spark, state_rows, results.fetch_state.schema)

    assert sorted_tuples(
        plan_fetch(probes_df, state_df), "source_name", "decision", "reason"
    ) == sorted((case["source_name"], *expected) for case, *expected in cases)
    skip_unverifiable_df = plan_fetch(
        probes_df, state_df, fetch_when_unverifiable=False
    )
    assert (
        collect_by_key(skip_unverifiable_df, "source_name", "decision")["silent"]
        == "unchanged"
    )
    forced_df = plan_fetch(probes_df, state_df, force=True)
    assert set(sorted_tuples(forced_df, "decision", "reason")) == {
        ("changed", "forced")
    }


def make_source_inputs(spark, folder, etag="v1", good_source_text=VALID_CSV) -> Inputs:
    text_by_source = {
        "good": good_source_text,
        "broken": "postal_code,median_listing_price\n",
    }
    write_inputs(
        folder,
        source_probes=[
            probe(name, etag=etag) for name in ("good", "broken", "undelivered")
        ],
        source_files=[
            dict(source_name=name, feed="zip_current", file_text=text)
            for name, text in text_by_source.items()
        ],
        fetch_states=[
            dict(
                state_id=1,
                file_text='{"broken": {"etag": "v0"}, "retired": {"etag": "v0"}}',
            ),
            dict(state_id=2, file_text='{"good": {"etag": "v1"}, "cut'),
        ],
    )
    return Inputs(spark, folder)


def landed(results) -> list[str]:
    return [
        path.read_text("utf-8") for path in Path(results.landing_folder).rglob("*.csv")
    ]


def test_only_valid_files_are_landed_and_recorded(spark, results, tmp_path, caplog):
    manifest_df = sync_sources(make_source_inputs(spark, tmp_path), results)
    assert sorted_tuples(
        manifest_df, "source_name", "outcome", "reason", "bytes_fetched"
    ) == [
        ("broken", "rejected", "missing columns: zip_name", 0),
        ("good", "fetched", "no_state", len(VALID_CSV.encode())),
        ("retired", "not_probed", None, 0),
        ("undelivered", "failed", "download_failed", 0),
    ]
    etag_by_source = collect_by_key(results.fetch_state.read(), "source_name", "etag")
    assert etag_by_source == {"good": "v1", "broken": "v0", "retired": "v0"}
    assert landed(results) == [VALID_CSV]
    assert "broken: missing columns: zip_name" in caplog.text


def test_unchanged_source_is_refetched_only_when_uncommitted_or_forced(
    spark, results, tmp_path
):
    inputs = make_source_inputs(spark, tmp_path)

    def get_outcome(manifest_df) -> str:
        return collect_by_key(manifest_df, "source_name", "outcome")["good"]

    assert get_outcome(land_changed_sources(inputs, results)) == "fetched"
    assert get_outcome(sync_sources(inputs, results)) == "fetched"
    assert get_outcome(sync_sources(inputs, results)) == "unchanged"
    assert get_outcome(sync_sources(inputs, results, force=True)) == "fetched"
    assert landed(results) == [VALID_CSV]


def test_invalid_update_preserves_landed_file_and_state(spark, results, tmp_path):
    sync_sources(make_source_inputs(spark, tmp_path / "monday"), results)
    sync_sources(
        make_source_inputs(spark, tmp_path / "tuesday", "v2", "<html>Busy</html>"),
        results,
    )
    assert landed(results) == [VALID_CSV]
    assert (
        collect_by_key(results.fetch_state.read(), "source_name", "etag")["good"]
        == "v1"
    )


def test_sync_rewrites_only_state_bucket_of_changed_source(spark, results, tmp_path):
    names = [f"region-{index}" for index in range(120)]

    def sync_and_list_state_files(**etags: str) -> set[Path]:
        probes = [
            probe(name, etag=etags.get(name, "v1")) for name in [*names, "moving"]
        ]
        files = [source | {"file_text": VALID_CSV} for source in probes]
        write_inputs(tmp_path, source_probes=probes, source_files=files)
        sync_sources(Inputs(spark, tmp_path), results)
        return data_files(results.fetch_state.path)

    before = sync_and_list_state_files()
    after = sync_and_list_state_files(moving="v2")
    assert (len(before), len(after - before)) == (results.fetch_state.buckets, 1)
    assert sync_and_list_state_files(moving="v2") == after
    assert (
        collect_by_key(results.fetch_state.read(), "source_name", "etag")["moving"]
        == "v2"
    )


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland"])
def test_freshness_age_counts_full_24_hour_periods(spark, session_settings, zone):
    session_settings({"spark.sql.session.timeZone": zone})
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    timestamp_by_label = {
        "today": NOW - day + microsecond,
        "1d ago": NOW - day,
        "-1d ago": NOW + microsecond,
    }
    schema = "source_name string, fetched_at timestamp"
    state_df = literal_table(
        spark, [*timestamp_by_label.items(), ("never", None)], schema
    )
    age_labels = collect_by_key(
        compute_freshness(state_df, NOW, None), "source_name", "age_label"
    )
    assert age_labels == {label: label for label in timestamp_by_label}
