"""Tests for the delivery job on the local filesystem. All files, valid or corrupt, are synthetic."""

import gzip
import hashlib
import os
from pathlib import Path

import pytest

from marketheat.cli import main
from marketheat.errors import MissingTableError
from marketheat.jobs.deliver import land_delivery, sync_folder
from marketheat.sources import deliveries
from marketheat.sources.deliveries import DeliveryFolder
from marketheat.sources.layouts import ZIP_CURRENT, ZIP_HISTORY
from tests.support import collect_by_key, data_files, sorted_tuples

CURRENT_CSV = f"{','.join(ZIP_CURRENT.required)}\r\n1,é,2\n".encode()


def make_history_csv(zip_code: str) -> bytes:
    lines = [f"{zip_code},town,20260{month}{',1' * 9}" for month in (4, 5)]
    return "\n".join([",".join(ZIP_HISTORY.required), *lines]).encode()


@pytest.fixture
def deliver(tmp_path):
    """Provide a helper that writes files with a shared mtime and returns the delivery folder."""

    def write_files(contents: dict[str, bytes], mtime: int = 1) -> Path:
        for name, content in contents.items():
            path = tmp_path / "inbox" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content)
            os.utime(path, (mtime, mtime))
        return tmp_path / "inbox"

    return write_files


def outcomes(delivery) -> dict[str, str]:
    outcome_by_source = collect_by_key(delivery.outcomes, "source_name", "outcome")
    return {
        name.rpartition("/")[2]: outcome for name, outcome in outcome_by_source.items()
    }


def landed(results) -> dict[int, bytes]:
    files = (path for path in Path(results.landing_folder).rglob("*") if path.is_file())
    return {path.stat().st_ino: path.read_bytes() for path in files}


def test_sync_detects_changes_by_content_hash_and_lands_only_valid_files(
    deliver, results, caplog
):
    names = ["touched", "edited", "gone", "emptied", "deep/er: 100%"]
    folder = deliver(
        {f"zip_current/{name}": CURRENT_CSV for name in [*names, ".part", "_tmp/x"]}
    )
    first_run = sync_folder(folder, results)
    assert list(outcomes(first_run).values()) == ["new"] * 5
    assert not first_run.is_scoring_due
    before = landed(results)
    edited_csv = CURRENT_CSV.replace(b"1", b"7")

    (folder / "zip_current/gone").unlink()
    deliver({"zip_current/touched": CURRENT_CSV}, mtime=2)
    deliver(
        {
            "zip_current/edited": edited_csv,
            "zip_current/emptied": b"",
            "zip_history/bad": CURRENT_CSV,
        }
    )
    second_run = sync_folder(folder, results)
    old_digest, new_digest = (
        hashlib.sha256(content).hexdigest() for content in (CURRENT_CSV, edited_csv)
    )
    assert sorted_tuples(
        second_run.outcomes, "source_name", "outcome", "accepted_run", "digest"
    ) == [
        ("zip_current/deep/er: 100%", "unchanged", 1, old_digest),
        ("zip_current/edited", "changed", 2, new_digest),
        ("zip_current/emptied", "rejected", 1, old_digest),
        ("zip_current/gone", "missing", 1, old_digest),
        ("zip_current/touched", "unchanged", 1, old_digest),
        ("zip_history/bad", "rejected", None, None),
    ]
    assert not second_run.is_scoring_due
    after = landed(results)
    assert len(after) == 5 and [
        after[inode] for inode in after.keys() - before.keys()
    ] == [edited_csv]
    assert (
        "emptied: missing columns: median_listing_price,postal_code,zip_name"
        in caplog.text
    )
    assert "1 sources missing, such as zip_current/gone" in caplog.text


def test_file_is_reingested_when_uncommitted_forced_or_state_is_corrupt(
    deliver, results
):
    folder = deliver({"zip_history/a": make_history_csv("a")})
    assert outcomes(land_delivery(folder, results)) == {"a": "new"}
    assert sync_folder(folder, results).is_scoring_due
    assert outcomes(sync_folder(folder, results, force=True)) == {"a": "changed"}
    for path in data_files(results.delivery_state.path):
        path.write_text("no longer Parquet")
    assert outcomes(sync_folder(folder, results)) == {"a": "new"}
    assert not sync_folder(folder, results).is_scoring_due


def test_quick_sync_reads_only_files_with_changed_size_or_mtime(deliver, results):
    folder = deliver({"same": b"1", "later": b"1"})
    sync_folder(folder, results)
    deliver({"same": b"2"})
    deliver({"later": b"2"}, mtime=2)
    actual = outcomes(sync_folder(folder, results, quick=True))
    assert actual == {"same": "unchanged", "later": "changed"}


def test_touched_file_is_read_once_and_noop_sync_writes_no_state(deliver, results):
    folder = deliver({"touched": b"1"})
    sync_folder(folder, results)
    deliver({"touched": b"1"}, mtime=2)
    assert outcomes(sync_folder(folder, results, quick=True)) == {
        "touched": "unchanged"
    }
    state_files = data_files(results.delivery_state.path)

    # Change the content but not the size or mtime, so a re-read would report "changed".
    deliver({"touched": b"2"}, mtime=2)
    assert outcomes(sync_folder(folder, results, quick=True)) == {
        "touched": "unchanged"
    }
    assert data_files(results.delivery_state.path) == state_files
    assert sorted_tuples(results.delivery_state.read(), "accepted_run") == [(1,)]


def test_large_file_uses_multipart_digest_and_lands_intact(
    deliver, results, monkeypatch
):
    monkeypatch.setattr(deliveries, "_PART_BYTES", 4)
    contents = {f"size{size}": b"abcdefghijklm"[:size] for size in (0, 3, 4, 5, 8, 13)}
    contents |= {"twin": contents["size13"], "zip_current/long_header": CURRENT_CSV}
    first_run = sync_folder(deliver(contents), results)
    assert set(outcomes(first_run).values()) == {"new"}
    assert sorted(landed(results).values()) == sorted(contents.values())
    digests = collect_by_key(first_run.outcomes, "source_name", "digest")
    assert digests["size4"] == hashlib.sha256(b"abcd").hexdigest()
    assert digests["size8"].endswith("-2") and digests["twin"] == digests["size13"]
    assert len(set(digests.values())) == len(set(contents.values()))

    edits = {"size5": b"abcdE", "size8": b"efghabcd", "size13": b"abcdeFghijklm"}
    second_outcomes = outcomes(sync_folder(deliver(edits), results))
    assert second_outcomes == dict.fromkeys(
        second_outcomes, "unchanged"
    ) | dict.fromkeys(edits, "changed")


def test_corrupt_or_concurrently_modified_file_does_not_fail_other_files(
    deliver, results, monkeypatch
):
    folder = deliver(
        {f"zip_current/{name}": CURRENT_CSV for name in ("fine", "moving", "no.gz")}
    )
    original_land = DeliveryFolder.land

    def modify_then_land(*args):
        deliver({"zip_current/moving": b"half written"})
        return original_land(*args)

    monkeypatch.setattr(DeliveryFolder, "land", modify_then_land)
    actual = outcomes(sync_folder(folder, results))
    assert actual == {"fine": "new", "moving": "failed", "no.gz": "failed"}
    assert list(landed(results).values()) == [CURRENT_CSV]
    assert results.delivery_state.read().count() == 1


def test_cli_scores_delivered_files(deliver, results):
    compressed = gzip.compress(make_history_csv("south"))
    folder = deliver(
        {
            "zip_history/n.csv": make_history_csv("north"),
            "zip_history/s.csv.gz": compressed,
        }
    )
    assert (
        main(
            [
                "sync-folder",
                "--mine",
                f"--inputs={folder}",
                f"--results={results.folder}",
            ]
        )
        == 0
    )
    assert sorted_tuples(results.market_scores.read(), "zip") == [
        ("north",),
        ("south",),
    ]
    assert compressed in landed(results).values()


def test_sync_raises_on_missing_folder_and_accepts_empty_folder(results, tmp_path):
    with pytest.raises(MissingTableError):
        sync_folder(tmp_path / "inbox", results)
    (tmp_path / "inbox").mkdir()
    assert outcomes(sync_folder(tmp_path / "inbox", results)) == {}
