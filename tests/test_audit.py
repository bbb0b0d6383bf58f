"""Tests for the quarantine and revision log jobs against hand-computed results."""

from datetime import date

import pytest

from marketheat import Inputs, Settings
from marketheat.errors import MissingColumnsError, MissingTableError
from marketheat.jobs.audit import log_revisions, quarantine_feeds
from marketheat.sources.layouts import PRICE
from marketheat.sources.panels import ZipFeed
from tests.support import (
    input_frame,
    make_listing,
    make_release,
    sorted_tuples,
    write_inputs,
)


def test_quarantine_applies_first_matching_rule_and_preserves_raw_values(
    spark, tmp_path, results
):
    def make_row(code, month, price=5e4, **overrides) -> dict:
        return make_listing(code, month, median_listing_price=price, **overrides)

    rows = [
        make_row("", "junk", 1),
        make_row(None, "202601"),
        make_row("501-7", "202601"),
        make_row("501", "13", 1),
    ]
    rows += [
        make_row("501", "202601", 999),
        make_row("501", "202601", 999),
        make_row("0501", "202601", 1000),
    ]
    rows += [
        make_row("501", "202602"),
        make_row("501", "202602"),
        make_row("501", "202602", name="Town, st"),
    ]
    rows += [
        make_row("501", "202604.0", None),
        make_row("501", "202604.0", float("nan")),
    ]
    rows += [make_row("7", "202601"), make_row("007", "202601.0")]
    inputs = Inputs(spark, write_inputs(tmp_path, zip_listings=rows))
    for _ in range(2):
        summary_df = quarantine_feeds(
            inputs, results, Settings(min_plausible_price=1000)
        )

    january = date(2026, 1, 1)
    april = date(2026, 4, 1)
    assert sorted_tuples(summary_df.drop("panel")) == [
        ("", 2, 2, 0, 0, 0, 0, 0, None, None, None),
        ("00007", 2, 0, 0, 0, 1, 0, 1, january, january, 0),
        ("00501", 9, 0, 1, 2, 2, 2, 2, january, april, 2),
        ("501-7", 1, 1, 0, 0, 0, 0, 0, None, None, None),
    ]
    assert sorted_tuples(results.clean_zip_panel.read(), "zip", "period", PRICE) == [
        ("00007", january, 5e4),
        ("00501", january, 1000),
        ("00501", april, None),
    ]
    quarantined_df = results.quarantine.read().filter("code = '00501'")
    assert sorted_tuples(
        quarantined_df, "delivered_code", "delivered_month", "verdict"
    ) == [
        ("501", "13", "bad_month"),
        *[("501", "202601", "placeholder")] * 2,
        *[("501", "202602", "conflict")] * 2,
        ("501", "202602", "duplicate"),
        ("501", "202604.0", "duplicate"),
    ]
    assert not results.clean_county_panel.exists()


def test_missing_zip_feed_or_required_column_raises_before_writing(
    spark, tmp_path, results
):
    with pytest.raises(MissingTableError):
        quarantine_feeds(Inputs(spark, tmp_path), results)
    write_inputs(tmp_path, zip_listings=[make_listing("1", "202601")])
    (tmp_path / "county_listings.csv").write_text("county_fips\n1\n")
    with pytest.raises(MissingColumnsError, match="county_name"):
        quarantine_feeds(Inputs(spark, tmp_path), results)
    assert not results.clean_zip_panel.exists()


def test_revision_log_compares_with_previous_release_containing_the_month(
    spark, results
):
    rows = make_release(
        1, ["202603"], steady=5, moved=1, blanked=2, dropped=3, unknown=None
    )
    rows += make_release(2, ["202604"], steady=8)
    rows += make_release(
        3, ["202603"], steady=5 + 1e-10, moved=2, blanked=None, added=4
    )
    rows += make_release(3, ["202603", "junk"], moved=5) * 2
    for _ in range(2):
        revisions_df = log_revisions(
            ZipFeed(input_frame(spark, "listing_releases", rows)), results
        )
    assert revisions_df.count() == 4 * 9
    assert set(
        sorted_tuples(
            revisions_df.selectExpr("day(prev_published_at)", "day(published_at)")
        )
    ) == {(1, 3)}
    price_revisions_df = revisions_df.filter(revisions_df.measure == PRICE)
    assert sorted_tuples(
        price_revisions_df, "zip", "change", "old_value", "new_value", "delta"
    ) == [
        ("added", "added", None, 4, None),
        ("blanked", "revised", 2, None, None),
        ("dropped", "dropped", 3, None, None),
        ("moved", "revised", 1, 4, 3),
    ]
