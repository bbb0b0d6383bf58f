"""Test the approximate monthly profile against exact statistics."""

import pytest

from marketheat.operators.profiles import profile_months_approx
from marketheat.plans import feeds, feeds_sql
from tests.support import run_sql, sorted_tuples


def test_approx_profile_is_close_to_exact_statistics(spark, roughened_folder):
    panel_pdf = run_sql(feeds_sql.ZIP_PANEL, roughened_folder).to_pandas()
    profile = sorted_tuples(feeds.monthly_profile_approx(spark, roughened_folder))
    for row, (period, month_pdf) in zip(
        profile, panel_pdf.groupby("period"), strict=True
    ):
        assert row[:3] == (
            period,
            len(month_pdf),
            pytest.approx(month_pdf.zip.nunique(), abs=2),
        )
        prices = month_pdf.median_listing_price.dropna()
        for prob, estimate in zip((0.25, 0.5, 0.75), row[3:], strict=True):
            assert (
                (prices < estimate).mean() - 0.01
                <= prob
                <= (prices <= estimate).mean() + 0.01
            )


def test_approx_profile_handles_large_and_all_null_months(spark):
    panel_df = spark.range(300_001).selectExpr(
        "if(id > 0, DATE '2026-05-01', DATE '2026-04-01') AS period",
        "if(id > 0, string(id % 100000), NULL) AS zip",
        "nullif(double(id), 0D) AS median_listing_price",
    )
    null_month, large_month = sorted_tuples(profile_months_approx(panel_df))
    assert null_month[1:] == (1, 0, None, None, None)
    assert large_month[1:] == pytest.approx(
        (300_000, 100_000, 75_000, 150_000, 225_000), rel=0.03
    )
