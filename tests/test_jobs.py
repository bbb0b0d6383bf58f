"""End-to-end tests for the batch jobs, run through the CLI where a user would use it."""

import shutil
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from marketheat import Inputs, Settings
from marketheat.cli import main
from marketheat.errors import MissingTableError, NoDataError, StageFailedError
from marketheat.jobs import daily, forecast, ingest, mine, report
from marketheat.operators.scoring import score_listings
from marketheat.operators.tiers import assign_tiers, with_null_tiers
from marketheat.plans import (
    economy_sql,
    forecasts,
    history_sql,
    overview,
    scores_sql,
    tiering,
)
from marketheat.sources import layouts
from marketheat.sources.tables import Table
from tests.support import (
    assert_same_table,
    collect_by_key,
    run_sql,
    sorted_tuples,
    write_inputs,
)

PROBE = dict(probed_at=datetime(2026, 6, 20, tzinfo=UTC), probe_ok=True, has_local=True)
ALWAYS_PUBLISHED = {
    "headline",
    "contents",
    "top_markets",
    "tier_heat",
    "market_table_export",
}


def copy_inputs(source_dir: str, target_dir: Path, *table_names: str) -> str:
    target_dir.mkdir()
    for name in table_names:
        shutil.copyfile(f"{source_dir}/{name}.parquet", target_dir / f"{name}.parquet")
    return str(target_dir)


@pytest.fixture
def zips_only(spark, tiny_folder, tmp_path) -> Inputs:
    return Inputs(spark, copy_inputs(tiny_folder, tmp_path / "inputs", "zip_listings"))


def with_one_source(inputs: Inputs, layout: layouts.FeedLayout) -> Inputs:
    source = dict(source_name="only", feed=layout.name)
    write_inputs(
        Path(inputs.folder),
        source_probes=[source | PROBE | {"etag": "v1"}],
        source_files=[source | {"file_text": layout.separator.join(layout.required)}],
    )
    return inputs


def run_cli_job(job: str, inputs: Inputs, results, *options) -> int:
    return main(
        [
            job,
            "--inputs",
            inputs.folder,
            "--results",
            results.folder,
            *map(str, options),
        ]
    )


def stages_with_status(status: str, results) -> set[str]:
    status_by_stage = collect_by_key(results.run_summary.read(), "stage", "status")
    return {stage for stage in status_by_stage if status_by_stage[stage] == status}


def published_sections(results) -> set[str]:
    partition_dirs = Path(results.folder).glob("report*/section=*")
    return {path.name.removeprefix("section=") for path in partition_dirs}


def test_cli_options_apply_and_rerun_does_not_duplicate_history(
    zips_only, results, tmp_path, capsys
):
    assert run_cli_job("mine", zips_only, results) == 0
    assert not results.county_scores.exists()
    assert not results.sale_scores.exists()

    settings_path = tmp_path / "settings.toml"
    settings_path.write_text('lookback_months = 12\ntier_labels = ["Warm", "Cold"]\n')
    assert (
        run_cli_job(
            "mine", zips_only, results, "--settings", settings_path, "--lookback", 6
        )
        == 0
    )
    assert "Warm" in capsys.readouterr().out
    metadata = sorted_tuples(
        results.run_metadata.read(), "data_through", "lookback_months"
    )
    assert metadata == [(date(2026, 5, 1), 6)]
    assert set(sorted_tuples(results.market_scores.read(), "data_months")) == {
        (5,),
        (6,),
    }
    scores = collect_by_key(results.market_scores.read(), "zip", "heat_score")
    assert collect_by_key(results.score_history.read(), "zip", "heat_score") == scores

    assert run_cli_job("forecast", zips_only, results, "--top", 2, "--periods", 4) == 0
    assert results.forecasts.read().filter("is_forecast").count() == 8
    assert run_cli_job("backtest", zips_only, results, "--top", 3) == 0
    assert 0 < results.backtest.read().select("zip").distinct().count() <= 3


@pytest.mark.parametrize(
    "command, table",
    [
        ("fetch --force", "fetch_state"),
        ("panels", "county_panel"),
        ("quarantine --least-price 50000", "feed_faults"),
        ("revisions", "revision_log"),
        ("macro", "macro_series"),
        ("hpi", "price_index"),
        ("releases --keep 2", "score_history"),
        ("backfill --keep 2", "score_history"),
        ("forecast --every-market", "forecasts"),
        ("compare-models", "model_comparison"),
        ("band-coverage", "band_coverage"),
        ("replay --periods 24", "rolling_backtest"),
        ("tune --scales 0.1 1", "forecast_tuning"),
        ("stream-releases", "current_scores"),
        ("stream-panel --files-per-batch 1", "merged_panel"),
        ("stream-intake", "intake_totals"),
        ("stream-macro", "macro_latest"),
    ],
)
def test_cli_command_populates_output_table(
    spark, tiny_folder, results, command, table
):
    job, *options = command.split()
    assert run_cli_job(job, Inputs(spark, tiny_folder), results, *options) == 0
    assert not getattr(results, table).read().isEmpty()


def test_downstream_jobs_require_market_scores(zips_only, results):
    for job in (forecast.forecast_hottest, forecast.backtest_hottest):
        with pytest.raises(MissingTableError, match="market_scores"):
            job(zips_only.zips, results)
    assert run_cli_job("census", zips_only, results) == 1
    assert run_cli_job("report", zips_only, results) == 1


def test_empty_sale_tracker_is_skipped_with_warning(
    spark, empty_folder, results, caplog
):
    assert mine.run_sale_scoring(Inputs(spark, empty_folder), results).isEmpty()
    assert not results.sale_scores.exists()
    assert "sale scores skipped" in caplog.text


def test_write_panel_sorts_rows_and_keeps_extra_metrics(zips_only, results):
    stored_df = ingest.write_panel(zips_only.zips, results.zip_panel)
    assert {"median_square_feet", "median_lot_size"} < set(stored_df.columns)
    query = f"""SELECT zip, period FROM '{results.zip_panel.path}/*.parquet'
                   WHERE zip IS NOT NULL AND period IS NOT NULL"""
    assert run_sql(query, results.folder) == run_sql(
        f"{query} ORDER BY ALL", results.folder
    )


def test_empty_macro_input_preserves_existing_table(
    spark, tiny_folder, empty_folder, results
):
    before = ingest.ingest_macro(Inputs(spark, tiny_folder), results).toArrow()
    assert len(before["fetched_at"].drop_null().unique()) == 1
    with pytest.raises(NoDataError):
        ingest.ingest_macro(Inputs(spark, empty_folder), results)
    assert_same_table(results.macro_series.read(), before)


def test_ingest_logs_write_metrics_without_extra_jobs(
    spark, results, tmp_path, caplog, monkeypatch
):
    texts = {
        "fine": "DATE,x\n2026-01-01,1",
        "blank": "2026-01-01,1\nerror",
        "lost": None,
    }
    write_inputs(
        tmp_path,
        macro_files=[
            dict(series_id=name, file_text=text) for name, text in texts.items()
        ],
        macro_catalog=[dict(series_id=name) for name in (*texts, "absent")],
        hpi_state_lines=[dict(csv_line=f"EL,2024,{quarter},1") for quarter in (1, 3)],
    )
    original_overwrite = Table.overwrite
    job_counts_after_write = []

    def count_spark_jobs() -> int:
        return spark._jsc.sc().dagScheduler().numTotalJobs()

    def overwrite_spy(table, rows):
        stored_df = original_overwrite(table, rows)
        job_counts_after_write.append(count_spark_jobs())
        return stored_df

    monkeypatch.setattr(Table, "overwrite", overwrite_spy)
    caplog.set_level("INFO", "marketheat")
    for job in (ingest.ingest_macro, ingest.ingest_price_index):
        job(Inputs(spark, tmp_path), results)
        assert count_spark_jobs() == job_counts_after_write[-1]
    assert caplog.messages == [
        "Skipped 1 empty macro series, such as blank",
        "Skipped 2 failed macro series, such as absent",
        "Price index, state level: 2 rows through 2024-07-01",
    ]


def test_report_publishes_all_sections(spark, sample_folder, results):
    overview.market_report(spark, sample_folder, results)
    macro_df = results.macro_series.read().drop("fetched_at")
    assert_same_table(macro_df, run_sql(economy_sql.MACRO_SERIES, sample_folder))
    assert_same_table(
        results.price_index.read(), run_sql(economy_sql.PRICE_INDEX, sample_folder)
    )

    read_section = results.report.section
    for name, sql in {
        "top_markets": scores_sql.TOP_MARKETS,
        "macro_headlines": economy_sql.HEADLINE_OBSERVATIONS,
        "biggest_movers": history_sql.BIGGEST_MOVERS,
        "metro_movers": economy_sql.FASTEST_METROS,
        "top_counties": f"FROM ({scores_sql.TOP_COUNTIES}) WHERE position <= 15",
        "market_table_export": scores_sql.MARKET_TABLE,
    }.items():
        assert_same_table(
            read_section(name).drop("cluster_label"), run_sql(sql, sample_folder)
        )
    assert read_section("market_table_export").filter("cluster_label IS NULL").isEmpty()
    for query in (
        tiering.tier_heat,
        forecasts.forecast_comparison,
        forecasts.backtest_accuracy,
    ):
        assert_same_table(read_section(query.__name__), query(spark, sample_folder))


def test_report_omits_sections_with_missing_tables(zips_only, results):
    results.market_scores.overwrite(assign_tiers(score_listings(zips_only.zips)))
    assert report.publish_report(results).first().data_through is None
    forecast.forecast_hottest(zips_only.zips, results)
    headline = report.publish_report(results).first()
    assert (headline.data_through, headline.last_fetched_at) == (date(2026, 5, 1), None)
    assert published_sections(results) == {*ALWAYS_PUBLISHED, "forecast_comparison"}

    # A table without a _SUCCESS marker is treated as missing.
    Path(results.forecasts.path, "_SUCCESS").unlink()
    report.publish_report(results)
    assert published_sections(results) == ALWAYS_PUBLISHED
    assert sorted_tuples(results.report.section("contents"), "position") == [
        (2,),
        (4,),
        (9,),
    ]
    with pytest.raises(MissingTableError):
        results.report.section("forecast_comparison")


def test_report_contents_list_section_sizes_and_captions(spark, sample_folder):
    rows = {
        row.section: row
        for row in overview.report_contents(spark, sample_folder).collect()
    }
    assert sorted(row.position for row in rows.values()) == list(range(1, 10))
    assert {row.generated_at.astimezone(UTC) for row in rows.values()} == {
        overview.FIXED_NOW
    }
    assert rows["top_counties"][1:7] == (8, 15, None, None, None, None)
    momentum = run_sql(history_sql.LATEST_MOMENTUM, sample_folder).to_pylist()[0]
    assert rows["biggest_movers"][2:5] == (
        30,
        momentum["prev_date"],
        momentum["latest_date"],
    )
    quarter = run_sql(economy_sql.FASTEST_METROS, sample_folder)["period"][0].as_py()
    assert rows["metro_movers"][3:5] == (None, quarter)
    median_mape = (
        forecasts.backtest_headline(spark, sample_folder).first().median_mape_pct
    )
    assert rows["backtest_accuracy"][5:7] == (6, pytest.approx(median_mape))


@pytest.mark.parametrize("command", ["mine-fetched", "daily --landed"])
def test_scoring_fetched_month_includes_unchanged_regions(
    spark, tmp_path, results, command
):
    def day(**months_by_region: int) -> list[tuple]:
        layout = layouts.ZIP_HISTORY
        probes = []
        files = []
        for region, last_month in months_by_region.items():
            source = dict(source_name=region, feed=layout.name)
            lines = [
                f"{region},town,20260{month},{','.join('1' * 9)}"
                for month in range(1, last_month + 1)
            ]
            files.append(
                source | {"file_text": "\n".join([",".join(layout.required), *lines])}
            )
            probes.append(source | PROBE | {"etag": str(last_month)})
        states = [dict(state_id=0, file_text='{"south": {"etag": "4"}}')]
        write_inputs(
            tmp_path, source_probes=probes, source_files=files, fetch_states=states
        )
        job, *options = command.split()
        assert run_cli_job(job, Inputs(spark, tmp_path), results, *options) == 0
        return sorted_tuples(results.score_history.read(), "data_through", "zip")

    april, may = (
        [(date(2026, month, 1), code) for code in ("north", "south")]
        for month in (4, 5)
    )
    assert day(north=4, south=4) == april
    assert day(north=5, south=4) == april + may
    assert sorted_tuples(results.run_metadata.read(), "data_through") == [
        (date(2026, 5, 1),)
    ]


def test_forecast_falls_back_to_join_above_market_filter_limit(
    zips_only, results, monkeypatch
):
    results.market_scores.overwrite(with_null_tiers(score_listings(zips_only.zips)))
    settings = Settings(forecast_top=7)
    filter_result = forecast.forecast_hottest(
        zips_only.zips, results, settings
    ).toArrow()
    monkeypatch.setattr(forecast, "_MOST_MARKETS_IN_A_FILTER", 6)
    assert_same_table(
        forecast.forecast_hottest(zips_only.zips, results, settings), filter_result
    )


def test_failed_daily_refresh_completes_on_next_run(zips_only, results, monkeypatch):
    inputs = with_one_source(zips_only, layouts.SALE_TRACKER)

    def raise_disk_full(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(
        StageFailedError, match="disk full"
    ):
        patch.setattr(daily, "forecast_hottest", raise_disk_full)
        daily.refresh(inputs, results)
    assert stages_with_status("failed", results) == {"macro", "hpi", "forecast"}
    assert "report" in stages_with_status("skipped", results)
    assert not results.fetch_state.exists()

    monkeypatch.setattr(daily, "backtest_hottest", raise_disk_full)
    daily.refresh(inputs, results)
    assert stages_with_status("ok", results) == {
        "fetch",
        "markets",
        "forecast",
        "report",
    }
    assert results.score_history.read().count() == results.market_scores.read().count()

    assert (
        collect_by_key(daily.refresh(inputs, results), "stage", "row_count")["fetch"]
        == 0
    )
    assert stages_with_status("ok", results) == {"fetch", "report"}


def test_current_month_feed_skips_downstream_stages_unless_forced(zips_only, results):
    inputs = with_one_source(zips_only, layouts.ZIP_CURRENT)
    assert run_cli_job("daily", inputs, results) == 0
    assert stages_with_status("ok", results) == {"fetch"}
    assert (
        run_cli_job("daily", inputs, results, "--force", "--top", 2, "--periods", 1)
        == 0
    )
    assert stages_with_status("ok", results) == {
        "fetch",
        "markets",
        "forecast",
        "backtest",
        "report",
    }
    assert results.forecasts.read().filter("is_forecast").count() == 2


def test_rejects_invalid_settings(tmp_path):
    with pytest.raises(ValueError, match="max_snapshots"):
        Settings(max_snapshots=0)
    (tmp_path / "typo.toml").write_text("lookbak = 3")
    with pytest.raises(ValueError, match="lookbak"):
        Settings.from_toml(tmp_path / "typo.toml")
