"""Report job: build each section of the market report as a table from the stored results."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.operators import views
from marketheat.operators.backtesting import accuracy_by_market
from marketheat.operators.indicators import fastest_metros, headline_readings
from marketheat.operators.momentum import compute_latest_momentum, build_movers_table
from marketheat.operators.outlook import chart_paths
from marketheat.operators.population import Quantile, exact_quantiles
from marketheat.operators.snapshots import get_latest_snapshot_months
from marketheat.operators.tiers import heat_by_tier
from marketheat.runtime import (
    literal_table,
    materialize,
    collect_scalar,
    run_concurrently,
)
from marketheat.settings import DEFAULTS, Settings
from marketheat.sources.results import Results
from marketheat.sources.tables import Table

REPORTED_COUNTIES = 15

_CAPTION_COLUMNS = ("prev_date", "latest_date", "holdout_months", "median_mape_pct")
_CONTENTS_SCHEMA = (
    "section string, position int, row_count bigint, prev_date date, latest_date date, "
    "holdout_months int, median_mape_pct double, generated_at timestamp"
)

View = Callable[[DataFrame], DataFrame]


def publish_report(
    results: Results, settings: Settings = DEFAULTS, now: datetime | None = None
) -> DataFrame:
    """Overwrite the whole report in a single write and return its one-row ``headline``.

    Market scores are required. Sections that are empty or have no source table are omitted. The
    ``contents`` table lists the remaining sections with their row count, caption values and ``now``.
    """
    scores, now = results.market_scores.read(), now or datetime.now(UTC)
    section_specs = _get_sections(results, settings)
    available = [name for name, (source, _) in section_specs.items() if source.exists()]

    def build_section(name: str) -> tuple[DataFrame, list[tuple]]:
        source, view = section_specs[name]
        df = materialize(view(source.read()))
        if not (row_count := df.count()):
            return df, []
        caption = _build_caption(name, df, results, settings)
        return df, [
            (
                name,
                list(section_specs).index(name) + 1,
                row_count,
                *map(caption.get, _CAPTION_COLUMNS),
                now,
            )
        ]

    headline, *built_sections = run_concurrently(
        results.spark,
        lambda: materialize(_build_headline(results, scores)),
        *(partial(build_section, name) for name in available),
    )
    entries = [
        entry for _, section_entries in built_sections for entry in section_entries
    ]
    sections = {name: df for name, (df, _) in zip(available, built_sections)}
    sections |= {
        "headline": headline,
        "contents": literal_table(results.spark, entries, _CONTENTS_SCHEMA),
    }
    results.report.publish(sections)
    return results.report.section("headline")


def _get_sections(
    results: Results, settings: Settings
) -> dict[str, tuple[Table, View]]:
    """Return each section's source table and view function, in report order."""
    scores = results.market_scores
    return {
        "macro_headlines": (results.macro_series, headline_readings),
        "top_markets": (scores, views.market_leaders),
        "biggest_movers": (
            results.score_history,
            lambda history: build_movers_table(
                compute_latest_momentum(history, settings.listing_weights)
            ),
        ),
        "tier_heat": (scores, heat_by_tier),
        "forecast_comparison": (
            results.forecasts,
            partial(chart_paths, scores=scores.read()),
        ),
        "backtest_accuracy": (results.backtest, accuracy_by_market),
        "metro_movers": (results.price_index, fastest_metros),
        "top_counties": (
            results.county_scores,
            partial(views.county_leaders, count=REPORTED_COUNTIES),
        ),
        "market_table_export": (scores, views.market_table),
    }


def _build_caption(
    name: str, df: DataFrame, results: Results, settings: Settings
) -> dict:
    match name:
        case "biggest_movers":
            latest, previous = get_latest_snapshot_months(
                results.score_history.read(), 2
            )
            return {"prev_date": previous, "latest_date": latest}
        case "metro_movers":
            return {"latest_date": df.first().period}
        case "backtest_accuracy":
            median_mape = collect_scalar(
                exact_quantiles(df, {"median": Quantile("mape_pct", 0.5)})
            )
            return {
                "holdout_months": settings.backtest_horizon,
                "median_mape_pct": median_mape,
            }
    return {}


def _build_headline(results: Results, scores: DataFrame) -> DataFrame:
    forecasts = results.forecasts.read_or_empty()
    recorded_month = results.run_metadata.read_or_empty().agg(F.max("data_through"))
    last_fitted_month = forecasts.filter(~F.col("is_forecast")).agg(F.max("ds"))
    hottest_state = views.heat_by_state(scores).filter("is_hottest").select("state")
    last_fetch = results.fetch_state.read_or_empty().agg(F.max("fetched_at"))
    return scores.agg(
        F.count("heat_score").alias("zips_scored"),
        F.avg("heat_score").alias("avg_heat"),
    ).withColumns(
        {
            "hottest_state": hottest_state.scalar(),
            "markets_forecast": forecasts.agg(F.count_distinct("zip")).scalar(),
            "data_through": F.coalesce(
                recorded_month.scalar(), last_fitted_month.scalar()
            ),
            "last_fetched_at": last_fetch.scalar(),
        }
    )
