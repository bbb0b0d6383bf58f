"""Jobs that fit, save and apply heat score weights and the tier model."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.errors import NoDataError
from marketheat.operators import migration
from marketheat.operators.series import monthly_series
from marketheat.operators.weight_fit import fit_weights
from marketheat.settings import DEFAULTS, Settings
from marketheat.sources.layouts import PRICE
from marketheat.sources.panels import ZipFeed
from marketheat.sources.results import Results


def retune_weights(
    feed: ZipFeed, results: Results, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write and return fitted weights for each stored snapshot, and publish the latest weights."""
    history = results.score_history.read_or_empty()
    prices = monthly_series(feed.panel([PRICE]))
    fits = results.weight_fits.overwrite(fit_weights(history, prices, settings))
    latest_fit = fits.orderBy(F.desc("data_through")).limit(1)
    features = list(settings.listing_weights)
    results.heat_weights.overwrite(
        latest_fit.unpivot("data_through", features, "feature", "weight")
    )
    return fits


def with_fitted_weights(results: Results, settings: Settings = DEFAULTS) -> Settings:
    """Return a copy of ``settings`` with the published weights, for jobs that score listings."""
    weights = dict(results.heat_weights.read().select("feature", "weight").collect())
    if not weights:
        raise NoDataError(
            "no weights were fitted; that takes more than a year of history"
        )
    return replace(settings, listing_weights=weights)


def save_tier_model(results: Results, settings: Settings = DEFAULTS) -> DataFrame:
    """Build a tier model from the stored market scores and save it for ``track_tiers``."""
    model = migration.tier_model(results.market_scores.read(), settings)
    return results.tier_model.overwrite(model)


def track_tiers(results: Results, model_from: Results | None = None) -> DataFrame:
    """Apply a saved tier model to the score history and write tier history and transition counts.

    The model is required and is never refitted. Set ``model_from`` to load it from another
    results folder.
    """
    model = (model_from or results).tier_model.read()
    assignments = migration.assign_nearest_tiers(
        results.score_history.read_or_empty(), model
    )
    tier_history = results.tier_history.overwrite(
        migration.with_tier_transitions(assignments)
    )
    results.tier_moves.overwrite(migration.count_tier_transitions(tier_history))
    return tier_history
