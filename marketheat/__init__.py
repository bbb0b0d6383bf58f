"""Housing-market analytics on Spark: heat scores, tiers, momentum, forecasts and reports."""

from marketheat.settings import Settings
from marketheat.sources.inputs import Inputs
from marketheat.sources.results import Results

__all__ = ["Inputs", "Results", "Settings"]
