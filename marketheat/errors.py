"""Exceptions raised by jobs."""

from collections.abc import Iterable


class MarketHeatError(RuntimeError):
    """Base class for all errors explicitly raised by this library."""


class MissingTableError(MarketHeatError):
    """Raised when a required input or result table does not exist."""


class MissingColumnsError(MarketHeatError):
    """Raised when a feed is missing required columns."""

    def __init__(self, source: str, missing: Iterable[str]):
        self.missing = sorted(missing)
        super().__init__(f"{source} lacks required columns: {', '.join(self.missing)}")


class NoDataError(MarketHeatError):
    """Raised when an input exists but contains no usable data."""


class StageFailedError(MarketHeatError):
    """Raised when a required pipeline stage fails."""
