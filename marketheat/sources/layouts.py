"""Measures, file formats and required columns of the bulk housing feeds."""

from dataclasses import dataclass

MONTH_COLUMN = "month_date_yyyymm"

# Measure columns of the listing feeds and the closed-sales tracker, using the providers' names.
LISTING_MEASURES = (
    "median_listing_price",
    "median_listing_price_yy",
    "active_listing_count",
    "active_listing_count_yy",
    "median_days_on_market",
    "median_days_on_market_yy",
    "pending_ratio",
    "price_reduced_share",
)
ZIP_MEASURES = (*LISTING_MEASURES, "price_increased_share")
SALE_MEASURES = (
    "median_sale_price",
    "median_sale_price_yoy",
    "median_dom",
    "median_dom_yoy",
    "inventory",
    "inventory_yoy",
    "sold_above_list",
    "avg_sale_to_list",
)
SALE_COLUMNS = (
    "period_end",
    "period_duration",
    "region_type",
    "region",
    "property_type",
    *SALE_MEASURES,
)
PRICE = "median_listing_price"


@dataclass(frozen=True)
class FeedLayout:
    """File format and required header columns of a feed."""

    name: str
    required: tuple[str, ...]
    separator: str = ","
    suffix: str = ".csv"

    @property
    def compressed(self) -> bool:
        return self.suffix.endswith(".gz")


ZIP_HISTORY = FeedLayout(
    "zip_history", ("postal_code", "zip_name", MONTH_COLUMN, *ZIP_MEASURES)
)
ZIP_CURRENT = FeedLayout("zip_current", ("postal_code", "zip_name", PRICE))
COUNTY_HISTORY = FeedLayout(
    "county_history", ("county_fips", "county_name", MONTH_COLUMN, *LISTING_MEASURES)
)
SALE_TRACKER = FeedLayout(
    "sale_tracker",
    tuple(name.upper() for name in SALE_COLUMNS),
    separator="\t",
    suffix=".tsv.gz",
)
LAYOUTS = (ZIP_HISTORY, ZIP_CURRENT, COUNTY_HISTORY, SALE_TRACKER)
