"""DuckDB SQL for the price time series queries."""

from marketheat.plans import fragments_sql as sql
from marketheat.plans.feeds_sql import COUNTY_PANEL, ZIP_PANEL
from marketheat.plans.scores_sql import COUNTY_SCORES, SCORED_ZIPS

ZIP_PRICES = f"""
SELECT zip, period AS ds, avg(median_listing_price) AS y FROM ({ZIP_PANEL})
WHERE zip IS NOT NULL AND period IS NOT NULL AND median_listing_price IS NOT NULL GROUP BY ALL"""

PRICE_SERIES = f"""
SELECT *, count(*) OVER (PARTITION BY zip) AS observations,
       observations >= 12 AS can_forecast, observations >= 36 AS can_backtest
FROM ({ZIP_PRICES})"""

_HOTTEST_MARKET_PRICES = f"""
SELECT * FROM ({ZIP_PRICES})
WHERE ds BETWEEN DATE '2023-01-01' AND DATE '2026-04-01'
  AND zip = coalesce((SELECT zip FROM ({sql.top_n_by_heat(SCORED_ZIPS, 1)})),
                     (SELECT min(zip) FROM ({ZIP_PANEL})))"""
HOTTEST_MARKET_SLICE = (
    f"SELECT ds AS period, zip, y AS value FROM ({_HOTTEST_MARKET_PRICES})"
)


def _year_over_year_sql(series: str) -> str:
    return f"""
    SELECT *, lag(y, 12) OVER (PARTITION BY zip ORDER BY ds) AS prev_year,
           y - prev_year AS yoy_delta, yoy_delta / nullif(prev_year, 0) AS yoy_pct
    FROM ({series})"""


def _recent_year_over_year_sql(series: str) -> str:
    return f"""
    SELECT zip, ds, strftime(ds, '%Y-%m') AS period_label, y, prev_year, yoy_delta, yoy_pct
    FROM ({_year_over_year_sql(series)})
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY ds DESC) <= 24
        AND count(prev_year) OVER (PARTITION BY zip) > 0"""


YEAR_OVER_YEAR = _year_over_year_sql(ZIP_PRICES)
RECENT_YEAR_OVER_YEAR = _recent_year_over_year_sql(ZIP_PRICES)
HOTTEST_MARKET_YEAR_OVER_YEAR = _recent_year_over_year_sql(_HOTTEST_MARKET_PRICES)

CALENDAR_YEAR_OVER_YEAR = f"""
WITH prices AS ({ZIP_PRICES}),
reported AS (SELECT zip, period AS ds, avg(median_listing_price_yy) AS reported_yy
             FROM ({ZIP_PANEL}) GROUP BY ALL),
earlier AS (SELECT zip, CAST(ds + INTERVAL 1 YEAR AS DATE) AS ds, y AS prev_year FROM prices)
SELECT zip, ds, y, prev_year, (y - prev_year) / nullif(prev_year, 0) AS yoy_pct, reported_yy
FROM prices JOIN reported USING (zip, ds) LEFT JOIN earlier USING (zip, ds)"""

PRICES_BY_CALENDAR_MONTH = f"""
SELECT zip, CAST(year(ds) AS INT) AS year, CAST(month(ds) AS INT) AS month_num,
       strftime(ds, '%b') AS month_label, y
FROM ({ZIP_PRICES})"""

COUNTY_PRICE_HISTORY = f"""
SELECT county_fips, period, scores.county_name,
       avg(panel.median_listing_price) AS median_listing_price
FROM ({COUNTY_PANEL}) panel JOIN ({COUNTY_SCORES}) scores USING (county_fips)
WHERE scores.county_name IS NOT NULL AND period IS NOT NULL
  AND panel.median_listing_price IS NOT NULL
GROUP BY ALL"""
