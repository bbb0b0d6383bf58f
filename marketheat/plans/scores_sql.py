"""DuckDB SQL for the heat score queries."""

from marketheat.plans import fragments_sql as sql
from marketheat.plans.feeds_sql import COUNTY_PANEL, SALE_PANEL, ZIP_PANEL
from marketheat.settings import LISTING_WEIGHTS, SALE_WEIGHTS
from marketheat.sources.layouts import LISTING_MEASURES, SALE_MEASURES, ZIP_MEASURES


def _last_three_months(panel: str, key: str) -> str:
    return f"""SELECT * FROM ({panel})
               QUALIFY period >= max(period) OVER () - INTERVAL 2 MONTH AND {key} IS NOT NULL"""


def zip_rollup_sql(panel: str) -> str:
    return sql.roll_up(
        _last_three_months(panel, "zip"), "zip", "zip_name", ZIP_MEASURES
    )


def county_scores_sql(panel: str) -> str:
    recent = _last_three_months(panel, "county_fips")
    counties = sql.roll_up(recent, "county_fips", "county_name", LISTING_MEASURES)
    return sql.with_heat_score(counties, LISTING_WEIGHTS)


def sale_scores_sql(panel: str) -> str:
    markets = f"""SELECT zip, {sql.format_each("avg({}) AS {}", SALE_MEASURES)},
                         count(DISTINCT period) AS data_periods
                  FROM ({_last_three_months(panel, "zip")}) GROUP BY zip"""
    return sql.with_heat_score(markets, SALE_WEIGHTS)


ZIP_ROLLUP = zip_rollup_sql(ZIP_PANEL)
SCORED_ZIPS = sql.with_heat_score(ZIP_ROLLUP, LISTING_WEIGHTS)
ZIP_HEAT_SCORES = f"SELECT zip, zip_name, heat_score FROM ({SCORED_ZIPS})"
COUNTY_SCORES = county_scores_sql(COUNTY_PANEL)
SALE_SCORES = sale_scores_sql(SALE_PANEL)

_UNPIVOTED_FEATURES = " UNION ALL ".join(
    f"""SELECT zip, '{name}' AS feature, CAST({weight} AS DOUBLE) AS weight, {name} AS value
        FROM markets"""
    for name, weight in LISTING_WEIGHTS.items()
)
FEATURE_SCALING = f"""
WITH markets AS ({ZIP_ROLLUP}),
features AS (
    SELECT *, bool_and(value IS NOT NULL) OVER (PARTITION BY zip) AS is_complete
    FROM ({_UNPIVOTED_FEATURES})),
bounded AS (
    SELECT *, quantile_cont(value, 0.01) FILTER (is_complete) OVER (PARTITION BY feature) AS lo,
              quantile_cont(value, 0.99) FILTER (is_complete) OVER (PARTITION BY feature) AS hi
    FROM features)
SELECT zip, feature, is_complete, value, lo, hi,
       CASE WHEN is_complete THEN least(greatest(value, lo), hi) END AS clipped,
       CASE WHEN is_complete THEN coalesce((clipped - lo) / nullif(hi - lo, 0), 0) END AS scaled,
       weight * scaled AS contribution
FROM bounded"""

_LOOKBACK_ROLLUPS = f"""
SELECT lookback, zip, count(DISTINCT period) AS data_months,
       {sql.format_each("avg({}) AS {}", LISTING_WEIGHTS)}
FROM (SELECT *, unnest([1, 3, 6, 12]) AS lookback
      FROM (SELECT *, date_diff('month', period, max(period) OVER ()) AS age FROM ({ZIP_PANEL})))
WHERE age < lookback AND zip IS NOT NULL
GROUP BY lookback, zip HAVING data_months >= lookback - 1"""
SCORES_BY_LOOKBACK = f"""
SELECT lookback, zip, data_months, heat_score,
       CASE WHEN heat_score IS NOT NULL THEN row_number() OVER (
           PARTITION BY lookback ORDER BY round(heat_score, 6) DESC NULLS LAST, zip) END AS position
FROM ({sql.with_heat_score(_LOOKBACK_ROLLUPS, LISTING_WEIGHTS, "PARTITION BY lookback")})"""

TOP_MARKETS = f"""
SELECT zip, position, zip_name, zip || '  ' || coalesce(zip_name, '') AS label, heat_score,
       median_listing_price, median_listing_price_yy, pending_ratio, median_days_on_market
FROM ({sql.top_n_by_heat(SCORED_ZIPS, 25)})"""

_WITH_STATE = f"SELECT *, {sql.extract_state('zip_name')} AS state FROM ({SCORED_ZIPS})"
_FILTERED_BY_STATE = f"SELECT * FROM ({_WITH_STATE}) WHERE state IN ('bo', 'el')"
TOP_MARKETS_IN_STATES = f"""
SELECT zip, position, zip_name, state, heat_score FROM ({sql.top_n_by_heat(_FILTERED_BY_STATE, 25)})"""

TOP_COUNTIES = f"""
SELECT county_fips, position, coalesce(county_name, county_fips) AS label, heat_score,
       median_listing_price, median_listing_price_yy, median_days_on_market
FROM ({sql.top_n_by_heat(COUNTY_SCORES, 25, "county_fips")})"""

_SCORE_TABLE_COLUMNS = """heat_score, median_listing_price, median_listing_price_yy, median_days_on_market,
              pending_ratio, price_reduced_share"""
COUNTY_SCORES_TABLE = f"""
SELECT county_fips, position, county_name, {_SCORE_TABLE_COLUMNS}
FROM ({sql.top_n_by_heat(COUNTY_SCORES, 500, "county_fips")})"""

ZIP_SCORES_TABLE = f"""
SELECT zip, position, zip_name, {_SCORE_TABLE_COLUMNS} FROM ({sql.top_n_by_heat(SCORED_ZIPS, 500)})"""

STATE_HEAT = f"""
SELECT state, count(*) AS markets, avg(heat_score) AS avg_heat,
       row_number() OVER (ORDER BY round(avg(heat_score), 6) DESC, state) = 1 AS is_hottest
FROM ({_WITH_STATE}) WHERE state IS NOT NULL AND heat_score IS NOT NULL GROUP BY state"""

_PRICE = "median_listing_price"
_CHANGE = "100 * median_listing_price_yy"
_FORMATTED_COLUMNS = f"""
    coalesce(zip_name, '—') AS market,
    {sql.format_magnitude("heat_score", 1)} AS heat,
    coalesce({sql.sign_prefix(_PRICE, "$", "$-")} || {sql.format_magnitude(_PRICE, 0)}, '—') AS price,
    coalesce({sql.sign_prefix(_CHANGE, "+")} || {sql.format_magnitude(_CHANGE, 1, grouped=False)} || '%', '—')
        AS price_yoy"""
MARKET_TABLE = f"""
SELECT zip, position, {_FORMATTED_COLUMNS}, median_days_on_market AS days_on_market
FROM ({sql.top_n_by_heat(SCORED_ZIPS, 300)})"""

MARKET_SEARCH = f"""
SELECT term, zip, market, price
FROM (SELECT zip, {_FORMATTED_COLUMNS}, unnest(['PEÑÉ', 'Lake', ', EL', '$4']) AS term
      FROM ({SCORED_ZIPS}) WHERE heat_score IS NOT NULL)
WHERE list_bool_or(list_transform(
    [zip, market, heat, price, price_yoy], lambda cell: contains(lower(cell), lower(term))))"""
