"""DuckDB SQL equivalents of the provider, state and census comparison queries."""

from marketheat.plans import fragments_sql as sql
from marketheat.plans.economy_sql import STATE_INDEX
from marketheat.plans.scores_sql import SALE_SCORES, SCORED_ZIPS, ZIP_ROLLUP
from marketheat.sources.census import VARIABLES

PROVIDER_SCORES = f"""
SELECT zip, zip_name, listings.heat_score AS listing_score, sales.heat_score AS sale_score,
       sale_score - listing_score AS score_diff
FROM ({SCORED_ZIPS}) listings JOIN ({SALE_SCORES}) sales USING (zip)
WHERE listings.heat_score IS NOT NULL AND sales.heat_score IS NOT NULL"""

PROVIDER_CORRELATION = f"""
SELECT count(*) AS markets, {sql.finite("corr(listing_score, sale_score)")} AS correlation
FROM ({PROVIDER_SCORES})"""

PROVIDER_DISAGREEMENT = f"""
SELECT zip,
       CAST(row_number() OVER (ORDER BY round(abs(score_diff), 6) DESC, zip) AS INT) AS position,
       zip_name, listing_score, sale_score, score_diff
FROM ({PROVIDER_SCORES}) QUALIFY position <= 25"""

PRICE_SIGNALS_BY_STATE = f"""
WITH states AS (
    SELECT upper({sql.extract_state("zip_name")}) AS state, count(*) AS markets,
           median(median_listing_price_yy) AS listing_yoy, median(median_sale_price_yoy) AS sale_yoy
    FROM ({ZIP_ROLLUP}) LEFT JOIN ({SALE_SCORES}) USING (zip) GROUP BY 1 HAVING state IS NOT NULL),
quarters AS MATERIALIZED (
    SELECT upper(place) AS state, period, avg(hpi) AS level FROM ({STATE_INDEX})
    WHERE hpi IS NOT NULL GROUP BY 1, 2),
latest AS (SELECT * FROM quarters QUALIFY period = max(period) OVER (PARTITION BY state))
SELECT states.*, latest.period AS hpi_period, latest.level / nullif(earlier.level, 0) - 1 AS hpi_yoy
FROM states LEFT JOIN latest USING (state)
LEFT JOIN quarters earlier
    ON earlier.state = states.state AND earlier.period = latest.period - INTERVAL 1 YEAR"""

_CENSUS_COLUMNS_SQL = ", ".join(
    f"{sql.number(f'''record[list_position(names, '{code}')]''')} AS {name}"
    for code, name in VARIABLES.items()
)
CENSUS_RECORDS = f"""
WITH payloads AS MATERIALIZED (
    SELECT batch_id, try_cast(try_cast(payload AS JSON) AS VARCHAR[][]) AS cells
    FROM acs_payloads),
figures AS (
    SELECT batch_id, record[list_position(names, 'zip code tabulation area')] AS zip, {_CENSUS_COLUMNS_SQL}
    FROM (SELECT batch_id, cells[1] AS names, unnest(cells[2:]) AS record FROM payloads)),
cleaned AS (
    SELECT batch_id, zip,
           {sql.format_each("CASE WHEN {} >= -1000000 THEN {} END AS {}", VARIABLES.values())}
    FROM figures)
SELECT *, owner_occupied_units / nullif(occupied_housing_units, 0) AS homeownership_rate
FROM cleaned"""

MARKET_CENSUS_RECORDS = f"""
SELECT * EXCLUDE (batch_id) FROM ({CENSUS_RECORDS}) WHERE zip IN (SELECT zip FROM ({ZIP_ROLLUP}))"""

_DEMOGRAPHIC_COLUMNS = (
    "population",
    "median_household_income",
    "rent_burden_pct",
    "homeownership_rate",
)
MARKET_DEMOGRAPHICS = f"""
SELECT zip, heat_score, median_listing_price, {", ".join(_DEMOGRAPHIC_COLUMNS)},
       CASE WHEN median_household_income > 0
            THEN median_listing_price / median_household_income END AS price_to_income
FROM ({SCORED_ZIPS}) LEFT JOIN (
    SELECT zip, {sql.format_each("avg({}) AS {}", _DEMOGRAPHIC_COLUMNS)}
    FROM (SELECT * FROM ({CENSUS_RECORDS}) QUALIFY batch_id = max(batch_id) OVER (PARTITION BY zip))
    GROUP BY zip) USING (zip)"""
