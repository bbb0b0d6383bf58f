"""DuckDB SQL for the report's headline metrics and the filter choice lists."""

from marketheat.plans import fragments_sql as sql
from marketheat.plans.feeds_sql import ZIP_PANEL
from marketheat.plans.fetching_sql import RECORDED_VERSIONS
from marketheat.plans.forecasts_sql import FORECAST_MARKETS
from marketheat.plans.scores_sql import (
    COUNTY_SCORES,
    SCORED_ZIPS,
    STATE_HEAT,
    ZIP_ROLLUP,
)

REPORT_HEADLINE = f"""
SELECT count(heat_score) AS zips_scored, avg(heat_score) AS avg_heat,
       (SELECT state FROM ({STATE_HEAT}) WHERE is_hottest) AS hottest_state,
       (SELECT count(*) FROM ({FORECAST_MARKETS})) AS markets_forecast,
       (SELECT max(period) FROM ({ZIP_PANEL})) AS data_through,
       (SELECT max(fetched_at) FROM ({RECORDED_VERSIONS})) AS last_fetched_at
FROM ({SCORED_ZIPS})"""

CHOICE_LISTS = f"""
SELECT *, row_number() OVER (PARTITION BY domain ORDER BY name, code) AS position
FROM (SELECT 'zip' AS domain, zip AS code, CAST(NULL AS VARCHAR) AS name FROM ({ZIP_PANEL})
      UNION SELECT 'state', {sql.extract_state("zip_name")}, NULL FROM ({ZIP_ROLLUP})
      UNION SELECT 'forecast_zip', zip, NULL FROM ({FORECAST_MARKETS})
      UNION SELECT 'county', county_fips, county_name FROM ({COUNTY_SCORES})
            WHERE county_name IS NOT NULL)
WHERE code IS NOT NULL"""
