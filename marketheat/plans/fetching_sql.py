"""DuckDB SQL for the fetch, freshness and daily refresh queries."""

from marketheat.plans import feeds_sql, scores_sql
from marketheat.plans import fragments_sql as sql
from marketheat.plans.economy_sql import MACRO_SERIES, PRICE_INDEX
from marketheat.plans.feeds_sql import HEADER_AUDIT
from marketheat.plans.forecasts_sql import BASELINE_BACKTEST, FORECAST_MARKETS
from marketheat.plans.scores_sql import COUNTY_SCORES, SALE_SCORES, ZIP_ROLLUP
from marketheat.settings import LISTING_WEIGHTS
from marketheat.sources.fetch_state import VALIDATORS

RECORDED_VERSIONS = f"""
SELECT entry.key AS source_name, state_id, {sql.format_each("entry.value ->> '{}' AS {}", VALIDATORS)},
       try_cast(entry.value ->> 'fetched_at' AS TIMESTAMPTZ) AS fetched_at
FROM (SELECT state_id, try_cast(file_text AS JSON) AS state FROM fetch_states
      WHERE json_type(try_cast(file_text AS JSON)) = 'OBJECT'), json_each(state) entry
QUALIFY row_number() OVER (PARTITION BY entry.key ORDER BY state_id DESC, entry.id DESC) = 1"""

_VALIDATOR_CASES = " ".join(
    f"""WHEN probe.{name} IS NOT NULL AND seen.{name} IS NOT NULL
        THEN [CASE WHEN probe.{name} = seen.{name} THEN 'unchanged' ELSE 'changed' END, '{name}']"""
    for name in VALIDATORS
)
CHANGE_CHECK = f"""
SELECT source_name, feed, verdict[1] AS decision, verdict[2] AS reason
FROM (SELECT source_name, feed, CASE
          WHEN NOT probe_ok
              THEN [CASE WHEN has_local THEN 'unchanged' ELSE 'error' END, 'probe_failed']
          WHEN NOT has_local THEN ['changed', 'no_local_copy']
          WHEN coalesce({sql.format_each("seen.{}", VALIDATORS)}) IS NULL AND fetched_at IS NULL
              THEN ['changed', 'no_state']
          {_VALIDATOR_CASES} ELSE ['changed', 'unverifiable'] END AS verdict
      FROM source_probes probe LEFT JOIN ({RECORDED_VERSIONS}) seen USING (source_name))"""


def _manifest_sql(decisions_sql: str) -> str:
    version_template = (
        "CASE WHEN outcome = 'fetched' THEN probe.{} ELSE seen.{} END AS {}"
    )
    return f"""
    SELECT source_name,
           CASE WHEN decision IS NULL THEN 'not_probed' WHEN decision = 'error' THEN 'failed'
                WHEN decision = 'unchanged' THEN 'unchanged' WHEN file_text IS NULL THEN 'failed'
                WHEN NOT is_valid THEN 'rejected' ELSE 'fetched' END AS outcome,
           CASE WHEN outcome = 'rejected' THEN 'missing columns: ' || missing_columns
                WHEN outcome = 'failed' AND decision = 'changed' THEN 'download_failed'
                ELSE decisions.reason END AS reason,
           {sql.format_each(version_template, VALIDATORS)},
           CASE WHEN outcome = 'fetched' THEN probed_at ELSE seen.fetched_at END AS fetched_at,
           CASE WHEN outcome = 'fetched' THEN strlen(file_text) ELSE 0 END AS bytes_fetched
    FROM source_probes probe FULL JOIN ({RECORDED_VERSIONS}) seen USING (source_name)
    LEFT JOIN ({decisions_sql}) decisions USING (source_name)
    LEFT JOIN source_files USING (source_name)
    LEFT JOIN ({HEADER_AUDIT}) USING (source_name)"""


MANIFEST_AFTER_SYNC = f"SELECT * EXCLUDE (reason) FROM ({_manifest_sql(CHANGE_CHECK)})"
MANIFEST_AFTER_FORCED_SYNC = _manifest_sql(
    "SELECT source_name, 'changed' AS decision, 'forced' AS reason FROM source_probes"
)

_OUTCOMES = ("fetched", "unchanged", "rejected", "failed")
FETCH_TOTALS = f"""
SELECT feed, count(*) AS sources, {sql.format_each("count(*) FILTER (outcome = '{}') AS {}", _OUTCOMES)},
       CAST(sum(bytes_fetched) AS BIGINT) AS bytes_fetched
FROM source_probes JOIN ({MANIFEST_AFTER_SYNC}) USING (source_name) GROUP BY feed"""

FRESHNESS = f"""
SELECT source_name, fetched_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-06-20 06:00:00+00') - epoch_us(fetched_at)) / 864e8)
            AS BIGINT) AS age_days,
       CASE age_days WHEN 0 THEN 'today' ELSE age_days || 'd ago' END AS age_label,
       max(fetched_at) OVER () AS newest_fetch,
       (SELECT max({sql.month("month_date_yyyymm")}) FROM zip_listings) AS data_through
FROM ({RECORDED_VERSIONS}) WHERE fetched_at IS NOT NULL"""

INTAKE_TOTALS = f"""
SELECT feed, count(*) FILTER (is_valid) AS accepted, count(*) FILTER (NOT is_valid) AS rejected,
       CAST(coalesce(sum(len(list_filter({sql.split_lines("file_text")}[2:], lambda line: line <> '')))
                     FILTER (is_valid), 0) AS BIGINT) AS records,
       CAST(coalesce(sum(strlen(file_text)) FILTER (is_valid), 0) AS BIGINT) AS bytes_accepted
FROM source_files JOIN ({HEADER_AUDIT}) USING (source_name, feed) GROUP BY feed"""

REJECTED_FILES = f"""
SELECT source_name, feed, missing_columns FROM ({HEADER_AUDIT}) WHERE NOT is_valid"""

DAILY_SUMMARY = f"""
WITH fetched AS MATERIALIZED (
    SELECT feed FROM ({MANIFEST_AFTER_SYNC}) JOIN source_probes USING (source_name)
    WHERE outcome = 'fetched'),
forecast_markets AS MATERIALIZED ({FORECAST_MARKETS}),
stages(stage, runs_daily, size) AS (
    SELECT 'fetch', true, count(*) FROM fetched
    UNION ALL SELECT 'macro', true, count(*) FROM ({MACRO_SERIES})
    UNION ALL SELECT 'hpi', true, count(*) FROM ({PRICE_INDEX})
    UNION ALL SELECT 'markets', false, count(*) FROM ({ZIP_ROLLUP})
    UNION ALL SELECT 'counties', false, count(*) FROM ({COUNTY_SCORES})
    UNION ALL SELECT 'sale_scores', false, count(*) FROM ({SALE_SCORES})
    UNION ALL SELECT 'forecast', false, coalesce(sum(observations + 12), 0) FROM forecast_markets
    UNION ALL SELECT 'backtest', false, count(*)
              FROM ({BASELINE_BACKTEST}) JOIN forecast_markets USING (zip) WHERE model = 'flat'
    UNION ALL SELECT 'report', false, 1)
SELECT stage, status, CASE WHEN status = 'ok' THEN CAST(size AS BIGINT) END AS row_count
FROM (SELECT *, CASE
          WHEN stage = 'macro' AND size = 0 THEN 'failed'
          WHEN runs_daily OR EXISTS (
              FROM fetched WHERE feed IN ('zip_history', 'county_history', 'sale_tracker'))
              THEN 'ok'
          ELSE 'skipped' END AS status
      FROM stages)"""

LANDED_FILE_SCORES = f"""
WITH landed AS MATERIALIZED (
    SELECT source_name, feed, outcome FROM ({MANIFEST_AFTER_SYNC}) JOIN source_probes
    USING (source_name) WHERE outcome IN ('fetched', 'unchanged')),
zips AS MATERIALIZED (FROM ({feeds_sql.ZIP_FILE_PANEL}) SEMI JOIN landed USING (source_name)),
counties AS MATERIALIZED (
    FROM ({feeds_sql.COUNTY_FILE_PANEL}) SEMI JOIN landed USING (source_name)),
sales AS MATERIALIZED (FROM ({feeds_sql.SALE_FILE_PANEL}) SEMI JOIN landed USING (source_name))
FROM (
    SELECT 'zip_history' AS feed, zip AS code, zip_name AS name, data_months AS periods,
           median_listing_price AS price, heat_score, (SELECT max(period) FROM zips) AS data_through
    FROM ({sql.with_heat_score(scores_sql.zip_rollup_sql("FROM zips"), LISTING_WEIGHTS)})
    UNION ALL
    SELECT 'county_history', county_fips, county_name, data_months, median_listing_price,
           heat_score, (SELECT max(period) FROM counties)
    FROM ({scores_sql.county_scores_sql("FROM counties")})
    UNION ALL
    SELECT 'sale_tracker', zip, NULL, data_periods, median_sale_price, heat_score,
           (SELECT max(period) FROM sales)
    FROM ({scores_sql.sale_scores_sql("FROM sales")}))
WHERE EXISTS (FROM landed WHERE outcome = 'fetched'
                            AND feed IN ('zip_history', 'county_history', 'sale_tracker'))"""
