"""DuckDB SQL equivalents of the macro series and house price index queries."""

from marketheat.plans import fragments_sql as sql
from marketheat.plans.feeds_sql import ZIP_PANEL

MACRO_SERIES = f"""
SELECT * FROM (
    SELECT series_id, {sql.day("trim(string_split(line, ',')[1], ' ')")} AS date,
           {sql.number("string_split(line, ',')[-1]")} AS value,
           coalesce(label, series_id) AS label, coalesce(freq, '') AS freq,
           coalesce(units, '') AS units
    FROM (SELECT series_id, unnest({sql.split_lines("file_text")}[2:]) AS line FROM macro_files)
    JOIN macro_catalog USING (series_id))
WHERE date IS NOT NULL"""

_OBSERVATIONS = f"""
SELECT series_id, label, freq, units, date, avg(value) AS value
FROM ({MACRO_SERIES}) series WHERE series.value IS NOT NULL GROUP BY ALL"""

_WITH_YEAR_AGO = f"""
WITH observations AS MATERIALIZED ({_OBSERVATIONS})
SELECT later.*, earlier.date AS year_ago_date, earlier.value AS year_ago_value,
       later.value - earlier.value AS change_1y
FROM observations later ASOF LEFT JOIN observations earlier
    ON later.series_id = earlier.series_id
   AND CAST(later.date - INTERVAL 1 YEAR AS DATE) >= earlier.date"""

YEAR_AGO_VALUES = f"SELECT * EXCLUDE (label, freq, units) FROM ({_WITH_YEAR_AGO})"

LATEST_OBSERVATIONS = f"""
SELECT series_id, label, freq, units, date, value,
       value - lag(value) OVER (PARTITION BY series_id ORDER BY date) AS change, change_1y
FROM ({_WITH_YEAR_AGO}) QUALIFY date = max(date) OVER (PARTITION BY series_id)"""

HEADLINE_OBSERVATIONS = f"""
SELECT series_id,
       list_position(['MORTGAGE30US', 'DGS10', 'FEDFUNDS', 'UNRATE', 'HOUST', 'CSUSHPINSA'],
                     series_id) AS position,
       label, date,
       CASE units
           WHEN 'percent' THEN {sql.sign_prefix("value", "")} || {sql.format_magnitude("value", 2, False)} || '%'
           WHEN 'usd' THEN {sql.sign_prefix("value", "$", "$-")} || {sql.format_magnitude("value", 0)}
           WHEN 'index' THEN {sql.sign_prefix("value", "")} || {sql.format_magnitude("value", 1)}
           ELSE {sql.sign_prefix("value", "")} || {sql.format_magnitude("value", 0)} END AS value_text,
       coalesce(CASE units
           WHEN 'percent'
               THEN {sql.sign_prefix("change_1y", "+")} || {sql.format_magnitude("change_1y", 2, False)} || 'pp'
           WHEN 'usd' THEN {sql.sign_prefix("change_1y", "+$", "$-")} || {sql.format_magnitude("change_1y", 0)}
           ELSE {sql.sign_prefix("change_1y", "+")} || {sql.format_magnitude("change_1y", 1)}
           END || ' vs 1y ago', '') AS change_text
FROM ({LATEST_OBSERVATIONS}) WHERE position IS NOT NULL"""

SERIES_COVERAGE = f"""
SELECT series_id,
       CASE WHEN any_value(file_text IS NULL) THEN 'failed'
            WHEN count(date) = 0 THEN 'empty' ELSE 'ok' END AS status,
       count(date) AS row_count, count(value) AS value_count,
       max(date) FILTER (value IS NOT NULL) AS last_value_date
FROM macro_catalog LEFT JOIN macro_files USING (series_id)
LEFT JOIN ({MACRO_SERIES}) USING (series_id)
GROUP BY series_id"""

RATE_SENSITIVITY = f"""
WITH demand AS (
    SELECT zip, period, avg(pending_ratio) AS ratio FROM ({ZIP_PANEL})
    WHERE zip IS NOT NULL AND period IS NOT NULL AND pending_ratio IS NOT NULL GROUP BY ALL),
rates AS (SELECT date, value AS rate FROM ({_OBSERVATIONS}) WHERE series_id = 'MORTGAGE30US')
SELECT zip, count(*) AS months,
       CASE WHEN stddev_pop(rate) < 1e-12 THEN NULL WHEN stddev_pop(ratio) < 1e-12 THEN 0
            ELSE regr_slope(ratio, rate) END AS slope,
       CASE WHEN least(stddev_pop(rate), stddev_pop(ratio)) >= 1e-12 THEN corr(ratio, rate) END
           AS correlation
FROM demand ASOF JOIN rates ON period >= date GROUP BY zip HAVING count(*) >= 12"""


def _price_index_sql(level: str, place_id: str, year_pos: int, yoy_pct: str) -> str:
    """Build the SQL that parses the price index CSV lines for ``level``.

    ``year_pos`` is the 1-based position of the year field; the quarter and index value follow it.
    """
    return f"""
    SELECT '{level}' AS level, cells[1] AS place, {place_id} AS place_id,
           CAST(cells[{year_pos}] AS BIGINT) AS year, CAST(cells[{year_pos + 1}] AS BIGINT) AS quarter,
           make_date(year, 3 * quarter - 2, 1) AS period,
           {sql.number(f"cells[{year_pos + 2}]")} AS hpi, {yoy_pct} AS yoy_pct
    FROM (WITH kept AS MATERIALIZED (
              SELECT {sql.split_fields("csv_line", ",")} AS cells FROM hpi_{level}_lines
              WHERE regexp_full_match(cells[{year_pos}], '[0-9]{{4}}') AND cells[{year_pos}] <> '0000'
                AND regexp_full_match(cells[{year_pos + 1}], '[1-4]'))
          FROM kept)"""


STATE_INDEX = _price_index_sql("state", "cells[1]", 2, "CAST(NULL AS DOUBLE)")
METRO_INDEX = _price_index_sql(
    "metro", "cells[2]", 3, sql.number("translate(cells[6], '()', '')")
)
PRICE_INDEX = f"{STATE_INDEX} UNION ALL {METRO_INDEX}"

INDEX_COVERAGE = f"""
SELECT level, count(*) AS row_count, count(DISTINCT place_id) AS places, max(period) AS last_period,
       max(period) FILTER (yoy_pct IS NOT NULL) AS last_change_period
FROM ({PRICE_INDEX}) GROUP BY level"""

FASTEST_METROS = f"""
SELECT CAST(row_number() OVER (ORDER BY yoy_pct DESC, place_id NULLS LAST, place NULLS LAST,
                                        hpi NULLS LAST) AS INT) AS position,
       place_id, place, period, 'Q' || quarter || ' ' || strftime(period, '%Y') AS quarter_label,
       hpi, yoy_pct
FROM (SELECT * FROM ({METRO_INDEX}) WHERE yoy_pct IS NOT NULL QUALIFY period = max(period) OVER ())
QUALIFY position <= 15"""
