"""DuckDB SQL for the queries that load and profile the housing feeds."""

from collections.abc import Callable

from marketheat.plans import fragments_sql as sql
from marketheat.sources import layouts
from marketheat.sources.layouts import LISTING_MEASURES, SALE_MEASURES, ZIP_MEASURES


def _zip_columns(parse_measure: Callable[[str], str]) -> str:
    return f"""{sql.pad_zip("postal_code")} AS zip, nullif(zip_name, '') AS zip_name,
        {sql.month("month_date_yyyymm")} AS period,
        {sql.format_each(parse_measure("{}") + " AS {}", ZIP_MEASURES)}"""


def _county_columns(parse_measure: Callable[[str], str]) -> str:
    return f"""nullif(county_fips, '') AS county_fips, nullif(county_name, '') AS county_name,
        {sql.month("month_date_yyyymm")} AS period,
        {sql.format_each(parse_measure("{}") + " AS {}", LISTING_MEASURES)}"""


def _sale_panel(
    relation: str, parse_measure: Callable[[str], str], leading_columns: str = ""
) -> str:
    return f"""
    SELECT * FROM (
        SELECT {leading_columns} {sql.extract_zip("region")} AS zip, {sql.day("period_end")} AS period,
               {sql.format_each(parse_measure("{}") + " AS {}", SALE_MEASURES)}
        FROM {relation} WHERE region_type = 'zip code' AND property_type = 'All Residential')
    WHERE zip IS NOT NULL AND period IS NOT NULL"""


ZIP_PANEL = f"SELECT {_zip_columns(sql.finite)} FROM zip_listings"
RELEASE_PANEL = f"SELECT published_at, {_zip_columns(sql.finite)} FROM listing_releases"
COUNTY_PANEL = f"SELECT {_county_columns(sql.finite)} FROM county_listings"
SALE_PANEL = _sale_panel("sale_tracker", sql.finite)


def _header_fields_sql(layout: layouts.FeedLayout) -> str:
    return sql.split_fields(sql.split_lines("file_text") + "[1]", layout.separator)


_MISSING_COLUMNS_BY_FEED = " ".join(
    f"""WHEN '{layout.name}' THEN list_filter(
        {list(layout.required)}, lambda wanted: NOT list_contains({_header_fields_sql(layout)}, wanted))"""
    for layout in layouts.LAYOUTS
)
HEADER_AUDIT = f"""
SELECT source_name, feed, len(missing) = 0 AS is_valid,
       coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns
FROM (SELECT *, CASE feed {_MISSING_COLUMNS_BY_FEED} ELSE [] END AS missing FROM source_files)"""


def _file_records_sql(layout: layouts.FeedLayout) -> str:
    return f"""(
    SELECT source_name, {sql.format_each("cells[list_position(names, '{}')] AS {}", layout.required)}
    FROM (SELECT source_name, names, {sql.split_fields("line", layout.separator)} AS cells
          FROM (SELECT source_name, {_header_fields_sql(layout)} AS names,
                       unnest({sql.split_lines("file_text")}[2:]) AS line
                FROM source_files JOIN ({HEADER_AUDIT}) USING (source_name, feed)
                WHERE feed = '{layout.name}' AND is_valid)
          WHERE line <> ''))"""


ZIP_FILE_PANEL = f"""
SELECT source_name, {_zip_columns(sql.number)} FROM {_file_records_sql(layouts.ZIP_HISTORY)}"""

COUNTY_FILE_PANEL = f"""
SELECT source_name, {_county_columns(sql.number)} FROM {_file_records_sql(layouts.COUNTY_HISTORY)}"""

SALE_FILE_PANEL = _sale_panel(
    _file_records_sql(layouts.SALE_TRACKER), sql.number, "source_name,"
)

PANEL_PROFILE = " UNION ALL ".join(
    f"""SELECT '{panel_name}' AS panel, count(*) AS row_count, count(DISTINCT {market_key}) AS markets,
               min(period) AS first_period, max(period) AS last_period FROM ({panel_sql})"""
    for panel_name, market_key, panel_sql in (
        ("zip", "zip", ZIP_PANEL),
        ("county", "county_name", COUNTY_PANEL),
        ("sale", "zip", SALE_PANEL),
    )
)

METRICS_WITH_DATA = """
SELECT metric, count(*) AS value_count
FROM (UNPIVOT (SELECT * EXCLUDE (postal_code, zip_name, month_date_yyyymm) FROM zip_listings)
      ON COLUMNS(*) INTO NAME metric VALUE figure)
WHERE isfinite(figure) GROUP BY metric"""


def _market_quality_sql(panel_name: str, panel_sql: str, market_key: str) -> str:
    return f"""
    WITH versions AS (
        SELECT coalesce({market_key}, '') AS code, period, copies,
               CASE WHEN NOT regexp_full_match(code, '[0-9]+') THEN 'bad_code'
                    WHEN period IS NULL THEN 'bad_month'
                    WHEN median_listing_price < 10000 THEN 'placeholder' END AS fault
        FROM (SELECT *, count(*) AS copies FROM ({panel_sql}) GROUP BY ALL)),
    judged AS (
        SELECT code, period, coalesce(fault, CASE WHEN copy > 0 THEN 'duplicate'
                                                  WHEN rivals > 1 THEN 'conflict'
                                                  ELSE 'accepted' END) AS verdict
        FROM (SELECT *, unnest(range(copies)) AS copy
              FROM (SELECT *, count(*) OVER (PARTITION BY code, period, fault) AS rivals
                    FROM versions)))
    SELECT '{panel_name}' AS panel, code, count(*) AS row_count,
           {sql.format_each("count(*) FILTER (verdict = '{}') AS {}", _VALIDATION_STATUSES)},
           min(period) FILTER (verdict = 'accepted') AS first_period,
           max(period) FILTER (verdict = 'accepted') AS last_period,
           date_diff('month', first_period, last_period) + 1 - accepted AS missing_months
    FROM judged GROUP BY code"""


_VALIDATION_STATUSES = (
    "bad_code",
    "bad_month",
    "placeholder",
    "duplicate",
    "conflict",
    "accepted",
)
QUALITY_BY_MARKET = f"""
({_market_quality_sql("zip", ZIP_PANEL, "zip")}) UNION ALL ({_market_quality_sql("county", COUNTY_PANEL, "county_fips")})"""

REVISION_LOG = f"""
WITH figures AS MATERIALIZED (
    FROM (SELECT published_at, zip, period, {sql.format_each("avg({}) AS {}", ZIP_MEASURES)}
          FROM ({RELEASE_PANEL}) WHERE zip IS NOT NULL AND period IS NOT NULL GROUP BY ALL)
    UNPIVOT INCLUDE NULLS (figure FOR measure IN ({", ".join(ZIP_MEASURES)}))),
editions AS (
    SELECT period, published_at,
           lag(published_at) OVER (PARTITION BY period ORDER BY published_at) AS prev_published_at
    FROM figures GROUP BY period, published_at QUALIFY prev_published_at IS NOT NULL),
earlier AS (
    SELECT *, true AS has_old
    FROM (SELECT * RENAME (published_at AS prev_published_at, figure AS old_value) FROM figures)
    JOIN editions USING (period, prev_published_at)),
later AS (
    SELECT * RENAME (figure AS new_value), true AS has_new
    FROM figures JOIN editions USING (period, published_at))
SELECT published_at, zip, period, measure, prev_published_at,
       CASE WHEN has_old IS NULL THEN 'added' WHEN has_new IS NULL THEN 'dropped' ELSE 'revised'
       END AS change,
       old_value, new_value, new_value - old_value AS delta
FROM earlier FULL JOIN later USING (published_at, prev_published_at, zip, period, measure)
WHERE (old_value IS NULL) <> (new_value IS NULL) OR abs(delta) > 1e-9 * greatest(1, abs(old_value))
"""

REVISIONS_BY_RELEASE = f"""
SELECT published_at, measure,
       {sql.format_each("count(*) FILTER (change = '{}') AS {}", ("added", "dropped", "revised"))},
       avg(delta) AS mean_delta, avg(abs(delta)) AS mean_abs_delta
FROM ({REVISION_LOG}) GROUP BY published_at, measure"""
