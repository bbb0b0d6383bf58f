"""DuckDB SQL for the score history and momentum queries."""

from marketheat.plans import fragments_sql as sql
from marketheat.plans.feeds_sql import RELEASE_PANEL, ZIP_PANEL
from marketheat.plans.trends_sql import ZIP_PRICES
from marketheat.settings import LISTING_WEIGHTS
from marketheat.sources.layouts import LISTING_MEASURES, ZIP_MEASURES

_MEASURES = ", ".join(LISTING_MEASURES)

_RELEASE_ROLLUPS = sql.roll_up(
    f"""SELECT *, max(period) OVER (PARTITION BY published_at) AS data_through
        FROM ({RELEASE_PANEL})
        QUALIFY period >= data_through - INTERVAL 2 MONTH AND zip IS NOT NULL""",
    "published_at, data_through, zip",
    "zip_name",
    LISTING_MEASURES,
)
RELEASE_HISTORY = f"""
SELECT data_through, zip, zip_name, {_MEASURES}, heat_score, published_at AS snapshot_at
FROM ({sql.with_heat_score(_RELEASE_ROLLUPS, LISTING_WEIGHTS, "PARTITION BY published_at")})
QUALIFY published_at = max(published_at) OVER (PARTITION BY data_through)
    AND dense_rank() OVER (ORDER BY data_through DESC) <= 120"""

RETENTION_LAST_THREE_MONTHS = f"""
SELECT data_through, count(*) AS releases, max(published_at) AS snapshot_at,
       row_number() OVER (ORDER BY data_through DESC) <= 3 AS kept,
       CASE WHEN kept THEN arg_max(markets, published_at) ELSE 0 END AS stored_rows
FROM (SELECT data_through, published_at, count(*) AS markets FROM ({_RELEASE_ROLLUPS}) GROUP BY ALL)
GROUP BY data_through"""

HISTORY_WITH_CURRENT = f"""
SELECT data_through, zip, zip_name, heat_score, snapshot_at,
       snapshot_at = max(snapshot_at) OVER () AS is_current
FROM ({RELEASE_HISTORY})"""

_BACKFILLED_ROLLUPS = sql.roll_up(
    f"""WITH panel AS ({ZIP_PANEL}),
        months AS (SELECT DISTINCT period AS data_through FROM panel WHERE period IS NOT NULL
                   ORDER BY 1 DESC LIMIT 120)
        SELECT * FROM panel JOIN months
            ON period BETWEEN data_through - INTERVAL 2 MONTH AND data_through
        WHERE zip IS NOT NULL""",
    "data_through, zip",
    "zip_name",
    LISTING_MEASURES,
)
BACKFILLED_HISTORY = f"""
SELECT data_through, zip, zip_name, {_MEASURES}, heat_score
FROM ({sql.with_heat_score(_BACKFILLED_ROLLUPS, LISTING_WEIGHTS, "PARTITION BY data_through")})"""

_LATEST_TWO_SNAPSHOTS = f"""
SELECT * EXCLUDE (heat_score) FROM ({RELEASE_HISTORY})
QUALIFY dense_rank() OVER (ORDER BY data_through DESC) <= 2"""
LATEST_MOMENTUM = f"""
WITH scored AS MATERIALIZED ({sql.with_heat_score(_LATEST_TWO_SNAPSHOTS, LISTING_WEIGHTS)})
SELECT zip, latest.zip_name, prev.data_through AS prev_date, latest.data_through AS latest_date,
       prev.heat_score AS heat_prev, latest.heat_score AS heat_latest,
       latest.heat_score - prev.heat_score AS delta
FROM scored prev JOIN scored latest USING (zip) WHERE prev.data_through < latest.data_through"""

_STANDARD_SCORE = " + ".join(
    f"""({weight}) * coalesce(({name} - avg({name}) FILTER (is_complete) OVER ())
                              / nullif(stddev_pop({name}) FILTER (is_complete) OVER (), 0), 0)"""
    for name, weight in (
        ("pending_ratio", 1.2),
        ("price_reduced_share", -1),
        ("median_days_on_market_yy", -1),
    )
)
STANDARD_SCORE_MOMENTUM = f"""
WITH scored AS MATERIALIZED (
    SELECT zip, data_through, CASE WHEN is_complete THEN {_STANDARD_SCORE} END AS score
    FROM (SELECT *, pending_ratio + price_reduced_share + median_days_on_market_yy IS NOT NULL
                    AS is_complete
          FROM ({_LATEST_TWO_SNAPSHOTS})))
SELECT zip, prev.score AS score_prev, latest.score AS score_latest,
       latest.score - prev.score AS delta
FROM scored prev JOIN scored latest USING (zip) WHERE prev.data_through < latest.data_through"""

GAINERS_AND_LOSERS = f"""
SELECT direction,
       CAST(row_number() OVER (
           PARTITION BY direction
           ORDER BY round(delta, 6) * CASE direction WHEN 'gainer' THEN -1 ELSE 1 END, zip
       ) AS INT) AS position,
       zip, zip_name, prev_date, latest_date, delta
FROM (SELECT *, unnest(['gainer', 'loser']) AS direction FROM ({LATEST_MOMENTUM}))
WHERE delta IS NOT NULL QUALIFY position <= 10"""

BIGGEST_MOVERS = f"""
SELECT zip, position, zip_name,
       {sql.format_each("round_even({} * 10, 0) / 10 AS {}", ("heat_prev", "heat_latest", "delta"))}
FROM (SELECT *, row_number() OVER (ORDER BY round(delta, 6) DESC, zip) AS position
      FROM ({LATEST_MOMENTUM}) WHERE delta IS NOT NULL
      QUALIFY position <= 15 OR position > count(*) OVER () - 15)"""

_PAIRED_SNAPSHOTS = f"""
WITH snapshots AS MATERIALIZED ({_BACKFILLED_ROLLUPS}),
pairs AS (SELECT data_through AS latest_date,
                 lag(data_through) OVER (ORDER BY data_through) AS prev_date
          FROM snapshots GROUP BY data_through QUALIFY prev_date IS NOT NULL)
SELECT * FROM snapshots
JOIN (SELECT *, unnest([prev_date, latest_date]) AS data_through FROM pairs) USING (data_through)"""
MOMENTUM_BY_MONTH = f"""
WITH scored AS MATERIALIZED (
    {sql.with_heat_score(_PAIRED_SNAPSHOTS, LISTING_WEIGHTS, "PARTITION BY latest_date")})
SELECT latest_date, zip, prev_date, prev.heat_score AS heat_prev, latest.heat_score AS heat_latest,
       latest.heat_score - prev.heat_score AS delta
FROM scored prev JOIN scored latest USING (latest_date, prev_date, zip)
WHERE prev.data_through < latest.data_through"""

MERGED_PANEL = f"""
SELECT zip, period, {sql.format_each("avg({}) FILTER (is_latest) AS {}", ZIP_MEASURES)},
       min(published_at) AS first_published_at, max(published_at) AS published_at
FROM (SELECT *, published_at = max(published_at) OVER (PARTITION BY zip, period) AS is_latest
      FROM ({RELEASE_PANEL}) WHERE zip IS NOT NULL AND period IS NOT NULL)
GROUP BY zip, period"""

GROWTH_BY_HEAT_BAND = f"""
WITH prices AS MATERIALIZED (FROM ({ZIP_PRICES}) WHERE y >= 10000),
growths AS (
    SELECT zip, base.ds AS data_through, later.y / base.y - 1 AS growth
    FROM prices base JOIN prices later USING (zip) WHERE later.ds = base.ds + INTERVAL 1 YEAR),
members AS (
    SELECT *, median(growth) OVER (PARTITION BY data_through) AS overall,
           5 * (row_number() OVER (PARTITION BY data_through
                                   ORDER BY round(heat_score, 6) DESC, zip) - 1)
               // count(*) OVER (PARTITION BY data_through) AS fifth
    FROM ({BACKFILLED_HISTORY}) LEFT JOIN growths USING (zip, data_through)
    WHERE heat_score IS NOT NULL)
SELECT data_through, CAST(fifth AS INT) AS band, count(*) AS markets, avg(heat_score) AS avg_heat,
       count(growth) AS measured, median(growth) AS median_growth,
       median(growth) - any_value(overall) AS excess_growth
FROM members GROUP BY data_through, fifth"""
