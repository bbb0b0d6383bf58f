"""DuckDB SQL for the forecast and backtest queries that do not need the fitted trend model."""

from marketheat.plans import fragments_sql as sql
from marketheat.plans.scores_sql import SCORED_ZIPS
from marketheat.plans.trends_sql import ZIP_PRICES

SEASONAL_TREND_FORECAST = f"""
WITH observed AS (
    SELECT zip, ds, y, date_diff('month', DATE '2000-01-01', ds) AS t,
           count(*) OVER series AS n, max(ds) OVER series AS last_ds,
           n >= 14 AND count(DISTINCT month(ds)) OVER series = 12 AS is_seasonal,
           CASE WHEN is_seasonal THEN month(ds) ELSE 0 END AS season
    FROM ({ZIP_PRICES}) WINDOW series AS (PARTITION BY zip) QUALIFY n >= 12),
means AS (SELECT zip, season, avg(t) AS mean_t, avg(y) AS mean_y FROM observed GROUP BY ALL),
centered AS (
    SELECT *, regr_slope(y - mean_y, t - mean_t) OVER (PARTITION BY zip) AS slope
    FROM observed JOIN means USING (zip, season)),
fits AS (
    SELECT zip, is_seasonal, last_ds, any_value(slope) AS slope,
           1.6448536 * sqrt(sum((y - mean_y - centered.slope * (t - mean_t)) ** 2)
                            / (count(*) - CASE WHEN is_seasonal THEN 13 ELSE 2 END)) AS half_width
    FROM centered GROUP BY zip, is_seasonal, last_ds),
future AS (
    SELECT *, CAST(last_ds + to_months(CAST(ahead AS INT)) AS DATE) AS ds,
           CASE WHEN is_seasonal THEN month(ds) ELSE 0 END AS season
    FROM (SELECT *, unnest(range(1, 13)) AS ahead FROM fits))
SELECT zip, ds, CASE WHEN is_seasonal THEN 'seasonal' ELSE 'trend' END AS model,
       mean_y + slope * (date_diff('month', DATE '2000-01-01', ds) - mean_t) AS yhat,
       yhat - half_width AS yhat_lower, yhat + half_width AS yhat_upper
FROM future JOIN means USING (zip, season)"""

HOLDOUT_SPLIT = f"""
WITH prices AS ({ZIP_PRICES}),
cutoffs AS (SELECT zip, list(ds ORDER BY ds)[-7] AS cutoff FROM prices
            GROUP BY zip HAVING count(*) >= 36)
SELECT zip, ds, y, cutoff, ds > cutoff AS is_held_out FROM prices JOIN cutoffs USING (zip)"""

BASELINE_BACKTEST = f"""
WITH split AS MATERIALIZED ({HOLDOUT_SPLIT}),
ends AS (SELECT zip, list(y ORDER BY ds)[-1] AS last_y, list(y ORDER BY ds)[-2] AS prior_y
         FROM split WHERE NOT is_held_out GROUP BY zip),
tested AS (
    SELECT zip, ds, y AS actual, date_diff('month', cutoff, ds) AS ahead,
           unnest(['flat', 'drift']) AS model
    FROM split WHERE y >= 10000 AND date_diff('month', cutoff, ds) BETWEEN 1 AND 6)
SELECT model, zip, ds, actual,
       last_y + CASE model WHEN 'drift' THEN ahead * (last_y - prior_y) ELSE 0 END AS yhat,
       abs(actual - yhat) / actual AS abs_pct_error
FROM tested JOIN ends USING (zip)"""

CALIBRATED_BASELINE_BACKTEST = f"""
WITH training AS MATERIALIZED (
    SELECT zip, ds, y, y - lag(y) OVER in_time AS step, row_number() OVER in_time AS place,
           count(*) OVER (PARTITION BY zip) AS n
    FROM ({HOLDOUT_SPLIT}) WHERE NOT is_held_out WINDOW in_time AS (PARTITION BY zip ORDER BY ds)),
origins AS (
    SELECT *, unnest(['flat', 'drift']) AS model FROM training
    WHERE list_contains(list_transform(range(32), lambda k: 2 + k * (n - 3) // 31), place)),
errors AS (
    SELECT model, zip, date_diff('month', origins.ds, later.ds) AS ahead,
           abs(later.y - origins.y - if(model = 'drift', ahead * origins.step, 0)) AS miss
    FROM origins JOIN training later USING (zip) WHERE ahead BETWEEN 1 AND 12),
ranked AS (
    SELECT model, zip, ahead, list_sort(list(miss)) AS misses, 0.9e0 * (count(*) + 1) AS rank
    FROM errors GROUP BY model, zip, ahead HAVING rank <= count(*)),
measured AS (
    SELECT model, zip, ahead, misses[CAST(floor(rank) AS INT)] AS below,
           (below + rank % 1 * (misses[CAST(ceil(rank) AS INT)] - below)) / sqrt(ahead) AS pace
    FROM ranked),
walks AS (SELECT zip, 1.6448536269514722 * sqrt(avg(step ** 2)) AS walk FROM training GROUP BY zip),
widths AS (
    SELECT model, zip, ahead, sqrt(ahead) * coalesce(last_value(pace IGNORE NULLS) OVER (
               PARTITION BY model, zip ORDER BY ahead), walk) AS width
    FROM (SELECT *, unnest(['flat', 'drift']) AS model FROM walks, range(1, 13) months(ahead))
    LEFT JOIN measured USING (model, zip, ahead)),
paths AS (SELECT model, zip, list(width ORDER BY ahead) AS path FROM widths GROUP BY model, zip),
tested AS (
    SELECT *, CAST(date_diff('month', cutoff, ds) AS INT) AS months_ahead
    FROM ({BASELINE_BACKTEST}) JOIN ({HOLDOUT_SPLIT}) USING (zip, ds)),
pooled AS (
    SELECT *, list_max(list_transform(generate_series(1, months_ahead), lambda low: list_min(
                  list_transform(range(months_ahead, 13), lambda high: list_avg(path[low:high])))))
              AS half_width
    FROM tested JOIN paths USING (model, zip))
SELECT model, zip, ds, months_ahead, actual, yhat, yhat - half_width AS yhat_lower,
       yhat + half_width AS yhat_upper, abs_pct_error
FROM pooled"""

_SERIES_LENGTHS = (
    f"SELECT zip, count(*) AS observations FROM ({ZIP_PRICES}) GROUP BY zip"
)

UNTESTABLE_MARKETS = f"""
SELECT zip, coalesce(lengths.observations, 0) AS observations,
       CASE WHEN coalesce(lengths.observations, 0) < 36 THEN 'short_history'
            WHEN zip IN (SELECT zip FROM ({HOLDOUT_SPLIT})
                         WHERE date_diff('month', cutoff, ds) BETWEEN 1 AND 6)
                THEN 'implausible_prices'
            ELSE 'no_month_matched' END AS reason
FROM ({SCORED_ZIPS}) LEFT JOIN ({_SERIES_LENGTHS}) lengths USING (zip)
WHERE heat_score IS NOT NULL AND zip NOT IN (SELECT zip FROM ({BASELINE_BACKTEST}))"""

FORECAST_MARKETS = f"""
SELECT zip, position, observations
FROM ({sql.top_n_by_heat(SCORED_ZIPS, 30)}) JOIN ({_SERIES_LENGTHS}) USING (zip)
WHERE observations >= 12"""
