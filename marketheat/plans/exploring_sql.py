"""DuckDB SQL for the queries over stored results."""

from marketheat.plans import fragments_sql as sql
from marketheat.plans.scores_sql import SCORED_ZIPS
from marketheat.plans.trends_sql import YEAR_OVER_YEAR

SEASONAL_PATTERNS = f"""
WITH observed AS (
    SELECT zip, metric, period, avg(figure) AS y
    FROM (UNPIVOT (SELECT {sql.pad_zip("postal_code")} AS zip,
                          {sql.month("month_date_yyyymm")} AS period,
                          * EXCLUDE (postal_code, zip_name, month_date_yyyymm)
                   FROM zip_listings)
          ON COLUMNS(* EXCLUDE (zip, period)) INTO NAME metric VALUE figure)
    WHERE zip IS NOT NULL AND period IS NOT NULL AND isfinite(figure) GROUP BY ALL)
SELECT zip, metric, CAST(month(period) AS INT) AS month_num, count(*) AS years, min(y) AS low,
       median(y) AS typical, max(y) AS high, median(effect) AS seasonal_effect
FROM (SELECT *, CASE WHEN count(*) OVER same_year = 12 THEN y - avg(y) OVER same_year END AS effect
      FROM observed WINDOW same_year AS (PARTITION BY zip, metric, year(period)))
GROUP BY ALL"""

HOTTEST_MARKET_HISTORY = f"""
FROM ({YEAR_OVER_YEAR}) WHERE zip IN (SELECT zip FROM ({sql.top_n_by_heat(SCORED_ZIPS, 1)}))"""
