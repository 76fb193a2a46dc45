"""Reference SQL (DuckDB) for the jobs on what changed."""

from spendcast.plans.fit_sql import SERIES_CTE
from spendcast.plans.ingest_sql import CLEAN_ROWS_CTE

REVENUE_CHANGE_DRIVERS_SQL = "WITH " + CLEAN_ROWS_CTE + """
, last AS (SELECT max(date) AS day FROM facts),
periods AS (
    SELECT channel, campaign_id, date > day - 30 AS later, sum(spend) AS s, sum(revenue) AS r
    FROM facts, last WHERE date > day - 60 GROUP BY ALL
),
both_periods AS (
    SELECT channel, campaign_id, coalesce(sum(s) FILTER (NOT later), 0) AS s0, coalesce(sum(s) FILTER (later), 0) AS s1,
           coalesce(sum(r) FILTER (NOT later), 0) AS r0, coalesce(sum(r) FILTER (later), 0) AS r1
    FROM periods GROUP BY ALL
),
rates AS (
    SELECT *, CASE WHEN s0 > 0 THEN r0 / s0 WHEN s1 > 0 THEN r1 / s1 ELSE 0 END AS q0,
           CASE WHEN s1 > 0 THEN r1 / s1 WHEN s0 > 0 THEN r0 / s0 ELSE 0 END AS q1
    FROM both_periods
),
names AS (SELECT channel, campaign_id, arg_min(campaign_name, date) AS campaign_name FROM facts GROUP BY ALL)
SELECT r.channel, r.campaign_id, campaign_name, s0 AS spend_before, s1 AS spend_after, r0 AS revenue_before, r1 AS revenue_after,
       (s1 - s0) * (q0 + q1) / 2 AS spend_effect, (q1 - q0) * (s0 + s1) / 2 AS roas_effect,
       r1 - r0 - (s1 - s0) * (q0 + q1) / 2 - (q1 - q0) * (s0 + s1) / 2 AS other_effect
FROM rates r JOIN names n ON r.channel = n.channel AND r.campaign_id IS NOT DISTINCT FROM n.campaign_id"""

SERIES_BREAKS_SQL = "WITH " + SERIES_CTE + """
, splits AS (
    SELECT *, coalesce(type_key, first_value(ftype) OVER w) AS campaign_type,
           avg(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mean_before,
           avg(revenue) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS mean_after,
           t * var_pop(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           + (n - t) * var_pop(revenue) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS error,
           n * var_pop(revenue) OVER (PARTITION BY level, channel, type_key, campaign_id) AS total
    FROM obs WINDOW w AS (PARTITION BY level, channel, type_key, campaign_id ORDER BY date)
),
possible AS (
    SELECT *, min(error) OVER (PARTITION BY level, channel, type_key, campaign_id) AS least
    FROM splits WHERE t >= 14 AND n - t >= 14 AND total > 0
)
SELECT level, channel, campaign_type, campaign_id, date AS break_date, t AS n_before, n - t AS n_after, mean_before, mean_after,
       1 - error / total AS explained
FROM possible WHERE error < least + 1e-9 * total
QUALIFY row_number() OVER (PARTITION BY level, channel, type_key, campaign_id ORDER BY date) = 1"""

FACT_VERSIONS_SQL = "WITH " + CLEAN_ROWS_CTE + """
, moments AS (SELECT DISTINCT date, channel, campaign_id, loaded_at AS known_from FROM clean_rows),
known AS (
    SELECT m.date, m.channel, m.campaign_id, m.known_from, min({'n': c.campaign_name, 't': c.campaign_type}) AS first,
           sum(spend) AS spend, sum(revenue) AS revenue, sum(clicks) AS clicks, sum(impressions) AS impressions,
           sum(conversions) AS conversions, sum(daily_budget) AS daily_budget
    FROM moments m JOIN clean_rows c ON m.date = c.date AND m.channel = c.channel
         AND m.campaign_id IS NOT DISTINCT FROM c.campaign_id AND c.loaded_at <= m.known_from
    GROUP BY ALL
)
SELECT date, channel, campaign_id, known_from,
       lead(known_from) OVER (PARTITION BY date, channel, campaign_id ORDER BY known_from) AS known_until,
       first.n AS campaign_name, first.t AS campaign_type, spend, revenue, clicks, impressions, conversions, daily_budget
FROM known"""
