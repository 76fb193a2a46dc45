"""Reference SQL (DuckDB dialect) for the per-series model and the
deterministic parts of the forecast, built on the ingest reference SQL.

A series is (level, channel, type key, campaign id) with null parts
compared as equal; t numbers a series' days from 0 in date order.
"""

from spendcast.plans.ingest_sql import CLEAN_ROWS_CTE

SERIES_CTE = CLEAN_ROWS_CTE + r"""
, series AS (
    SELECT 'channel' AS level, channel, CAST(NULL AS VARCHAR) AS type_key, CAST(NULL AS VARCHAR) AS campaign_id,
           date, sum(revenue) AS revenue, sum(spend) AS spend,
           CAST(NULL AS VARCHAR) AS name, CAST(NULL AS VARCHAR) AS ftype
    FROM facts GROUP BY channel, date
    UNION ALL
    SELECT 'campaign_type', channel, campaign_type, NULL, date, sum(revenue), sum(spend), NULL, NULL
    FROM facts GROUP BY channel, campaign_type, date
    UNION ALL
    SELECT 'campaign', channel, NULL, campaign_id, date, revenue, spend, campaign_name, campaign_type FROM facts
),
obs AS (
    SELECT *, row_number() OVER w - 1 AS t, count(*) OVER (PARTITION BY level, channel, type_key, campaign_id) AS n,
           isodow(date) - 1 AS dow
    FROM series WINDOW w AS (PARTITION BY level, channel, type_key, campaign_id ORDER BY date)
),
line AS (
    SELECT level, channel, type_key, campaign_id, count(*) AS n_obs, max(date) AS last_date,
           avg(revenue) AS daily_revenue_mean, coalesce(stddev_samp(revenue), 0) AS daily_revenue_std,
           avg(spend) AS daily_spend_mean,
           CASE WHEN count(*) >= 2 THEN regr_slope(revenue, t) ELSE 0 END AS slope,
           CASE WHEN count(*) >= 2 THEN regr_intercept(revenue, t) ELSE max(revenue) END AS intercept,
           arg_min(ftype, date) AS first_type, arg_min(name, date) AS first_name,
           count(*) FILTER (WHERE spend > 0) AS n_spend_days,
           quantile_cont(revenue / spend, [0.1, 0.5, 0.9]) FILTER (WHERE spend > 0) AS q
    FROM obs GROUP BY level, channel, type_key, campaign_id
),
ratios AS (
    SELECT o.level, o.channel, o.type_key, o.campaign_id, o.dow,
           median(o.revenue / greatest(l.intercept + l.slope * o.t, 1e-6)) AS med
    FROM obs o JOIN line l ON o.level = l.level AND o.channel = l.channel
        AND o.type_key IS NOT DISTINCT FROM l.type_key AND o.campaign_id IS NOT DISTINCT FROM l.campaign_id
    GROUP BY ALL
),
clipped AS (
    SELECT l.level, l.channel, l.type_key, l.campaign_id, d.dow,
           least(greatest(coalesce(r.med, 1.0), 0.3), 3.0) AS c
    FROM line l CROSS JOIN range(7) d(dow)
    LEFT JOIN ratios r ON r.level = l.level AND r.channel = l.channel AND r.dow = d.dow
        AND r.type_key IS NOT DISTINCT FROM l.type_key AND r.campaign_id IS NOT DISTINCT FROM l.campaign_id
),
seasonal AS (
    SELECT level, channel, type_key, campaign_id, list(c / m ORDER BY dow) AS seasonal_dow
    FROM (SELECT *, avg(c) OVER (PARTITION BY level, channel, type_key, campaign_id) AS m FROM clipped)
    GROUP BY ALL
),
resid AS (
    SELECT o.level, o.channel, o.type_key, o.campaign_id,
           list(o.revenue - greatest((l.intercept + l.slope * o.t) * s.seasonal_dow[o.dow + 1], 0) ORDER BY o.t)
               FILTER (WHERE o.t >= o.n - 180) AS residual_pool
    FROM obs o
    JOIN line l ON o.level = l.level AND o.channel = l.channel
        AND o.type_key IS NOT DISTINCT FROM l.type_key AND o.campaign_id IS NOT DISTINCT FROM l.campaign_id
    JOIN seasonal s ON o.level = s.level AND o.channel = s.channel
        AND o.type_key IS NOT DISTINCT FROM s.type_key AND o.campaign_id IS NOT DISTINCT FROM s.campaign_id
    GROUP BY ALL
),
models AS (
    SELECT l.level, l.channel,
           CASE l.level WHEN 'channel' THEN NULL WHEN 'campaign_type' THEN l.type_key ELSE l.first_type END
               AS campaign_type,
           l.campaign_id, CASE WHEN l.level = 'campaign' THEN l.first_name END AS campaign_name,
           l.n_obs, l.last_date, l.daily_revenue_mean, l.daily_revenue_std, l.daily_spend_mean,
           l.slope AS trend_slope, l.intercept AS trend_intercept, s.seasonal_dow, r.residual_pool,
           l.n_spend_days,
           CASE WHEN l.n_spend_days >= 3 THEN l.q[1] WHEN l.n_spend_days >= 1 THEN 0.7 * l.q[2] ELSE 0 END
               AS historical_roas_p10,
           CASE WHEN l.n_spend_days >= 1 THEN l.q[2] ELSE 0 END AS historical_roas_p50,
           CASE WHEN l.n_spend_days >= 3 THEN l.q[3] WHEN l.n_spend_days >= 1 THEN 1.3 * l.q[2] ELSE 0 END
               AS historical_roas_p90
    FROM line l
    JOIN seasonal s ON s.level = l.level AND s.channel = l.channel
        AND s.type_key IS NOT DISTINCT FROM l.type_key AND s.campaign_id IS NOT DISTINCT FROM l.campaign_id
    JOIN resid r ON r.level = l.level AND r.channel = l.channel
        AND r.type_key IS NOT DISTINCT FROM l.type_key AND r.campaign_id IS NOT DISTINCT FROM l.campaign_id
),
points AS (
    SELECT m.*, 30 AS forecast_period_days,
           sum(greatest(m.daily_revenue_mean + m.trend_slope * (m.n_obs + j - m.n_obs / 2.0), 0)
               * m.seasonal_dow[isodow(m.last_date + CAST(j + 1 AS INTEGER)) - 1 + 1]) AS point_revenue
    FROM models m CROSS JOIN range(30) h(j)
    GROUP BY ALL
)
"""

SERIES_STATS_SQL = ("WITH " + SERIES_CTE + """
SELECT level, channel, campaign_type, campaign_id, n_obs, last_date, daily_revenue_mean, daily_revenue_std,
       daily_spend_mean FROM models""")

LINEAR_TREND_SQL = ("WITH " + SERIES_CTE + """
SELECT level, channel, campaign_type, campaign_id, trend_slope, trend_intercept FROM models""")

HISTORICAL_ROAS_SQL = ("WITH " + SERIES_CTE + """
SELECT level, channel, campaign_type, campaign_id, n_spend_days, historical_roas_p10, historical_roas_p50,
       historical_roas_p90 FROM models""")

WEEKDAY_SEASONALITY_SQL = ("WITH " + SERIES_CTE + """
SELECT level, channel, campaign_type, campaign_id, seasonal_dow FROM models""")

RESIDUAL_POOL_SQL = ("WITH " + SERIES_CTE + """
SELECT level, channel, campaign_type, campaign_id, CAST(len(residual_pool) AS INTEGER) AS pool_size, residual_pool
FROM models""")

POINT_FORECAST_SQL = ("WITH " + SERIES_CTE + """
SELECT level, channel, campaign_type, campaign_id, forecast_period_days, last_date + 1 AS first_day,
       last_date + 30 AS last_day, point_revenue FROM points""")

PARAMETRIC_INTERVAL_SQL = ("WITH " + SERIES_CTE + """
SELECT level, channel, campaign_type, campaign_id, forecast_period_days,
       greatest(point_revenue - 1.2816 * daily_revenue_std * sqrt(30), 0) AS revenue_p10,
       point_revenue AS revenue_p50, point_revenue + 1.2816 * daily_revenue_std * sqrt(30) AS revenue_p90
FROM points WHERE len(residual_pool) < 5""")

TREND_LABEL_SQL = ("WITH " + SERIES_CTE + """
SELECT level, channel, campaign_type, campaign_id,
       CASE WHEN daily_revenue_mean > 0 THEN trend_slope / greatest(daily_revenue_mean, 1e-6) END AS relative_slope,
       CASE WHEN daily_revenue_mean <= 0 THEN 'flat'
            WHEN trend_slope / greatest(daily_revenue_mean, 1e-6) > 0.01 THEN 'rising'
            WHEN trend_slope / greatest(daily_revenue_mean, 1e-6) < -0.01 THEN 'declining'
            ELSE 'stable' END AS trend_label
FROM models""")

SERIES_COVERAGE_SQL = ("WITH " + SERIES_CTE + """
, gaps AS (
    SELECT level, channel, type_key, campaign_id, previous + 1 AS gap_start, date - previous - 1 AS days
    FROM (SELECT *, lag(date) OVER (PARTITION BY level, channel, type_key, campaign_id ORDER BY date) AS previous FROM series)
    WHERE date - previous > 1
),
longest AS (
    SELECT * FROM gaps
    QUALIFY row_number() OVER (PARTITION BY level, channel, type_key, campaign_id ORDER BY days DESC, gap_start) = 1
)
SELECT s.level, s.channel, coalesce(s.type_key, arg_min(s.ftype, s.date)) AS campaign_type, s.campaign_id,
       min(s.date) AS first_date, max(s.date) AS last_date, count(*) AS n_obs,
       max(s.date) - min(s.date) + 1 - count(*) AS n_missing_days,
       coalesce(any_value(g.days), 0) AS longest_gap_days, any_value(g.gap_start) AS longest_gap_start,
       (SELECT max(date) FROM facts) - max(s.date) AS days_since_last
FROM series s LEFT JOIN longest g
  ON g.level = s.level AND g.channel = s.channel AND g.type_key IS NOT DISTINCT FROM s.type_key
 AND g.campaign_id IS NOT DISTINCT FROM s.campaign_id
GROUP BY s.level, s.channel, s.type_key, s.campaign_id""")
