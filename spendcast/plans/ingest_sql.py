"""Reference SQL (DuckDB dialect) for the ingest jobs and daily aggregates.

Written independently of the Spark code from the rules of each job, over
the three exports registered as views under their table names, with the
role columns the detection picks for these exports spelled out. Tests run
these statements and compare the Spark results with them.
"""

CLEAN_ROWS_CTE = r"""
raw_rows AS (
    SELECT 'gads_export' AS source, src_file, loaded_at, segments_date AS date_text,
           CAST(campaign_id AS VARCHAR) AS campaign_id, campaign_name AS raw_name,
           campaign_advertising_channel_type AS raw_type, true AS has_type,
           CAST(metrics_cost_micros AS DOUBLE) AS spend, CAST(metrics_conversions_value AS DOUBLE) AS revenue,
           CAST(metrics_clicks AS DOUBLE) AS clicks, CAST(metrics_impressions AS DOUBLE) AS impressions,
           CAST(metrics_conversions AS DOUBLE) AS conversions, CAST(campaign_budget_amount AS DOUBLE) AS daily_budget
    FROM gads_export
    UNION ALL
    SELECT 'msads_export', src_file, loaded_at, TimePeriod, CAST(CampaignId AS VARCHAR), CampaignName, CampaignType, true,
           CAST(Spend AS DOUBLE), CAST(Revenue AS DOUBLE), CAST(Clicks AS DOUBLE), CAST(Impressions AS DOUBLE),
           CAST(Conversions AS DOUBLE), CAST(DailyBudget AS DOUBLE)
    FROM msads_export
    UNION ALL
    SELECT 'meta_export', src_file, loaded_at, date_start, CAST(campaign_id AS VARCHAR), campaign_name, NULL, false,
           CAST(spend AS DOUBLE), CAST(conversion AS DOUBLE), CAST(clicks AS DOUBLE), CAST(impressions AS DOUBLE),
           CAST(conversion AS DOUBLE), CAST(daily_budget AS DOUBLE)
    FROM meta_export
),
routed AS (
    SELECT *,
        CASE WHEN lower(src_file) LIKE '%google%' THEN 'Google Ads'
             WHEN lower(src_file) LIKE '%bing%' OR lower(src_file) LIKE '%microsoft%'
               OR lower(src_file) LIKE '%msads%' OR lower(src_file) LIKE '%ms\_ads%' ESCAPE '\' THEN 'Bing Ads'
             WHEN lower(src_file) LIKE '%meta%' OR lower(src_file) LIKE '%facebook%'
               OR lower(src_file) LIKE '%instagram%' OR lower(src_file) LIKE '%fb%' THEN 'Meta Ads'
             ELSE 'Unrouted' END AS channel,
        CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS date
    FROM raw_rows
),
typed AS (
    SELECT *,
        CASE WHEN has_type THEN coalesce(raw_type, 'UNKNOWN')
             ELSE CASE channel WHEN 'Meta Ads' THEN 'SOCIAL' WHEN 'Google Ads' THEN 'SEARCH'
                               WHEN 'Bing Ads' THEN 'SEARCH' ELSE 'UNKNOWN' END END AS type_value
    FROM routed
),
micros AS (
    SELECT source, coalesce(median(s) FILTER (WHERE s > 0) > 50000, false) AS micros
    FROM (SELECT source, CASE WHEN spend IS NULL OR isnan(spend) THEN 0 ELSE spend END AS s FROM raw_rows)
    GROUP BY source
),
clean_rows AS (
    SELECT r.date, r.channel, r.campaign_id, r.loaded_at,
        replace(coalesce(r.raw_name, 'Unknown'), '|', '-') AS campaign_name,
        CASE upper(r.type_value)
            WHEN 'SEARCH' THEN 'Search' WHEN 'SHOPPING' THEN 'Shopping' WHEN 'DISPLAY' THEN 'Display'
            WHEN 'VIDEO' THEN 'Video' WHEN 'PERFORMANCE_MAX' THEN 'Performance Max' WHEN 'SOCIAL' THEN 'Social'
            ELSE 'Other' END AS campaign_type,
        (CASE WHEN r.spend IS NULL OR isnan(r.spend) OR r.spend < 0 THEN 0 ELSE r.spend END)
            / (CASE WHEN m.micros THEN 1000000.0 ELSE 1.0 END) AS spend,
        CASE WHEN r.revenue IS NULL OR isnan(r.revenue) OR r.revenue < 0 THEN 0 ELSE r.revenue END AS revenue,
        CASE WHEN r.clicks IS NULL OR isnan(r.clicks) OR r.clicks < 0 THEN 0 ELSE r.clicks END AS clicks,
        CASE WHEN r.impressions IS NULL OR isnan(r.impressions) OR r.impressions < 0 THEN 0 ELSE r.impressions END AS impressions,
        CASE WHEN r.conversions IS NULL OR isnan(r.conversions) OR r.conversions < 0 THEN 0 ELSE r.conversions END AS conversions,
        CASE WHEN r.daily_budget IS NULL OR isnan(r.daily_budget) OR r.daily_budget < 0 THEN 0 ELSE r.daily_budget END AS daily_budget
    FROM typed r JOIN micros m USING (source)
    WHERE r.date IS NOT NULL
),
merged AS (
    SELECT date, channel, campaign_id,
        min({'n': campaign_name, 't': campaign_type}) AS first,
        sum(spend) AS spend, sum(revenue) AS revenue, sum(clicks) AS clicks, sum(impressions) AS impressions,
        sum(conversions) AS conversions, sum(daily_budget) AS daily_budget, count(*) AS n_merged
    FROM clean_rows GROUP BY date, channel, campaign_id
),
facts AS (
    SELECT date, channel, campaign_id, first.n AS campaign_name, first.t AS campaign_type,
        spend, revenue, clicks, impressions, conversions, daily_budget,
        CASE WHEN spend > 0 THEN revenue / spend ELSE 0 END AS roas,
        CASE WHEN clicks > 0 THEN spend / clicks ELSE 0 END AS cpc,
        CASE WHEN impressions > 0 THEN 100.0 * clicks / impressions ELSE 0 END AS ctr,
        CASE WHEN clicks > 0 THEN 100.0 * conversions / clicks ELSE 0 END AS cvr
    FROM merged
)
"""

FACTS_SQL = "WITH " + CLEAN_ROWS_CTE + " SELECT * FROM facts"

UNION_SOURCES_SQL = ("WITH " + CLEAN_ROWS_CTE + """
SELECT date, channel, campaign_id, campaign_name, campaign_type, spend, revenue, clicks, impressions,
       conversions, daily_budget FROM clean_rows""")

MERGE_DUPLICATES_SQL = ("WITH " + CLEAN_ROWS_CTE + """
SELECT date, channel, campaign_id, first.n AS campaign_name, first.t AS campaign_type, spend, revenue, clicks,
       impressions, conversions, daily_budget, n_merged FROM merged""")

KPI_RATIOS_SQL = ("WITH " + CLEAN_ROWS_CTE + """
SELECT date, channel, campaign_id, roas, cpc, ctr, cvr FROM facts""")

CANONICAL_TYPES_SQL = ("WITH " + CLEAN_ROWS_CTE + """
SELECT source, CASE WHEN has_type THEN raw_type ELSE type_value END AS raw_type,
       CASE upper(type_value)
            WHEN 'SEARCH' THEN 'Search' WHEN 'SHOPPING' THEN 'Shopping' WHEN 'DISPLAY' THEN 'Display'
            WHEN 'VIDEO' THEN 'Video' WHEN 'PERFORMANCE_MAX' THEN 'Performance Max' WHEN 'SOCIAL' THEN 'Social'
            ELSE 'Other' END AS campaign_type,
       count(*) AS n_rows
FROM typed GROUP BY ALL""")

PARSE_DATES_SQL = ("WITH " + CLEAN_ROWS_CTE + """
SELECT source, date_text, date, count(*) AS n_rows, date IS NULL AS dropped FROM routed GROUP BY ALL""")

RESCALE_MICROS_SQL = ("WITH " + CLEAN_ROWS_CTE + """
, s AS (SELECT source, CASE WHEN spend IS NULL OR isnan(spend) THEN 0 ELSE spend END AS s FROM raw_rows)
SELECT source,
       CASE source WHEN 'gads_export' THEN 'metrics_cost_micros' WHEN 'msads_export' THEN 'Spend' ELSE 'spend' END
           AS spend_column,
       count(*) FILTER (WHERE s > 0) AS n_positive,
       median(s) FILTER (WHERE s > 0) AS median_positive,
       coalesce(median(s) FILTER (WHERE s > 0) > 50000, false) AS micros,
       CASE WHEN coalesce(median(s) FILTER (WHERE s > 0) > 50000, false) THEN 1000000.0 ELSE 1.0 END AS divisor
FROM s GROUP BY source""")

QUALITY_REPORT_SQL = ("WITH " + CLEAN_ROWS_CTE + """
SELECT count(*) AS n_rows, count(DISTINCT campaign_name) AS n_campaigns, count(DISTINCT channel) AS n_channels,
       count(DISTINCT campaign_name) FILTER (WHERE daily_budget = 0) AS n_zero_budget_campaigns,
       count(*) FILTER (WHERE revenue > 0 AND spend = 0) AS n_revenue_without_spend,
       min(date) AS date_min, max(date) AS date_max, CAST(max(date) - min(date) + 1 AS INTEGER) AS n_days,
       list_sort(list_filter(['Google Ads', 'Bing Ads', 'Meta Ads'],
                             lambda c: NOT list_contains(list(DISTINCT channel), c))) AS missing_channels
FROM facts""")

CHANNEL_DAILY_SQL = ("WITH " + CLEAN_ROWS_CTE + """
SELECT date, channel, sum(spend) AS spend, sum(revenue) AS revenue, sum(clicks) AS clicks,
       sum(impressions) AS impressions, sum(conversions) AS conversions, sum(daily_budget) AS daily_budget,
       count(DISTINCT campaign_id) AS n_campaigns,
       CASE WHEN sum(spend) > 0 THEN sum(revenue) / sum(spend) ELSE 0 END AS roas
FROM facts GROUP BY date, channel""")

CAMPAIGN_TYPE_DAILY_SQL = ("WITH " + CLEAN_ROWS_CTE + """
SELECT date, channel, campaign_type, sum(spend) AS spend, sum(revenue) AS revenue, sum(clicks) AS clicks,
       sum(impressions) AS impressions, sum(conversions) AS conversions,
       CASE WHEN sum(spend) > 0 THEN sum(revenue) / sum(spend) ELSE 0 END AS roas
FROM facts GROUP BY date, channel, campaign_type""")

CAMPAIGN_DAILY_SQL = ("WITH " + CLEAN_ROWS_CTE + """
SELECT date, channel, campaign_type, campaign_id, campaign_name, sum(spend) AS spend, sum(revenue) AS revenue,
       sum(clicks) AS clicks, sum(impressions) AS impressions, sum(conversions) AS conversions,
       avg(daily_budget) AS daily_budget, CASE WHEN sum(spend) > 0 THEN sum(revenue) / sum(spend) ELSE 0 END AS roas
FROM facts GROUP BY date, channel, campaign_type, campaign_id, campaign_name""")

GLOBAL_ROAS_SQL = ("WITH " + CLEAN_ROWS_CTE + """
, days AS (SELECT date, sum(revenue) / sum(spend) AS roas FROM facts GROUP BY date HAVING sum(spend) > 0)
SELECT count(*) AS n_days,
       CASE WHEN count(*) < 3 THEN 0 ELSE quantile_cont(roas, 0.1) END AS roas_p10,
       CASE WHEN count(*) < 3 THEN 0 ELSE quantile_cont(roas, 0.5) END AS roas_p50,
       CASE WHEN count(*) < 3 THEN 0 ELSE quantile_cont(roas, 0.9) END AS roas_p90
FROM days""")

BUDGET_UTILIZATION_SQL = ("WITH " + CLEAN_ROWS_CTE + """
SELECT date, channel, CASE WHEN sum(daily_budget) > 0 THEN sum(spend) / sum(daily_budget) ELSE 0 END AS budget_util
FROM facts GROUP BY date, channel""")

LAG_FEATURES_SQL = ("WITH " + CLEAN_ROWS_CTE + """
, cd AS (SELECT date, channel, sum(spend) AS spend, sum(revenue) AS revenue,
                CASE WHEN sum(spend) > 0 THEN sum(revenue) / sum(spend) ELSE 0 END AS roas
         FROM facts GROUP BY date, channel)
SELECT date, channel,
    coalesce(lag(spend, 1) OVER w, 0) AS spend_lag1, coalesce(lag(spend, 7) OVER w, 0) AS spend_lag7,
    coalesce(lag(spend, 14) OVER w, 0) AS spend_lag14,
    coalesce(lag(revenue, 1) OVER w, 0) AS revenue_lag1, coalesce(lag(revenue, 7) OVER w, 0) AS revenue_lag7,
    coalesce(lag(revenue, 14) OVER w, 0) AS revenue_lag14,
    coalesce(lag(roas, 1) OVER w, 0) AS roas_lag1, coalesce(lag(roas, 7) OVER w, 0) AS roas_lag7,
    coalesce(lag(roas, 14) OVER w, 0) AS roas_lag14
FROM cd WINDOW w AS (PARTITION BY channel ORDER BY date)""")

CALENDAR_FEATURES_SQL = ("WITH " + CLEAN_ROWS_CTE + """
, cd AS (SELECT DISTINCT date, channel FROM facts),
c AS (SELECT date, channel, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(month(date) AS INTEGER) AS month,
             CAST(weekofyear(date) AS INTEGER) AS week_of_year, CAST(quarter(date) AS INTEGER) AS quarter FROM cd)
SELECT date, channel, day_of_week, month, week_of_year, quarter,
    CAST(day_of_week >= 5 AS INTEGER) AS is_weekend,
    sin(2 * pi() * day_of_week / 7) AS dow_sin, cos(2 * pi() * day_of_week / 7) AS dow_cos,
    sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
    sin(2 * pi() * week_of_year / 52) AS woy_sin, cos(2 * pi() * week_of_year / 52) AS woy_cos
FROM c""")


def _rolling_sql(partition: str, source: str, cols, windows, key_cols: str) -> str:
    parts = []
    for c in cols:
        for w in windows:
            frame = f"(PARTITION BY {partition} ORDER BY date ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW)"
            parts.append(f"avg({c}) OVER {frame} AS {c}_roll{w}_mean")
            parts.append(f"coalesce(stddev_samp({c}) OVER {frame}, 0) AS {c}_roll{w}_std")
    return f"SELECT {key_cols}, " + ", ".join(parts) + f" FROM {source}"


ROLLING_FEATURES_SQL = ("WITH " + CLEAN_ROWS_CTE + """
, cd AS (SELECT date, channel, sum(spend) AS spend, sum(revenue) AS revenue,
                CASE WHEN sum(spend) > 0 THEN sum(revenue) / sum(spend) ELSE 0 END AS roas
         FROM facts GROUP BY date, channel)
""" + _rolling_sql("channel", "cd", ["spend", "revenue", "roas"], [7, 14, 28], "date, channel"))

CLEAN_MEASURES_SQL = ("WITH " + CLEAN_ROWS_CTE + r"""
, kept AS (SELECT r.*, m.micros FROM routed r JOIN micros m USING (source) WHERE r.date IS NOT NULL),
long AS (
    SELECT source, 'spend' AS measure, spend AS v, CASE WHEN micros THEN 1000000.0 ELSE 1.0 END AS d FROM kept
    UNION ALL SELECT source, 'revenue', revenue, 1.0 FROM kept
    UNION ALL SELECT source, 'clicks', clicks, 1.0 FROM kept
    UNION ALL SELECT source, 'impressions', impressions, 1.0 FROM kept
    UNION ALL SELECT source, 'conversions', conversions, 1.0 FROM kept
    UNION ALL SELECT source, 'daily_budget', daily_budget, 1.0 FROM kept
)
SELECT source, measure, count(*) AS n_rows,
       count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS n_missing,
       count(*) FILTER (WHERE v < 0) AS n_negative,
       sum(CASE WHEN v IS NULL OR isnan(v) OR v < 0 THEN 0 ELSE v END / d) AS total
FROM long GROUP BY source, measure""")

ROUTE_SOURCES_SQL = r"""
WITH files AS (
    SELECT 'gads_export' AS source, src_file, count(*) AS n_rows, min(loaded_at) AS first_loaded_at
    FROM gads_export GROUP BY src_file
    UNION ALL SELECT 'msads_export', src_file, count(*), min(loaded_at) FROM msads_export GROUP BY src_file
    UNION ALL SELECT 'meta_export', src_file, count(*), min(loaded_at) FROM meta_export GROUP BY src_file
), routed AS (
    SELECT *, lower(src_file) AS f FROM files
)
SELECT source, src_file,
    CASE WHEN f LIKE '%google%' THEN 'Google Ads'
         WHEN f LIKE '%bing%' OR f LIKE '%microsoft%' OR f LIKE '%msads%' OR f LIKE '%ms\_ads%' ESCAPE '\' THEN 'Bing Ads'
         WHEN f LIKE '%meta%' OR f LIKE '%facebook%' OR f LIKE '%instagram%' OR f LIKE '%fb%' THEN 'Meta Ads'
         ELSE array_to_string(list_transform(string_split(replace(regexp_replace(f, '\.[^.]*$', ''), '_', ' '), ' '),
                                             lambda w: upper(w[1]) || w[2:]), ' ') END AS channel,
    CASE WHEN f LIKE '%meta%' OR f LIKE '%facebook%' OR f LIKE '%instagram%' OR f LIKE '%fb%' THEN 'SOCIAL'
         WHEN f LIKE '%google%' OR f LIKE '%bing%' OR f LIKE '%microsoft%' OR f LIKE '%msads%'
           OR f LIKE '%ms\_ads%' ESCAPE '\' THEN 'SEARCH'
         ELSE 'UNKNOWN' END AS default_type,
    (f LIKE '%google%' OR f LIKE '%bing%' OR f LIKE '%microsoft%' OR f LIKE '%msads%' OR f LIKE '%ms\_ads%' ESCAPE '\'
     OR f LIKE '%meta%' OR f LIKE '%facebook%' OR f LIKE '%instagram%' OR f LIKE '%fb%') AS matched,
    n_rows, CAST(first_loaded_at AS TIMESTAMP) AS first_loaded_at
FROM routed"""

SANITIZE_KEYS_SQL = r"""
WITH raw AS (
    SELECT 'gads_export' AS source, campaign_id AS raw_id, campaign_name AS raw_name FROM gads_export
    UNION ALL SELECT 'msads_export', CampaignId, CampaignName FROM msads_export
    UNION ALL SELECT 'meta_export', campaign_id, campaign_name FROM meta_export
)
SELECT source, raw_id, raw_name, CAST(raw_id AS VARCHAR) AS campaign_id,
       replace(coalesce(raw_name, 'Unknown'), '|', '-') AS campaign_name, count(*) AS n_rows
FROM raw GROUP BY ALL"""

LANDING_COMPLETENESS_SQL = ("WITH " + CLEAN_ROWS_CTE + """
, lags AS (
    SELECT channel, date_diff('day', date, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)) AS lag_days, count(*) AS n_rows,
           sum(spend) AS spend, sum(revenue) AS revenue
    FROM clean_rows GROUP BY ALL
)
SELECT l.channel, l.lag_days, l.n_rows, l.spend, l.revenue,
       coalesce(sum(e.spend) / nullif(any_value(t.spend), 0), 0) AS spend_share,
       coalesce(sum(e.revenue) / nullif(any_value(t.revenue), 0), 0) AS revenue_share
FROM lags l JOIN lags e ON e.channel = l.channel AND e.lag_days <= l.lag_days
JOIN (SELECT channel, sum(spend) AS spend, sum(revenue) AS revenue FROM clean_rows GROUP BY channel) t ON t.channel = l.channel
GROUP BY l.channel, l.lag_days, l.n_rows, l.spend, l.revenue""")

RECONCILE_EXPORTS_SQL = ("WITH " + CLEAN_ROWS_CTE + """
, money AS (
    SELECT t.source, t.src_file, t.date,
           CASE WHEN t.spend IS NULL OR isnan(t.spend) THEN 0 ELSE t.spend END / (CASE WHEN m.micros THEN 1e6 ELSE 1 END) AS s,
           CASE WHEN t.revenue IS NULL OR isnan(t.revenue) THEN 0 ELSE t.revenue END AS r
    FROM typed t JOIN micros m USING (source)
)
SELECT source, src_file, count(*) AS n_rows, count(*) - count(date) AS n_dropped, count(date) AS n_kept,
       sum(s) AS spend_exported, coalesce(sum(s) FILTER (WHERE date IS NULL), 0) AS spend_dropped,
       coalesce(sum(s) FILTER (WHERE date IS NOT NULL AND s < 0), 0) AS spend_negative,
       coalesce(sum(s) FILTER (WHERE date IS NOT NULL AND s >= 0), 0) AS spend_loaded,
       sum(r) AS revenue_exported, coalesce(sum(r) FILTER (WHERE date IS NULL), 0) AS revenue_dropped,
       coalesce(sum(r) FILTER (WHERE date IS NOT NULL AND r < 0), 0) AS revenue_negative,
       coalesce(sum(r) FILTER (WHERE date IS NOT NULL AND r >= 0), 0) AS revenue_loaded
FROM money GROUP BY source, src_file""")
