"""Reference SQL (DuckDB) for the profiles of landed files."""

TEXT = """
SELECT '{table}' AS source, src_file, '{name}' AS column_name, 'string' AS kind, count(*) AS n_rows,
       count(*) - count("{name}") AS n_null, count(DISTINCT "{name}") AS n_distinct,
       count(*) FILTER (regexp_matches("{name}", '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$')
                        AND try_strptime("{name}", '%Y-%m-%d') IS NOT NULL) AS n_days,
       NULL::BIGINT AS n_negative, NULL::DOUBLE AS median_positive
FROM {table} GROUP BY src_file"""
NUMBER = """
SELECT '{table}', src_file, '{name}', 'numeric', count(*), count(*) - count(v), count(DISTINCT v), NULL,
       count(*) FILTER (v < 0), median(v::DOUBLE) FILTER (v > 0)
FROM (SELECT src_file, CASE WHEN NOT isnan("{name}"::DOUBLE) THEN "{name}" END AS v FROM {table}) GROUP BY src_file"""

COLUMNS = {
    "gads_export": (
        "segments_date campaign_name campaign_advertising_channel_type campaign_status segments_device segments_ad_network_type",
        "campaign_id ad_group_id metrics_cost_micros metrics_conversions_value metrics_clicks metrics_impressions "
        "metrics_conversions metrics_video_views campaign_budget_amount customer_id"),
    "msads_export": (
        "TimePeriod CampaignName CampaignType CampaignStatus Network",
        "CampaignId Impressions Clicks Spend Conversions Revenue DailyBudget AccountId"),
    "meta_export": (
        "date_start date_stop campaign_name objective effective_status publisher_platform",
        "campaign_id impressions reach clicks spend conversion daily_budget account_id"),
}
LANDED_FILE_PROFILES_SQL = " UNION ALL ".join(
    sql.format(table=table, name=name)
    for table, kinds in COLUMNS.items() for sql, names in zip((TEXT, NUMBER), kinds) for name in names.split())
