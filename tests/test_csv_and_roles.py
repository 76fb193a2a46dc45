"""CSV exports, chosen roles, and campaign plans. All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from spendcast.operators import forecast as FC
from spendcast.plans import ingest

HEADER = ",date,campaign_id,campaign_name,spend,revenue,clicks,impressions,note"


def write(folder, name, *lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")


def test_chosen_roles_win_over_detected_ones(spark, small_dir, scratch):
    chosen = {"msads_export": {"revenue": "Conversions", "daily_budget": None}}
    facts = ingest.ingest_exports(spark, small_dir, scratch, chosen).filter("channel = 'Bing Ads'")
    assert facts.filter("revenue != conversions or daily_budget != 0").count() == 0 < facts.count()
    with pytest.raises(ValueError, match="revenue: Income"):
        ingest.ingest_exports(spark, small_dir, scratch, {"msads_export": {"revenue": "Income"}})


def test_campaign_plans_add_up(spark):
    """Channel A has recent revenue, B only old revenue, C none at all."""
    facts = spark.createDataFrame(
        [("2024-03-31", "A", "1", 30.0), ("2024-03-02", "A", "2", 10.0), ("2024-03-01", "A", "3", 500.0),
         ("2024-03-31", "B", "4", 0.0), ("2024-01-01", "B", None, 8.0), ("2024-03-31", "C", "5", 0.0)],
        "date string, channel string, campaign_id string, revenue double").withColumns(
        {"date": F.to_date("date"), "campaign_name": F.lit("n"), "campaign_type": F.lit("t")})
    forecasts = spark.createDataFrame([("channel", c, 30, 100.0) for c in "ABC"],
                                      "level string, channel string, forecast_period_days int, revenue_p50 double")
    rows = FC.split_channel_forecast(facts, forecasts).collect()
    assert {(r.channel, r.campaign_id): (r.recent_revenue, r.share, r.revenue_p50) for r in rows} == {
        ("A", "1"): (30.0, 0.75, 75.0), ("A", "2"): (10.0, 0.25, 25.0), ("A", "3"): (0.0, 0.0, 0.0),
        ("B", "4"): (0.0, 0.0, 0.0), ("B", None): (0.0, 1.0, 100.0), ("C", "5"): (0.0, 0.0, 0.0)}
