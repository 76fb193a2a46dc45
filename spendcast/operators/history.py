"""How complete the history behind the forecasts is.

`series_coverage` shows gaps and ended series, which the models don't: they
number the observed days and skip the missing ones. `landing_completeness`
shows how long a day's figures keep growing after the day is over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.operators.fit import KEYS, _reported_type, series_daily


def series_coverage(facts: DataFrame) -> DataFrame:
    """One row per forecast series: its first and last day, the days between
    them without a fact, the longest run of those (the earliest of equals) and
    the days since the series ended, counted from the latest of all facts."""
    by_date = Window.partitionBy(*KEYS).orderBy("date")
    before = F.lag("date").over(by_date)
    missing = F.coalesce(F.date_diff("date", before) - 1, F.lit(0))
    days = series_daily(facts).withColumn("missing", missing).withColumn("before", before)
    # Of equally long gaps, the one with the largest negated day is the earliest.
    gap = F.when(F.col("missing") > 0, F.struct("missing", (-F.unix_date("before")).alias("day")))
    series = days.groupBy(*KEYS).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n_obs"),
        F.sum("missing").alias("n_missing_days"), F.max(gap).alias("gap"), F.min_by("fact_type", "date").alias("first_type"))
    latest = facts.agg(F.max("date")).scalar()
    return series.select(
        "level", "channel", _reported_type(), "campaign_id", "first_date", "last_date", "n_obs", "n_missing_days",
        F.coalesce("gap.missing", F.lit(0)).cast("long").alias("longest_gap_days"),
        F.date_from_unix_date(1 - F.col("gap.day")).alias("longest_gap_start"),
        F.date_diff(latest, "last_date").cast("long").alias("days_since_last"))


def landing_completeness(cleaned: DataFrame) -> DataFrame:
    """One row per channel and number of days between a row's date and its
    landing (UTC), with the share of the channel's spend and revenue that had
    landed by then. Rows that landed before their own date have a negative lag."""
    landed = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    lags = (cleaned.groupBy("channel", F.date_diff(landed, "date").alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("spend").alias("spend"), F.sum("revenue").alias("revenue")))
    by_lag = Window.partitionBy("channel").orderBy("lag_days")
    so_far = by_lag.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = by_lag.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def share(measure: str) -> F.Column:
        total = F.sum(measure).over(whole)
        return F.when(total > 0, F.sum(measure).over(so_far) / total).otherwise(F.lit(0.0)).alias(f"{measure}_share")

    return lags.select("channel", "lag_days", "n_rows", "spend", "revenue", share("spend"), share("revenue"))
