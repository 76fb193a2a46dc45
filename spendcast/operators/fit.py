"""Fitting a trend + weekday + residual model to every series at once.

A series is a channel, a (channel, campaign_type) or a (channel,
campaign_id); its observations are the days it has facts, in date order,
t = 0 .. n-1 (gaps are skipped, not filled). For each series:

  * n, last date, mean and sample std of revenue, mean spend
  * OLS line of revenue on t (slope 0 and intercept = value when n = 1)
  * seven weekday factors: per weekday the median of revenue / max(trend,
    1e-6), 1 when unseen, clipped to [0.3, 3], divided by their mean
  * residual pool: revenue - max(trend * factor, 0) of the last 180 days
  * historical ROAS percentiles over days with spend

Plan: a fact is one campaign's day already, so only channels and types are
added up (combined map-side, so a hot channel does not skew a task). Then one
aggregation on the series key gathers the days of each series, one row per
calendar day at most, in an array, and the model follows from that array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions import rules

KEYS = ["level", "channel", "campaign_type", "campaign_id"]

MODEL_COLUMNS = ["level", "channel", "campaign_type", "campaign_id", "campaign_name", "n_obs",
                 "last_date", "daily_revenue_mean", "daily_revenue_std", "daily_spend_mean",
                 "trend_slope", "seasonal_dow", "residual_pool", "historical_roas_p10",
                 "historical_roas_p50", "historical_roas_p90"]

MODEL_SCHEMA = ("level string, channel string, campaign_type string, campaign_id string, "
                "campaign_name string, n_obs long, last_date date, daily_revenue_mean double, "
                "daily_revenue_std double, daily_spend_mean double, trend_slope double, "
                "seasonal_dow array<double>, residual_pool array<double>, historical_roas_p10 double, "
                "historical_roas_p50 double, historical_roas_p90 double")


#: What adds up to one day of a series, for the levels above campaigns.
LEVEL_SETS = {"channel": ["date", "channel"], "campaign_type": ["date", "channel", "campaign_type"]}


def series_daily(facts: DataFrame, levels=("channel", "campaign_type", "campaign")) -> DataFrame:
    """Daily revenue and spend of every series of the given levels. Facts are
    unique per day, channel and campaign.

    Columns: level, channel, campaign_type (the type key; null at channel
    and campaign level), campaign_id (null unless campaign level), date,
    revenue, spend, and for campaign rows the fact's name and type."""
    none, parts = F.lit(None).cast("string"), []
    if sets := [LEVEL_SETS[lv] for lv in levels if lv in LEVEL_SETS]:
        sums = facts.groupingSets(sets, "date", "channel", "campaign_type").agg(
            F.sum("revenue").alias("revenue"), F.sum("spend").alias("spend"), F.grouping("campaign_type").alias("all_types"))
        level = F.when(F.col("all_types") == 1, F.lit("channel")).otherwise(F.lit("campaign_type"))
        parts.append(sums.select(level.alias("level"), "channel", "campaign_type", none.alias("campaign_id"), "date",
                                 "revenue", "spend", none.alias("fact_name"), none.alias("fact_type")))
    if "campaign" in levels:
        parts.append(facts.select(F.lit("campaign").alias("level"), "channel", none.alias("campaign_type"), "campaign_id", "date",
                                  "revenue", "spend", F.col("campaign_name").alias("fact_name"),
                                  F.col("campaign_type").alias("fact_type")))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _total(values: F.Column) -> F.Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _quantile(ordered: F.Column, share: float) -> F.Column:
    """The quantile of an array in ascending order, between its two nearest
    values; null if it is empty."""
    at = (F.size(ordered) - 1) * F.lit(share)
    low, high = F.floor(at), F.ceil(at)
    below, above = F.get(ordered, low.cast("int")), F.get(ordered, high.cast("int"))
    return F.when(low == high, below).otherwise((high - at) * below + (at - low) * above)


def with_trend(daily: DataFrame) -> DataFrame:
    """One row per series: its days in date order, what is known of them
    together, and the OLS line of revenue on t."""
    n, mean = F.col("n_obs"), F.col("daily_revenue_mean")
    middle = (n - 1) / 2
    series = daily.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.max("date").alias("last_date"),
        F.avg("revenue").alias("daily_revenue_mean"),
        F.coalesce(F.stddev_samp("revenue"), F.lit(0.0)).alias("daily_revenue_std"),
        F.avg("spend").alias("daily_spend_mean"),
        F.sort_array(F.collect_list(F.struct("date", "revenue", "spend"))).alias("days"),
        F.min_by("fact_name", "date").alias("first_name"),
        F.min_by("fact_type", "date").alias("first_type"))
    together = _total(F.transform("days", lambda day, t: (t - middle) * (day["revenue"] - mean)))
    slope = F.when(n >= 2, together / (n * (n * n - 1) / 12)).otherwise(F.lit(0.0))
    return series.withColumn("trend_slope", slope).withColumn("trend_intercept", mean - F.col("trend_slope") * middle)


def fit_series(facts: DataFrame, levels=("channel", "campaign_type", "campaign")) -> DataFrame:
    """The model table: one row per series with at least one observation."""
    return fit_series_from_daily(series_daily(facts, levels)).select(*MODEL_COLUMNS)


def _reported_type() -> F.Column:
    """campaign_type as reported: the type key, or at campaign level the
    type of the campaign's earliest fact."""
    return (F.when(F.col("level") == "campaign", F.col("first_type"))
            .otherwise(F.col("campaign_type")).alias("campaign_type"))


def linear_trend(daily: DataFrame) -> DataFrame:
    """Slope and intercept of each series' OLS line of revenue on t."""
    return with_trend(daily).select("level", "channel", _reported_type(), "campaign_id", "trend_slope", "trend_intercept")


def fit_series_from_daily(daily: DataFrame) -> DataFrame:
    series = with_trend(daily).withColumn("days", F.transform("days", lambda day, t: F.struct(
        F.weekday(day["date"]).alias("dow"), day["revenue"].alias("revenue"),
        (F.col("trend_intercept") + F.col("trend_slope") * t).alias("trend"),
        F.when(day["spend"] > 0, day["revenue"] / day["spend"]).alias("roas"))))
    ratios = F.transform(F.sequence(F.lit(0), F.lit(6)), lambda dow: F.sort_array(F.transform(
        F.filter("days", lambda day: day["dow"] == dow),
        lambda day: day["revenue"] / F.greatest(day["trend"], F.lit(rules.TREND_FLOOR)))))
    lo, hi = rules.SEASONAL_CLIP
    factors = F.transform(ratios, lambda r: F.when(F.size(r) == 0, F.lit(1.0)).otherwise(
        F.least(F.greatest(_quantile(r, 0.5), F.lit(lo)), F.lit(hi))))
    series = series.withColumn("factors", factors).withColumn(
        "seasonal_dow", F.transform("factors", lambda f: f / (_total(F.col("factors")) / 7.0)))
    pool = F.transform(F.slice("days", F.greatest(F.col("n_obs") - rules.RESIDUAL_POOL_MAX, F.lit(0)).cast("int") + 1, rules.RESIDUAL_POOL_MAX),
                       lambda day: day["revenue"] - F.greatest(day["trend"] * F.get("seasonal_dow", day["dow"]), F.lit(0.0)))
    roas = F.sort_array(F.filter(F.transform("days", lambda day: day["roas"]), lambda r: r.isNotNull()))
    series = series.withColumn("residual_pool", pool).withColumn("roas", roas).withColumn("n_spend_days", F.size("roas"))
    m = F.col("n_spend_days")
    lo, hi = rules.SHORT_HISTORY_ROAS_SPREAD
    hist = [F.when(m >= 3, _quantile(F.col("roas"), q)).when(m >= 1, _quantile(F.col("roas"), 0.5) * f).otherwise(F.lit(0.0))
            for q, f in ((0.1, lo), (0.5, 1.0), (0.9, hi))]
    campaign = F.col("level") == "campaign"
    return series.select(
        "level", "channel",
        _reported_type(),
        "campaign_id",
        F.when(campaign, F.col("first_name")).alias("campaign_name"),
        F.col("n_obs").cast("long"), "last_date", "daily_revenue_mean", "daily_revenue_std",
        "daily_spend_mean", "trend_slope", "seasonal_dow", "residual_pool",
        hist[0].alias("historical_roas_p10"), hist[1].alias("historical_roas_p50"),
        hist[2].alias("historical_roas_p90"),
        F.col("n_spend_days").cast("long").alias("n_spend_days"))


def approx_historical_roas(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Historical ROAS percentiles per series from a mergeable quantile
    sketch (rank error 1/accuracy), with the exact rules for 1-2 days."""
    has_spend = F.col("spend") > 0
    roas = F.when(has_spend, F.col("revenue") / F.col("spend"))
    agg = daily.groupBy(*KEYS).agg(
        F.count_if(has_spend).alias("n_spend_days"),
        F.percentile_approx(roas, [0.1, 0.5, 0.9], accuracy).alias("q"),
        # With one or two spend days the median is the mean of min and max.
        ((F.min(roas) + F.max(roas)) / 2).alias("small_median"),
        F.min_by("fact_type", "date").alias("first_type"))
    m = F.col("n_spend_days")
    lo, hi = rules.SHORT_HISTORY_ROAS_SPREAD
    out = [F.when(m >= 3, F.col("q")[i]).when(m >= 1, F.col("small_median") * f).otherwise(F.lit(0.0))
           for i, f in enumerate([lo, 1.0, hi])]
    return agg.select("level", "channel", _reported_type(), "campaign_id", F.col("n_spend_days").cast("long"),
                      out[0].alias("historical_roas_p10"), out[1].alias("historical_roas_p50"),
                      out[2].alias("historical_roas_p90"))

