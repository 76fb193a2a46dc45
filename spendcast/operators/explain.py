"""Rule-based labels and plain-language summaries of forecasts.

Fixed thresholds and templates only; the same inputs always give the same
text. Everything is a Spark expression over model and forecast rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions import rules
from spendcast.operators.fit import KEYS
from spendcast.operators.forecast import SIX, channel_shares


def relative_slope() -> F.Column:
    mean = F.col("daily_revenue_mean")
    return F.when(mean > 0, F.col("trend_slope") / F.greatest(mean, F.lit(rules.TREND_FLOOR)))


def trend_label_expr() -> F.Column:
    r = relative_slope()
    t = rules.TREND_RELATIVE_SLOPE
    return (F.when(F.col("daily_revenue_mean") <= 0, F.lit("flat"))
            .when(r > t, F.lit("rising")).when(r < -t, F.lit("declining"))
            .otherwise(F.lit("stable")))


def trend_label(models: DataFrame) -> DataFrame:
    return models.select(*KEYS, relative_slope().alias("relative_slope"),
                         trend_label_expr().alias("trend_label"))


def spread_ratio() -> F.Column:
    p50 = F.col("revenue_p50")
    return F.when(p50 > 0, (F.col("revenue_p90") - F.col("revenue_p10")) / p50)


def confidence_label_expr() -> F.Column:
    s = spread_ratio()
    return (F.when(F.col("revenue_p50") <= 0, F.lit("low"))
            .when(s < rules.CONFIDENCE_HIGH_BELOW, F.lit("high"))
            .when(s < rules.CONFIDENCE_MODERATE_BELOW, F.lit("moderate"))
            .otherwise(F.lit("low")))


def confidence_label(forecasts: DataFrame) -> DataFrame:
    return forecasts.select(*KEYS, "forecast_period_days", spread_ratio().alias("spread_ratio"),
                            confidence_label_expr().alias("confidence_label"))


def delta_pct() -> F.Column:
    h = F.col("historical_roas_p50")
    return F.when(h > 0, (F.col("roas_p50") - h) / h * 100.0)


def _one_decimal(x: F.Column) -> F.Column:
    # format_number rounds half-even on the exact value; drop its grouping commas.
    return F.regexp_replace(F.format_number(x, 1), ",", "")


def trajectory_expr() -> F.Column:
    d = delta_pct()
    lim = rules.ROAS_CHANGE_PCT
    return (F.when(F.col("historical_roas_p50") <= 0, F.lit("insufficient history to compare"))
            .when(d > lim, F.concat(F.lit("improving (+"), _one_decimal(d), F.lit("% vs. historical median)")))
            .when(d < -lim, F.concat(F.lit("softening ("), _one_decimal(d), F.lit("% vs. historical median)")))
            .otherwise(F.lit("holding steady near historical median")))


def roas_trajectory(forecasts: DataFrame) -> DataFrame:
    return forecasts.select(*KEYS, "forecast_period_days", delta_pct().alias("delta_pct"),
                            trajectory_expr().alias("trajectory"))


def _money(c: str) -> F.Column:
    return F.concat(F.lit("$"), F.format_number(F.col(c), 0))


def series_display_key() -> F.Column:
    lvl = F.col("level")
    return (F.when(lvl == "channel", F.col("channel"))
            .when(lvl == "campaign_type", F.concat_ws("|", "channel", "campaign_type"))
            .otherwise(F.concat_ws("|", "channel", F.coalesce("campaign_name", F.lit("")),
                                   F.coalesce("campaign_id", F.lit("")))))


#: How much a forecast may vary, by confidence label.
VOLATILITY = {"high": "low", "moderate": "meaningful", "low": "substantial"}


def summary_text() -> F.Column:
    """Three sentences: history and forecast, confidence, and ROAS."""
    kind = F.replace("level", F.lit("_"), F.lit(" "))
    volatility = F.lit(None).cast("string")
    for label, word in VOLATILITY.items():
        volatility = F.when(F.col("confidence_label") == label, word).otherwise(volatility)
    return F.concat(
        F.lit("The "), kind, F.lit(" series "), series_display_key(), F.lit(" has a "), F.col("trend_label"),
        F.lit(" revenue trend over "), F.col("n_obs").cast("string"), F.lit(" days of history, and the next "),
        F.col("forecast_period_days").cast("string"), F.lit(" days should bring "), _money("revenue_p10"), F.lit(" to "),
        _money("revenue_p90"), F.lit(", around "), _money("revenue_p50"), F.lit(". Confidence is "), F.col("confidence_label"),
        F.lit(", with "), volatility, F.lit(" volatility. ROAS outlook: "), F.col("trajectory"), F.lit("."))


def labelled(forecasts: DataFrame) -> DataFrame:
    return (forecasts.withColumn("trend_label", trend_label_expr())
            .withColumn("confidence_label", confidence_label_expr())
            .withColumn("trajectory", trajectory_expr()))


def series_summary(forecasts: DataFrame, top: DataFrame) -> DataFrame:
    """Summaries of every channel and campaign-type series and the top
    campaigns (rows of `top`, keyed by horizon, channel and campaign_id)."""
    lab = labelled(forecasts)
    top_keys = top.select("forecast_period_days", "channel", "campaign_id", F.lit(True).alias("_top"))
    camp = (lab.filter(F.col("level") == "campaign").alias("f")
            .join(F.broadcast(top_keys).alias("t"),
                  (F.col("f.forecast_period_days") == F.col("t.forecast_period_days"))
                  & (F.col("f.channel") == F.col("t.channel"))
                  & F.col("f.campaign_id").eqNullSafe(F.col("t.campaign_id")), "left_semi"))
    rows = lab.filter(F.col("level") != "campaign").unionByName(camp)
    return (rows.withColumn("summary", summary_text())
            .select(*KEYS, "forecast_period_days", "trend_label", "confidence_label", "trajectory",
                    "summary", "campaign_name", "n_obs", *SIX))


def portfolio_summary(forecasts: DataFrame, blend: DataFrame) -> DataFrame:
    """One row per horizon: channels covered, blended ranges, and the two
    largest contributors by P50 revenue, with a short text."""
    shares = channel_shares(forecasts)
    per_h = shares.groupBy("forecast_period_days").agg(
        F.array_join(F.array_sort(F.collect_list("channel")), ", ").alias("channel_list"),
        F.max(F.when(F.col("rank") == 1, F.col("channel"))).alias("top_channel"),
        F.max(F.when(F.col("rank") == 1, F.bround("share_pct", 0))).alias("top_share_pct"),
        F.max(F.when(F.col("rank") == 1, F.col("revenue_p50"))).alias("top_p50"),
        F.max(F.when(F.col("rank") == 2, F.col("channel"))).alias("second_channel"),
        F.max(F.when(F.col("rank") == 2, F.bround("share_pct", 0))).alias("second_share_pct"),
        F.max(F.when(F.col("rank") == 2, F.col("revenue_p50"))).alias("second_p50"))
    j = blend.join(per_h, "forecast_period_days", "left").withColumn(
        "channel_list", F.coalesce("channel_list", F.lit("available channels")))
    pct = lambda c: F.format_number(F.col(c), 0)
    roas2 = lambda c: F.concat(F.format_number(F.col(c), 2), F.lit("x"))

    def contributor(lead: str, which: str) -> F.Column:
        said = F.concat(F.lit(lead), F.col(f"{which}_channel"), F.lit(", "), pct(f"{which}_share_pct"), F.lit("% of the median ("),
                        _money(f"{which}_p50"), F.lit(")."))
        return F.coalesce(said, F.lit(""))

    text = F.concat(
        F.col("channel_list"), F.lit(": "), _money("revenue_p50"), F.lit(" revenue at the median in "),
        F.col("forecast_period_days").cast("string"), F.lit(" days, with P10 at "), _money("revenue_p10"), F.lit(" and P90 at "),
        _money("revenue_p90"), F.lit("; ROAS "), roas2("roas_p50"), F.lit(", range "), roas2("roas_p10"), F.lit(" to "),
        roas2("roas_p90"), F.lit("."), contributor(" Largest: ", "top"), contributor(" Second: ", "second"))
    return j.select(F.col("forecast_period_days").cast("int"), "channel_list", *SIX, "top_channel",
                    F.col("top_share_pct").cast("double"), "second_channel",
                    F.col("second_share_pct").cast("double"), text.alias("summary"))
