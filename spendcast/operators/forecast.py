"""Forecasting every series over a horizon of H days.

Point forecast (Spark expressions): for j = 0 .. H-1 the day is
last_date + 1 + j and the value max(0, mean + slope * (n + j - n/2)) times
the weekday factor of that day; the total is their sum.

Intervals: with at least five residuals, 2,000 bootstrap totals, each
adding a residual drawn with replacement to every day, flooring each day
at 0, and taking the 10th/50th/90th percentiles. Draws come from a
generator seeded the same way for every series, so a series' interval
depends only on its own model and H, never on the other series or on how
the rows are partitioned. With fewer residuals: P50 = point total and
P10/P90 = P50 -/+ 1.2816 * std * sqrt(H), P10 floored at 0.

The bootstrap runs in `mapInPandas` over model rows hash-partitioned by
series key: each task draws for its own series with NumPy, Arrow-batched.
"""

from __future__ import annotations

from collections import OrderedDict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.functions import columns as C
from spendcast.functions import rules
from spendcast.operators.fit import KEYS

SIX = ["revenue_p10", "revenue_p50", "revenue_p90", "roas_p10", "roas_p50", "roas_p90"]
PREDICTION_COLUMNS = ["campaign_id", "campaign_name", "channel", "campaign_type",
                      "forecast_period_days", *SIX]

_PASS_THROUGH = ["level", "channel", "campaign_type", "campaign_id", "campaign_name", "n_obs",
                 "last_date", "daily_revenue_mean", "daily_revenue_std", "daily_spend_mean",
                 "trend_slope", "historical_roas_p10", "historical_roas_p50", "historical_roas_p90",
                 "forecast_period_days", "first_day", "last_day", "point_revenue", "pool_size"]


def with_horizons(models: DataFrame, horizons=(30,)) -> DataFrame:
    """One row per model and horizon."""
    hs = F.array(*[F.lit(int(h)) for h in horizons])
    return (models.withColumn("forecast_period_days", F.explode(hs))
            .withColumn("forecast_period_days", F.col("forecast_period_days").cast("int")))


def add_point_forecast(df: DataFrame) -> DataFrame:
    """Daily point values over the horizon, their total and the window."""
    n = F.col("n_obs").cast("double")
    mean, slope = F.col("daily_revenue_mean"), F.col("trend_slope")
    h = F.col("forecast_period_days")

    def day_value(j):
        trend = F.greatest(mean + slope * (n + j - n / 2.0), F.lit(0.0))
        dow = F.weekday(F.date_add(F.col("last_date"), (j + 1).cast("int")))
        return F.greatest(trend * F.element_at(F.col("seasonal_dow"), dow + 1), F.lit(0.0))

    points = F.transform(F.sequence(F.lit(0), h - 1), day_value)
    return (df.withColumn("points", points)
            .withColumn("point_revenue", F.aggregate("points", F.lit(0.0), lambda a, x: a + x))
            .withColumn("first_day", F.date_add("last_date", 1))
            .withColumn("last_day", F.date_add("last_date", h))
            .withColumn("pool_size", F.size("residual_pool").cast("int")))


def point_forecast(models: DataFrame, horizons=(30,)) -> DataFrame:
    return (add_point_forecast(with_horizons(models, horizons))
            .select(*KEYS, "forecast_period_days", "first_day", "last_day", "point_revenue"))


class _DrawCache:
    """Draw-index matrices by (pool size, H), most recently used kept."""

    def __init__(self, n_boot: int, seed: int, capacity: int = 32):
        self.n_boot, self.seed, self.capacity = n_boot, seed, capacity
        self._items: OrderedDict = OrderedDict()

    def get(self, m: int, h: int) -> np.ndarray:
        key = (m, h)
        if key in self._items:
            self._items.move_to_end(key)
            return self._items[key]
        rng = np.random.default_rng(self.seed)
        idx = rng.integers(0, m, size=(self.n_boot, h)).astype(np.int32)
        self._items[key] = idx
        if len(self._items) > self.capacity:
            self._items.popitem(last=False)
        return idx


def bootstrap_totals(points: np.ndarray, pool: np.ndarray, idx: np.ndarray) -> np.ndarray:
    """Totals over the horizon, each day floored at 0 after adding a residual."""
    return np.clip(points[None, :] + pool[idx], 0.0, None).sum(axis=1)


def _bootstrap_fn(n_boot: int, seed: int, min_pool: int):
    def run(batches):
        cache = _DrawCache(n_boot, seed)
        for pdf in batches:
            q = np.full((len(pdf), 3), np.nan)
            for i, (pool, pts) in enumerate(zip(pdf["residual_pool"], pdf["points"])):
                if pool is None or len(pool) < min_pool:
                    continue
                pool = np.asarray(pool, dtype=float)
                pts = np.asarray(pts, dtype=float)
                totals = bootstrap_totals(pts, pool, cache.get(len(pool), len(pts)))
                q[i] = np.percentile(totals, [10, 50, 90])
            out = pdf[_PASS_THROUGH].copy()
            out["boot_p10"], out["boot_p50"], out["boot_p90"] = q[:, 0], q[:, 1], q[:, 2]
            yield out
    return run


def _output_schema(df: DataFrame) -> T.StructType:
    fields = [df.schema[c] for c in _PASS_THROUGH]
    fields += [T.StructField(f"boot_{p}", T.DoubleType(), True) for p in ("p10", "p50", "p90")]
    return T.StructType(fields)


def forecast_raw(models: DataFrame, horizons=(30,), partitions: int | None = None,
                 n_boot: int = rules.N_BOOTSTRAP, seed: int = rules.SEED) -> DataFrame:
    """Unrounded revenue quantiles of every series and horizon, with the
    point total, the method used and the model's scalar columns."""
    spark = models.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pts = add_point_forecast(with_horizons(models, horizons))
    # Spread series evenly over tasks (the work is CPU-bound), and group equal
    # pool sizes so each task reuses its draw matrices.
    pts = pts.repartition(n_parts, *KEYS).sortWithinPartitions("pool_size", "forecast_period_days")
    boot = pts.mapInPandas(_bootstrap_fn(n_boot, seed, rules.MIN_BOOTSTRAP_POOL), _output_schema(pts))
    h = F.col("forecast_period_days").cast("double")
    spread = F.lit(rules.Z_P90) * F.col("daily_revenue_std") * F.sqrt(h)
    use_boot = F.col("pool_size") >= rules.MIN_BOOTSTRAP_POOL
    p50 = F.col("point_revenue")
    return (boot.withColumn("method", F.when(use_boot, F.lit("bootstrap")).otherwise(F.lit("parametric")))
            .withColumn("q10", F.when(use_boot, F.col("boot_p10")).otherwise(F.greatest(p50 - spread, F.lit(0.0))))
            .withColumn("q50", F.when(use_boot, F.col("boot_p50")).otherwise(p50))
            .withColumn("q90", F.when(use_boot, F.col("boot_p90")).otherwise(p50 + spread))
            .drop("boot_p10", "boot_p50", "boot_p90"))


def parametric_intervals(models: DataFrame, horizons=(30,)) -> DataFrame:
    """Unrounded quantiles of the series whose pool is too small to resample,
    from the point total and the revenue spread."""
    pts = add_point_forecast(with_horizons(models, horizons)).filter(
        ~F.coalesce(F.col("pool_size") >= rules.MIN_BOOTSTRAP_POOL, F.lit(False)))
    spread = F.lit(rules.Z_P90) * F.col("daily_revenue_std") * F.sqrt(F.col("forecast_period_days").cast("double"))
    p50 = F.col("point_revenue")
    return pts.select(*KEYS, "forecast_period_days", F.greatest(p50 - spread, F.lit(0.0)).alias("revenue_p10"),
                      p50.alias("revenue_p50"), (p50 + spread).alias("revenue_p90"))


def interval_table(raw: DataFrame, method: str) -> DataFrame:
    """bootstrap_interval / parametric_interval rows: unrounded quantiles."""
    return (raw.filter(F.col("method") == method)
            .select(*KEYS, "forecast_period_days", F.col("q10").alias("revenue_p10"),
                    F.col("q50").alias("revenue_p50"), F.col("q90").alias("revenue_p90")))


def finalize(raw: DataFrame) -> DataFrame:
    """Rounded six values, assumed spend and historical ROAS per series."""
    spend = F.greatest(F.col("daily_spend_mean") * F.col("forecast_period_days"), F.lit(0.0))
    r = {q: F.when(F.col("spend_assumed") > 0, F.col(q) / F.col("spend_assumed")).otherwise(F.lit(0.0))
         for q in ("q10", "q50", "q90")}
    return (raw.withColumn("spend_assumed", spend)
            .withColumn("revenue_p10", C.round_half_even("q10", 2))
            .withColumn("revenue_p50", C.round_half_even("q50", 2))
            .withColumn("revenue_p90", C.round_half_even("q90", 2))
            .withColumn("roas_p10", C.round_half_even(F.least(r["q10"], r["q90"]), 3))
            .withColumn("roas_p50", C.round_half_even(r["q50"], 3))
            .withColumn("roas_p90", C.round_half_even(F.greatest(r["q10"], r["q90"]), 3)))


FORECAST_COLUMNS = [*KEYS, "forecast_period_days", *SIX, "spend_assumed", "historical_roas_p10",
                    "historical_roas_p50", "historical_roas_p90"]


def forecast_series(models: DataFrame, horizons=(30,), partitions: int | None = None) -> DataFrame:
    """Full forecast rows (rounded) with the model columns labels need."""
    return finalize(forecast_raw(models, horizons, partitions))


def forecast_series_table(forecasts: DataFrame) -> DataFrame:
    return forecasts.select(*FORECAST_COLUMNS, F.col("n_obs").alias("n_historical_obs"))


def blended_forecast(forecasts: DataFrame) -> DataFrame:
    """Portfolio forecast per horizon from the rounded channel rows: summed
    revenue quantiles and revenue-weighted ROAS of the same quantile.

    Channel rows number one per channel per horizon, so this aggregate is
    bounded by the number of channels."""
    ch = forecasts.filter(F.col("level") == "channel")
    aggs = []
    for q in ("p10", "p50", "p90"):
        aggs += [F.sum(f"revenue_{q}").alias(f"rev_{q}"),
                 F.sum(F.col(f"roas_{q}") * F.col(f"revenue_{q}")).alias(f"w_{q}")]
    g = ch.groupBy("forecast_period_days").agg(*aggs)
    cols = [F.col("forecast_period_days").cast("int")]
    cols += [C.round_half_even(F.coalesce(F.col(f"rev_{q}"), F.lit(0.0)), 2).alias(f"revenue_{q}")
             for q in ("p10", "p50", "p90")]
    cols += [C.round_half_even(F.when(F.col(f"rev_{q}") > 0, F.col(f"w_{q}") / F.col(f"rev_{q}"))
                               .otherwise(F.lit(0.0)), 3).alias(f"roas_{q}")
             for q in ("p10", "p50", "p90")]
    return g.select(*cols)


def prediction_table(forecasts: DataFrame, blend: DataFrame) -> DataFrame:
    """Channel, campaign-type, campaign and blended rows in the eleven-column
    layout, with placeholders in rolled-up keys."""
    lvl = F.col("level")
    key_id = (F.when(lvl == "campaign", F.col("campaign_id")).otherwise(F.lit(rules.ALL_CAMPAIGNS)))
    key_name = (F.when(lvl == "campaign", F.col("campaign_name")).otherwise(F.lit(rules.ALL_CAMPAIGNS)))
    key_type = (F.when(lvl == "channel", F.lit(rules.ALL_TYPES)).otherwise(F.col("campaign_type")))
    order = F.when(lvl == "channel", 0).when(lvl == "campaign_type", 1).otherwise(2)
    series = forecasts.select(key_id.alias("campaign_id"), key_name.alias("campaign_name"), "channel",
                              key_type.alias("campaign_type"),
                              F.col("forecast_period_days").cast("int"), *SIX, order.alias("_order"))
    blended = blend.select(F.lit(rules.ALL_CAMPAIGNS).alias("campaign_id"),
                           F.lit(rules.ALL_CAMPAIGNS).alias("campaign_name"),
                           F.lit(rules.ALL_CHANNELS).alias("channel"),
                           F.lit(rules.ALL_TYPES).alias("campaign_type"),
                           "forecast_period_days", *SIX, F.lit(3).alias("_order"))
    return series.unionByName(blended)


def top_campaigns(forecasts: DataFrame, k: int = 10) -> DataFrame:
    """Per horizon, the k campaigns with the largest P50 revenue; ties by
    channel, then campaign_id. The rank filter lets Spark keep only the top
    k per task before the exchange."""
    w = Window.partitionBy("forecast_period_days").orderBy(
        F.col("revenue_p50").desc(), F.col("channel").asc(), F.col("campaign_id").asc())
    return (forecasts.filter(F.col("level") == "campaign")
            .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select(F.col("forecast_period_days").cast("int"), F.col("rank").cast("int"), "channel",
                    "campaign_id", "campaign_name", "campaign_type", *SIX))


def channel_shares(forecasts: DataFrame) -> DataFrame:
    """Channels ranked by P50 revenue with their percent of the channel
    total (0 when the total is 0). One row per channel per horizon."""
    ch = forecasts.filter(F.col("level") == "channel")
    w = Window.partitionBy("forecast_period_days").orderBy(F.col("revenue_p50").desc(), F.col("channel").asc())
    total = F.sum("revenue_p50").over(Window.partitionBy("forecast_period_days"))
    return ch.select(F.col("forecast_period_days").cast("int"), "channel",
                     F.row_number().over(w).cast("int").alias("rank"), "revenue_p50",
                     F.when(total > 0, F.col("revenue_p50") * 100.0 / total).otherwise(F.lit(0.0)).alias("share_pct"))


def split_channel_forecast(facts: DataFrame, forecasts: DataFrame, horizon: int = 30) -> DataFrame:
    """Each channel's P50 revenue split among its campaigns by their share of
    its revenue over the last `horizon` days, so that ended campaigns get
    nothing. A channel without revenue in those days is split by all its days.

    What is known per channel, a few rows, is sent to the facts and campaigns. A
    window or a shuffle by channel would bring all of a channel's rows to one task."""
    latest = facts.groupBy("channel").agg(F.max("date").alias("latest"))
    recent = F.when(F.col("date") > F.date_sub("latest", horizon), F.col("revenue")).otherwise(F.lit(0.0))
    campaigns = facts.join(F.broadcast(latest), "channel").groupBy("channel", "campaign_id").agg(
        F.min_by("campaign_name", "date").alias("campaign_name"), F.min_by("campaign_type", "date").alias("campaign_type"),
        F.sum(recent).alias("recent_revenue"), F.sum("revenue").alias("all_revenue"))
    totals = campaigns.groupBy("channel").agg(F.sum("recent_revenue").alias("channel_recent"),
                                              F.sum("all_revenue").alias("channel_all"))
    expected = forecasts.filter((F.col("level") == "channel") & (F.col("forecast_period_days") == horizon)).select(
        "channel", F.col("revenue_p50").alias("channel_revenue_p50"))
    share = (F.when(F.col("channel_recent") > 0, F.col("recent_revenue") / F.col("channel_recent"))
             .when(F.col("channel_all") > 0, F.col("all_revenue") / F.col("channel_all")).otherwise(F.lit(0.0)))
    return campaigns.join(F.broadcast(totals), "channel").join(F.broadcast(expected), "channel").withColumn("share", share).select(
        F.lit(horizon).cast("int").alias("forecast_period_days"), "channel", "campaign_id", "campaign_name", "campaign_type",
        "recent_revenue", "share", "channel_revenue_p50", (F.col("share") * F.col("channel_revenue_p50")).alias("revenue_p50"))
