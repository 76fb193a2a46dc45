"""Calendar, rolling, lag and budget features, and the tree model's matrix.

Windows are partitioned by series key and ordered by date; frames count
rows, not days, so gaps in a series are skipped.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions import columns as C
from spendcast.functions import rules

CALENDAR_COLUMNS = ["day_of_week", "month", "week_of_year", "quarter", "is_weekend",
                    "dow_sin", "dow_cos", "month_sin", "month_cos", "woy_sin", "woy_cos"]


def calendar_features(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Weekday (Monday 0), month, ISO week, quarter, weekend flag and their
    sine/cosine cycles."""
    d = F.col(date_col)
    two_pi = 2 * math.pi
    return (df.withColumn("day_of_week", F.weekday(d).cast("int"))
            .withColumn("month", F.month(d).cast("int"))
            .withColumn("week_of_year", F.weekofyear(d).cast("int"))
            .withColumn("quarter", F.quarter(d).cast("int"))
            .withColumn("is_weekend", (F.col("day_of_week") >= 5).cast("int"))
            .withColumn("dow_sin", F.sin(two_pi * F.col("day_of_week") / 7))
            .withColumn("dow_cos", F.cos(two_pi * F.col("day_of_week") / 7))
            .withColumn("month_sin", F.sin(two_pi * F.col("month") / 12))
            .withColumn("month_cos", F.cos(two_pi * F.col("month") / 12))
            .withColumn("woy_sin", F.sin(two_pi * F.col("week_of_year") / 52))
            .withColumn("woy_cos", F.cos(two_pi * F.col("week_of_year") / 52)))


def rolling_features(df: DataFrame, keys: list[str], cols, windows, order: str = "date") -> DataFrame:
    """{c}_roll{w}_mean / _std over the current row and the w-1 rows before
    it in the series; sample std, 0 for a single row."""
    base = Window.partitionBy(*keys).orderBy(order)
    out = df
    for c in cols:
        for w in windows:
            frame = base.rowsBetween(-(w - 1), 0)
            out = (out.withColumn(f"{c}_roll{w}_mean", F.avg(c).over(frame))
                   .withColumn(f"{c}_roll{w}_std", F.coalesce(F.stddev_samp(c).over(frame), F.lit(0.0))))
    return out


def lag_features(df: DataFrame, keys: list[str], cols, lags, order: str = "date") -> DataFrame:
    """{c}_lag{k}: the value k rows earlier in the series, else 0."""
    w = Window.partitionBy(*keys).orderBy(order)
    out = df
    for c in cols:
        for k in lags:
            out = out.withColumn(f"{c}_lag{k}", F.coalesce(F.lag(c, k).over(w), F.lit(0.0)))
    return out


def budget_utilization(df: DataFrame) -> DataFrame:
    return df.withColumn("budget_util", C.safe_ratio("spend", "daily_budget"))


def rolling_names(cols, windows) -> list[str]:
    return [f"{c}_roll{w}_{s}" for c in cols for w in windows for s in ("mean", "std")]


def lag_names(cols, lags) -> list[str]:
    return [f"{c}_lag{k}" for c in cols for k in lags]


def channel_features(channel_days: DataFrame) -> DataFrame:
    """Channel-day rows with every feature of the channel level."""
    cols = ["spend", "revenue", "roas"]
    df = calendar_features(channel_days)
    df = rolling_features(df, ["channel"], cols, rules.ROLLING_WINDOWS_CHANNEL)
    df = lag_features(df, ["channel"], cols, rules.LAGS_CHANNEL)
    return budget_utilization(df)


def series_features(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Campaign-type or campaign rows: calendar, trailing 7/14-row spend and
    revenue statistics, revenue lags 1 and 7."""
    df = calendar_features(daily)
    df = rolling_features(df, keys, ["spend", "revenue"], rules.ROLLING_WINDOWS_SERIES)
    df = lag_features(df, keys, ["revenue"], rules.LAGS_SERIES)
    return df.select("date", *keys, *CALENDAR_COLUMNS,
                     *rolling_names(["spend", "revenue"], rules.ROLLING_WINDOWS_SERIES),
                     *lag_names(["revenue"], rules.LAGS_SERIES))


def channel_numeric_columns() -> list[str]:
    return (["spend", "revenue", "clicks", "impressions", "conversions", "daily_budget",
             "n_campaigns", "roas"] + CALENDAR_COLUMNS
            + rolling_names(["spend", "revenue", "roas"], rules.ROLLING_WINDOWS_CHANNEL)
            + lag_names(["spend", "revenue", "roas"], rules.LAGS_CHANNEL) + ["budget_util"])


def one_hot_name(channel: str) -> str:
    return f"ch_{channel}"


def feature_matrix(channel_feats: DataFrame, channels: list[str]) -> DataFrame:
    """Date, channel, every numeric channel-day column and one 0/1 column
    per channel (no level dropped); nulls as 0.

    `channels` is the sorted list of channel names, a bounded set (one per
    ad platform)."""
    num = channel_numeric_columns()
    onehot = [(F.col("channel") == F.lit(ch)).cast("int").alias(one_hot_name(ch)) for ch in channels]
    return (channel_feats.select("date", "channel", *[F.col(c).cast("double").alias(c) for c in num], *onehot)
            .fillna(0))


def predictor_columns(channels: list[str]) -> list[str]:
    return [c for c in channel_numeric_columns() if c != "revenue"] + [one_hot_name(ch) for ch in channels]


def constant_features(matrix: DataFrame, predictors: list[str]) -> DataFrame:
    """Predictors whose minimum equals their maximum over all rows."""
    stats = matrix.agg(*[F.struct(F.lit(p).alias("feature"),
                                  (F.min(F.col(f"`{p}`")) == F.max(F.col(f"`{p}`"))).alias("constant"))
                         for p in predictors])
    return (stats.select(F.explode(F.array(*[F.col(f"`{c}`") for c in stats.columns])).alias("s"))
            .filter(F.coalesce(F.col("s.constant"), F.lit(True)))
            .select("s.feature"))
