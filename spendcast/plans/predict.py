"""Forecasting jobs: from fitted models to forecasts, tables and reports.

`predict` reads only the model store: it forecasts every series for the
horizon, writes the forecasts once (so the bootstrap runs once and a lost
executor recomputes from that file), then derives the blend, the
prediction table (CSV), top campaigns, summaries and the JSON report.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.functions import rules
from spendcast.operators import explain as E
from spendcast.operators import fit as FT
from spendcast.operators import forecast as FC
from spendcast.plans.ingest import load_facts
from spendcast.plans.train import default_store, ensure_store, train_store
from spendcast.session import output_dir, run_dir
from spendcast.sinks import outputs as O
from spendcast.sinks import store as S

SIX_STRUCT = ("struct<revenue_p10:double,revenue_p50:double,revenue_p90:double,"
              "roas_p10:double,roas_p50:double,roas_p90:double>")
REPORT_SCHEMA = (
    "generated_at timestamp, model_trained_at timestamp, channels_in_model array<string>, seed int, "
    f"horizon_days int, portfolio_summary string, blended_forecast {SIX_STRUCT}, "
    f"channel_forecasts map<string,{SIX_STRUCT}>, channel_summaries map<string,string>, "
    f"campaign_type_forecasts map<string,{SIX_STRUCT}>, campaign_type_summaries map<string,string>, "
    f"top_10_campaign_forecasts map<string,{SIX_STRUCT}>, top_10_campaign_summaries map<string,string>")


@dataclass
class PredictResult:
    forecasts: DataFrame
    predictions_path: str
    report_path: str


def forecasts_written(models: DataFrame, horizons, path: str) -> DataFrame:
    """Forecast every series and horizon, write once, read back."""
    return S.write_version(FC.forecast_series(models, horizons).drop("points"), path)


def predict(spark: SparkSession, store_dir: str, horizon: int = 30, out_dir: str | None = None) -> PredictResult:
    if horizon not in rules.HORIZONS:
        raise ValueError(f"horizon must be one of {rules.HORIZONS}")
    out_dir = out_dir or run_dir(spark, "predict")
    models, summary = S.load_store(spark, store_dir)
    fc = forecasts_written(models, [horizon], f"{out_dir}/forecasts")
    blend = FC.blended_forecast(fc)
    table = FC.prediction_table(fc, blend).drop("_order")
    preds_path = f"{out_dir}/predictions_csv"
    O.write_predictions(table, preds_path)
    top = FC.top_campaigns(fc)
    summaries = E.series_summary(fc, top)
    portfolio = E.portfolio_summary(fc, blend)
    report = O.forecast_report(fc, summaries, top, blend, portfolio, summary)
    report_path = f"{out_dir}/report_json"
    O.write_report(report, report_path)
    return PredictResult(fc, preds_path, report_path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).json(S.newest_version(spark, path))


# ---- jobs from freshly fitted models (no store) -----------------------------

def _models(spark: SparkSession, export_dir: str, levels=("channel", "campaign_type", "campaign")) -> DataFrame:
    return FT.fit_series(load_facts(spark, export_dir), levels)


def _forecasts(spark: SparkSession, export_dir: str, horizons=(30,)) -> DataFrame:
    return FC.forecast_series(_models(spark, export_dir), horizons)


def fit_series(spark: SparkSession, export_dir: str) -> DataFrame:
    return _models(spark, export_dir)


def series_stats(spark: SparkSession, export_dir: str) -> DataFrame:
    return _models(spark, export_dir).select(*FT.KEYS, "n_obs", "last_date", "daily_revenue_mean",
                                             "daily_revenue_std", "daily_spend_mean")


def linear_trend(spark: SparkSession, export_dir: str) -> DataFrame:
    return FT.linear_trend(FT.series_daily(load_facts(spark, export_dir)))


def weekday_seasonality(spark: SparkSession, export_dir: str) -> DataFrame:
    return _models(spark, export_dir).select(*FT.KEYS, "seasonal_dow")


def residual_pool(spark: SparkSession, export_dir: str) -> DataFrame:
    return _models(spark, export_dir).select(*FT.KEYS, F.size("residual_pool").cast("int").alias("pool_size"),
                                             "residual_pool")


def historical_roas(spark: SparkSession, export_dir: str) -> DataFrame:
    daily = FT.series_daily(load_facts(spark, export_dir))
    return (FT.fit_series_from_daily(daily)
            .select(*FT.KEYS, "n_spend_days", "historical_roas_p10", "historical_roas_p50", "historical_roas_p90"))


def approx_historical_roas(spark: SparkSession, export_dir: str) -> DataFrame:
    return FT.approx_historical_roas(FT.series_daily(load_facts(spark, export_dir)))


def point_forecast(spark: SparkSession, export_dir: str, horizon: int = 30) -> DataFrame:
    return FC.point_forecast(_models(spark, export_dir), [horizon])


def bootstrap_interval(spark: SparkSession, export_dir: str, horizon: int = 30) -> DataFrame:
    return FC.interval_table(FC.forecast_raw(_models(spark, export_dir), [horizon]), "bootstrap")


def parametric_interval(spark: SparkSession, export_dir: str, horizon: int = 30) -> DataFrame:
    return FC.parametric_intervals(_models(spark, export_dir), [horizon])


def forecast_series(spark: SparkSession, export_dir: str, horizon: int = 30) -> DataFrame:
    return FC.forecast_series_table(_forecasts(spark, export_dir, [horizon]))


def blended_forecast(spark: SparkSession, export_dir: str, horizon: int = 30) -> DataFrame:
    return FC.blended_forecast(FC.forecast_series(_models(spark, export_dir, ("channel",)), [horizon]))


def prediction_table(spark: SparkSession, export_dir: str, horizon: int = 30) -> DataFrame:
    return _with_blend(_models(spark, export_dir), [horizon])


def _with_blend(models: DataFrame, horizons) -> DataFrame:
    """The prediction table. The blend needs the channels alone, so no other
    series is forecast a second time. The models are written, as both read them."""
    models = S.write_version(models, run_dir(models.sparkSession, "models"))
    channels = FC.forecast_series(models.filter(F.col("level") == "channel"), horizons)
    return FC.prediction_table(FC.forecast_series(models, horizons).drop("points"),
                               FC.blended_forecast(channels.drop("points"))).drop("_order")


def top_campaigns(spark: SparkSession, export_dir: str, horizon: int = 30) -> DataFrame:
    fc = FC.forecast_series(_models(spark, export_dir, ("campaign",)), [horizon])
    return FC.top_campaigns(fc)


def channel_shares(spark: SparkSession, export_dir: str, horizon: int = 30) -> DataFrame:
    return FC.channel_shares(FC.forecast_series(_models(spark, export_dir, ("channel",)), [horizon]))


def split_channel_forecast(spark: SparkSession, export_dir: str, horizon: int = 30) -> DataFrame:
    """Campaign plans that add up to their channel's forecast. The facts are
    written once, since the forecast and the shares both read them."""
    facts = S.write_version(load_facts(spark, export_dir), run_dir(spark, "split_forecast"))
    return FC.split_channel_forecast(facts, FC.forecast_series(FT.fit_series(facts, ("channel",)), [horizon]), horizon)


def channel_forecast_30d(spark: SparkSession, export_dir: str) -> DataFrame:
    """What revenue and ROAS each channel should expect over the next 30
    days, straight from the exports (channel series only)."""
    fc = FC.forecast_series(_models(spark, export_dir, ("channel",)), [30])
    return fc.select("channel", *FC.SIX)


def trend_label(spark: SparkSession, export_dir: str) -> DataFrame:
    return E.trend_label(_models(spark, export_dir))


def confidence_label(spark: SparkSession, export_dir: str, horizon: int = 30) -> DataFrame:
    return E.confidence_label(_forecasts(spark, export_dir, [horizon]))


def roas_trajectory(spark: SparkSession, export_dir: str, horizon: int = 30) -> DataFrame:
    return E.roas_trajectory(_forecasts(spark, export_dir, [horizon]))


def series_summary(spark: SparkSession, export_dir: str, horizon: int = 30) -> DataFrame:
    fc = forecasts_written(_models(spark, export_dir), [horizon], run_dir(spark, "series_summary"))
    return (E.series_summary(fc, FC.top_campaigns(fc))
            .select(*FT.KEYS, "forecast_period_days", "trend_label", "confidence_label", "trajectory", "summary"))


def portfolio_summary(spark: SparkSession, export_dir: str, horizon: int = 30) -> DataFrame:
    fc = forecasts_written(_models(spark, export_dir, ("channel",)), [horizon], run_dir(spark, "portfolio_summary"))
    return E.portfolio_summary(fc, FC.blended_forecast(fc))


def multi_horizon_forecasts(spark: SparkSession, export_dir: str) -> DataFrame:
    """One fit, then every series and the blend for 30, 60 and 90 days."""
    return _with_blend(_models(spark, export_dir), rules.HORIZONS)


def forecast_backtest(spark: SparkSession, export_dir: str, horizon: int = 30, cutoff=None) -> DataFrame:
    """Fit on facts up to the cutoff (default: latest date minus H), forecast
    each series for H days after its own last date, and score against the
    revenue that followed. Actuals join the forecasts on the series key. The
    facts are written once, as the cutoff, the fit and the actuals all read them."""
    facts = S.write_version(load_facts(spark, export_dir), run_dir(spark, "backtest"))
    if cutoff is None:
        cutoff = facts.agg(F.max("date")).first()[0] - dt.timedelta(days=horizon)
    cut = F.lit(cutoff).cast("date")
    past = facts.filter(F.col("date") <= cut)
    fc = FC.forecast_series(FT.fit_series(past), [horizon]).drop("points")
    daily = FT.series_daily(facts).select(*FT.KEYS, "date", "revenue")
    # Campaign rows key on (channel, campaign_id); their model campaign_type is
    # the label, so match campaign series on a null type key.
    key_type = F.when(F.col("level") == "campaign", F.lit(None).cast("string")).otherwise(F.col("campaign_type"))
    f = fc.withColumn("type_key", key_type).alias("f")
    d = daily.alias("d")
    cond = ((F.col("f.level") == F.col("d.level")) & (F.col("f.channel") == F.col("d.channel"))
            & F.col("f.type_key").eqNullSafe(F.col("d.campaign_type"))
            & F.col("f.campaign_id").eqNullSafe(F.col("d.campaign_id"))
            & (F.col("d.date") > F.col("f.last_date"))
            & (F.col("d.date") <= F.date_add(F.col("f.last_date"), F.col("f.forecast_period_days"))))
    actual = (f.join(d, cond, "left")
              .groupBy(*[F.col(f"f.{k}") for k in FT.KEYS], F.col("f.forecast_period_days"), F.col("f.last_date"),
                       F.col("f.revenue_p10"), F.col("f.revenue_p50"), F.col("f.revenue_p90"))
              .agg(F.coalesce(F.sum("d.revenue"), F.lit(0.0)).alias("actual_revenue")))
    return actual.select(
        *FT.KEYS, F.col("forecast_period_days").cast("int"), "last_date", "actual_revenue",
        "revenue_p10", "revenue_p50", "revenue_p90",
        F.abs(F.col("actual_revenue") - F.col("revenue_p50")).alias("abs_error"),
        ((F.col("revenue_p10") <= F.col("actual_revenue")) & (F.col("actual_revenue") <= F.col("revenue_p90")))
        .cast("int").alias("covered"))


# ---- jobs through the model store -------------------------------------------

def predictions_dir(spark: SparkSession, export_dir: str, horizon: int) -> str:
    """Where the predictions and report of a horizon are kept and replaced."""
    return output_dir(spark, export_dir, f"predictions_{horizon}")


def predict_forecasts(spark: SparkSession, export_dir: str, horizon: int = 30, store_dir: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Forecast from the export folder's model store (trained first only
    when there is none or the exports changed); rows read back from the
    written CSV, which replaces the horizon's earlier one."""
    res = predict(spark, ensure_store(spark, export_dir, store_dir), horizon,
                  out_dir or predictions_dir(spark, export_dir, horizon))
    return O.read_predictions(spark, res.predictions_path)


def train_and_predict(spark: SparkSession, export_dir: str, horizon: int = 30, store_dir: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """The one-command flow: check, fit, replace the store, forecast from it
    and write predictions and report."""
    store_dir = store_dir or default_store(spark, export_dir)
    train_store(spark, export_dir, store_dir)
    res = predict(spark, store_dir, horizon, out_dir or predictions_dir(spark, export_dir, horizon))
    return O.read_predictions(spark, res.predictions_path)


def write_predictions(spark: SparkSession, export_dir: str, horizon: int = 30, store_dir: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Rows read back from the written prediction CSV."""
    return predict_forecasts(spark, export_dir, horizon, store_dir, out_dir)


def forecast_report(spark: SparkSession, export_dir: str, horizon: int = 30, store_dir: str | None = None,
                    out_dir: str | None = None) -> DataFrame:
    res = predict(spark, ensure_store(spark, export_dir, store_dir), horizon,
                  out_dir or predictions_dir(spark, export_dir, horizon))
    return read_report(spark, res.report_path)


def backtest_accuracy(spark: SparkSession, export_dir: str, horizon: int = 30) -> DataFrame:
    """Forecast quality per level and channel from the backtest: series
    scored, mean absolute error, weighted absolute percentage error (null
    without actual revenue), mean bias of P50 and the share of actuals that
    fell inside the P10-P90 range."""
    return accuracy_summary(forecast_backtest(spark, export_dir, horizon))


def accuracy_summary(backtest: DataFrame) -> DataFrame:
    g = backtest.groupBy("level", "channel", "forecast_period_days").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.avg("abs_error").alias("mae"),
        F.sum("abs_error").alias("_abs"),
        F.sum("actual_revenue").alias("_actual"),
        F.avg(F.col("revenue_p50") - F.col("actual_revenue")).alias("bias"),
        F.avg("covered").alias("coverage"))
    return g.select("level", "channel", "forecast_period_days", F.col("n_series").cast("long"), "mae",
                    F.when(F.col("_actual") > 0, F.col("_abs") / F.col("_actual")).alias("wape"),
                    "bias", "coverage")
