"""The prediction CSV and the nested JSON report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.operators.forecast import PREDICTION_COLUMNS, SIX
from spendcast.sinks.store import new_version, newest_version

PREDICTION_SCHEMA = ("campaign_id string, campaign_name string, channel string, campaign_type string, "
                     "forecast_period_days int, revenue_p10 double, revenue_p50 double, revenue_p90 double, "
                     "roas_p10 double, roas_p50 double, roas_p90 double")


def write_predictions(table: DataFrame, path: str) -> None:
    """Headered CSV in the fixed column order, as a new version under path.
    The earlier output stays the current one until this one is complete. Text
    with commas, quotes or line breaks is quoted; text is written as it is,
    edge white space included."""
    (table.select(*PREDICTION_COLUMNS).write
     .option("header", True).option("quoteAll", False).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(new_version(path)))


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete output under path."""
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .schema(PREDICTION_SCHEMA).csv(newest_version(spark, path)))


def six_struct() -> F.Column:
    return F.struct(*[F.col(c).cast("double").alias(c) for c in SIX])


def forecast_report(forecasts: DataFrame, summaries: DataFrame, top: DataFrame, blend: DataFrame,
                    portfolio: DataFrame, summary_row: DataFrame) -> DataFrame:
    """One row per horizon: run metadata, the portfolio text and blend, and
    maps of forecasts and summaries for channels (by channel), campaign
    types (by channel|type) and the top campaigns (by channel|name|id).
    Every map is bounded: channels, their types, and ten campaigns."""
    h = "forecast_period_days"
    ch = forecasts.filter(F.col("level") == "channel")
    ty = forecasts.filter(F.col("level") == "campaign_type")
    ty_key = F.concat_ws("|", "channel", "campaign_type")
    top_key = F.concat_ws("|", "channel", F.coalesce("campaign_name", F.lit("")), F.coalesce("campaign_id", F.lit("")))

    def fmap(df, key):
        return F.map_from_entries(F.collect_list(F.struct(key.alias("k"), six_struct().alias("v"))))

    def smap(df, key):
        return F.map_from_entries(F.collect_list(F.struct(key.alias("k"), F.col("summary").alias("v"))))

    empty_f = F.create_map().cast("map<string,struct<revenue_p10:double,revenue_p50:double,revenue_p90:double,roas_p10:double,roas_p50:double,roas_p90:double>>")
    empty_s = F.create_map().cast("map<string,string>")
    chf = ch.groupBy(h).agg(fmap(ch, F.col("channel")).alias("channel_forecasts"),
                            F.array_sort(F.collect_list("channel")).alias("channels_in_model"))
    chs = (summaries.filter(F.col("level") == "channel").groupBy(h)
           .agg(smap(None, F.col("channel")).alias("channel_summaries")))
    tyf = ty.groupBy(h).agg(fmap(ty, ty_key).alias("campaign_type_forecasts"))
    tys = (summaries.filter(F.col("level") == "campaign_type").groupBy(h)
           .agg(smap(None, ty_key).alias("campaign_type_summaries")))
    tpf = top.groupBy(h).agg(fmap(top, top_key).alias("top_10_campaign_forecasts"))
    tps = (summaries.filter(F.col("level") == "campaign").groupBy(h)
           .agg(smap(None, top_key).alias("top_10_campaign_summaries")))
    base = portfolio.select(h, F.col("summary").alias("portfolio_summary"))
    base = base.join(blend.select(h, six_struct().alias("blended_forecast")), h, "left")
    for part in (chf, chs, tyf, tys, tpf, tps):
        base = base.join(part, h, "left")
    meta = summary_row.select(F.col("trained_at").alias("model_trained_at"), F.col("seed").cast("int").alias("seed"),
                              F.lit(1).alias("_one"))
    out = base.withColumn("_one", F.lit(1)).join(F.broadcast(meta), "_one", "left")
    return out.select(
        F.current_timestamp().alias("generated_at"), "model_trained_at",
        F.coalesce("channels_in_model", F.array().cast("array<string>")).alias("channels_in_model"),
        F.coalesce("seed", F.lit(42)).alias("seed"), F.col(h).cast("int").alias("horizon_days"),
        "portfolio_summary", "blended_forecast",
        F.coalesce("channel_forecasts", empty_f).alias("channel_forecasts"),
        F.coalesce("channel_summaries", empty_s).alias("channel_summaries"),
        F.coalesce("campaign_type_forecasts", empty_f).alias("campaign_type_forecasts"),
        F.coalesce("campaign_type_summaries", empty_s).alias("campaign_type_summaries"),
        F.coalesce("top_10_campaign_forecasts", empty_f).alias("top_10_campaign_forecasts"),
        F.coalesce("top_10_campaign_summaries", empty_s).alias("top_10_campaign_summaries"))


def write_report(report: DataFrame, path: str) -> None:
    """One JSON line per horizon, as a new version under path."""
    report.coalesce(1).write.json(new_version(path))
