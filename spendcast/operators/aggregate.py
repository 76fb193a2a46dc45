"""Daily aggregates of the fact table and whole-history summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions import columns as C
from spendcast.functions import rules

SUMS5 = ["spend", "revenue", "clicks", "impressions", "conversions"]
SUMS6 = SUMS5 + ["daily_budget"]


def channel_daily(facts: DataFrame) -> DataFrame:
    """Per (date, channel): six sums, active campaigns (one fact each) and ROAS."""
    return (facts.groupBy("date", "channel")
            .agg(*[F.sum(c).alias(c) for c in SUMS6],
                 F.count("campaign_id").alias("n_campaigns"))
            .withColumn("roas", C.safe_ratio("revenue", "spend"))
            .select("date", "channel", *SUMS6, F.col("n_campaigns").cast("long"), "roas"))


def campaign_type_daily(facts: DataFrame) -> DataFrame:
    """Per (date, channel, campaign_type): five sums and ROAS."""
    return (facts.groupBy("date", "channel", "campaign_type")
            .agg(*[F.sum(c).alias(c) for c in SUMS5])
            .withColumn("roas", C.safe_ratio("revenue", "spend"))
            .select("date", "channel", "campaign_type", *SUMS5, "roas"))


def campaign_daily(facts: DataFrame) -> DataFrame:
    """Per campaign and day. Facts are already unique per (date, channel,
    campaign_id), so this is a projection: no shuffle is needed, and the
    mean budget of one fact is its budget."""
    return facts.select("date", "channel", "campaign_type", "campaign_id", "campaign_name",
                        *SUMS5, F.col("daily_budget").cast("double"),
                        C.safe_ratio("revenue", "spend").alias("roas"))


def daily_total_roas(facts: DataFrame) -> DataFrame:
    """All-channel daily ROAS on days with spend (one row per such day)."""
    return (facts.groupBy("date").agg(F.sum("revenue").alias("revenue"), F.sum("spend").alias("spend"))
            .filter(F.col("spend") > 0)
            .select("date", (F.col("revenue") / F.col("spend")).alias("roas")))


def _three_quantiles(n: str, q) -> list:
    few = F.col(n) < 3
    return [F.when(few, F.lit(0.0)).otherwise(q[i]).alias(name)
            for i, name in enumerate(["roas_p10", "roas_p50", "roas_p90"])]


def global_roas(facts: DataFrame) -> DataFrame:
    """P10/P50/P90 of all-channel daily ROAS over days with spend, exact
    with linear interpolation; zeros with fewer than three such days.

    One value per calendar day reaches the final aggregate, so its size is
    bounded by the length of the history, not by the number of rows."""
    days = daily_total_roas(facts)
    return (days.agg(F.count(F.lit(1)).alias("n_days"),
                     F.percentile("roas", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9))).alias("q"))
            .select(F.col("n_days").cast("long"), *_three_quantiles("n_days", F.col("q"))))


def approx_global_roas(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Like global_roas with a rank error of at most 1/accuracy of the days,
    from a mergeable quantile sketch, for histories too long to sort."""
    days = daily_total_roas(facts)
    return (days.agg(F.count(F.lit(1)).alias("n_days"),
                     F.percentile_approx("roas", [0.1, 0.5, 0.9], accuracy).alias("q"))
            .select(F.col("n_days").cast("long"), *_three_quantiles("n_days", F.col("q"))))


def quality_report(facts: DataFrame, expected=rules.EXPECTED_CHANNELS) -> DataFrame:
    """One row of data-quality figures over the facts."""
    expected_arr = F.array(*[F.lit(c) for c in expected])
    return facts.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("campaign_name").alias("n_campaigns"),
        F.count_distinct("channel").alias("n_channels"),
        F.count_distinct(F.when(F.col("daily_budget") == 0, F.col("campaign_name"))).alias("n_zero_budget_campaigns"),
        F.count_if((F.col("revenue") > 0) & (F.col("spend") == 0)).alias("n_revenue_without_spend"),
        F.min("date").alias("date_min"), F.max("date").alias("date_max"),
        F.collect_set("channel").alias("channels"),
    ).select(
        F.col("n_rows").cast("long"), F.col("n_campaigns").cast("long"), F.col("n_channels").cast("long"),
        F.col("n_zero_budget_campaigns").cast("long"), F.col("n_revenue_without_spend").cast("long"),
        "date_min", "date_max",
        (F.datediff("date_max", "date_min") + 1).cast("int").alias("n_days"),
        F.array_sort(F.array_except(expected_arr, F.coalesce("channels", F.array().cast("array<string>"))))
        .alias("missing_channels"))


def approx_daily_campaign_counts(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct active campaigns per (date, channel) and per channel over the
    whole history (date null), from HyperLogLog++ sketches; row counts exact."""
    return (facts.groupingSets([["date", "channel"], ["channel"]], "date", "channel")
            .agg(F.approx_count_distinct("campaign_id", rsd).alias("n_campaigns"),
                 F.count(F.lit(1)).alias("n_rows"))
            .select("date", "channel", F.col("n_campaigns").cast("long"), F.col("n_rows").cast("long")))
