"""What changed: revenue between two periods, the level of a series, and facts as rows landed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.operators import clean as CL
from spendcast.operators import fit as FT

FACT = ["date", "channel", "campaign_id"]


def revenue_change_drivers(facts: DataFrame, days: int = 30, end: dt.date | None = None) -> DataFrame:
    """Each campaign's revenue change from the `days` before to the `days` up to
    `end` (default: the last day), split into parts from changed spend, from
    changed ROAS, and from revenue without spend."""
    last = F.lit(end).cast("date") if end else F.lit(facts.agg(F.max("date")).first()[0]).cast("date")
    near = facts.filter((F.col("date") <= last) & (F.col("date") > F.date_sub(last, 2 * days)))
    later = F.col("date") > F.date_sub(last, days)

    def total(measure: str, when: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(when, F.col(measure))), F.lit(0.0))

    sums = near.groupBy("channel", "campaign_id").agg(
        total("spend", ~later).alias("spend_before"), total("spend", later).alias("spend_after"),
        total("revenue", ~later).alias("revenue_before"), total("revenue", later).alias("revenue_after"))
    # The name is that of the campaign's first day, as in its model.
    names = facts.groupBy("channel", "campaign_id").agg(F.min(F.struct("date", "campaign_name"))["campaign_name"].alias("campaign_name"))
    s, n = sums.alias("s"), names.alias("n")
    named = s.join(n, (F.col("s.channel") == F.col("n.channel")) & F.col("s.campaign_id").eqNullSafe(F.col("n.campaign_id")))
    own = {p: F.when(F.col(f"spend_{p}") > 0, F.col(f"revenue_{p}") / F.col(f"spend_{p}")) for p in ("before", "after")}
    before, after = (F.coalesce(own[a], own[b], F.lit(0.0)) for a, b in (("before", "after"), ("after", "before")))
    return (named.withColumn("spend_effect", (F.col("spend_after") - F.col("spend_before")) * (before + after) / 2)
            .withColumn("roas_effect", (after - before) * (F.col("spend_before") + F.col("spend_after")) / 2)
            .select("s.channel", "s.campaign_id", "campaign_name", "spend_before", "spend_after", "revenue_before", "revenue_after",
                    "spend_effect", "roas_effect",
                    (F.col("revenue_after") - F.col("revenue_before") - F.col("spend_effect") - F.col("roas_effect")).alias("other_effect")))


def series_breaks(daily: DataFrame, least: int = 14) -> DataFrame:
    """Where the mean revenue of each daily series (fit.series_daily) changed most:
    the split into two parts of at least `least` days that leaves the smallest squared
    error. Shorter and constant series are left out.

    A series has one row per day at most, so one task can hold it."""
    series = Window.partitionBy(*FT.KEYS)
    ordered = series.orderBy("date")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, -1)
    # Distances from the mean keep the sums small, and so exact enough to compare.
    d = (daily.withColumn("mean", F.avg("revenue").over(series)).withColumn("off", F.col("revenue") - F.col("mean"))
         .withColumn("n", F.count("*").over(series)).withColumn("total", F.sum(F.col("off") * F.col("off")).over(series))
         .withColumn("n_before", F.row_number().over(ordered) - 1).withColumn("sum_before", F.sum("off").over(so_far))
         .withColumn("varies", F.max("revenue").over(series) > F.min("revenue").over(series))
         # A campaign's type is that of its first day, as in its model.
         .withColumn("campaign_type", F.coalesce("campaign_type", F.first("fact_type").over(ordered)))
         .filter(F.col("varies") & (F.col("n_before") >= least) & (F.col("n") - F.col("n_before") >= least)))
    # The offsets add up to 0, so both parts have the same sum but for its sign.
    gained = F.col("sum_before") * F.col("sum_before") * (1 / F.col("n_before") + 1 / (F.col("n") - F.col("n_before")))
    d = d.withColumn("gained", gained).withColumn("most", F.max("gained").over(Window.partitionBy(*FT.KEYS)))
    first = d.filter(F.col("gained") > F.col("most") - 1e-9 * F.col("total")).groupBy(*FT.KEYS).agg(F.min_by(F.struct(
        "date", "n", "n_before", "mean", "sum_before", "gained", "total"), "date").alias("b"))
    after = F.col("b.n") - F.col("b.n_before")
    return first.select(
        *FT.KEYS, F.col("b.date").alias("break_date"), F.col("b.n_before").cast("long").alias("n_before"), after.cast("long").alias("n_after"),
        (F.col("b.mean") + F.col("b.sum_before") / F.col("b.n_before")).alias("mean_before"),
        (F.col("b.mean") - F.col("b.sum_before") / after).alias("mean_after"),
        F.least(F.lit(1.0), F.col("b.gained") / F.col("b.total")).alias("explained"))


def fact_versions(cleaned: DataFrame) -> DataFrame:
    """Every fact as it was known from one landing to the next: the sums, and the
    smallest name and type, over its rows landed so far.

    Rows are added up by landing first. What is then put in order is one row per
    landing of one fact, however many rows the fact has."""
    landed = cleaned.groupBy(*FACT, F.col("loaded_at").alias("known_from")).agg(
        *[F.sum(m).alias(m) for m in CL.MEASURES], F.min(F.struct("campaign_name", "campaign_type")).alias("first"))
    order = Window.partitionBy(*FACT).orderBy("known_from")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return landed.select(
        *FACT, "known_from", F.lead("known_from").over(order).alias("known_until"), F.min("first").over(so_far).alias("first"),
        *[F.sum(m).over(so_far).alias(m) for m in CL.MEASURES]).select(
        *FACT, "known_from", "known_until", "first.campaign_name", "first.campaign_type", *CL.MEASURES)


def facts_as_of(versions: DataFrame, moment: dt.datetime | str) -> DataFrame:
    """The facts as they were known at a moment, to report or fit without hindsight."""
    at = F.lit(moment).cast("timestamp")
    known = (F.col("known_from") <= at) & (F.col("known_until").isNull() | (F.col("known_until") > at))
    return CL.kpi_ratios(versions.filter(known)).select(*CL.FACT_COLUMNS, *CL.RATIO_COLUMNS)
