"""From raw export rows to unique daily campaign facts.

Per source, one projection maps the role columns onto a shared layout
(`normalize_source`), then dates are parsed, spend is rescaled when the
export reports it in millionths, measures are cleaned, keys sanitised and
campaign types mapped to the shared taxonomy. The sources are stacked
(`union_sources`) and rows of one day, channel and campaign are summed
(`merge_duplicates`); ratios come last, from the sums (`kpi_ratios`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.functions import columns as C
from spendcast.functions import rules
from spendcast.operators.quantiles import exact_medians
from spendcast.sources.exports import Exports, _union_all

MEASURES = list(rules.MEASURE_ROLES)

FACT_COLUMNS = ["date", "channel", "campaign_id", "campaign_name", "campaign_type",
                *MEASURES]
RATIO_COLUMNS = ["roas", "cpc", "ctr", "cvr"]


def _field(df: DataFrame, name: str | None) -> T.StructField | None:
    if name is None:
        return None
    for f in df.schema.fields:
        if f.name == name:
            return f
    return None


def stage_source(df: DataFrame, source: str, roles: dict[str, str | None]) -> DataFrame:
    """One source's rows in the shared layout, with raw and cleaned values
    side by side (spend not yet rescaled).

    Absent roles: id takes the name, name 'Unknown', type the channel's
    default type, conversions the revenue value, other measures 0.
    """
    def col(role):
        f = _field(df, roles.get(role))
        return (F.col(f"`{f.name}`"), f.dataType) if f is not None else (None, None)

    channel = C.channel_of_file(F.col(rules.FILE_COLUMN))
    default_type = C.default_type_of_channel(channel)
    date_c, date_t = col("date")
    id_c, id_t = col("campaign_id")
    name_c, _ = col("campaign_name")
    type_c, _ = col("campaign_type")

    date_text = date_c.cast("string") if date_c is not None else F.lit(None).cast("string")
    raw_name = name_c.cast("string") if name_c is not None else F.lit(None).cast("string")
    if id_c is not None:
        raw_id = id_c.try_cast(T.LongType()) if not isinstance(id_t, T.LongType) else id_c
        id_value = C.id_text(id_c, id_t)
    else:
        raw_id = F.lit(None).cast("long")
        id_value = C.sanitize_name(raw_name) if name_c is not None else F.lit(None).cast("string")
    name_value = raw_name if name_c is not None else F.lit("Unknown")
    type_value = type_c.cast("string") if type_c is not None else default_type

    landed = F.col(rules.LOADED_AT_COLUMN) if rules.LOADED_AT_COLUMN in df.columns else F.lit(None)
    cols = [F.lit(source).alias("source"), F.col(rules.FILE_COLUMN).alias("src_file"),
            landed.cast("timestamp").alias("loaded_at"),
            channel.alias("channel"), date_text.alias("date_text"),
            raw_id.alias("raw_id"), id_value.alias("campaign_id_raw"),
            raw_name.alias("raw_name"), name_value.alias("campaign_name_raw"),
            type_value.alias("raw_type")]
    present = {}
    for m in MEASURES:
        c, t = col(m)
        present[m] = c is not None
        if c is not None:
            cols.append(C.as_double(c, t).alias(f"{m}_raw"))
        elif m == "conversions":
            rc, rt = col("revenue")
            cols.append((C.as_double(rc, rt) if rc is not None else F.lit(0.0)).alias(f"{m}_raw"))
        else:
            cols.append(F.lit(0.0).alias(f"{m}_raw"))
    # An absent role is neither missing nor negative; a copied one follows its source.
    for m in MEASURES:
        copied = (m == "conversions" and not present[m])
        cols.append(F.lit(not present[m] and not copied).alias(f"{m}_absent"))
        cols.append(F.lit(copied).alias(f"{m}_copied"))
    return df.select(*cols)


def staged_rows(exports: Exports, roles: dict[str, dict[str, str | None]]) -> DataFrame:
    return _union_all([stage_source(df, s, roles[s]) for s, df in exports.frames.items()])


def normalize_source(staged: DataFrame) -> DataFrame:
    """Role columns in the shared layout, values unchanged, before cleaning."""
    return staged.select(
        "source", "channel", "date_text",
        F.col("campaign_id_raw").alias("campaign_id"),
        F.col("campaign_name_raw").alias("campaign_name"),
        F.col("raw_type").alias("campaign_type"),
        *[F.col(f"{m}_raw").alias(m) for m in MEASURES])


def parse_dates(staged: DataFrame) -> DataFrame:
    """Per source and distinct date text: the parsed day (null when the
    text is not a valid yyyy-M-d day), row count and whether rows drop."""
    return (staged.groupBy("source", "date_text").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("source", "date_text", C.parse_day("date_text").alias("date"), "n_rows")
            .withColumn("dropped", F.col("date").isNull()))


def spend_for_decision(staged: DataFrame) -> DataFrame:
    """Spend with missing and non-numeric values as 0, all rows."""
    s = F.col("spend_raw")
    return staged.select("source", F.when(C.is_missing_number(s), F.lit(0.0)).otherwise(s).alias("spend"))


def micros_decisions(staged: DataFrame, threshold: float = rules.MICROS_MEDIAN_THRESHOLD) -> DataFrame:
    """Per source: is spend in millionths (median positive spend above the
    threshold), and the divisor to currency units.

    Decided exactly in one combinable pass: with m positive values of which
    a are above the threshold, the median is above it when 2a > m; when
    2a = m it is the mean of the largest value at or below the threshold and
    the smallest above it. The statistics merge across row sets, so
    incremental and streaming loads reach the same decision.
    """
    return decisions_from_stats(spend_stats(staged, None, threshold), threshold)


def rescale_micros(staged: DataFrame, roles: dict[str, dict[str, str | None]],
                   threshold: float = rules.MICROS_MEDIAN_THRESHOLD) -> DataFrame:
    """The micros decision with the exact median of positive spend, for each
    source in `roles`."""
    medians = exact_medians(spend_for_decision(staged).filter("spend > 0"), ["source"], "spend")
    columns = staged.sparkSession.createDataFrame([(s, r.get("spend")) for s, r in roles.items()],
                                                  "source string, spend_column string")
    micros = F.coalesce(F.col("median") > threshold, F.lit(False))
    return columns.join(medians, "source", "left").select(
        "source", "spend_column", F.coalesce("n", F.lit(0)).cast("long").alias("n_positive"),
        F.col("median").alias("median_positive"), micros.alias("micros"),
        F.when(micros, rules.MICROS_DIVISOR).otherwise(1.0).alias("divisor"))


def cleaned_rows(staged: DataFrame, divisors: DataFrame | None) -> DataFrame:
    """Rows with a valid day, measures cleaned, spend in currency units,
    keys sanitised and types mapped; raw values kept for reporting.
    Without divisors spend stays in the export's own unit."""
    dated = staged.withColumn("date", C.parse_day("date_text")).filter(F.col("date").isNotNull())
    if divisors is not None:
        dated = dated.join(F.broadcast(divisors.select("source", "divisor")), "source", "left")
    else:
        dated = dated.withColumn("divisor", F.lit(1.0))
    cleaned = []
    for m in MEASURES:
        v = C.clean_measure(F.col(f"{m}_raw"))
        if m == "spend":
            v = v / F.coalesce(F.col("divisor"), F.lit(1.0))
        cleaned.append(v.alias(m))
    return dated.select("*", *cleaned,
                        F.col("campaign_id_raw").alias("campaign_id"),
                        C.sanitize_name("campaign_name_raw").alias("campaign_name"),
                        C.canonical_type("raw_type").alias("campaign_type"))


def clean_measures_report(cleaned: DataFrame) -> DataFrame:
    """Per source and measure: kept rows, values zeroed for being missing or
    negative, and the total of the cleaned values."""
    per_measure = []
    for m in MEASURES:
        raw = F.col(f"{m}_raw")
        counted = ~F.col(f"{m}_absent") & ~F.col(f"{m}_copied")
        per_measure.append(F.struct(
            F.lit(m).alias("measure"),
            F.when(counted & C.is_missing_number(raw), 1).otherwise(0).alias("missing"),
            F.when(counted & ~C.is_missing_number(raw) & (raw < 0), 1).otherwise(0).alias("negative"),
            F.col(m).alias("value")))
    return (cleaned.select("source", F.explode(F.array(*per_measure)).alias("x"))
            .groupBy("source", "x.measure")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("x.missing").alias("n_missing"),
                 F.sum("x.negative").alias("n_negative"), F.sum("x.value").alias("total"))
            .select("source", "measure", F.col("n_rows").cast("long"),
                    F.col("n_missing").cast("long"), F.col("n_negative").cast("long"),
                    F.col("total").cast("double")))


def sanitize_keys_report(staged: DataFrame) -> DataFrame:
    """Per source and distinct raw (id, name): the clean text keys."""
    return (staged.groupBy("source", "raw_id", "raw_name")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.first("campaign_id_raw").alias("campaign_id"))
            .select("source", "raw_id", "raw_name", "campaign_id",
                    C.sanitize_name("raw_name").alias("campaign_name"), "n_rows"))


def canonical_types_report(staged: DataFrame) -> DataFrame:
    """Per source and raw type value: its taxonomy label and row count."""
    return (staged.groupBy("source", "raw_type").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("source", "raw_type", C.canonical_type("raw_type").alias("campaign_type"),
                    "n_rows"))


def union_sources(cleaned: DataFrame) -> DataFrame:
    """All sources' cleaned rows stacked in the fact layout, repeats kept."""
    return cleaned.select(*FACT_COLUMNS)


def summed_by_name(rows: DataFrame, keys: list[str], count: str) -> DataFrame:
    """The measures summed and the rows counted by keys, with the smallest
    (name, type) pair as `first`.

    Rows are summed by name and type first, which Spark does in hash tables
    before the shuffle; only the few rows left are sorted for the smallest pair.
    """
    named = rows.groupBy(*keys, "campaign_name", "campaign_type").agg(
        *[F.sum(m).alias(m) for m in MEASURES], F.count(F.lit(1)).alias(count))
    return named.groupBy(*keys).agg(
        *[F.sum(m).alias(m) for m in MEASURES], F.min(F.struct("campaign_name", "campaign_type")).alias("first"),
        F.sum(count).alias(count))


def merge_duplicates(rows: DataFrame) -> DataFrame:
    """One fact per (date, channel, campaign_id): measures summed (repeated
    rows add again), name and type from the smallest (name, type) pair."""
    return (summed_by_name(rows, ["date", "channel", "campaign_id"], "n_merged")
            .select("date", "channel", "campaign_id", "first.campaign_name", "first.campaign_type",
                    *MEASURES, "n_merged"))


def kpi_ratios(facts: DataFrame) -> DataFrame:
    """roas, cpc, ctr and cvr from the summed measures; 0 without a divisor."""
    return (facts.withColumn("roas", C.safe_ratio("revenue", "spend"))
            .withColumn("cpc", C.safe_ratio("spend", "clicks"))
            .withColumn("ctr", C.safe_ratio("clicks", "impressions", 100.0))
            .withColumn("cvr", C.safe_ratio("conversions", "clicks", 100.0)))


PARTIAL_COLUMNS = ["source", "date", "channel", "campaign_id", "spend_units", "revenue", "clicks",
                   "impressions", "conversions", "daily_budget", "first", "n_rows"]


def partial_facts(cleaned_unscaled: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Mergeable partial facts per (source, date, channel, campaign_id):
    sums with spend still in the source's unit, the smallest (name, type)
    and the row count. Partials of disjoint row sets combine by summing."""
    keys = (extra_keys or []) + ["source", "date", "channel", "campaign_id"]
    return (summed_by_name(cleaned_unscaled, keys, "n_rows").withColumnRenamed("spend", "spend_units")
            .select(*(extra_keys or []), *PARTIAL_COLUMNS))


def combined_partials(partials: DataFrame) -> DataFrame:
    """Partial facts of several row sets as those of all their rows."""
    sums = [F.sum(c).alias(c) for c in ("spend_units", *MEASURES[1:])]
    return partials.groupBy("source", "date", "channel", "campaign_id").agg(
        *sums, F.min("first").alias("first"), F.sum("n_rows").alias("n_rows"))


def spend_stats(staged: DataFrame, extra_keys: list[str] | None = None,
                threshold: float = rules.MICROS_MEDIAN_THRESHOLD) -> DataFrame:
    """Mergeable statistics behind the micros decision, per source."""
    s = F.col("spend")
    t = F.lit(threshold)
    return (spend_for_decision_with(staged, extra_keys).groupBy(*(extra_keys or []), "source")
            .agg(F.count_if(s > 0).alias("n_positive"), F.count_if(s > t).alias("n_above"),
                 F.max(F.when((s > 0) & (s <= t), s)).alias("max_at_or_below"),
                 F.min(F.when(s > t, s)).alias("min_above")))


def spend_for_decision_with(staged: DataFrame, extra_keys: list[str] | None) -> DataFrame:
    s = F.col("spend_raw")
    return staged.select(*(extra_keys or []), "source",
                         F.when(C.is_missing_number(s), F.lit(0.0)).otherwise(s).alias("spend"))


def combined_stats(stats: DataFrame) -> DataFrame:
    """The spend statistics of all row sets together."""
    return stats.groupBy("source").agg(F.sum("n_positive").alias("n_positive"), F.sum("n_above").alias("n_above"),
                                       F.max("max_at_or_below").alias("max_at_or_below"), F.min("min_above").alias("min_above"))


def decisions_from_stats(stats: DataFrame, threshold: float = rules.MICROS_MEDIAN_THRESHOLD) -> DataFrame:
    """Combine spend statistics of any number of row sets into the per-source
    micros decision (the same decision as over all their rows at once)."""
    t = F.lit(threshold)
    g = combined_stats(stats)
    micros = (F.when(F.col("n_positive") == 0, F.lit(False))
              .when(F.col("n_above") * 2 > F.col("n_positive"), F.lit(True))
              .when(F.col("n_above") * 2 == F.col("n_positive"),
                    (F.col("max_at_or_below") + F.col("min_above")) / 2 > t)
              .otherwise(F.lit(False)))
    return g.select("source", "n_positive", micros.alias("micros"),
                    F.when(micros, F.lit(rules.MICROS_DIVISOR)).otherwise(F.lit(1.0)).alias("divisor"))


def facts_from_partials(partials: DataFrame, divisors: DataFrame) -> DataFrame:
    """Facts with ratios from partial facts: spend brought to currency units
    per source, then everything summed per (date, channel, campaign_id)."""
    p = partials.join(F.broadcast(divisors.select("source", "divisor")), "source", "left")
    p = p.withColumn("spend", F.col("spend_units") / F.coalesce(F.col("divisor"), F.lit(1.0)))
    merged = (p.groupBy("date", "channel", "campaign_id")
              .agg(*[F.sum(m).alias(m) for m in MEASURES], F.min("first").alias("first"))
              .select("date", "channel", "campaign_id", "first.campaign_name", "first.campaign_type", *MEASURES))
    return kpi_ratios(merged).select(*FACT_COLUMNS, *RATIO_COLUMNS)
