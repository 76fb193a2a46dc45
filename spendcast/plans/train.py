"""Training: fit every series and store the models with a summary.

    ingest (checked) -> facts written under the new store version
    -> fit_series at all three levels -> model rows written by level
    -> channel feature matrix -> tree cross-check (time-ordered folds)
       and final tree model -> global ROAS -> training summary -> commit

Facts and models are written and read back, which cuts the lineage and
lets a lost executor recompute from files instead of from the exports.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spendcast.functions import rules
from spendcast.operators import aggregate as A
from spendcast.operators import crosscheck as G
from spendcast.operators import features as FE
from spendcast.operators.fit import fit_series
from spendcast.plans.ingest import IngestRun, ingest_run, load_facts
from spendcast.session import output_dir, run_dir
from spendcast.sinks import store as S

SUMMARY_COLUMNS = ["n_rows_ingested", "n_channels", "channels_present", "n_campaign_types", "n_campaigns",
                   "date_min", "date_max", "n_channel_models", "n_campaign_type_models",
                   "n_campaign_models", "gbr_cv_mae", "roas_p10", "roas_p50", "roas_p90", "seed",
                   "trained_at"]


@dataclass
class TrainResult:
    version_dir: str
    facts: DataFrame
    models: DataFrame
    summary: DataFrame


def channel_list(facts: DataFrame) -> list[str]:
    """Sorted channel names (one per ad platform, a bounded set)."""
    return [r[0] for r in facts.select("channel").distinct().orderBy("channel").collect()]


def totals_matrix(daily: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
    """(matrix, channels, predictors) of the daily channel totals."""
    channels = channel_list(daily)
    return FE.feature_matrix(FE.channel_features(daily), channels), channels, FE.predictor_columns(channels)


def channel_matrix(facts: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
    return totals_matrix(A.channel_daily(facts))


def tree_key(daily: DataFrame) -> str:
    """A digest of what a tree model depends on: the daily channel totals, to
    a millionth, and the training parameters."""
    amounts = [F.round(c, 6) for c in A.SUMS6]
    rows = daily.agg(F.count("*"), F.sum(F.xxhash64("date", "channel", "n_campaigns", *amounts).cast("decimal(38,0)"))).first()
    return hashlib.sha1(repr((*rows, rules.GBT_PARAMS, rules.GBT_SMALL_PARAMS, rules.SEED)).encode()).hexdigest()


def tree_crosscheck(daily: DataFrame, store_dir: str, parallelism: int = 6) -> tuple[Row, str]:
    """(scores, path of the final model) of the tree model on the daily channel
    totals. It is trained once and kept in the store: jobs with the same totals
    find it there."""
    spark = daily.sparkSession
    place = f"{store_dir.rstrip('/')}/trees/{tree_key(daily)}"
    tree = S.finished_tree(spark, place)
    if tree is None:
        tree = f"{place}/{uuid.uuid4().hex}"
        matrix, _, predictors = totals_matrix(daily)
        numbered = G.number_rows(matrix).cache()
        matrix = G.prepared_matrix(numbered)
        n = matrix.count()
        n_folds, mae, model = G.cross_validate_and_fit(matrix, predictors, n, parallelism)
        matrix.unpersist()
        numbered.unpersist()
        model.write().save(S.tree_model_path(tree))
        S.finish_tree(spark, tree, n, n_folds, mae)
    return S.tree_scores(spark, tree).first(), S.tree_model_path(tree)


def training_summary(facts: DataFrame, models: DataFrame, cv_mae: float,
                     trained_at: dt.datetime | None = None) -> DataFrame:
    """One row: data counts and span, models per level, tree error and
    global ROAS. One-row aggregates are joined on a constant key. Facts are
    counted by name first, as distinct counts of several columns take every row
    several times."""
    names = facts.groupBy("channel", "campaign_type", "campaign_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("first"), F.max("date").alias("last"))
    data = names.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows_ingested"),
        F.count_distinct("channel").alias("n_channels"),
        F.array_sort(F.collect_set("channel")).alias("channels_present"),
        F.count_distinct("campaign_type").alias("n_campaign_types"),
        F.count_distinct("campaign_name").alias("n_campaigns"),
        F.min("first").alias("date_min"), F.max("last").alias("date_max")).withColumn("_k", F.lit(1))
    per_level = models.agg(
        F.count_if(F.col("level") == "channel").alias("n_channel_models"),
        F.count_if(F.col("level") == "campaign_type").alias("n_campaign_type_models"),
        F.count_if(F.col("level") == "campaign").alias("n_campaign_models")).withColumn("_k", F.lit(1))
    g = A.global_roas(facts).drop("n_days").withColumn("_k", F.lit(1))
    when = trained_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return (data.join(per_level, "_k").join(g, "_k")
            .withColumn("gbr_cv_mae", F.lit(float(cv_mae)))
            .withColumn("seed", F.lit(rules.SEED).cast("int"))
            .withColumn("trained_at", F.lit(when).cast("timestamp"))
            .select(*[F.col(c).cast("long") if c.startswith("n_") else F.col(c) for c in SUMMARY_COLUMNS]))


def train(run: IngestRun, store_dir: str, with_tree: bool = True, exports: str | None = None) -> TrainResult:
    """Check and load the exports, fit all series and commit a new store
    version holding models, tree model and training summary. `exports` is the
    fingerprint of the exports, kept to tell later whether they changed."""
    run.check()
    spark = run.spark
    version = S.new_version(store_dir)
    run.facts.write.mode("overwrite").parquet(f"{version}/facts")
    facts = spark.read.parquet(f"{version}/facts")
    S.write_models(fit_series(facts), version)
    models = S.read_models(spark, version)
    mae, tree = 0.0, None
    if with_tree:
        scores, tree = tree_crosscheck(A.channel_daily(facts), store_dir)
        mae = scores["mae"]
    S.write_summary(training_summary(facts, models, mae), version)
    S.commit(spark, version, exports, tree)
    return TrainResult(version, facts, models, S.read_summary(spark, version))


# ---- jobs taking (spark, export_dir) ---------------------------------------

def default_store(spark: SparkSession, export_dir: str) -> str:
    """The model store of an export folder: the same in every application."""
    return output_dir(spark, export_dir, "models")


def exports_fingerprint(spark: SparkSession, export_dir: str) -> str | None:
    return S.fingerprint(spark, [f"{export_dir.rstrip('/')}/{t}.parquet" for t in rules.EXPORT_TABLES])


def train_store(spark: SparkSession, export_dir: str, store_dir: str | None = None, with_tree: bool = True) -> TrainResult:
    """Train on the export folder and replace its store, or the one given."""
    return train(ingest_run(spark, export_dir), store_dir or default_store(spark, export_dir), with_tree,
                 exports_fingerprint(spark, export_dir))


def ensure_store(spark: SparkSession, export_dir: str, store_dir: str | None = None) -> str:
    """The store to forecast from. It is trained first when nothing is
    committed or the exports have changed since; without exports, the stored
    models serve as they are."""
    store_dir = store_dir or default_store(spark, export_dir)
    exports = exports_fingerprint(spark, export_dir)
    try:
        stale = exports is not None and exports != S.stored_fingerprint(spark, S.current_version(spark, store_dir))
    except FileNotFoundError:
        stale = True
    if stale:
        train_store(spark, export_dir, store_dir)
    return store_dir


def train_forecast_models(spark: SparkSession, export_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fit all series and replace the export folder's model store."""
    return train_store(spark, export_dir, store_dir).models


def model_store(spark: SparkSession, export_dir: str, store_dir: str | None = None) -> DataFrame:
    """Train into the store, then read the model rows back from it."""
    store_dir = store_dir or default_store(spark, export_dir)
    train_store(spark, export_dir, store_dir)
    models, _ = S.load_store(spark, store_dir)
    return models


def training_summary_job(spark: SparkSession, export_dir: str, store_dir: str | None = None) -> DataFrame:
    return train_store(spark, export_dir, store_dir).summary


def feature_matrix(spark: SparkSession, export_dir: str) -> DataFrame:
    """The numeric predictors of each channel and day that the tree model reads."""
    return channel_matrix(load_facts(spark, export_dir))[0]


def daily_totals(spark: SparkSession, export_dir: str) -> DataFrame:
    """The daily channel totals, written once, since training reads them several times."""
    path = run_dir(spark, "channel_totals")
    A.channel_daily(load_facts(spark, export_dir)).write.parquet(path)
    return spark.read.parquet(path)


def gbt_cv_mae(spark: SparkSession, export_dir: str, store_dir: str | None = None) -> DataFrame:
    """The cross-validated error of the tree model, from the store if it was trained on the same totals."""
    scores, _ = tree_crosscheck(daily_totals(spark, export_dir), store_dir or default_store(spark, export_dir))
    return spark.createDataFrame([scores], S.TREE_SCORES)


def gbt_fit(spark: SparkSession, export_dir: str, store_dir: str | None = None) -> DataFrame:
    """The fitted value of the stored tree model for every channel-day; it is
    trained first unless the store has one for the same totals."""
    daily = daily_totals(spark, export_dir)
    _, model = tree_crosscheck(daily, store_dir or default_store(spark, export_dir))
    return PipelineModel.load(model).transform(totals_matrix(daily)[0]).select("date", "channel", "revenue", "prediction")


def time_series_folds(spark: SparkSession, export_dir: str) -> DataFrame:
    matrix, _, _ = channel_matrix(load_facts(spark, export_dir))
    numbered = G.number_rows(matrix)
    return G.time_series_folds(numbered, numbered.count())


def constant_features(spark: SparkSession, export_dir: str) -> DataFrame:
    matrix, _, predictors = channel_matrix(load_facts(spark, export_dir))
    return FE.constant_features(matrix, predictors)


def calendar_features(spark: SparkSession, export_dir: str) -> DataFrame:
    cd = A.channel_daily(load_facts(spark, export_dir))
    return FE.calendar_features(cd).select("date", "channel", *FE.CALENDAR_COLUMNS)


def rolling_features(spark: SparkSession, export_dir: str) -> DataFrame:
    cd = A.channel_daily(load_facts(spark, export_dir))
    cols = ["spend", "revenue", "roas"]
    return (FE.rolling_features(cd, ["channel"], cols, rules.ROLLING_WINDOWS_CHANNEL)
            .select("date", "channel", *FE.rolling_names(cols, rules.ROLLING_WINDOWS_CHANNEL)))


def lag_features(spark: SparkSession, export_dir: str) -> DataFrame:
    cd = A.channel_daily(load_facts(spark, export_dir))
    cols = ["spend", "revenue", "roas"]
    return (FE.lag_features(cd, ["channel"], cols, rules.LAGS_CHANNEL)
            .select("date", "channel", *FE.lag_names(cols, rules.LAGS_CHANNEL)))


def budget_utilization(spark: SparkSession, export_dir: str) -> DataFrame:
    cd = A.channel_daily(load_facts(spark, export_dir))
    return FE.budget_utilization(cd).select("date", "channel", "budget_util")


def campaign_features(spark: SparkSession, export_dir: str) -> DataFrame:
    return FE.series_features(A.campaign_daily(load_facts(spark, export_dir)), ["channel", "campaign_id"])


def campaign_type_features(spark: SparkSession, export_dir: str) -> DataFrame:
    return FE.series_features(A.campaign_type_daily(load_facts(spark, export_dir)), ["channel", "campaign_type"])
