"""Gradient-boosted tree cross-check of daily channel revenue.

A diagnostic beside the forecasts, never an input to them. Rows of the
feature matrix are numbered in (date, channel) order; expanding-window
folds train on every row before a test block, so no fold trains on the
future. The matrix has one row per channel-day, so it is bounded by the
length of the history times the number of channels.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions import rules


def number_rows(matrix: DataFrame) -> DataFrame:
    """Row index 0..N-1 in (date, channel) order without a global sort:
    per-date counts give each date's offset, then rows are numbered within
    their date."""
    per_date = matrix.groupBy("date").agg(F.count(F.lit(1)).alias("n_date"))
    offsets = per_date.withColumn(
        "offset", F.sum("n_date").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("date", F.coalesce("offset", F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("date").orderBy("channel")) - 1
    return (matrix.join(F.broadcast(offsets), "date")
            .withColumn("row_idx", (F.col("offset") + within).cast("long")).drop("offset"))


def fold_bounds(n: int) -> list[tuple[int, int, int]]:
    """(fold, first test row, last test row); no folds below 20 rows."""
    if n < rules.GBT_MIN_ROWS:
        return []
    k = min(rules.CV_MAX_FOLDS, max(rules.CV_MIN_FOLDS, n // rules.CV_ROWS_PER_FOLD))
    s = n // (k + 1)
    return [(i, n - (k - i) * s, n - (k - i) * s + s - 1) for i in range(k)]


def time_series_folds(numbered: DataFrame, n: int) -> DataFrame:
    spark = numbered.sparkSession
    bounds = spark.createDataFrame(fold_bounds(n), "fold int, test_first long, test_last long")
    test = numbered.join(F.broadcast(bounds),
                         (F.col("row_idx") >= F.col("test_first")) & (F.col("row_idx") <= F.col("test_last")))
    return (test.groupBy("fold", "test_first", "test_last")
            .agg(F.min("date").alias("test_date_min"), F.max("date").alias("test_date_max"))
            .select("fold", F.col("test_first").alias("n_train"), "test_first", "test_last",
                    "test_date_min", "test_date_max"))


def gbt_pipeline(predictors: list[str], small: bool = False, seed: int = rules.SEED) -> Pipeline:
    p = rules.GBT_SMALL_PARAMS if small else rules.GBT_PARAMS
    assembler = VectorAssembler(inputCols=predictors, outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol="revenue", seed=seed, **p)
    return Pipeline(stages=[assembler, gbt])


def _mae(pred: DataFrame) -> float:
    return pred.agg(F.avg(F.abs(F.col("prediction") - F.col("revenue")))).first()[0]


def cross_validate_and_fit(numbered: DataFrame, predictors: list[str], n: int,
                           parallelism: int = 6, fit_final: bool = True):
    """(number of folds, mean fold MAE, final model fitted on all rows).

    The fold fits and the final fit are independent Spark jobs, so they run
    concurrently from a thread pool. The matrix is one row per channel-day;
    a single cached partition keeps per-tree scheduling overhead low and
    makes row subsampling independent of the shuffle partition count."""
    bounds = fold_bounds(n)

    def fold(b):
        _, first, last = b
        train = numbered.filter(F.col("row_idx") < first)
        test = numbered.filter((F.col("row_idx") >= first) & (F.col("row_idx") <= last))
        model = gbt_pipeline(predictors).fit(train)
        return _mae(model.transform(test))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as ex:
        final = ex.submit(gbt_fit, numbered, predictors, n) if fit_final else None
        maes = list(ex.map(fold, bounds))
        model = final.result() if final is not None else None
    mae = float(sum(maes) / len(maes)) if maes else 0.0
    return len(bounds), mae, model


def gbt_cv_mae(numbered: DataFrame, predictors: list[str], n: int, parallelism: int = 6) -> tuple[int, float]:
    k, mae, _ = cross_validate_and_fit(numbered, predictors, n, parallelism, fit_final=False)
    return k, mae


def gbt_fit(matrix: DataFrame, predictors: list[str], n: int) -> PipelineModel:
    return gbt_pipeline(predictors, small=n < rules.GBT_MIN_ROWS).fit(matrix)


def prepared_matrix(numbered: DataFrame) -> DataFrame:
    """The numbered matrix as a single cached partition for the tree fits.

    `numbered` has to be cached: the one task then only copies its rows.
    Otherwise that task would also run the sorts and aggregates of every shuffle
    partition, and hold the memory of all of them at once."""
    return numbered.coalesce(1).cache()
