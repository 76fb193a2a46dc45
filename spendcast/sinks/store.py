"""A model store that is replaced atomically.

Each save writes a complete new version folder (model rows partitioned by
level, the training summary) and only then a commit marker, which also names
the tree model. Versions trained on the same daily totals share one. Readers take the newest committed version, so an interrupted save
leaves the previous store readable and never a mix of the two.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from spendcast.operators.fit import MODEL_COLUMNS, MODEL_SCHEMA

COMMIT_MARKER = "_committed"
TREE_SCORES = "n_rows long, n_folds int, mae double"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def data_files(spark: SparkSession, path: str) -> tuple[int, int]:
    """(number, bytes) of the data files in a folder."""
    fs, p = _fs(spark, path)
    sizes = [st.getLen() for st in fs.listStatus(p) if st.isFile() and st.getPath().getName()[0] not in "_."]
    return len(sizes), sum(sizes)


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def new_version(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def fingerprint(spark: SparkSession, paths: list[str]) -> str | None:
    """A digest of the names, sizes and times of the files at paths; null if
    none of them exists."""
    seen = []
    for path in paths:
        fs, p = _fs(spark, path)
        if fs.exists(p):
            for st in [fs.getFileStatus(p), *fs.listStatus(p)]:
                seen.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return hashlib.sha1(repr(sorted(seen)).encode()).hexdigest() if seen else None


def write_version(df: DataFrame, place: str) -> DataFrame:
    """Write df beside the earlier versions under place, and read it back. It
    is the current one as soon as it is complete; until then, and if the write
    stops, that is the one before."""
    version = new_version(place)
    df.write.parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def newest_version(spark: SparkSession, place: str) -> str | None:
    """The path of the newest complete version under place; None if there is none."""
    for name in reversed(list_children(spark, place)):
        if name.startswith("v") and path_exists(spark, f"{place.rstrip('/')}/{name}/_SUCCESS"):
            return f"{place.rstrip('/')}/{name}"
    return None


def read_version(spark: SparkSession, place: str, schema: str) -> DataFrame:
    """The newest complete version under place; no rows if there is none."""
    path = newest_version(spark, place)
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)


def stored_fingerprint(spark: SparkSession, version_dir: str) -> str | None:
    """The fingerprint of the exports that a committed version was trained on."""
    row = spark.read.schema("version string, exports string").json(f"{version_dir}/{COMMIT_MARKER}").first()
    return row["exports"]


def commit(spark: SparkSession, version_dir: str, exports: str | None = None, tree: str | None = None) -> None:
    """Make the version current. `tree` is the path of its tree model."""
    spark.createDataFrame([(version_dir, exports, tree)], "version string, exports string, tree string").write.mode(
        "overwrite").json(f"{version_dir}/{COMMIT_MARKER}")


def current_version(spark: SparkSession, store_dir: str) -> str:
    for name in reversed(list_children(spark, store_dir)):
        v = f"{store_dir.rstrip('/')}/{name}"
        if name.startswith("v") and path_exists(spark, f"{v}/{COMMIT_MARKER}/_SUCCESS"):
            return v
    raise FileNotFoundError(f"no committed model store under {store_dir}")


def write_models(models: DataFrame, version_dir: str) -> None:
    models.select(*MODEL_COLUMNS).write.mode("overwrite").partitionBy("level").parquet(f"{version_dir}/models")


def read_models(spark: SparkSession, version_dir: str) -> DataFrame:
    return spark.read.schema(MODEL_SCHEMA).parquet(f"{version_dir}/models").select(*MODEL_COLUMNS)


def write_summary(summary: DataFrame, version_dir: str) -> None:
    summary.coalesce(1).write.mode("overwrite").parquet(f"{version_dir}/training_summary")


def read_summary(spark: SparkSession, version_dir: str) -> DataFrame:
    return spark.read.parquet(f"{version_dir}/training_summary")


def tree_model_path(tree_dir: str) -> str:
    return f"{tree_dir}/model"


def finish_tree(spark: SparkSession, tree_dir: str, n_rows: int, n_folds: int, mae: float) -> None:
    """Write the scores beside a saved tree model, which marks it as complete."""
    spark.createDataFrame([(n_rows, n_folds, mae)], TREE_SCORES).coalesce(1).write.parquet(f"{tree_dir}/scores")


def finished_tree(spark: SparkSession, place: str) -> str | None:
    """A complete tree model's folder under place, or None."""
    return next((f"{place}/{name}" for name in list_children(spark, place)
                 if path_exists(spark, f"{place}/{name}/scores/_SUCCESS")), None)


def tree_scores(spark: SparkSession, tree_dir: str) -> DataFrame:
    return spark.read.schema(TREE_SCORES).parquet(f"{tree_dir}/scores")


def load_store(spark: SparkSession, store_dir: str) -> tuple[DataFrame, DataFrame]:
    """(models, training summary) of the newest committed version."""
    v = current_version(spark, store_dir)
    return read_models(spark, v), read_summary(spark, v)
