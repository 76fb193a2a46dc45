"""Session helpers: building a session and finding the shared work folder.

Results that must outlast the application (facts, model store, predictions,
report) go to a fixed place for each export folder, under
`spark.spendcast.output.dir` or else the warehouse folder. Intermediate tables
go under the folder the cluster names in `spark.checkpoint.dir`, which every
executor can reach. Only a local session without that setting gets a fresh
folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "spendcast",
                  shuffle_partitions: int | None = None) -> SparkSession:
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (b.config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a local session without one
    gets its own new folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendcast-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/spendcast/{job}/{uuid.uuid4().hex}"


def output_dir(spark: SparkSession, export_dir: str, job: str) -> str:
    """Where a job's lasting result for an export folder is kept: the same
    place in every application, so a later run finds or replaces it."""
    root = spark.conf.get("spark.spendcast.output.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/spendcast"
    key = hashlib.sha1(export_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/{key}/{job}"
