"""Keeping the daily fact table current while export rows stream in.

The three exports are read as file streams and projected onto the shared
layout per source, so one streaming query carries all of them. Each
micro-batch (in `foreachBatch`):

  1. writes its partial facts and spend statistics under its batch id
     (overwriting that batch id, so a replayed batch is not counted twice);
  2. rebuilds the fact rows of the days it touched from the partials of
     all batches so far, with the micros decision taken over all rows so
     far (when that decision changes, every day is rebuilt);
  3. rebuilds the per-channel daily totals of those days.

Late rows simply touch older days again; nothing is dropped for lateness,
so no watermark is used. Progress lives in the streaming checkpoint, and
a restart resumes from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.operators import aggregate as A
from spendcast.operators import clean as CL
from spendcast.plans.fact_store import FACTS_SCHEMA, write_by_month
from spendcast.plans.ingest import ingest_run
from spendcast.session import run_dir
from spendcast.sinks import store as S
from spendcast.sources.exports import _union_all

CHANNEL_DAILY_SCHEMA = ("date date, channel string, spend double, revenue double, clicks double, "
                        "impressions double, conversions double, daily_budget double, n_campaigns long, roas double")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


class FactStream:
    """A streaming fact-table job over export folders.

    `sources` maps source name to the path of its landed files; `roles`
    is the role mapping per source (from role detection on landed data)."""

    def __init__(self, spark: SparkSession, sources: dict[str, str], schemas: dict, roles: dict,
                 state_dir: str, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.sources, self.schemas, self.roles = sources, schemas, roles
        self.state = state_dir.rstrip("/")
        self.max_files = max_files_per_trigger

    def stream(self) -> DataFrame:
        parts = []
        for source, path in self.sources.items():
            r = self.spark.readStream.schema(self.schemas[source])
            if self.max_files:
                r = r.option("maxFilesPerTrigger", self.max_files)
            if not _is_dir(self.spark, path):
                # A single landed file: watch its folder for that name only.
                folder, name = path.rstrip("/").rsplit("/", 1)
                r, path = r.option("pathGlobFilter", name), folder
            parts.append(CL.stage_source(r.parquet(path), source, self.roles[source]))
        return _union_all(parts)

    def facts(self) -> DataFrame:
        return self.spark.read.schema(FACTS_SCHEMA).parquet(f"{self.state}/facts").select(
            *CL.FACT_COLUMNS, *CL.RATIO_COLUMNS)

    def channel_daily(self) -> DataFrame:
        return self.spark.read.schema(CHANNEL_DAILY_SCHEMA).parquet(f"{self.state}/channel_daily").select(
            "date", "channel", *A.SUMS6, "n_campaigns", "roas")

    def _divisors_so_far(self, batch_id: int) -> DataFrame:
        stats = self.spark.read.parquet(f"{self.state}/stats").filter(F.col("batch_id") <= batch_id)
        return CL.decisions_from_stats(stats)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        staged = batch.persist()
        write_by_month(CL.partial_facts(CL.cleaned_rows(staged, None)), f"{self.state}/partials/batch_id={batch_id}")
        CL.spend_stats(staged).write.mode("overwrite").parquet(f"{self.state}/stats/batch_id={batch_id}")
        staged.unpersist()
        divisors = self._divisors_so_far(batch_id).select("source", "divisor").cache()
        current = {r["source"]: r["divisor"] for r in divisors.collect()}
        previous = self._previous_divisors(batch_id - 1)
        partials = spark.read.parquet(f"{self.state}/partials").filter(F.col("batch_id") <= batch_id)
        if previous is not None and previous == current:
            days = partials.filter(F.col("batch_id") == batch_id).select("month", "date").distinct()
            partials = partials.join(F.broadcast(days), ["month", "date"], "left_semi")
        facts = CL.facts_from_partials(partials, divisors)
        (facts.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date").parquet(f"{self.state}/facts"))
        days = facts.select("date").distinct()
        daily = A.channel_daily(self.facts().join(F.broadcast(days), "date", "left_semi"))
        (daily.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date").parquet(f"{self.state}/channel_daily"))
        spark.createDataFrame(sorted(current.items()), "source string, divisor double").write.mode(
            "overwrite").parquet(f"{self.state}/divisors/batch_id={batch_id}")
        divisors.unpersist()

    def _previous_divisors(self, batch_id: int) -> dict | None:
        if batch_id < 0:
            return None
        path = f"{self.state}/divisors/batch_id={batch_id}"
        if not S.path_exists(self.spark, f"{path}/_SUCCESS"):
            return None
        return {r["source"]: r["divisor"] for r in self.spark.read.parquet(path).collect()}

    def run_available(self) -> None:
        """Process everything landed so far, then stop."""
        q = (self.stream().writeStream.foreachBatch(self.process_batch)
             .option("checkpointLocation", f"{self.state}/checkpoint")
             .trigger(availableNow=True).start())
        q.awaitTermination()


def export_stream(spark: SparkSession, export_dir: str, state_dir: str | None = None,
                  max_files_per_trigger: int | None = None) -> FactStream:
    run = ingest_run(spark, export_dir)
    run.check()
    sources = {s: f"{export_dir.rstrip('/')}/{s}.parquet" for s in run.exports.frames}
    schemas = {s: df.schema for s, df in run.exports.frames.items()}
    return FactStream(spark, sources, schemas, run.roles, state_dir or run_dir(spark, "stream"),
                      max_files_per_trigger)


def streaming_fact_ingest(spark: SparkSession, export_dir: str, state_dir: str | None = None) -> DataFrame:
    fs = export_stream(spark, export_dir, state_dir)
    fs.run_available()
    return fs.facts()


def channel_daily_stream(spark: SparkSession, export_dir: str, state_dir: str | None = None) -> DataFrame:
    fs = export_stream(spark, export_dir, state_dir)
    fs.run_available()
    return fs.channel_daily()
