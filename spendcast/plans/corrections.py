"""Facts from export files that platforms correct, send again or withdraw.

A delivery is a version of a file with all its rows; the highest version delivered
counts, in whatever order versions arrive. Each run writes the partial facts of the
deliveries that are news, by file and version, and then a new list of the version
and run that count for each file. The list commits the run: without it, what a
stopped run wrote is never read. Facts are added up from the partial facts that the
list names, so those of replaced and withdrawn versions drop out.

    news/<run>                    source, src_file, version of the deliveries that are news
    partials/<run>, stats/<run>   by source, src_file and version
    versions/<version>            source, src_file, version, run
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.operators import clean as CL
from spendcast.plans.fact_store import PARTIALS, STATS
from spendcast.plans.fact_store import FACTS_SCHEMA
from spendcast.sinks import store as S

FILE = ["source", "src_file"]
DELIVERY = [*FILE, "version"]
NEWS = "source string, src_file string, version long"
VERSIONS = f"{NEWS}, run string"


class CorrectedFacts:
    def __init__(self, spark: SparkSession, place: str) -> None:
        self.spark, self.place = spark, place.rstrip("/")

    def versions(self) -> DataFrame:
        """The version that counts for each file, with the run that brought it."""
        return S.read_version(self.spark, f"{self.place}/versions", VERSIONS)

    def deliver(self, files: DataFrame, rows: DataFrame) -> None:
        """Take deliveries: `files` lists them (source, src_file, version), also those
        without rows, and `rows` has their staged rows with the version. Versions that
        aren't higher than the one that counts are left out."""
        run, known = uuid.uuid4().hex, self.versions()
        listed = f"{self.place}/news/{run}"
        sent = files.groupBy(*FILE).agg(F.max("version").cast("long").alias("version"))
        sent.join(known.select(*FILE, F.col("version").alias("old")), FILE, "left").filter(
            "old is null or version > old").select(*DELIVERY).write.parquet(listed)
        # Read back, the list has a known size, so that Spark can send it to the rows.
        news = self.spark.read.schema(NEWS).parquet(listed)
        if news.isEmpty():
            return
        new_rows = rows.join(news, DELIVERY, "left_semi")
        CL.partial_facts(CL.cleaned_rows(new_rows, None), ["src_file", "version"]).write.parquet(f"{self.place}/partials/{run}")
        CL.spend_stats(new_rows, ["src_file", "version"]).write.parquet(f"{self.place}/stats/{run}")
        now = known.join(news, FILE, "left_anti").unionByName(news.withColumn("run", F.lit(run)))
        S.write_version(now, f"{self.place}/versions")

    def facts(self) -> DataFrame:
        """The facts of the versions that count."""
        current = self.versions()
        runs = [r.run for r in current.select("run").distinct().collect()]
        if not runs:
            return self.spark.createDataFrame([], FACTS_SCHEMA)

        def read(kind: str, schema: str) -> DataFrame:
            rows = self.spark.read.schema(f"src_file string, version long, {schema}").parquet(*[f"{self.place}/{kind}/{r}" for r in runs])
            return rows.join(current, DELIVERY, "left_semi")

        return CL.facts_from_partials(read("partials", PARTIALS), CL.decisions_from_stats(read("stats", STATS)))
