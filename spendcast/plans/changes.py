"""Jobs on what changed, straight from the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.operators import changes as CH
from spendcast.operators import fit as FT
from spendcast.plans.ingest import ingest_run, load_facts
from spendcast.session import output_dir, run_dir
from spendcast.sinks import store as S


def revenue_change_drivers(spark: SparkSession, export_dir: str, horizon: int = 30) -> DataFrame:
    """What moved each campaign's revenue in the last `horizon` days."""
    path = run_dir(spark, "revenue_change")
    load_facts(spark, export_dir).write.parquet(path)
    return CH.revenue_change_drivers(spark.read.parquet(path), horizon)


def series_breaks(spark: SparkSession, export_dir: str) -> DataFrame:
    """Where each forecast series' revenue level shifted most."""
    return CH.series_breaks(FT.series_daily(load_facts(spark, export_dir)))


def fact_versions(spark: SparkSession, export_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every fact as it was known at each moment, written as a table;
    changes.facts_as_of reads one moment from it."""
    run = ingest_run(spark, export_dir)
    run.check()
    return S.write_version(CH.fact_versions(run.cleaned), out_dir or output_dir(spark, export_dir, "fact_versions"))
