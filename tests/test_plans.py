"""Physical-plan checks: column pruning at the scan, no Python row UDFs in
the ingest and fit plans, one exchange on the series key in the fit, and no
task that gets all rows of a large group."""

import datetime as dt
import re

import pytest

from spendcast.operators import aggregate as A
from spendcast.operators import clean as CL
from spendcast.operators import crosscheck as G
from spendcast.operators import fit as FT
from spendcast.operators import forecast as FC
from spendcast.plans import corrections, ingest, predict, train
from spendcast.sources import profile as P


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(ingest.channel_daily(spark, small_dir))
    schemas = [line[line.find("ReadSchema"):] for line in plan.splitlines() if "FileScan" in line]
    assert "ReadSchema: struct<metrics_cost_micros:bigint>" in schemas
    assert all("customer_id" not in s and "ad_group_id" not in s for s in schemas)


def test_no_python_row_udfs(spark, small_dir):
    run = ingest.ingest_run(spark, small_dir)
    for df in (run.facts, FT.fit_series(run.facts)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fit_shuffles_once_on_series_key(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(FT.fit_series(ingest.load_facts(spark, small_dir)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    series_exchanges = [l for l in plan.splitlines()
                        if "Exchange hashpartitioning(level" in l]
    assert len(series_exchanges) == 1


@pytest.fixture
def no_small_tables(spark):
    """Spark sends no table to all tasks unless the job asks for it."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_tree_matrix_is_sorted_before_it_is_gathered(spark, scratch, monkeypatch):
    """The one task that gathers the matrix reads finished rows."""
    def fit(matrix, predictors, n, parallelism):
        raise StopIteration(n, _plan(matrix))

    monkeypatch.setattr(G, "cross_validate_and_fit", fit)
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=k), c, *[float(k)] * 6, 1, 1.0) for k in range(30) for c in ("A", "B")]
    daily = spark.createDataFrame(days, ["date", "channel", *A.SUMS6, "n_campaigns", "roas"])
    with pytest.raises(StopIteration) as stopped:
        train.tree_crosscheck(daily, scratch)
    n, plan = stopped.value.args
    assert n == 60 and re.search(r"Coalesce 1\n[ :+-]*(InMemoryTableScan|TableCacheQueryStage)", plan)


def test_rows_of_a_large_channel_stay_spread_when_its_forecast_is_split(spark, no_small_tables):
    facts = spark.range(100).selectExpr("date'2024-03-31' as date", "'A' as channel", "string(id) as campaign_id", "'n' as campaign_name",
                                        "'t' as campaign_type", "1.0D as revenue")
    forecasts = spark.createDataFrame([("channel", "A", 30, 50.0)], "level string, channel string, forecast_period_days int, revenue_p50 double")
    plans = FC.split_channel_forecast(facts, forecasts)
    assert "SortMergeJoin" not in _plan(plans)
    assert {r.revenue_p50 for r in plans.collect()} == {0.5}


def test_fit_gathers_days_without_sorting_them_by_weekday(spark, small_dir):
    """Facts aren't merged a second time for their campaigns, and no window
    keeps the rows of a series beside the aggregate."""
    plan = _plan(FT.fit_series(ingest.load_facts(spark, small_dir)))
    assert "Window" not in plan
    assert not re.search(r"SortAggregate\(key=\[date#\d+, channel#\d+, campaign_type#\d+, campaign_id", plan)


def test_training_summary_reads_each_fact_once(spark, small_dir):
    """Distinct counts of several columns at once would take every fact several times."""
    facts = ingest.load_facts(spark, small_dir)
    summary = train.training_summary(facts, FT.fit_series(facts, ("campaign",)), 0.0)
    expands = [line for line in _plan(summary).splitlines() if "Expand" in line]
    assert expands and all("first" in line and "last" in line for line in expands)


def test_partial_facts_are_summed_before_they_are_sorted(spark, small_dir):
    plan = _plan(CL.partial_facts(ingest.ingest_run(spark, small_dir).cleaned))
    assert re.search(r"HashAggregate\(keys=\[[^]]*campaign_name", plan)


def test_one_candidate_needs_no_distinct_count(spark):
    """A count decides only between several columns, or where it has a bound."""
    fields = spark.createDataFrame([], "day string, spend double, total_revenue double, net_revenue double, budget double").schema.fields
    assert P._needed_distinct(fields, None) == {"total_revenue", "net_revenue", "budget"}


def test_deliveries_are_listed_once(spark, scratch, monkeypatch):
    """Made-up deliveries. Their rows are picked by a finished list, not by one that is worked out again for each use."""
    def clean(rows, divisors):
        raise StopIteration(_plan(rows))

    monkeypatch.setattr(CL, "cleaned_rows", clean)
    files = spark.createDataFrame([("an export", "a file", 1)], "source string, src_file string, version long")
    with pytest.raises(StopIteration) as stopped:
        corrections.CorrectedFacts(spark, scratch).deliver(files, files)
    assert "Aggregate" not in stopped.value.args[0]


@pytest.mark.parametrize("job", [predict.series_summary, predict.portfolio_summary])
def test_summaries_read_finished_forecasts(spark, small_dir, job):
    """Summaries and rankings both read the forecasts, which must not be made for each of them."""
    summaries = job(spark, small_dir)
    assert "MapInPandas" not in _plan(summaries) and summaries.count() > 0
