"""Hand-derived cases for fitting, forecasting, blending and folds.

Facts here are made up for the tests: consecutive days from Monday
2024-01-01, one made-up channel per case, so every case also checks that
a series' results do not depend on the other series."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendcast.operators import crosscheck as G
from spendcast.operators import explain as E
from spendcast.operators import fit as FT
from spendcast.operators import forecast as FC
from spendcast.operators.clean import FACT_COLUMNS, RATIO_COLUMNS

MONDAY = dt.date(2024, 1, 1)
FACT_SCHEMA = ("date date, channel string, campaign_id string, campaign_name string, campaign_type string, "
               "spend double, revenue double, clicks double, impressions double, conversions double, "
               "daily_budget double, roas double, cpc double, ctr double, cvr double")

CASES = {
    "one_day": ([100.0], [20.0]),
    "ramp": ([10.0, 20.0, 30.0], [5.0] * 3),
    "constant": ([100.0] * 14, [25.0] * 14),
    "spike": ([0, 0, 0, 70.0, 0, 0, 0], [0.0] * 7),
    "zero": ([0.0] * 7, [0.0] * 7),
}


def _facts(spark):
    rows = []
    for ch, (rev, spend) in CASES.items():
        for i, (r, s) in enumerate(zip(rev, spend)):
            rows.append((MONDAY + dt.timedelta(days=i), ch, "c1", "Made-up campaign", "Search",
                         float(s), float(r), 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0))
    return spark.createDataFrame(rows, FACT_SCHEMA).select(*FACT_COLUMNS, *RATIO_COLUMNS)


@pytest.fixture(scope="module")
def models(spark):
    return {r["channel"]: r for r in FT.fit_series(_facts(spark), ("channel",)).collect()}


@pytest.fixture(scope="module")
def forecasts(spark):
    m = FT.fit_series(_facts(spark), ("channel",))
    fc = E.labelled(FC.forecast_series(m, [30]))
    return {r["channel"]: r for r in fc.collect()}


def test_one_day(models, forecasts):
    f = forecasts["one_day"]
    assert (f.revenue_p10, f.revenue_p50, f.revenue_p90) == (3000.0, 3000.0, 3000.0)
    assert (f.roas_p10, f.roas_p50, f.roas_p90) == (5.0, 5.0, 5.0)
    m = models["one_day"]
    assert m.historical_roas_p10 == pytest.approx(3.5) and m.historical_roas_p90 == pytest.approx(6.5)
    assert (f.trend_label, f.confidence_label) == ("stable", "high")
    assert f.trajectory == "holding steady near historical median"


def test_short_ramp(models, forecasts):
    m, f = models["ramp"], forecasts["ramp"]
    assert m.trend_slope == pytest.approx(10.0)
    assert (f.revenue_p10, f.revenue_p50, f.revenue_p90) == (5329.8, 5400.0, 5470.2)
    assert (f.roas_p10, f.roas_p50, f.roas_p90) == (35.532, 36.0, 36.468)
    assert (m.historical_roas_p10, m.historical_roas_p50, m.historical_roas_p90) == pytest.approx((2.4, 4.0, 5.6))
    assert f.trend_label == "rising"


def test_constant_bootstraps_zero_residuals(forecasts):
    f = forecasts["constant"]
    assert (f.revenue_p10, f.revenue_p50, f.revenue_p90) == (3000.0, 3000.0, 3000.0)
    assert (f.roas_p10, f.roas_p50, f.roas_p90) == (4.0, 4.0, 4.0)


def test_spike_factors_and_residuals(models):
    m = models["spike"]
    assert m.trend_slope == pytest.approx(0.0, abs=1e-12)
    assert m.seasonal_dow == pytest.approx([0.4375, 0.4375, 0.4375, 4.375, 0.4375, 0.4375, 0.4375])
    assert m.residual_pool == pytest.approx([-4.375, -4.375, -4.375, 26.25, -4.375, -4.375, -4.375])
    assert sum(m.seasonal_dow) / 7 == pytest.approx(1.0)


def test_all_zero(models, forecasts):
    m, f = models["zero"], forecasts["zero"]
    assert m.seasonal_dow == pytest.approx([1.0] * 7)
    assert [f[c] for c in FC.SIX] == [0.0] * 6
    assert (f.trend_label, f.confidence_label) == ("flat", "low")
    assert f.trajectory == "insufficient history to compare"


def test_blend(spark):
    rows = [("channel", "x", 30, 80.0, 100.0, 120.0, 4.0, 5.0, 6.0),
            ("channel", "y", 30, 240.0, 300.0, 360.0, 1.6, 2.0, 2.4)]
    fc = spark.createDataFrame(rows, "level string, channel string, forecast_period_days int, revenue_p10 double, "
                                     "revenue_p50 double, revenue_p90 double, roas_p10 double, roas_p50 double, "
                                     "roas_p90 double")
    b = FC.blended_forecast(fc).first()
    assert (b.revenue_p10, b.revenue_p50, b.revenue_p90) == (320.0, 400.0, 480.0)
    assert (b.roas_p10, b.roas_p50, b.roas_p90) == (2.2, 2.75, 3.3)


def test_folds():
    assert [(f, a, b) for f, a, b in G.fold_bounds(100)] == [(0, 25, 49), (1, 50, 74), (2, 75, 99)]
    assert G.fold_bounds(19) == []
    for n in (20, 59, 60, 150, 10_000):
        for _, first, last in G.fold_bounds(n):
            assert 0 < first <= last < n


def test_levels_keep_revenue_totals(spark):
    facts = _facts(spark)
    m = FT.fit_series(facts)
    total = facts.agg(F.sum("revenue")).first()[0]
    per_level = m.groupBy("level").agg(F.sum(F.col("n_obs") * F.col("daily_revenue_mean")).alias("t")).collect()
    assert {r.level for r in per_level} == {"channel", "campaign_type", "campaign"}
    for r in per_level:
        assert r.t == pytest.approx(total)


def test_quantiles_are_ordered(forecasts):
    for f in forecasts.values():
        assert 0 <= f.revenue_p10 <= f.revenue_p50 <= f.revenue_p90
        assert f.roas_p10 <= f.roas_p50 <= f.roas_p90
