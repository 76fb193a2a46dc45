"""The bootstrap equals a plain per-replicate loop and does not depend on
partitioning or on the other series."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendcast.operators import forecast as FC
from spendcast.operators.fit import MODEL_SCHEMA


def _models(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i, m in enumerate([5, 6, 17, 180, 3]):
        pool = [float(x) for x in rng.normal(0, 50, m)]
        seasonal = [float(x) for x in rng.uniform(0.5, 1.5, 7)]
        seasonal = [s / (sum(seasonal) / 7) for s in seasonal]
        rows.append(("campaign", "made-up", "Search", f"c{i}", f"name {i}", 200 + i, dt.date(2024, 3, 1 + i),
                     100.0 + i, 20.0, 10.0, 0.5 - 0.2 * i, seasonal, pool, 1.0, 2.0, 3.0))
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def _brute(points, pool, seed=42, n=2000):
    rng = np.random.default_rng(seed)
    totals = [np.clip(points + rng.choice(pool, size=len(points), replace=True), 0, None).sum() for _ in range(n)]
    return np.percentile(totals, [10, 50, 90])


@pytest.mark.parametrize("h", [30, 60])
def test_bootstrap_equals_loop(spark, h):
    raw = FC.forecast_raw(_models(spark), [h], partitions=3)
    pts = {r.campaign_id: r.points for r in FC.add_point_forecast(FC.with_horizons(_models(spark), [h])).collect()}
    pools = {r.campaign_id: r.residual_pool for r in _models(spark).collect()}
    for r in raw.collect():
        if r.method != "bootstrap":
            assert len(pools[r.campaign_id]) < 5
            continue
        q = _brute(np.array(pts[r.campaign_id]), np.array(pools[r.campaign_id]))
        assert [r.q10, r.q50, r.q90] == pytest.approx(list(q), rel=1e-9)


def test_partitioning_and_other_series_do_not_matter(spark):
    a = {r.campaign_id: (r.q10, r.q50, r.q90) for r in FC.forecast_raw(_models(spark), [30], partitions=1).collect()}
    b = {r.campaign_id: (r.q10, r.q50, r.q90)
         for r in FC.forecast_raw(_models(spark).filter(F.col("campaign_id") == "c2"), [30], partitions=7).collect()}
    assert a["c2"] == b["c2"]
