"""The backtest accuracy summary equals a plain pandas computation over
the backtest rows."""

import math

import pytest

from spendcast.plans import predict


def test_accuracy_matches_pandas(spark, small_dir):
    bt = predict.forecast_backtest(spark, small_dir).cache()
    got = {(r.level, r.channel): r for r in predict.accuracy_summary(bt).collect()}
    pdf = bt.toPandas()
    assert len(got) == pdf.groupby(["level", "channel"]).ngroups
    for (level, channel), g in pdf.groupby(["level", "channel"]):
        r = got[(level, channel)]
        assert r.n_series == len(g)
        assert r.mae == pytest.approx(g.abs_error.mean())
        assert r.coverage == pytest.approx(g.covered.mean())
        assert r.bias == pytest.approx((g.revenue_p50 - g.actual_revenue).mean())
        actual = g.actual_revenue.sum()
        if actual > 0:
            assert r.wape == pytest.approx(g.abs_error.sum() / actual)
        else:
            assert r.wape is None or math.isnan(r.wape)
