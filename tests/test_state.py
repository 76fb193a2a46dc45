"""Model store round trip, incremental merge with a stop and rerun, model
refresh, and the streaming fact table with a restart."""

import datetime as dt
import os
import shutil

import pytest

from spendcast.functions import rules
from spendcast.operators import crosscheck as G
from spendcast.operators import fit as FT
from spendcast.operators import forecast as FC
from spendcast.plans.ingest import check_sources, ingest_run
from spendcast.plans.predict import predict_forecasts
from spendcast.plans.train import exports_fingerprint, gbt_cv_mae, gbt_fit, train, train_store
from spendcast.sinks import store as S
from tests.helpers import mismatches

FACT_KEYS = ["date", "channel", "campaign_id"]
MODEL_KEYS = ["level", "channel", "campaign_type", "campaign_id"]


@pytest.fixture(scope="module")
def batch_facts(spark, small_dir):
    run = ingest_run(spark, small_dir)
    return run.facts.cache()


def test_store_round_trip(spark, small_dir, scratch):
    store = os.path.join(scratch, "store")
    res = train(ingest_run(spark, small_dir), store, with_tree=False)
    models, summary = S.load_store(spark, store)
    fitted = FT.fit_series(res.facts)
    assert mismatches(models, fitted, MODEL_KEYS, tol=0).count() == 0
    a = FC.forecast_series(models, [30]).drop("points")
    b = FC.forecast_series(fitted, [30]).drop("points")
    assert mismatches(a.select(*MODEL_KEYS, *FC.SIX), b.select(*MODEL_KEYS, *FC.SIX), MODEL_KEYS, tol=0).count() == 0
    # A newer version without its commit marker (an interrupted save) is ignored.
    broken = S.new_version(store)
    S.write_models(fitted.limit(1), broken)
    assert S.current_version(spark, store) == res.version_dir
    assert summary.first().seed == 42


class Stopped(Exception):
    pass


def stop(*args):
    raise Stopped


def test_a_tree_model_is_trained_once(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setitem(rules.GBT_PARAMS, "maxIter", 3)
    first = gbt_cv_mae(spark, small_dir, scratch).first()
    assert first.n_folds > 0 and first.mae > 0

    def trained_again(*args, **kwargs):
        raise AssertionError

    monkeypatch.setattr(G, "cross_validate_and_fit", trained_again)
    assert gbt_cv_mae(spark, small_dir, scratch).first() == first
    assert gbt_fit(spark, small_dir, scratch).filter("prediction is not null").count() == first.n_rows
    monkeypatch.setitem(rules.GBT_PARAMS, "maxIter", 4)
    with pytest.raises(AssertionError):
        gbt_cv_mae(spark, small_dir, scratch)


def test_stored_models_forecast_without_exports(spark, small_dir, scratch):
    """Predictions need the store alone; changed exports are noticed."""
    exports = shutil.copytree(small_dir, os.path.join(scratch, "exports"))
    store, out = os.path.join(scratch, "models"), os.path.join(scratch, "out")
    train_store(spark, exports, store, with_tree=False)
    version = S.current_version(spark, store)
    first = predict_forecasts(spark, exports, 30, store, out).collect()
    away = os.path.join(scratch, "nowhere")
    assert predict_forecasts(spark, away, 30, store, out).collect() == first
    assert S.current_version(spark, store) == version
    assert S.stored_fingerprint(spark, version) == exports_fingerprint(spark, exports)
    os.utime(os.path.join(exports, "meta_export.parquet"), (1, 1))
    assert S.stored_fingerprint(spark, version) != exports_fingerprint(spark, exports)


def test_all_problems_are_reported_when_nothing_is_readable(spark, scratch):
    issues = check_sources(spark, scratch).collect()
    assert [r.issue for r in issues] == ["unreadable"] * 3


def test_a_null_on_one_side_is_a_mismatch(spark):
    a = spark.createDataFrame([(1, None)], "k int, v double")
    b = spark.createDataFrame([(1, 5.0)], "k int, v double")
    assert mismatches(a, b, ["k"]).count() == 1 == mismatches(b, a, ["k"]).count()
    assert mismatches(a, a, ["k"]).count() == 0
