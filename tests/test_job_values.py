"""Values of the jobs that no reference SQL covers, worked out again in pandas."""

import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendcast.functions import rules
from spendcast.operators import aggregate as A
from spendcast.operators import crosscheck as G
from spendcast.operators import explain as E
from spendcast.operators import features as FE
from spendcast.operators import fit as FT
from spendcast.operators import forecast as FC
from spendcast.plans import ingest, predict, train
from spendcast.sinks import store as S

SIX = FC.SIX


@pytest.fixture(scope="module")
def work(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("jobs"))


@pytest.fixture(scope="module")
def facts(spark, small_dir, work):
    ingest.load_facts(spark, small_dir).write.parquet(f"{work}/facts")
    return spark.read.parquet(f"{work}/facts")


@pytest.fixture(scope="module")
def forecasts(facts, work):
    """Forecasts of all series for every horizon."""
    return predict.forecasts_written(FT.fit_series(facts), rules.HORIZONS, f"{work}/forecasts")


@pytest.fixture(scope="module")
def trained(spark, small_dir, work):
    """The one-command flow, with few trees to save time: (predictions, summary row)."""
    with pytest.MonkeyPatch.context() as m:
        m.setattr(rules, "GBT_PARAMS", rules.GBT_SMALL_PARAMS)
        rows = predict.train_and_predict(spark, small_dir, 30, f"{work}/store", f"{work}/out").toPandas()
    return rows, S.load_store(spark, f"{work}/store")[1].first()


def raw(small_dir, table):
    return pd.read_parquet(os.path.join(small_dir, f"{table}.parquet"))


def test_scan_and_profile(spark, small_dir):
    scanned = ingest.scan_exports(spark, small_dir).toPandas()
    profiled = ingest.profile_columns(spark, small_dir).toPandas().set_index(["source", "column_name"])
    assert len(scanned) == len(profiled)
    for table in rules.EXPORT_TABLES:
        df = raw(small_dir, table).drop(columns="_c0", errors="ignore")
        mine = scanned[scanned.source == table].sort_values("ordinal")
        assert list(mine.column_name) == list(df.columns) and set(mine.n_rows) == {len(df)}
        for c in df.columns:
            p = profiled.loc[(table, c)]
            assert (p.n_rows, p.n_null, p.n_distinct) == (len(df), df[c].isna().sum(), df[c].nunique()), c
    assert profiled.loc[("msads_export", "TimePeriod")].date_like and not profiled.loc[("msads_export", "Network")].date_like


def test_normalized_rows_keep_their_values(spark, small_dir):
    rows = ingest.normalize_source(spark, small_dir).filter("source = 'meta_export'").toPandas()
    df = raw(small_dir, "meta_export")
    assert len(rows) == len(df) and set(rows.campaign_type) == {"SOCIAL"}
    for ours, theirs in (("spend", "spend"), ("revenue", "conversion"), ("conversions", "conversion"), ("clicks", "clicks")):
        np.testing.assert_allclose(np.sort(rows[ours].dropna()), np.sort(df[theirs].dropna().astype(float)))


@pytest.mark.parametrize("daily,key", [(A.campaign_daily, "campaign_id"), (A.campaign_type_daily, "campaign_type")])
def test_series_features(facts, daily, key):
    rows = daily(facts)
    got = FE.series_features(rows, ["channel", key]).toPandas().sort_values(["channel", key, "date"]).reset_index(drop=True)
    df = rows.toPandas().sort_values(["channel", key, "date"]).reset_index(drop=True)
    by = df.groupby(["channel", key], dropna=False)
    assert len(got) == len(df)
    for c in ("spend", "revenue"):
        for w in (7, 14):
            np.testing.assert_allclose(got[f"{c}_roll{w}_mean"], by[c].transform(lambda s: s.rolling(w, min_periods=1).mean()), atol=1e-6)
            np.testing.assert_allclose(got[f"{c}_roll{w}_std"],
                                       by[c].transform(lambda s: s.rolling(w, min_periods=1).std()).fillna(0), atol=1e-3)
    for k in (1, 7):
        np.testing.assert_allclose(got[f"revenue_lag{k}"], by["revenue"].shift(k).fillna(0))


def test_constant_features_and_folds(facts):
    matrix, channels, predictors = train.channel_matrix(facts)
    df = matrix.toPandas().sort_values(["date", "channel"]).reset_index(drop=True)
    alike = {c for c in predictors if df[c].nunique() == 1}
    assert {r.feature for r in FE.constant_features(matrix, predictors).collect()} == alike
    made = matrix.withColumn("spend", F.lit(4.0))
    assert {r.feature for r in FE.constant_features(made, predictors).collect()} == alike | {"spend"}
    n = len(df)
    folds = G.time_series_folds(G.number_rows(matrix), n).orderBy("fold").collect()
    size = n // (len(folds) + 1)
    assert len(folds) == min(5, max(2, n // 30)) and folds[-1].test_last == n - 1
    for f in folds:
        assert f.n_train == f.test_first == f.test_last - size + 1
        assert (f.test_date_min, f.test_date_max) == (df.date[f.test_first], df.date[f.test_last])


def test_rankings_and_prediction_table(facts, forecasts):
    df = forecasts.toPandas()
    table = FC.prediction_table(forecasts, FC.blended_forecast(forecasts)).toPandas()
    assert len(table) == len(df) + len(rules.HORIZONS)
    for h in rules.HORIZONS:
        now = df[df.forecast_period_days == h]
        best = now[now.level == "campaign"].sort_values(["revenue_p50", "channel", "campaign_id"], ascending=[False, True, True])[:10]
        top = FC.top_campaigns(forecasts).filter(F.col("forecast_period_days") == h).toPandas().sort_values("rank")
        assert list(top.campaign_id) == list(best.campaign_id) and list(top["rank"]) == list(range(1, 11))
        ch = now[now.level == "channel"].sort_values("revenue_p50", ascending=False)
        shares = FC.channel_shares(forecasts).filter(F.col("forecast_period_days") == h).toPandas().sort_values("rank")
        assert list(shares.channel) == list(ch.channel)
        np.testing.assert_allclose(shares.share_pct, 100 * ch.revenue_p50 / ch.revenue_p50.sum())
        rows = table[table.forecast_period_days == h]
        blend = rows[rows.channel == rules.ALL_CHANNELS]
        assert blend.revenue_p50.item() == pytest.approx(ch.revenue_p50.sum(), abs=0.011)
        one = best.iloc[0]
        assert rows[rows.campaign_id == one.campaign_id][SIX].values.tolist() == [one[SIX].tolist()]


def test_summaries_tell_the_forecast(forecasts):
    month = forecasts.filter("forecast_period_days = 30")
    top = FC.top_campaigns(month)
    got = E.series_summary(month, top).toPandas()
    df = month.toPandas()
    assert len(got) == (df.level != "campaign").sum() + 10
    assert set(got[got.level == "campaign"].campaign_id) == {r.campaign_id for r in top.collect()}
    for r in got.itertuples():
        for part in (r.channel, f"${r.revenue_p50:,.0f}", r.trend_label, r.confidence_label, r.trajectory):
            assert part in r.summary
        volatility = {"high": "low", "moderate": "meaningful", "low": "substantial"}[r.confidence_label]
        assert f"{volatility} volatility" in r.summary and f"{r.n_obs} days of history" in r.summary
        # Three sentences, whatever the names and the ROAS text hold.
        plain = r.summary.replace(r.trajectory, "").replace(r.campaign_name or "\0", "")
        assert len(re.findall(r"\.(?= |$)", plain)) == 3
    ch = df[df.level == "channel"].sort_values("revenue_p50", ascending=False)
    whole = E.portfolio_summary(month, FC.blended_forecast(month)).first()
    assert (whole.top_channel, whole.second_channel) == tuple(ch.channel[:2])
    assert whole.channel_list == ", ".join(sorted(ch.channel))
    assert whole.top_share_pct == round(100 * ch.revenue_p50.iloc[0] / ch.revenue_p50.sum())


def test_backtest_scores_what_followed(spark, small_dir, facts):
    got = predict.forecast_backtest(spark, small_dir).toPandas()
    df = facts.toPandas()
    days = pd.to_datetime(df.date)
    past = days <= days.max() - pd.Timedelta(days=30)
    assert (got.level == "campaign").sum() == df[past].groupby(["channel", "campaign_id"], dropna=False).ngroups
    for r in got.itertuples():
        mine = df.channel == r.channel
        if r.level == "campaign_type":
            mine &= df.campaign_type == r.campaign_type
        elif r.level == "campaign":
            mine &= df.campaign_id.fillna("") == (r.campaign_id or "")
        last = days[mine & past].max()
        assert last == pd.Timestamp(r.last_date)
        actual = df.revenue[mine & (days > last) & (days <= last + pd.Timedelta(days=30))].sum()
        assert r.actual_revenue == pytest.approx(actual) and r.abs_error == pytest.approx(abs(actual - r.revenue_p50))
        assert r.covered == (r.revenue_p10 <= r.actual_revenue <= r.revenue_p90)


def in_rank(value, values, p, slack=0.0):
    m = len(values)
    return (values < value).sum() <= (p + 0.01) * m + slack and (values <= value).sum() >= (p - 0.01) * m - slack


def test_approximate_figures_stay_in_their_bounds(facts):
    df = facts.toPandas()
    days = df.groupby("date")[["revenue", "spend"]].sum().query("spend > 0")
    roas = days.revenue / days.spend
    got = A.approx_global_roas(facts).first()
    assert got.n_days == len(roas)
    assert all(in_rank(got[f"roas_p{p}"], roas, p / 100) for p in (10, 50, 90))

    counts = A.approx_daily_campaign_counts(facts).toPandas()
    exact = pd.concat([df.groupby(["date", "channel"]).campaign_id.agg(["nunique", "size"]).reset_index(),
                       df.groupby("channel").campaign_id.agg(["nunique", "size"]).reset_index().assign(date=None)])
    both = counts.merge(exact, on=["date", "channel"])
    assert len(both) == len(counts) == len(exact) and (both.n_rows == both["size"]).all()
    assert ((both.n_campaigns - both["nunique"]).abs() <= np.maximum(2, 0.05 * both["nunique"])).all()

    series = FT.approx_historical_roas(FT.series_daily(facts)).filter("level = 'campaign'").toPandas()
    spent = df[df.spend > 0]
    for r in series.itertuples():
        mine = spent[(spent.channel == r.channel) & (spent.campaign_id.fillna("") == (r.campaign_id or ""))]
        assert r.n_spend_days == len(mine)
        if len(mine) >= 3:
            for p in (10, 50, 90):
                assert in_rank(getattr(r, f"historical_roas_p{p}"), mine.revenue / mine.spend, p / 100, 1)


def test_training_summary_and_predictions(spark, facts, forecasts, trained, work):
    rows, summary = trained
    df = facts.toPandas()
    assert summary.n_rows_ingested == len(df) and summary.channels_present == sorted(df.channel.unique())
    assert (summary.date_min, summary.date_max) == (df.date.min(), df.date.max())
    assert summary.n_campaign_models == df.groupby(["channel", "campaign_id"], dropna=False).ngroups
    assert summary.n_campaign_type_models == df.groupby(["channel", "campaign_type"]).ngroups
    month = forecasts.filter("forecast_period_days = 30")
    table = FC.prediction_table(month, FC.blended_forecast(month)).toPandas()
    keys = ["channel", "campaign_type", "campaign_id", "campaign_name"]
    both = rows.astype({"campaign_id": str}).merge(table.astype({"campaign_id": str}), on=keys, suffixes=("", "_table"))
    assert len(both) == len(rows) == len(table)
    np.testing.assert_allclose(both[SIX], both[[f"{c}_table" for c in SIX]], rtol=1e-6, atol=0.011)

    report = predict.read_report(spark, f"{work}/out/report_json").collect()
    assert len(report) == 1 and report[0].horizon_days == 30 and len(report[0].top_10_campaign_forecasts) == 10
    blend = table[table.channel == rules.ALL_CHANNELS]
    assert report[0].blended_forecast.revenue_p50 == pytest.approx(blend.revenue_p50.item(), abs=0.011)
    for r in month.filter("level = 'channel'").collect():
        assert report[0].channel_forecasts[r.channel].revenue_p50 == pytest.approx(r.revenue_p50, abs=0.011)
        assert r.channel in report[0].channel_summaries[r.channel]


def test_trees_beat_the_mean(facts, trained):
    """On days held out of the training, and on those trained on."""
    matrix, _, predictors = train.channel_matrix(facts)
    df = matrix.toPandas().sort_values(["date", "channel"]).reset_index(drop=True)
    constant = np.mean([(df.revenue[a:b + 1] - df.revenue[:a].mean()).abs().mean() for _, a, b in G.fold_bounds(len(df))])
    assert 0 < trained[1].gbr_cv_mae < constant
    fitted = G.gbt_fit(matrix.coalesce(1).cache(), predictors, 1).transform(matrix).toPandas()
    assert (fitted.prediction - fitted.revenue).abs().mean() < (df.revenue - df.revenue.mean()).abs().mean() / 2
