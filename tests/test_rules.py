"""Boundaries of the ingest rules, the labels and the micros decision,
on small made-up exports."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendcast.functions import columns as C
from spendcast.operators import clean as CL
from spendcast.operators import explain as E
from spendcast.plans.ingest import IngestRun
from spendcast.sources import profile as P
from spendcast.sources.exports import exports_from_frames

EXPORT_SCHEMA = ("day string, campaign_id long, campaign_name string, campaign_type string, cost double, "
                 "revenue double, clicks long, impressions long, conversions double, budget double, "
                 "src_file string, loaded_at timestamp")
LANDED = dt.datetime(2024, 2, 1)


def _export(spark, rows, file="google_made_up.csv"):
    full = [r + (file, LANDED) for r in rows]
    return spark.createDataFrame(full, EXPORT_SCHEMA)


def _days(n):
    return [(dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat() for i in range(n)]


def _roles(spark, frames, id_limit=200):
    ex = exports_from_frames(frames)
    full = P.role_map(P.detect_roles(P.profile_columns(ex), id_limit))
    fast = P.role_map(P.detect_roles(P.role_profile(ex, id_limit), id_limit))
    assert full == fast
    return full


def test_date_role_needs_five_distinct_days(spark):
    four = _export(spark, [(d, 1, "a", "SEARCH", 1.0, 1.0, 1, 1, 1.0, 1.0) for d in _days(4)])
    five = _export(spark, [(d, 1, "a", "SEARCH", 1.0, 1.0, 1, 1, 1.0, 1.0) for d in _days(5)])
    r = _roles(spark, {"four": four, "five": five})
    assert r["four"]["date"] is None and r["five"]["date"] == "day"


@pytest.mark.parametrize("n,expected", [(199, "campaign_id"), (200, None)])
def test_id_limit(spark, n, expected):
    rows = [(d, i, "a", "SEARCH", 1.0, 1.0, 1, 1, 1.0, 1.0) for i, d in enumerate(_days(5) * 40)][:n]
    rows += [(_days(5)[0], 0, "a", "SEARCH", 1.0, 1.0, 1, 1, 1.0, 1.0)] * 5
    assert _roles(spark, {"s": _export(spark, rows)})["s"]["campaign_id"] == expected
    assert _roles(spark, {"s": _export(spark, rows)}, None)["s"]["campaign_id"] == "campaign_id"


@pytest.mark.parametrize("n_types,n_budgets,type_col,budget_col",
                         [(15, 20, "campaign_type", "budget"), (16, 21, None, None)])
def test_type_and_budget_bounds(spark, n_types, n_budgets, type_col, budget_col):
    rows = [(d, 1, "a", f"T{i % n_types}", 1.0, 1.0, 1, 1, 1.0, float(i % n_budgets))
            for i, d in enumerate(_days(30) * 2)]
    r = _roles(spark, {"s": _export(spark, rows)})["s"]
    assert r["campaign_type"] == type_col and r["daily_budget"] == budget_col


def test_source_checks(spark):
    ok = _export(spark, [(d, 1, "a", "SEARCH", 1.0, 1.0, 1, 1, 1.0, 1.0) for d in _days(6)])
    reordered = ok.select(*reversed(ok.columns))
    no_clicks = ok.drop("clicks")
    ex = exports_from_frames({"first": ok, "second": reordered, "third": no_clicks})
    ex.errors["fourth"] = "made-up read error"
    ex.order = ("first", "second", "third", "fourth")
    roles = P.role_map(P.detect_roles(P.role_profile(ex, None), None))
    issues = set(P.source_issues(ex, roles))
    assert ("second", "same_columns", "first") in issues
    assert ("third", "missing_roles", "clicks") in issues
    assert ("fourth", "unreadable", "made-up read error") in issues
    assert not any(s == "first" for s, _, _ in issues)


def test_dirty_rows_through_ingest(spark):
    # Made-up rows: a bad date, a negative and a missing measure, a null name,
    # a pipe, an unknown type, a repeated key and a shared id in two channels.
    rows = [(d, 7, "Shoes | EU", "search", 10.0, 30.0, 3, 100, 1.0, 5.0) for d in _days(5)]
    rows += [("2024-01-01", 7, "Shoes | EU", "search", 10.0, 30.0, 3, 100, 1.0, 5.0),
             ("2024-02-30", 7, "x", "SEARCH", 99.0, 99.0, 9, 9, 9.0, 9.0),
             ("2024-01-02", 8, None, "DEMAND_GEN", -5.0, None, 1, 10, 0.0, 0.0)]
    rows += [(d, 9, "Filler", "VIDEO", 1.0, 1.0, 1, 1, 1.0, 1.0) for d in _days(20)]
    google = _export(spark, rows)
    bing = _export(spark, [(d, 7, "Shoes", "Shopping", 2.0, 4.0, 1, 10, 1.0, 1.0) for d in _days(5)],
                   file="bing_made_up.csv")
    run = IngestRun(exports_from_frames({"g": google, "b": bing}))
    facts = {(r.date.isoformat(), r.channel, r.campaign_id): r for r in run.facts.collect()}
    assert ("2024-02-30",) not in {(k[0],) for k in facts}
    rep = facts[("2024-01-01", "Google Ads", "7")]
    assert (rep.spend, rep.revenue, rep.campaign_name, rep.campaign_type) == (20.0, 60.0, "Shoes - EU", "Search")
    dirty = facts[("2024-01-02", "Google Ads", "8")]
    assert (dirty.spend, dirty.revenue, dirty.campaign_name, dirty.campaign_type) == (0.0, 0.0, "Unknown", "Other")
    assert facts[("2024-01-01", "Bing Ads", "7")].campaign_type == "Shopping"
    assert len(facts) == 5 + 1 + 20 + 5


def _stage(spark, values):
    return spark.createDataFrame([("s", v) for v in values], "source string, spend_raw double")


@pytest.mark.parametrize("values,micros", [
    ([50_000.0] * 3, False), ([50_001.0] * 3, True), ([0.0, 0.0], False),
    ([49_999.0, 50_003.0], True), ([49_999.0, 50_001.0], False),
    ([1.0, 60_000.0, 70_000.0, 0.0, float("nan"), None], True),
])
def test_micros_boundaries(spark, values, micros):
    d = CL.micros_decisions(_stage(spark, values)).first()
    assert d.micros is micros
    assert d.divisor == (1_000_000.0 if micros else 1.0)


def test_label_boundaries(spark):
    # Relative slope exactly 0.01 is stable; spread 0.3 is moderate and 0.7 is low;
    # a ROAS change of exactly +5% or -5% holds steady, beyond it is labelled with one decimal.
    rows = [(1.0, 100.0, 70.0, 100.0, 100.0, 21.0, 20.0),
            (-1.0, 100.0, 85.0, 100.0, 115.0, 19.0, 20.0),
            (1.01, 100.0, 60.0, 100.0, 130.0, 21.02, 20.0),
            (-2.0, 100.0, 10.0, 100.0, 200.0, 17.0, 20.0)]
    df = spark.createDataFrame(rows, "trend_slope double, daily_revenue_mean double, revenue_p10 double, "
                                     "revenue_p50 double, revenue_p90 double, roas_p50 double, "
                                     "historical_roas_p50 double")
    out = df.select(E.trend_label_expr().alias("t"), E.confidence_label_expr().alias("c"),
                    E.trajectory_expr().alias("r")).collect()
    assert [o.t for o in out] == ["stable", "stable", "rising", "declining"]
    assert [o.c for o in out] == ["moderate", "moderate", "low", "low"]
    assert [o.r for o in out] == ["holding steady near historical median", "holding steady near historical median",
                                  "improving (+5.1% vs. historical median)",
                                  "softening (-15.0% vs. historical median)"]


def test_only_days_as_written_by_platforms_are_parsed(spark):
    good = {"2024-02-29": dt.date(2024, 2, 29), "2024-2-3": dt.date(2024, 2, 3), "0001-01-01": dt.date(1, 1, 1)}
    bad = ["2023-02-29", "2024-13-01", "2024-00-10", "2024-02", "20240203", " 2024-02-03", "2024-02-03 ", "2024-02-03\n", "2024-02-03T00:00",
           "+2024-02-03", "12024-02-03", "05/03/2024", "", None]
    texts = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string")
    plan = texts.select("t", C.parse_day("t").alias("day"))
    assert {r.t: r.day for r in plan.collect()} == good | dict.fromkeys(bad)
