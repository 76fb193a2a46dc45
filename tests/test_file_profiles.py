"""Profiles of landed files: only new files are read, and roles stay those of a full profile."""

import os

from spendcast.plans import ingest
from spendcast.sources.exports import read_exports


def roles(df) -> set:
    return {tuple(r) for r in df.select("source", "role", "column_name").collect()}


def test_detect_roles_takes_chosen_columns(spark, small_dir):
    found = {r.role: r.column_name for r in ingest.detect_roles(
        spark, small_dir, chosen={"gads_export": {"revenue": "metrics_conversions", "daily_budget": None}}).collect()
        if r.source == "gads_export"}
    assert found["campaign_id"] == "campaign_id" and found["revenue"] == "metrics_conversions" and found["daily_budget"] is None
