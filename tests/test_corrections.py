"""Corrected deliveries against a load of the newest versions."""

import os

import pytest
from pyspark.sql import functions as F

from spendcast.plans import corrections as CO
from spendcast.plans.ingest import IngestRun, ingest_run
from spendcast.sources.exports import exports_from_frames
from tests.helpers import mismatches

KEYS = ["date", "channel", "campaign_id"]


def test_newest_versions_count(spark, small_dir, scratch, monkeypatch):
    """Invented corrections: a third of the files has doubled spend, a third is withdrawn."""
    run = ingest_run(spark, small_dir)
    kind = F.pmod(F.hash("src_file"), F.lit(3))
    spend = {s: r["spend"] for s, r in run.roles.items()}
    newest = {s: df.filter(kind < 2).withColumn(spend[s], F.when(kind == 1, F.col(spend[s]) * 2).otherwise(F.col(spend[s])))
              for s, df in run.exports.frames.items()}
    corrected = IngestRun(exports_from_frames(newest), chosen=run.roles)
    files = run.staged.select("source", "src_file").distinct()
    first, second = (run.staged.withColumn("version", F.lit(1)), corrected.staged.filter(kind == 1).withColumn("version", F.lit(5)))
    one, two = files.withColumn("version", F.lit(1)), files.filter(kind > 0).withColumn("version", F.lit(5))

    facts = CO.CorrectedFacts(spark, os.path.join(scratch, "corrected"))
    assert facts.facts().count() == 0
    facts.deliver(one, first)
    assert mismatches(facts.facts(), run.facts, KEYS).count() == 0

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(CO.S, "write_version", stop)
        facts.deliver(two, second)
    assert mismatches(facts.facts(), run.facts, KEYS).count() == 0
    for _ in range(2):
        facts.deliver(two, second)
    facts.deliver(one, first)  # outdated
    assert mismatches(facts.facts(), corrected.facts, KEYS).count() == 0 < corrected.facts.count()
    assert facts.versions().count() == files.count()
