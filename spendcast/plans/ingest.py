"""Ingest: from three raw platform exports to one clean daily fact table.

    profile all columns -> detect roles -> check sources (stop on any issue)
    -> per source: project roles, parse dates, rescale micros, clean
       measures, sanitise keys, map types -> stack -> merge per
       (date, channel, campaign_id) -> ratios

The role mapping (at most ten columns per source) is the only thing the
driver reads before building the load plan; everything else is one lazy
Spark plan with a shuffle for the micros decision and one for the merge.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions import rules
from spendcast.operators import aggregate as A
from spendcast.operators import clean as CL
from spendcast.operators import history as H
from spendcast.operators import reconcile as R
from spendcast.session import output_dir
from spendcast.sinks import store as S
from spendcast.sources import exports as X
from spendcast.sources.csv_exports import read_csv_exports
from spendcast.sources import file_profiles as FP
from spendcast.sources import profile as P


class IngestRun:
    """The stages of one ingest over a set of exports, built lazily.

    `id_limit` bounds the distinct values of a campaign-id column; the load
    uses no bound by default, since campaign counts grow with the data.
    `chosen` names columns by source and role, which then aren't detected;
    None says that the source has no such column."""

    def __init__(self, exports: X.Exports, id_limit: int | None = None,
                 chosen: Mapping[str, Mapping[str, str | None]] | None = None):
        self.exports = exports
        self.id_limit = id_limit
        self.chosen = chosen or {}
        for source, roles in self.chosen.items():
            columns = self.exports.frames[source].columns if source in self.exports.frames else []
            wrong = [f"{r}: {c}" for r, c in roles.items() if r not in rules.ROLES or c is not None and c not in columns]
            if wrong:
                raise ValueError(f"{source} has no such role or column: {', '.join(wrong)}")

    @property
    def spark(self) -> SparkSession:
        return self.exports.spark

    @cached_property
    def profile(self) -> DataFrame:
        return P.role_profile(self.exports, self.id_limit)

    @cached_property
    def roles_df(self) -> DataFrame:
        return P.detect_roles(self.profile, self.id_limit)

    @cached_property
    def roles(self) -> dict:
        if all(set(rules.ROLES) <= set(self.chosen.get(s, ())) for s in self.exports.frames):
            return {s: dict(r) for s, r in self.chosen.items()}  # nothing to detect
        found = P.role_map(self.roles_df)
        return {s: {**found.get(s, {}), **self.chosen.get(s, {})} for s in self.exports.frames}

    @cached_property
    def issues(self) -> list[tuple]:
        return P.source_issues(self.exports, self.roles)

    def check(self) -> None:
        if self.issues:
            text = "; ".join(f"{s}: {i} ({d})" for s, i, d in self.issues)
            raise P.SourceCheckError(f"export check failed: {text}")

    @cached_property
    def staged(self) -> DataFrame:
        return CL.staged_rows(self.exports, self.roles)

    @cached_property
    def divisors(self) -> DataFrame:
        return CL.micros_decisions(self.staged)

    @cached_property
    def cleaned(self) -> DataFrame:
        return CL.cleaned_rows(self.staged, self.divisors)

    @cached_property
    def union(self) -> DataFrame:
        return CL.union_sources(self.cleaned)

    @cached_property
    def merged(self) -> DataFrame:
        return CL.merge_duplicates(self.union)

    @cached_property
    def facts(self) -> DataFrame:
        return CL.kpi_ratios(self.merged).select(*CL.FACT_COLUMNS, *CL.RATIO_COLUMNS)


def ingest_run(spark: SparkSession, export_dir: str, id_limit: int | None = None) -> IngestRun:
    return IngestRun(X.read_exports(spark, export_dir), id_limit)


def load_facts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Checked, clean daily facts (lazy; nothing written)."""
    run = ingest_run(spark, export_dir)
    run.check()
    return run.facts


def write_facts(run: IngestRun, out_dir: str) -> DataFrame:
    """Check the sources, then write the fact table and the quality report
    beside it; return the written facts. Each is a new version, so the earlier
    table stays the current one until this one is complete."""
    run.check()
    facts = S.write_version(run.facts, f"{out_dir}/facts")
    A.quality_report(facts).write.json(S.new_version(f"{out_dir}/quality_report"))
    return facts


# ---- jobs taking (spark, export_dir) ---------------------------------------

def scan_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    return X.scan_exports(X.read_exports(spark, export_dir))


def route_sources(spark: SparkSession, export_dir: str) -> DataFrame:
    return X.route_sources(X.read_exports(spark, export_dir))


def profile_columns(spark: SparkSession, export_dir: str) -> DataFrame:
    return (P.profile_columns(X.read_exports(spark, export_dir))
            .select("source", "column_name", "kind", "n_rows", "n_null", "n_distinct",
                    "date_share", "date_like"))


def detect_roles(spark: SparkSession, export_dir: str, id_limit: int | None = None,
                 chosen: Mapping[str, Mapping[str, str | None]] | None = None) -> DataFrame:
    """The column of each role in each export. `id_limit` is what the distinct
    values of a campaign-id column must stay below, `chosen` names columns by
    source and role where detection would pick others."""
    run = IngestRun(X.read_exports(spark, export_dir), id_limit, chosen)
    return spark.createDataFrame([(s, r, column) for s, found in run.roles.items() for r, column in found.items()],
                                 "source string, role string, column_name string")


def landed_file_profiles(spark: SparkSession, export_dir: str, state_dir: str | None = None) -> DataFrame:
    """One row per column of each export file, so that odd files stand out.
    Profiles are kept, and a later run reads only files that are new or were
    delivered again. The roles that they imply are written beside them."""
    exports = X.read_exports(spark, export_dir)
    state_dir = state_dir or output_dir(spark, export_dir, "file_profiles")
    profiles = FP.update_profiles(exports, f"{state_dir}/profiles")
    S.write_version(FP.roles_from_profiles(exports, profiles), f"{state_dir}/roles")
    return profiles.select("source", "src_file", "column_name", "kind", "n_rows", "n_null", "n_distinct", "n_days",
                           "n_negative", "median_positive")


def check_sources(spark: SparkSession, export_dir: str) -> DataFrame:
    run = ingest_run(spark, export_dir)
    return spark.createDataFrame(run.issues, P.ISSUE_SCHEMA)


def normalize_source(spark: SparkSession, export_dir: str) -> DataFrame:
    return CL.normalize_source(ingest_run(spark, export_dir).staged)


def rescale_micros(spark: SparkSession, export_dir: str) -> DataFrame:
    run = ingest_run(spark, export_dir)
    return CL.rescale_micros(run.staged, run.roles)


def parse_dates(spark: SparkSession, export_dir: str) -> DataFrame:
    return CL.parse_dates(ingest_run(spark, export_dir).staged)


def clean_measures(spark: SparkSession, export_dir: str) -> DataFrame:
    return CL.clean_measures_report(ingest_run(spark, export_dir).cleaned)


def sanitize_keys(spark: SparkSession, export_dir: str) -> DataFrame:
    return CL.sanitize_keys_report(ingest_run(spark, export_dir).staged)


def canonical_types(spark: SparkSession, export_dir: str) -> DataFrame:
    return CL.canonical_types_report(ingest_run(spark, export_dir).staged)


def union_sources(spark: SparkSession, export_dir: str) -> DataFrame:
    return ingest_run(spark, export_dir).union


def merge_duplicates(spark: SparkSession, export_dir: str) -> DataFrame:
    return ingest_run(spark, export_dir).merged


def kpi_ratios(spark: SparkSession, export_dir: str) -> DataFrame:
    return load_facts(spark, export_dir).select("date", "channel", "campaign_id", "roas", "cpc", "ctr", "cvr")


def ingest_exports(spark: SparkSession, export_dir: str, out_dir: str | None = None,
                   chosen: Mapping[str, Mapping[str, str | None]] | None = None) -> DataFrame:
    """The ingest job: check, load, write facts and quality report. `chosen`
    names columns by source and role where detection would pick others."""
    run = IngestRun(X.read_exports(spark, export_dir), chosen=chosen)
    return write_facts(run, out_dir or output_dir(spark, export_dir, "facts"))


def ingest_csv_exports(spark: SparkSession, csv_dir: str, out_dir: str | None = None,
                       chosen: Mapping[str, Mapping[str, str | None]] | None = None) -> DataFrame:
    """The ingest job on a folder of headered CSV files; sources are named by
    their channel, such as `Google Ads`."""
    run = IngestRun(read_csv_exports(spark, csv_dir), chosen=chosen)
    return write_facts(run, out_dir or output_dir(spark, csv_dir, "facts"))


def reconcile_exports(spark: SparkSession, export_dir: str, out_dir: str | None = None,
                      facts: DataFrame | None = None) -> DataFrame:
    """What became of each file's rows and money. Dropped rows are written to
    `quarantine/<source>` for correction. A warning tells if the loaded totals
    differ from those of the facts, by default the ones these exports give."""
    run = ingest_run(spark, export_dir)
    run.check()
    out_dir = out_dir or output_dir(spark, export_dir, "reconciliation")
    for source, df in run.exports.frames.items():
        S.write_version(R.dropped_rows(df, run.roles[source]["date"]), f"{out_dir}/quarantine/{source}")
    files = S.write_version(R.reconcile_files(run.staged, run.divisors), f"{out_dir}/files")
    loaded = files.agg(F.sum("spend_loaded"), F.sum("revenue_loaded")).first()
    known = (run.facts if facts is None else facts).agg(F.sum("spend"), F.sum("revenue")).first()
    for measure, ours, theirs in zip(("spend", "revenue"), loaded, known):
        if not math.isclose(ours or 0.0, theirs or 0.0, rel_tol=1e-9, abs_tol=0.01):
            warnings.warn(f"the files loaded {measure} {ours}, but the facts hold {theirs}")
    return files


def landing_completeness(spark: SparkSession, export_dir: str) -> DataFrame:
    return H.landing_completeness(ingest_run(spark, export_dir).cleaned)


def series_coverage(spark: SparkSession, export_dir: str) -> DataFrame:
    return H.series_coverage(load_facts(spark, export_dir))


def quality_report(spark: SparkSession, export_dir: str) -> DataFrame:
    return A.quality_report(load_facts(spark, export_dir))


def channel_daily(spark: SparkSession, export_dir: str) -> DataFrame:
    return A.channel_daily(load_facts(spark, export_dir))


def campaign_type_daily(spark: SparkSession, export_dir: str) -> DataFrame:
    return A.campaign_type_daily(load_facts(spark, export_dir))


def campaign_daily(spark: SparkSession, export_dir: str) -> DataFrame:
    return A.campaign_daily(load_facts(spark, export_dir))


def global_roas(spark: SparkSession, export_dir: str) -> DataFrame:
    return A.global_roas(load_facts(spark, export_dir))


def approx_global_roas(spark: SparkSession, export_dir: str) -> DataFrame:
    return A.approx_global_roas(load_facts(spark, export_dir))


def approx_daily_campaign_counts(spark: SparkSession, export_dir: str) -> DataFrame:
    return A.approx_daily_campaign_counts(load_facts(spark, export_dir))
