"""Jobs that keep the fact table and the forecast models current as files land.

Facts are kept in a `FactStore`: each run merges the files that aren't merged
yet, and compaction keeps the number of files per month small. Models are
refitted only for series whose facts may have changed since the last refresh.

Each set of models names the manifest of the facts that it was fitted on, and
becomes the current one only when complete. So a refresh that stops is made
up for by the next one, which looks at all merges since that manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.operators import fit as FT
from spendcast.plans.fact_store import FactStore, Manifest, file_batches
from spendcast.plans.ingest import ingest_run
from spendcast.plans.train import training_summary
from spendcast.session import run_dir
from spendcast.sinks import store as S


class ModelRefresher:
    """Keeps models under the fact store's folder equal to a full fit of its facts."""

    def __init__(self, facts: FactStore) -> None:
        self.facts, self.spark = facts, facts.spark
        self.place = f"{facts.place}/models"

    def refresh(self) -> DataFrame:
        """The models of the current facts."""
        now = self.facts.manifest()
        try:
            version = S.current_version(self.spark, self.place)
        except FileNotFoundError:
            version = None
        before = self.facts.manifest(S.stored_fingerprint(self.spark, version)) if version else Manifest()
        if version and before.files == now.files:  # a compaction changes no fact
            return S.read_models(self.spark, version)
        # The fit and the summary read the facts several times.
        facts = S.write_version(self.facts.facts(now), run_dir(self.spark, "facts_to_fit"))
        if version and self._units(before) == self._units(now):
            models = refitted(S.read_models(self.spark, version), facts, self.facts.touched_campaigns(before, now))
        else:
            models = FT.fit_series(facts)
        version = S.new_version(self.place)
        S.write_models(models, version)
        models = S.read_models(self.spark, version)
        S.write_summary(training_summary(facts, models, float("nan")).withColumn(
            "gbr_cv_mae", F.lit(None).cast("double")), version)
        S.commit(self.spark, version, now.path)
        return models

    def _units(self, manifest: Manifest) -> dict[str, float]:
        """The divisors other than one; a source without spend has none."""
        return {r.source: r.divisor for r in self.facts.spend_units(manifest).collect() if r.divisor != 1}


def refitted(models: DataFrame, facts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """The models with those of the given campaigns and their channels fitted
    anew. New rows can move a fact from one campaign type to another, so all
    types of these channels are fitted too; the channel's own series reads the
    same facts anyway."""
    levels = F.explode(F.array(F.lit("channel"), F.lit("campaign_type")))
    touched = campaigns.select(F.lit("campaign").alias("level"), "channel", "campaign_id").unionByName(
        campaigns.select("channel").distinct().select(levels.alias("level"), "channel", F.lit(None).cast("string").alias("campaign_id")))

    def of_touched(rows: DataFrame, how: str) -> DataFrame:
        r, t = rows.alias("r"), touched.alias("t")
        same = ((F.col("r.level") == F.col("t.level")) & (F.col("r.channel") == F.col("t.channel"))
                & F.col("r.campaign_id").eqNullSafe(F.col("t.campaign_id")))
        return r.join(t, same, how)

    new = FT.fit_series_from_daily(of_touched(FT.series_daily(facts), "left_semi"))
    return of_touched(models, "left_anti").select(*FT.MODEL_COLUMNS).unionByName(new.select(*FT.MODEL_COLUMNS))


def merge_in_batches(spark: SparkSession, export_dir: str, n_batches: int, state_dir: str | None,
                     with_models: bool = False) -> FactStore:
    """Merge the exports' files in landing order, n_batches runs in all. Files
    that are merged already are skipped."""
    run = ingest_run(spark, export_dir)
    run.check()
    store = FactStore(run, state_dir or run_dir(spark, "incremental"))
    batches = S.write_version(file_batches(run, n_batches), run_dir(spark, "landed_files"))
    for k in range(n_batches):
        store.merge(batches.filter(F.col("batch") == k))
        if with_models:
            ModelRefresher(store).refresh()
        store.compact()
    return store


def incremental_fact_merge(spark: SparkSession, export_dir: str, state_dir: str | None = None, n_batches: int = 3) -> DataFrame:
    """The facts after merging all landed files. With a state_dir that is
    kept between calls, only files that aren't merged yet are read."""
    return merge_in_batches(spark, export_dir, n_batches, state_dir).facts()


def incremental_model_refresh(spark: SparkSession, export_dir: str, state_dir: str | None = None, n_batches: int = 3) -> DataFrame:
    """The models after merging all landed files, refreshed after each run."""
    return ModelRefresher(merge_in_batches(spark, export_dir, n_batches, state_dir, with_models=True)).refresh()
