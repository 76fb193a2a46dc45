"""Facts as they were known at a moment."""

from pyspark.sql import functions as F

from spendcast.operators import changes as CH
from spendcast.operators import clean as CL
from spendcast.plans.ingest import ingest_run
from tests.helpers import mismatches


def test_facts_as_of_a_moment_equal_a_load_of_what_had_landed(spark, small_dir):
    run = ingest_run(spark, small_dir)
    versions = CH.fact_versions(run.cleaned).cache()
    for moment in ("2023-06-01 12:00:00", "2024-05-05 00:00:00", "2030-01-01 00:00:00"):
        landed = run.cleaned.filter(F.col("loaded_at") <= F.lit(moment).cast("timestamp"))
        expected = CL.kpi_ratios(CL.merge_duplicates(CL.union_sources(landed))).select(*CL.FACT_COLUMNS, *CL.RATIO_COLUMNS)
        assert mismatches(CH.facts_as_of(versions, moment), expected, CH.FACT).count() == 0 < expected.count()
