"""What became of the rows and the money of each export file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions import columns as C


def reconcile_files(staged: DataFrame, divisors: DataFrame) -> DataFrame:
    """One row per source and file: rows read, dropped for their date and
    kept; spend and revenue exported, lost with dropped rows, negative on kept
    rows (loaded as 0) and loaded. Missing values count as 0."""
    rows = staged.join(F.broadcast(divisors.select("source", "divisor")), "source", "left")
    dropped = C.parse_day("date_text").isNull()
    sums = []
    for m, unit in (("spend", F.coalesce("divisor", F.lit(1.0))), ("revenue", F.lit(1.0))):
        raw = F.col(f"{m}_raw")
        value = F.when(C.is_missing_number(raw), F.lit(0.0)).otherwise(raw / unit)
        sums += [F.sum(value).alias(f"{m}_exported"),
                 F.sum(F.when(dropped, value).otherwise(0.0)).alias(f"{m}_dropped"),
                 F.sum(F.when(~dropped & (value < 0), value).otherwise(0.0)).alias(f"{m}_negative"),
                 F.sum(F.when(~dropped & (value >= 0), value).otherwise(0.0)).alias(f"{m}_loaded")]
    return rows.groupBy("source", "src_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(dropped).alias("n_dropped"), F.count_if(~dropped).alias("n_kept"), *sums)


def dropped_rows(export: DataFrame, date_column: str) -> DataFrame:
    """The rows of an export that the load drops for their date, unchanged."""
    return export.filter(C.parse_day(F.col(f"`{date_column}`").cast("string")).isNull())
