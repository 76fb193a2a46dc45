"""Comparison helpers for DataFrames with float tolerance."""

from __future__ import annotations

import datetime as dt

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXPORTS = ("gads_export", "msads_export", "meta_export")


def duck(export_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in EXPORTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{export_dir}/{t}.parquet')")
    return con


def sql_frame(spark, con, sql: str, like: DataFrame) -> DataFrame:
    pdf = con.execute(sql).df()[like.columns]
    for c in pdf.columns:
        if pdf[c].dtype == object:
            pdf[c] = pdf[c].apply(lambda v: v.tolist() if hasattr(v, "tolist") else v)
    return spark.createDataFrame(pdf, schema=like.schema) if len(pdf) else spark.createDataFrame([], like.schema)


def mismatches(a: DataFrame, b: DataFrame, keys: list[str], tol: float = 1e-6) -> DataFrame:
    """Rows present on one side only, or whose values differ beyond tol."""
    a, b = a.alias("a"), b.alias("b")
    if keys:
        cond = None
        for k in keys:
            c = F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
            cond = c if cond is None else cond & c
    else:
        cond = F.lit(True)
    j = a.join(b, cond, "full_outer")
    types = dict(a.dtypes)
    bad = F.lit(False)
    for c in a.columns:
        if c in keys:
            continue
        x, y = F.col(f"a.{c}"), F.col(f"b.{c}")
        t = types[c]
        if t.startswith("array<double"):
            close = F.forall(F.arrays_zip(x.alias("p"), y.alias("q")),
                             lambda e: F.abs(e["p"] - e["q"]) <= tol * F.greatest(F.lit(1.0), F.abs(e["p"]), F.abs(e["q"])))
            bad = bad | ~((x.isNull() & y.isNull()) | ((F.size(x) == F.size(y)) & close))
        elif t == "double":
            bad = bad | ~(x.eqNullSafe(y) | (F.abs(x - y) <= tol * F.greatest(F.lit(1.0), F.abs(x), F.abs(y))))
        else:
            bad = bad | ~x.eqNullSafe(y)
    bad = F.coalesce(bad, F.lit(True))  # a null on one side only
    if not keys:
        return j.filter(bad)
    missing = F.lit(False)
    for k in keys[:1]:
        missing = missing | F.col(f"a.{k}").isNull() & F.col(f"b.{k}").isNotNull() | \
            F.col(f"a.{k}").isNotNull() & F.col(f"b.{k}").isNull()
    return j.filter(bad | missing)


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)
