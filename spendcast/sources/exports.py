"""Platform exports as Spark sources.

An export is one table of daily campaign rows as a platform wrote it, with
that platform's own column names and units. Every row carries the file it
landed in (`src_file`) and when that file landed (`loaded_at`).
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.functions import columns as C
from spendcast.functions import rules

_INDEX_RE = re.compile(rules.INDEX_COLUMN_PATTERN)


@dataclass
class Exports:
    """Readable export tables by source name, in the given order, plus the
    error text of each source that could not be read."""

    frames: dict[str, DataFrame]
    errors: dict[str, str] = field(default_factory=dict)
    order: tuple[str, ...] = ()

    session: SparkSession | None = None

    @property
    def spark(self) -> SparkSession:
        return self.session or next(iter(self.frames.values())).sparkSession


def read_exports(spark: SparkSession, export_dir: str,
                 tables: tuple[str, ...] = rules.EXPORT_TABLES) -> Exports:
    """Read `<export_dir>/<table>.parquet` for each table.

    A table that cannot be read is recorded with its error instead of
    failing the read, so that the source check can report every problem.
    """
    frames: dict[str, DataFrame] = {}
    errors: dict[str, str] = {}
    for t in tables:
        try:
            frames[t] = spark.read.parquet(f"{export_dir.rstrip('/')}/{t}.parquet")
        except Exception as exc:  # reported by check_sources, not raised here
            errors[t] = str(exc).splitlines()[0] if str(exc) else type(exc).__name__
    return Exports(frames=frames, errors=errors, order=tuple(tables), session=spark)


def exports_from_frames(frames: dict[str, DataFrame]) -> Exports:
    return Exports(frames=dict(frames), errors={}, order=tuple(frames))


def is_index_column(name: str) -> bool:
    return _INDEX_RE.match(name) is not None


def kept_fields(df: DataFrame) -> list[T.StructField]:
    """Columns later steps see: everything except exporter index columns."""
    return [f for f in df.schema.fields if not is_index_column(f.name)]


def column_kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.NumericType):
        return "numeric"
    if isinstance(dtype, T.StringType):
        return "string"
    return "other"


def scan_exports(exports: Exports) -> DataFrame:
    """One row per kept column of each source: its position, stored type and
    the source's row count."""
    parts = []
    for source, df in exports.frames.items():
        meta = F.array(*[
            F.struct(F.lit(f.name).alias("column_name"),
                     F.lit(i).cast("int").alias("ordinal"),
                     F.lit(f.dataType.simpleString().lower()).alias("data_type"))
            for i, f in enumerate(kept_fields(df))
        ])
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(source).alias("source"), F.explode(meta).alias("m"), "n_rows")
            .select("source", "m.column_name", "m.ordinal", "m.data_type", "n_rows"))
    return _union_all(parts)


def route_sources(exports: Exports) -> DataFrame:
    """One row per (source, export file): the platform channel and default
    campaign type its name implies, with the file's row count and first
    landing time."""
    parts = []
    for source, df in exports.frames.items():
        parts.append(
            df.groupBy(rules.FILE_COLUMN)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.min(rules.LOADED_AT_COLUMN).alias("first_loaded_at"))
            .select(F.lit(source).alias("source"), rules.FILE_COLUMN,
                    C.channel_of_file(rules.FILE_COLUMN).alias("channel"),
                    "n_rows", "first_loaded_at"))
    routed = _union_all(parts)
    return routed.select(
        "source", "src_file", "channel",
        C.default_type_of_channel("channel").alias("default_type"),
        C.file_is_routed("src_file").alias("matched"),
        "n_rows", "first_loaded_at")


def _union_all(parts: list[DataFrame]) -> DataFrame:
    if not parts:
        raise ValueError("no readable export sources")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
