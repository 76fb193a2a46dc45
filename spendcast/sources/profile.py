"""Column profiles and role detection.

Every export names its columns its own way. A full profile of each column
(kind, nulls, exact distinct count, share of values that are calendar days)
feeds a rule table that picks one column for each of ten roles. All rows are
profiled; nothing is sampled.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.functions import columns as C
from spendcast.functions import rules
from spendcast.sources.exports import Exports, _union_all, column_kind, kept_fields


def _value_text(name: str, dtype: T.DataType):
    """A column value as text for distinct counting; NaN counts as null and
    negative zero as zero."""
    c = F.col(f"`{name}`")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return (F.when(F.isnan(c), F.lit(None).cast("string"))
                .when(c == 0, F.lit("0"))
                .otherwise(c.cast("string")))
    return c.cast("string")


def profile_columns(exports: Exports, date_share_min: float = rules.DATE_SHARE_MIN,
                    date_distinct_min: int = rules.DATE_DISTINCT_MIN) -> DataFrame:
    """One row per (source, kept column): kind, n_rows, n_null, exact
    n_distinct, and for text columns the share of values that are days.

    Each column value becomes one (column, value) row; a first aggregation
    on (column, value) collapses repeats map-side, a second one counts per
    column. The day test runs once per distinct value.
    """
    parts = []
    for source, df in exports.frames.items():
        fields = kept_fields(df)
        cells = F.array(*[
            F.struct(F.lit(i).cast("int").alias("ordinal"),
                     F.lit(f.name).alias("column_name"),
                     F.lit(column_kind(f.dataType)).alias("kind"),
                     _value_text(f.name, f.dataType).alias("value"))
            for i, f in enumerate(fields)
        ])
        parts.append(df.select(F.lit(source).alias("source"), F.explode(cells).alias("c"))
                     .select("source", "c.*"))
    cells = _union_all(parts)
    per_value = (cells.groupBy("source", "ordinal", "column_name", "kind", "value")
                 .agg(F.count(F.lit(1)).alias("cnt")))
    is_day = (F.col("kind") == "string") & C.is_day_text("value")
    prof = (per_value.groupBy("source", "ordinal", "column_name", "kind")
            .agg(F.sum("cnt").alias("n_rows"),
                 F.sum(F.when(F.col("value").isNull(), F.col("cnt")).otherwise(0)).alias("n_null"),
                 F.count("value").alias("n_distinct"),
                 F.sum(F.when(is_day, F.col("cnt")).otherwise(0)).alias("n_day")))
    non_null = F.col("n_rows") - F.col("n_null")
    date_share = F.when(F.col("kind") != "string", F.lit(None).cast("double")) \
        .when(non_null > 0, F.col("n_day") / non_null)
    return (prof.withColumn("date_share", date_share)
            .withColumn("date_like",
                        F.when(F.col("kind") != "string", F.lit(None).cast("boolean"))
                        .otherwise(F.coalesce((F.col("date_share") >= date_share_min)
                                              & (F.col("n_distinct") >= date_distinct_min),
                                              F.lit(False))))
            .select("source", "column_name", "ordinal", "kind",
                    F.col("n_rows").cast("long"), F.col("n_null").cast("long"),
                    F.col("n_distinct").cast("long"), "date_share", "date_like"))


_RULE_SCHEMA = ("role string, rule_kind string, tier int, match string, keyword string, "
                "pick string, max_distinct long")


def role_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(rules.ROLE_RULES), _RULE_SCHEMA)


def detect_roles(profile: DataFrame, id_limit: int | None = None) -> DataFrame:
    """One row per (source, role): the column chosen for that role, or null.

    The profile (one row per column) is matched against the rule table; per
    (source, role) the lowest tier wins, then the tier's pick order, then the
    leftmost column.
    """
    spark = profile.sparkSession
    r = F.broadcast(role_rules(spark)).alias("r")
    p = profile.alias("p")
    lname = F.lower(F.col("p.column_name"))
    kind_ok = (F.when(F.col("r.rule_kind") == "date", F.coalesce(F.col("p.date_like"), F.lit(False)))
               .otherwise(F.col("p.kind") == F.col("r.rule_kind")))
    name_ok = (F.when(F.col("r.match") == "any", F.lit(True))
               .when(F.col("r.match") == "exact", lname == F.col("r.keyword"))
               .otherwise(F.instr(lname, F.col("r.keyword")) > 0))
    bound_ok = F.col("r.max_distinct").isNull() | (F.col("p.n_distinct") <= F.col("r.max_distinct"))
    if id_limit is not None:
        bound_ok = bound_ok & ((F.col("r.role") != "campaign_id") | (F.col("p.n_distinct") < F.lit(id_limit)))
    cand = p.join(r, kind_ok & name_ok & bound_ok, "inner").select(
        "p.source", "r.role", "p.column_name", "p.ordinal", "r.tier",
        F.when(F.col("r.pick") == "most_distinct", -F.col("p.n_distinct"))
        .when(F.col("r.pick") == "fewest_distinct", F.col("p.n_distinct"))
        .otherwise(F.lit(0)).alias("pick_key"))
    w = Window.partitionBy("source", "role").orderBy("tier", "pick_key", "ordinal")
    chosen = (cand.withColumn("rk", F.row_number().over(w)).filter("rk = 1")
              .select("source", "role", "column_name"))
    grid = (profile.select("source").distinct()
            .select("source", F.explode(F.array(*[F.lit(x) for x in rules.ROLES])).alias("role")))
    return grid.join(chosen, ["source", "role"], "left").select("source", "role", "column_name")


def role_map(roles: DataFrame) -> dict[str, dict[str, str | None]]:
    """The chosen role columns per source as a small dict (at most ten
    entries per source), used to build each source's projection."""
    out: dict[str, dict[str, str | None]] = {}
    for row in roles.collect():
        out.setdefault(row["source"], {})[row["role"]] = row["column_name"]
    for src in out:
        for role in rules.ROLES:
            out[src].setdefault(role, None)
    return out


ISSUE_SCHEMA = "source string, issue string, detail string"


def source_issues(exports: Exports, roles: dict[str, dict[str, str | None]]) -> list[tuple]:
    """Every problem with the sources, at once: unreadable sources, missing
    required roles and sources whose set of columns repeats an earlier one."""
    issues: list[tuple] = []
    seen: list[tuple[str, tuple[str, ...]]] = []
    for source in exports.order:
        if source in exports.errors:
            issues.append((source, "unreadable", exports.errors[source]))
            continue
        if source not in exports.frames:
            continue
        src_roles = roles.get(source, {})
        missing = [r for r in rules.REQUIRED_ROLES if not src_roles.get(r)]
        if missing:
            issues.append((source, "missing_roles", ", ".join(missing)))
        colset = tuple(sorted(f.name for f in kept_fields(exports.frames[source])))
        for earlier, cols in seen:
            if cols == colset:
                issues.append((source, "same_columns", earlier))
                break
        seen.append((source, colset))
    return issues


def check_sources(exports: Exports, roles: dict[str, dict[str, str | None]]) -> DataFrame:
    return exports.spark.createDataFrame(source_issues(exports, roles), ISSUE_SCHEMA)


class SourceCheckError(ValueError):
    """Raised when the exports fail the pre-load check."""


def _name_matches(name: str, match: str, keyword: str) -> bool:
    n = name.lower()
    return True if match == "any" else (n == keyword if match == "exact" else keyword in n)


def _needed_distinct(fields, id_limit) -> set[str]:
    """Columns whose exact distinct count a role decision depends on: the
    candidates of each role's first tier with candidates, where that tier
    bounds the count, or compares it between several."""
    kinds = {f.name: column_kind(f.dataType) for f in fields}
    needed: set[str] = set()
    by_role: dict[str, list] = {}
    for rule in rules.ROLE_RULES:
        by_role.setdefault(rule[0], []).append(rule)
    for role, role_rules_ in by_role.items():
        tiers = sorted({r[2] for r in role_rules_})
        for tier in tiers:
            cands, bounds, compares = set(), False, False
            for _, kind, t, match, kw, pick, max_d in role_rules_:
                if t != tier or kind == "date":
                    continue
                for f in fields:
                    if kinds[f.name] == kind and _name_matches(f.name, match, kw):
                        cands.add(f.name)
                bounds = bounds or max_d is not None or (role == "campaign_id" and id_limit is not None)
                compares = compares or pick != "leftmost"
            if cands:
                if bounds or compares and len(cands) > 1:
                    needed.update(cands)
                break
    return needed


def _distinct_value(f: T.StructField):
    c = F.col(f"`{f.name}`")
    if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(c), F.lit(None).cast("double")).when(c == 0, F.lit(0.0)).otherwise(c)
    return c


def role_profile(exports: Exports, id_limit: int | None = None,
                 date_share_min: float = rules.DATE_SHARE_MIN,
                 date_distinct_min: int = rules.DATE_DISTINCT_MIN) -> DataFrame:
    """The part of the column profile that role detection reads, computed
    over all rows but only for the columns it matters for.

    Pass 1 reads only text columns and counts non-null values and days.
    Pass 2 counts exact distinct values of the columns whose count decides
    a role (bounded or compared candidates, and text columns that pass the
    day share). Detection over this profile equals detection over the full
    one; columns that decide nothing get null counts.
    """
    spark = exports.spark

    def one(source: str, df: DataFrame) -> list[tuple]:
        rows = []
        fields = kept_fields(df)
        strings = [f for f in fields if column_kind(f.dataType) == "string"]
        aggs = [F.count(F.lit(1)).alias("__n")]
        for i, f in enumerate(strings):
            c = F.col(f"`{f.name}`")
            aggs += [F.count(c).alias(f"nn{i}"), F.count_if(C.is_day_text(c)).alias(f"nd{i}")]
        a = df.agg(*aggs).first()
        n_rows = a["__n"]
        shares = {}
        for i, f in enumerate(strings):
            nn, nd = a[f"nn{i}"], a[f"nd{i}"]
            shares[f.name] = (nd / nn if nn else None, n_rows - nn)
        needed = _needed_distinct(fields, id_limit)
        needed |= {f.name for f in strings if shares[f.name][0] is not None and shares[f.name][0] >= date_share_min}
        counts = {}
        need_fields = [f for f in fields if f.name in needed]
        if need_fields:
            b = df.agg(*[F.count_distinct(_distinct_value(f)).alias(f"d{i}") for i, f in enumerate(need_fields)]).first()
            counts = {f.name: b[f"d{i}"] for i, f in enumerate(need_fields)}
        for i, f in enumerate(fields):
            kind = column_kind(f.dataType)
            share, n_null = shares.get(f.name, (None, None))
            nd = counts.get(f.name)
            date_like = None if kind != "string" else bool(
                share is not None and share >= date_share_min and nd is not None and nd >= date_distinct_min)
            rows.append((source, f.name, i, kind, n_rows, n_null, nd, share, date_like))
        return rows

    # Sources are independent: their passes run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=max(1, len(exports.frames))) as ex:
        parts = list(ex.map(lambda kv: one(*kv), exports.frames.items()))
    rows = [r for p in parts for r in p]
    schema = ("source string, column_name string, ordinal int, kind string, n_rows long, n_null long, "
              "n_distinct long, date_share double, date_like boolean")
    return spark.createDataFrame(rows, schema)
