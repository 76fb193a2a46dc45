"""Column expressions used across the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.functions import rules

DAY_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """num / den * scale when den > 0, else 0 (never null, NaN or infinite)."""
    n, d = col_or(num), col_or(den)
    return F.when(d > 0, n / d * F.lit(scale)).otherwise(F.lit(0.0))


def parse_day(text: str | Column) -> Column:
    """A calendar day written yyyy-M-d, nothing else; null for anything else.

    The pattern check keeps out surrounding space, extra digits and other
    layouts; the cast rejects impossible days such as 2024-02-30. A cast takes
    half the time of a parse by format, and every row of every export has a day.
    Most other texts are told by their length, before the slower pattern.
    """
    t = col_or(text)
    return F.when(F.length(t).between(8, 10) & t.rlike(DAY_TEXT_PATTERN), t.try_cast("date"))


def is_day_text(text: str | Column) -> Column:
    return parse_day(text).isNotNull()


def as_double(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """Cast to double, with text that is not a number becoming null."""
    x = col_or(c)
    if dtype is not None and isinstance(dtype, T.NumericType):
        return x.cast("double")
    return x.try_cast(T.DoubleType())


def is_missing_number(x: Column) -> Column:
    return x.isNull() | F.isnan(x)


def clean_measure(x: Column) -> Column:
    """Missing, NaN or negative -> 0; other values unchanged."""
    return F.when(is_missing_number(x) | (x < 0), F.lit(0.0)).otherwise(x)


def id_text(c: str | Column, dtype: T.DataType) -> Column:
    """A campaign id as plain decimal digits; null stays null.

    Integer ids are cast directly, so 18-digit ids stay exact; fractional
    types go through a whole-number decimal; text is kept as it is.
    """
    x = col_or(c)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return x.cast("string")
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return x.try_cast(T.DecimalType(38, 0)).cast("string")
    return x.cast("string")


def sanitize_name(c: str | Column) -> Column:
    """Missing names become 'Unknown'; pipes become '-'; nothing else changes."""
    return F.replace(F.coalesce(col_or(c), F.lit("Unknown")), F.lit("|"), F.lit("-"))


def channel_of_file(file_name: str | Column) -> Column:
    """Platform channel of an export file, from keywords in its name."""
    name = F.lower(col_or(file_name))
    expr = None
    for channel, words in rules.PLATFORM_KEYWORDS:
        cond = None
        for w in words:
            c = name.contains(w)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(channel)) if expr is None else expr.when(cond, F.lit(channel))
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    return expr.otherwise(F.initcap(F.replace(stem, F.lit("_"), F.lit(" "))))


def file_is_routed(file_name: str | Column) -> Column:
    name = F.lower(col_or(file_name))
    cond = F.lit(False)
    for _, words in rules.PLATFORM_KEYWORDS:
        for w in words:
            cond = cond | name.contains(w)
    return cond


def default_type_of_channel(channel: str | Column) -> Column:
    ch = col_or(channel)
    expr = None
    for name, typ in rules.DEFAULT_TYPE_BY_CHANNEL.items():
        cond = ch == F.lit(name)
        expr = F.when(cond, F.lit(typ)) if expr is None else expr.when(cond, F.lit(typ))
    return expr.otherwise(F.lit(rules.UNKNOWN_TYPE))


def canonical_type(raw: str | Column) -> Column:
    """Raw campaign type text -> taxonomy label; unknown and null -> Other."""
    key = F.upper(F.coalesce(col_or(raw), F.lit(rules.UNKNOWN_TYPE)))
    expr = None
    for k, label in rules.CAMPAIGN_TYPE_LABELS.items():
        cond = key == F.lit(k)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(rules.OTHER_TYPE))


def round_half_even(c: str | Column, digits: int) -> Column:
    return F.bround(col_or(c), digits)
