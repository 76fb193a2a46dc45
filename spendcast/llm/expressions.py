"""Column expressions on words and ids, shared by the operators that run without Python."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
#: Holds every doc_id and, above them, the numbers of texts without one.
NUMBER = "decimal(20,0)"


def number(doc_id: Column, text: Column) -> Column:
    """The doc_id or, if it is null, a number from 2^63 on that the text gives."""
    unnamed = F.xxhash64(text).cast(NUMBER) + F.lit(Decimal(2**64))
    return F.coalesce(doc_id.cast("long").cast(NUMBER), unnamed.cast(NUMBER))


def id_of(number: Column) -> Column:
    """The doc_id with this number, or null."""
    return F.when(number < F.lit(Decimal(2**63)), number.cast("long"))


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters and digits, so that case and punctuation
    don't tell two passages apart; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once however often body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def window_hashes(ws: Column, size: int) -> Column:
    """A 64-bit hash for each run of `size` consecutive words, in order; none
    if there are fewer words."""
    return let(ws, lambda w: F.when(
        F.size(w) >= size,
        F.transform(F.sequence(F.lit(0), F.size(w) - size),
                    lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)])),
    ).otherwise(F.array().cast("array<bigint>")))


def shingles(ws: Column, size: int) -> Column:
    """The distinct hashed runs of `size` words. A shorter text is one run;
    a text without words has none."""
    return let(ws, lambda w: F.when(F.size(w) >= size, F.array_distinct(window_hashes(w, size)))
               .when(F.size(w) > 0, F.array(F.xxhash64(F.array_join(w, " "))))
               .otherwise(F.array().cast("array<bigint>")))
