"""Credentials in documents: found, reported as spans, or masked.

All rules are compiled into one deterministic automaton, which reads each
text once as UTF-8 bytes. Where a text has a match, which few have, it also
tells the stretches that hold matches, and of which rules. There alone, a
regular expression divides the stretch into matches and their parts. The span
of a private key covers the key itself, not only its first line.

A null or empty text has no secret. Rows are scanned one by one, so repeated
rows, ties and extra columns don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from string import ascii_letters, ascii_uppercase, digits

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from spendcast.llm.automaton import chars, compile_all, one_of, pattern
from spendcast.llm.tables import table

QUOTES = "\"'"
WORD = ascii_letters + digits

#: Kind of secret, its parts, and how many characters the last part must have.
#: A match with a shorter last part is dropped, and what it covers isn't searched again.
RULES = [
    ("assign", [one_of("password", "passwd", "secret", "token", "api_key", "apikey", any_case=True),
                chars(QUOTES, 0, 1), chars(" ", 0, None), chars(":=", 1, 1), chars(" ", 0, None),
                chars(QUOTES, 0, 1), chars(WORD + "+/_.=-", 1, None)], 6),
    ("access", [one_of("AKIA"), chars(ascii_uppercase + digits, 1, None)], 16),
    ("hex", [chars("0123456789abcdef", 24, None)], 24),
    ("github", [one_of("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), chars(WORD, 1, None)], 36),
    ("slack", [one_of("xoxa-", "xoxb-", "xoxp-", "xoxr-", "xoxs-"), chars(WORD + "-", 1, None)], 10),
    ("google", [one_of("AIza"), chars(WORD + "_-", 1, None)], 35),
    ("stripe", [one_of("sk_live_", "rk_live_"), chars(WORD, 1, None)], 16),
    ("private_key", [one_of("-----BEGIN "), one_of("", "RSA ", "EC ", "DSA ", "OPENSSH ", "ENCRYPTED "),
                     one_of("PRIVATE KEY-----")], 1),
]
#: What belongs to a match besides its parts. A private key reaches to its END
#: line, if no prose lies before that. Otherwise it takes in header fields and
#: long runs of base64, between them white space, escaped line breaks or what
#: quotes and comments put around lines, and shorter runs that fill a line.
BETWEEN = r"""(?:[\s"'`,+>#*|;]|//|\\[nrt\\])"""
TAILS = {"private_key": (
    r"(?:(?:(?!-----|[ \n][a-z]+[ \n]+[a-z]+[ \n]+[a-z]+[ \n])[\s\S])*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{BETWEEN}*+[A-Z][A-Za-z-]*: [^\n\\]*+)*+(?:{BETWEEN}*+[A-Za-z0-9+/]{{20,}}+=*+)*+"
    r"""(?:["'`, +\t]*(?:\r?\n|\\n)["'`>#*; \t]*[A-Za-z0-9+/]++=*+(?=["'`,;+ \t]*(?:[\r\n\\]|\Z)))*+"""
    rf"(?:{BETWEEN}*+-----END [A-Z ]*PRIVATE KEY-----)?+)")}
KINDS = [kind for kind, _, _ in RULES]
MASK = "[secret]"


@cache
def scanner():
    """The automaton and the regular expressions of the rules and of what
    follows them, made once in each process."""
    return (compile_all([parts for _, parts, _ in RULES]), [re.compile(pattern(parts), re.ASCII) for _, parts, _ in RULES],
            {k: re.compile(TAILS[kind], re.ASCII) for k, kind in enumerate(KINDS) if kind in TAILS})


def find(text: str | None) -> list[tuple[int, int, int]]:
    """(start, number of the rule, end) of each secret, in order, in code points."""
    automaton, exact, tails = scanner()
    text = text or ""
    data = text.encode("utf-8", "replace")
    if not automaton.found(data):
        return []
    spans, done = [], {k: 0 for k in tails}
    at = passed = 0  # the same place in code points and in bytes
    for start, end, rules in automaton.places(data):
        at, passed = at + len(data[passed:start].decode()), start
        for k in rules:
            for m in exact[k].finditer(text, at, at + end - start):  # all of it is ASCII
                stop = m.end()
                if k in tails:
                    if m.start() < done[k]:
                        continue
                    done[k] = stop = tails[k].match(text, stop).end()
                if len(m[m.re.groups]) >= RULES[k][2]:
                    spans.append((m.start(), k, stop))
    return sorted(spans)


SPANS = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()))


@F.pandas_udf(SPANS)
def secrets(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([[(KINDS[k], start, end) for start, k, end in find(t)] for t in batch])


@F.pandas_udf(StringType())
def masked(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The text with each secret, or run of overlapping ones, replaced; null stays null."""

    def mask(text: str | None) -> str | None:
        out, done = [], 0
        for start, _, end in find(text):
            if start >= done:
                out += [text[done:start], MASK]
            done = max(done, end)
        return "".join([*out, text[done:]]) if done else text

    for batch in texts:
        yield batch.map(mask, na_action="ignore")


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with secrets in the text replaced by MASK; all else is unchanged."""
    return docs.withColumn(text, masked(F.col(text)))


def span_list(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: secrets of the three basic kinds counted, with a
    digest of their spans, and the spans of all kinds."""
    basic = KINDS[:3]
    found = table(spark, folder, "documents").select("doc_id", secrets("text").alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    of_basic = span_list(F.filter("found", lambda s: s["kind"].isin(*basic)))
    return found.select("doc_id", *map(count, basic), F.sha2(of_basic, 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"))
