"""Quality rules that reject documents, run as a short-circuit cascade.

Every rule is a condition on a document's text. Their order changes the cost
but not the verdict, so it is chosen from the data: each rule is timed on a
sample, and rules that reject much for little time go first. Spark evaluates
the cascade lazily, so a rejected document skips the remaining rules.

Null and empty texts have no words and are rejected. Each row is judged on
its own, so repeated rows, ties and extra columns don't matter.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.expressions import let, window_hashes, words
from spendcast.llm.tables import table

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_PERCENT = 20
#: Shares of a document's words or lines, above which it isn't prose.
MAX_SYMBOL_PERCENT = 10
MAX_SHOUTED_PERCENT = 30
MAX_DUPLICATE_LINE_PERCENT = 40
#: Rows on which the rules are timed. The order they are run in depends on it, no verdict does.
SAMPLE_ROWS = 2000
#: What a rule costs on the sample at least; smaller differences are noise.
LEAST_SECONDS = 0.005
#: Longer texts aren't used to time the rules, which bounds the sample's size.
SAMPLE_CHARS = 20_000


def symbol_count(text: Column) -> Column:
    """Characters of `#*$%&|<>`."""
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^#*$%&|<>]+", "")).cast("long")


def lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(lines(text), lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def repeated_words(ws: Column, size: int = REPEAT_WINDOW) -> Column:
    """Words inside a run of `size` words that the text has twice or more,
    the first occurrence included; overlapping runs count a word once."""

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(placed, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))),
            lambda x: x["i"])))
        start = F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last"))
        return F.aggregate(
            starts, start,
            lambda a, i: F.struct((a["n"] + F.least(F.lit(size), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"].cast("long"))

    return let(window_hashes(ws, size), lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(covered(hashes)))


def shouted_words(ws: Column) -> Column:
    """Words that end in two exclamation marks."""
    return F.size(F.filter(ws, lambda w: w.endswith("!!")))


#: Rule name to a condition on (text, its words); true rejects the document.
RULES: Mapping[str, Callable[[Column, Column], Column]] = {
    "few_words": lambda text, ws: F.size(ws) < MIN_WORDS,
    "repeated_words": lambda text, ws: 100 * repeated_words(ws) > MAX_REPEATED_PERCENT * F.size(ws),
    "symbols": lambda text, ws: 100 * symbol_count(text) > MAX_SYMBOL_PERCENT * F.size(ws),
    "shouting": lambda text, ws: 100 * shouted_words(ws) > MAX_SHOUTED_PERCENT * F.size(ws),
    "duplicate_lines": lambda text, ws: let(lines(text), lambda x: 100 * (F.size(x) - F.size(F.array_distinct(x)))
                                            > MAX_DUPLICATE_LINE_PERCENT * F.size(x)),
}


def order_rules(docs: DataFrame, rules: Mapping[str, Callable] = RULES, text: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second, the most first, as measured on at
    most sample_rows rows of docs. An empty table keeps the given order.

    Each rule runs once before it is timed, and the time of a rule that does
    nothing is taken off, so neither compilation nor the start of a job counts.

    `take` reads only the first partitions; a limit inside the plan would
    shuffle that many rows of every partition."""
    short = F.length(F.coalesce(F.col(text), F.lit(""))) <= SAMPLE_CHARS
    rows = docs.filter(short).select(F.col(text).alias("text")).take(sample_rows)
    sample = docs.sparkSession.createDataFrame(rows, "text string").select("text", words(F.col("text")).alias("ws")).cache()
    try:
        if not sample.count():
            return list(rules)

        def timed(rule: Callable[[Column, Column], Column]) -> tuple[int, float]:
            """Rows that the rule rejects, and the seconds of its faster run of two after a first."""
            counted = sample.select(F.count_if(rule(F.col("text"), F.col("ws"))))
            rejected, seconds = counted.first()[0], []
            for _ in range(2):
                began = time.perf_counter()
                counted.first()
                seconds.append(time.perf_counter() - began)
            return rejected, min(seconds)

        idle = timed(lambda text, ws: F.size(ws) < 0)[1]
        rate = {}
        for name, rule in rules.items():
            rejected, seconds = timed(rule)
            rate[name] = rejected / max(seconds - idle, LEAST_SECONDS)
        return sorted(rules, key=lambda name: -rate[name])
    finally:
        sample.unpersist()


def rejects(text: Column, ws: Column, names: Sequence[str], rules: Mapping[str, Callable] = RULES) -> Column:
    """True if a rule rejects the text; rules after the first that does aren't evaluated."""

    def cascade(w: Column) -> Column:
        first, *rest = [rules[name](text, w) for name in names]
        return reduce(lambda case, rule: case.when(rule, F.lit(True)), rest, F.when(first, F.lit(True))).otherwise(F.lit(False))

    return let(ws, cascade)


def keep_good(docs: DataFrame, rules: Mapping[str, Callable] = RULES, text: str = "text") -> DataFrame:
    """The rows of docs that no rule rejects, with their columns unchanged."""
    order = order_rules(docs, rules, text)
    return docs.filter(~rejects(F.col(text), words(F.col(text)), order, rules))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: its word counts, whether the two basic rules
    (few words, repeated words) reject it, and whether it is kept."""
    docs = table(spark, folder, "documents")
    order = [name for name in order_rules(docs) if name not in ("few_words", "repeated_words")]
    text, ws = F.col("text"), F.col("ws")
    counted = docs.select("doc_id", "text", words(text).alias("ws")).select(
        "doc_id", "text", "ws",
        F.size(ws).cast("long").alias("n_words"),
        F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
        symbol_count(text).alias("n_symbols"),
        duplicate_lines(text).alias("n_dup_lines"),
        repeated_words(ws).alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(F.col("base_failed"), F.lit(False)).otherwise(~rejects(text, ws, order)).alias("kept"))
