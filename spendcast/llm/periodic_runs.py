"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period q, so that words q apart are
equal, that is long enough and can't be extended. Every word of a run of at
least three periods occurs three times in it. So texts are split at words that
occur more rarely, the parts again by the counts within them, and so on until
nothing changes; little but runs is left of most texts. What is left is scanned
by lag. Only lags are tried at which a sequence of about that many words comes
again next, which costs n log² n steps for n words, however long the text.

Words are what stands between ASCII white space. A null or empty text has no
words and no runs. Texts are judged one by one, so repeated rows give repeated
results. Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that are split at once; a longer text is done by itself.
TOGETHER = 200_000


@dataclass(frozen=True)
class Limits:
    """Which runs count: at least `words` long and at least `periods` periods, three or more."""

    words: int = 24
    periods: int = 3

    def __post_init__(self) -> None:
        if self.periods < 3:
            raise ValueError("runs of fewer than three periods can't be searched")


Run = tuple[int, int, int]


def frequent_parts(ids: np.ndarray, text: np.ndarray, limits: Limits) -> list[tuple[int, int]]:
    """(begin, end) of the parts in which runs can lie. ids are the words of
    several texts in a row, and `text` the number of each word's text."""
    place, part = np.arange(len(ids)), text
    while len(place):
        _, name, count = np.unique(part * (int(ids.max()) + 1) + ids[place], return_inverse=True, return_counts=True)
        often = count[name] >= limits.periods
        kept, owner = place[often], part[often]
        begins = np.ones(len(kept), dtype=bool)
        begins[1:] = (np.diff(kept) > 1) | (np.diff(owner) > 0)
        number = np.cumsum(begins) - 1
        long = np.bincount(number, minlength=1)[number] >= limits.words if len(kept) else often[:0]
        if len(kept) == len(place) and long.all():
            first = np.flatnonzero(begins)
            return list(zip(kept[first].tolist(), (kept[np.append(first[1:], len(kept)) - 1] + 1).tolist()))
        place, part = kept[long], number[long]
    return []


def possible_lags(ids: np.ndarray, limits: Limits) -> list[int]:
    """Every period that a run in ids can have, and few others.

    Take a run of period q and a size from q to below 2q. The sequence of that
    size at the run's start comes again q words later, and not earlier, or the
    run would have a smaller period. Names of sequences are made from those of
    their halves."""
    names, size, lags = np.unique(ids, return_inverse=True)[1], 1, set()
    while (size // 2 + 1) * limits.periods <= len(ids):
        order = np.argsort(names, kind="stable")
        gap = np.diff(order)[np.diff(names[order]) == 0]
        lags.update(np.unique(gap[(gap > size // 2) & (gap <= size)]).tolist())
        if len(names) <= size:
            break
        pairs = names[:-size] * (int(names.max()) + 1) + names[size:]
        names, size = np.unique(pairs, return_inverse=True)[1], 2 * size
    return sorted(lags)


def runs_of(ids: np.ndarray, limits: Limits) -> list[Run]:
    """(start, length, period) of all runs in ids."""
    found: dict[tuple[int, int], int] = {}
    for lag in possible_lags(ids, limits):
        equal = np.concatenate([[False], ids[:-lag] == ids[lag:], [False]])
        edges = np.flatnonzero(equal[1:] != equal[:-1])
        for start, end in zip(edges[::2].tolist(), (edges[1::2] + lag).tolist()):
            if end - start >= max(limits.words, limits.periods * lag):
                found.setdefault((start, end), lag)  # a smaller period came first
    return [(start, end - start, lag) for (start, end), lag in found.items()]


def scan(texts: list[list[bytes]], limits: Limits) -> list[list[Run]]:
    """The runs of each text, given as words, by start and then period."""
    sizes = [len(words) for words in texts]
    out: list[list[Run]] = [[] for _ in texts]
    if not sum(sizes):
        return out
    ids = pa.array([w for words in texts for w in words], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    starts = np.cumsum([0, *sizes])
    owner = np.repeat(np.arange(len(texts)), sizes)
    for begin, end in frequent_parts(ids, owner, limits):
        k = int(owner[begin])
        shift = begin - int(starts[k])
        out[k] += [(start + shift, length, lag) for start, length, lag in runs_of(ids[begin:end], limits)]
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in out]


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words, joined by a space, with only the first period of each run."""
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, lag in runs:
            kept[start + lag:start + length] = False
        words = [words[k] for k in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


RUN = pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])


def find_runs(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row per text of docs (doc_id, text): its runs, and the text without
    the repetitions, words joined by a space."""

    def judge(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        found = scan(texts, limits)
        runs = pa.array([[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in found], pa.list_(RUN))
        collapsed = pa.array([collapse(t, rs) for t, rs in zip(texts, found)], pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), runs, collapsed], names=["doc_id", "runs", "collapsed"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, waiting = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                ids.append(doc_id)
                texts.append((text.as_py() or b"").split())  # bytes are split at ASCII white space only
                waiting += len(texts[-1])
                if waiting >= TOGETHER:
                    yield judge(ids, texts)
                    ids, texts, waiting = [], [], 0
            if ids:
                yield judge(ids, texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        each, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row per text: how many runs it has, the one with the most periods
    (then the first, then the one with the smallest period), its number of
    periods in thousandths, and digests of all runs and of the collapsed text."""
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return find_runs(docs, limits).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
