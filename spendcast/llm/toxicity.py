"""Toxic documents, scored by the clauses that a weighted grammar matches.

An insult counts more if the clause is aimed at somebody, and less if it is
denied or only reported; a word for harm counts if the clause announces it.
Each of these is a small weighted transducer over word classes. Their
composition is one automaton that reads a text once, clause by clause.

Which words are insults is learned from labelled texts, as word beginnings, so
that inflected and compound forms count too, in any language. The weight of one
is how much more often it stands in toxic texts. A text's evidence is the sum
over its different insults, less what a toxic text of that many words would be
expected to have. Logistic regression turns it into a score from 0 to 1.

Defined cases: a null or empty text has no evidence; its score is that of a text
without words. Without labelled texts of both kinds, only the grammar's own words
count. Texts are scored one by one, so repeated rows get equal scores. Columns
other than doc_id and text are not read.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from spendcast.llm.tables import stored, table

#: Labelled texts that the insults are learned from, about; chosen by a hash of doc_id.
SAMPLE = 8_000
#: Characters of the word beginnings that are tried.
BEGINNINGS = (4, 12)
#: Evidence (log-likelihood ratio) that a beginning must have, as millions are tried.
LEAST_GAIN = 15.0

#: Word classes that the grammar knows besides insults.
CLASSES: dict[str, str] = {
    "target": "you your you're he she they them du dich dir ihr euch tu toi te vous ustedes usted vosotros",
    "not": "not never isn't aren't wasn't don't nicht nie kein keine keinen pas jamais nunca jamás ningún",
    "said": "said says told wrote called quoted claimed sagte sagt schrieb nannte dit écrit dijo dice escribió llamó",
    "will": "will shall gonna i'll we'll werde werden vais allons voy vamos",
    "harm": "kill hurt beat shoot stab destroy töten schlagen verletzen tuer frapper blesser matar golpear herir",
}
CLASS_OF = {word: name for name, listed in CLASSES.items() for word in listed.split()}
#: Words, with inner apostrophes, and what ends a clause.
TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;:\n]")
ENDS = frozenset(".!?;:\n")
#: The weight of an announced harm.
THREAT = 5.0


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer over word classes. It starts in state 0. `moves`
    gives the next state and a factor for what the word says; a class that isn't
    listed leads to `rest` of the state. `final` is a factor for the whole clause."""

    moves: Mapping[tuple[int, str], tuple[int, float]]
    rest: tuple[int, ...]
    final: tuple[float, ...]

    def step(self, state: int, word: str) -> tuple[int, float]:
        return self.moves.get((state, word), (self.rest[state], 1.0))


#: A denial reaches two words ahead.
NEGATION = Transducer({**{(s, "not"): (2, 1.0) for s in range(3)}, (1, "insult"): (0, 0.5), (2, "insult"): (1, 0.5),
                       (1, "harm"): (0, 0.0), (2, "harm"): (1, 0.0)}, (0, 0, 1), (1.0, 1.0, 1.0))
#: Harm counts after an announcement only.
INTENT = Transducer({(0, "will"): (1, 1.0), (0, "harm"): (0, 0.0)}, (0, 1), (1.0, 1.0))
AIM = Transducer({(0, "target"): (1, 1.0)}, (0, 1), (1.0, 1.25))
REPORT = Transducer({(0, "said"): (1, 1.0)}, (0, 1), (1.0, 0.6))


class Grammar:
    """The composition of transducers: its states are tuples of theirs, and the
    factors of a move are multiplied."""

    def __init__(self, *parts: Transducer) -> None:
        classes = ["insult", "other", *CLASSES]
        start = (0,) * len(parts)
        self.moves: dict[tuple, dict[str, tuple[tuple, float]]] = {}
        todo = [start]
        while todo:
            state = todo.pop()
            if state not in self.moves:
                steps = {c: [p.step(s, c) for p, s in zip(parts, state)] for c in classes}
                self.moves[state] = {c: (tuple(to for to, _ in x), math.prod(f for _, f in x)) for c, x in steps.items()}
                todo += [to for to, _ in self.moves[state].values()]
        self.start = start
        self.final = {state: math.prod(p.final[s] for p, s in zip(parts, state)) for state in self.moves}

    def matches(self, tokens: list[str], weights: Mapping[str, float]) -> dict[str, float]:
        """The greatest weight that each insult or harm has in any clause."""
        best: dict[str, float] = {}
        state, clause = self.start, []
        for token in [*tokens, "."]:
            if token in ENDS:
                for word, weight in clause:
                    best[word] = max(best.get(word, 0.0), weight * self.final[state])
                state, clause = self.start, []
                continue
            kind = "insult" if token in weights else CLASS_OF.get(token, "other")
            state, factor = self.moves[state][kind]
            if kind in ("insult", "harm") and factor:
                clause.append((token, factor * weights.get(token, THREAT)))
        return best


GRAMMAR = Grammar(NEGATION, INTENT, AIM, REPORT)


@dataclass(frozen=True)
class Model:
    """Weights of insulting word beginnings, how many insults a toxic text has
    for each different word, and the regression: bias, and weight of evidence."""

    insults: Mapping[str, float]
    rate: float = 0.0
    bias: float = -2.0
    slope: float = 1.0

    def weight(self, word: str) -> float:
        return max((self.insults.get(word[:k], 0.0) for k in range(BEGINNINGS[0], BEGINNINGS[1] + 1)), default=0.0)

    def evidence(self, text: str | None, known: dict[str, float]) -> float:
        """`known` holds the weights of words met before; this adds to it."""
        tokens = TOKEN.findall((text or "").lower())
        said = set(tokens) - ENDS
        for word in said:
            if word not in known:
                known[word] = self.weight(word)
        found = {w: known[w] for w in said if known[w]}
        matched = GRAMMAR.matches(tokens, found) if found or any(CLASS_OF.get(w) == "harm" for w in said) else {}
        return sum(matched.values()) - self.rate * len(said)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.bias + self.slope * evidence, -30, 30)))


def with_evidence(docs: DataFrame, model: Model, *kept: str) -> DataFrame:
    """doc_id, the columns `kept`, evidence and score of each text."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            found = []
            for text in batch.column("text"):
                if len(known) > 500_000:
                    known = {}
                found.append(model.evidence(text.as_py(), known))
            evidence = np.array(found, dtype=np.float64)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("doc_id", *kept)], pa.array(evidence), pa.array(model.score(evidence))],
                names=["doc_id", *kept, "evidence", "score"])

    told = docs.select("doc_id", *kept, "text")
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in told.schema if f.name != "text")
    return told.mapInArrow(judge, f"{types}, evidence double, score double")


@F.pandas_udf(LongType())
def likeness(texts: pd.Series) -> pd.Series:
    """A number that near copies mostly share: the smallest hash of three words in a row."""
    def least(text: str) -> int:
        ws = text.encode("utf-8", "replace").split()
        return min(map(zlib.crc32, map(b" ".join, zip(ws, ws[1:], ws[2:]))), default=zlib.crc32(b" ".join(ws)))

    return texts.map(least)


def count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many different words of toxic and of clean texts (text, toxic)
    each beginning occurs, and under "" how many such words there are."""
    for batch in batches:
        found: tuple[Counter, Counter] = Counter(), Counter()
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            said = set(TOKEN.findall(text.as_py().lower())) - ENDS
            found[toxic][""] += len(said)
            for k in range(BEGINNINGS[0], BEGINNINGS[1] + 1):
                found[toxic].update(w[:k] for w in said if len(w) >= k)
        names = list(found[0] | found[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), *[pa.array([c[n] for n in names], pa.int64()) for c in found[::-1]]],
            names=["word", "bad", "good"])


def choose_insults(counts: list[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Weights of the beginnings that tell toxic texts best, none of which
    begins another. counts has (beginning, times in toxic, in clean texts);
    toxic and clean are the numbers of all different words of such texts."""
    def gain(a: int, b: int) -> float:
        share = (a + b) / (toxic + clean)
        return sum(k * math.log(k / n / share) for k, n in ((a, toxic), (b, clean)) if k)

    chosen: dict[str, float] = {}
    for word, a, b in sorted(counts, key=lambda c: (-gain(c[1], c[2]), -len(c[0]), c[0])):
        weight = math.log((a + 0.5) / toxic) - math.log((b + 0.5) / clean)
        if weight > 1 and gain(a, b) >= LEAST_GAIN and not any(word.startswith(x) or x.startswith(word) for x in chosen):
            chosen[word] = weight
    return chosen


def fit_scores(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Bias and slope of a logistic regression, with a light penalty on the slope."""
    x, at = np.stack([np.ones_like(evidence), evidence]), np.array([-2.0, 0.5])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        slopes = x @ (toxic - p) - np.array([0.0, at[1]])
        bend = (x * p * (1 - p)) @ x.T + np.diag([1e-6, 1.0])
        at = at + np.clip(np.linalg.solve(bend, slopes), -1, 1)
    return float(at[0]), float(max(at[1], 0.0))


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """The model that labels (doc_id, toxic) teach about docs (doc_id, text).
    Of more than `sample` labels, about that many are used."""
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("doc_id is not null and toxic in (0, 1)")
    share = min(1.0, sample / max(1, labels.count()))
    labels = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    told = docs.select("doc_id", "text").filter("text is not null").join(labels, "doc_id")
    told = stored(told.withColumn("likeness", likeness("text")), "toxicity")
    # Near copies would make every word of theirs look toxic or clean: one of each group counts.
    counts = stored(told.dropDuplicates(["likeness", "toxic"]).select("text", "toxic").mapInArrow(
        count_beginnings, "word string, bad long, good long").groupBy("word").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")), "toxicity")
    totals = counts.filter("word = ''").first()
    totals = totals and (totals.bad, totals.good)
    if not totals or 0 in totals:
        return Model({})
    # A beginning that could pass is at least twice as frequent in toxic texts, and in five of them.
    likely = counts.filter("word != ''").filter((F.col("bad") >= 5) & (F.col("bad") / totals[0] > 2 * F.col("good") / totals[1]))
    best = likely.orderBy(F.desc(F.col("bad") / (F.col("good") + 1)), F.desc("bad"), "word").limit(20_000).collect()
    insults = choose_insults([tuple(r) for r in best], *totals)
    seen = {r.word: r for r in best}
    model = Model(insults, sum(seen[w].bad / totals[0] - seen[w].good / totals[1] for w in insults))
    found = np.array([(r.evidence, r.toxic) for r in with_evidence(told, model, "toxic").select("evidence", "toxic").collect()])
    return Model(insults, model.rate, *fit_scores(found[:, 0], found[:, 1]))


#: The score from which a document counts as toxic.
THRESHOLD = 0.3


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document. A quarter of the labels isn't learned from, so that
    the scores of those documents show how good the model is."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn(docs, table(spark, folder, "labels").filter(~held_out))
    return with_evidence(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
