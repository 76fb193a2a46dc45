"""Toxicity scores: the grammar's clauses, and accuracy on labels not learned from."""

import os
import random

from spendcast.llm import toxicity
from spendcast.llm.toxicity import GRAMMAR, THREAT, TOKEN, choose_insults


def weight(text: str) -> float:
    return round(sum(GRAMMAR.matches(TOKEN.findall(text.lower()), {"fool": 4.0}).values()), 3)


def test_clauses_not_words():
    """Made-up clauses about a made-up insult."""
    assert weight("A fool.") == 4
    assert weight("You are a fool.") == weight("Fool that you are!") == 5
    assert weight("Not a fool.") == 2
    assert weight("Not one was right there, fool.") == 4
    assert weight("They said: fool.") == 4  # the colon ends the clause that reports
    assert weight("Someone said fool.") == 2.4
    assert weight("A fool; a fool! You fool?") == 5  # each insult once, where it weighs most
    assert weight("I will hurt you.") == 1.25 * THREAT
    assert weight("It can hurt.") == weight("I will not hurt you.") == weight("") == 0


def test_insults_do_not_begin_each_other():
    chosen = choose_insults([("fool", 60, 0), ("fools", 40, 0), ("foolish", 20, 0), ("table", 30, 300), ("rare", 1, 0)], 1000, 10_000)
    assert list(chosen) == ["fool"]


def test_held_out_labels(spark):
    """Made-up documents: toxic ones mix forms of invented insults into the same words."""
    rng = random.Random(2)
    common = ["".join(rng.choices("abdeilmnorst", k=rng.randint(2, 9))) for _ in range(300)]
    rows = []
    for k in range(900):
        said = rng.choices(common, k=rng.randint(30, 200))
        if k % 5 == 0:
            for _ in range(1 + len(said) // 25):
                said.insert(rng.randrange(len(said)), rng.choice(["Grumblo", "snorfik"]) + rng.choice(["", "s", "en", "!!"]))
        rows.append((k, " ".join(said), int(k % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(docs.select("doc_id", "text"), docs.filter("doc_id % 4 != 2").select("doc_id", "toxic"))
    found = toxicity.with_evidence(docs, model, "toxic").filter("doc_id % 4 = 2").collect()
    assert sum((r.score >= toxicity.THRESHOLD) == r.toxic for r in found) / len(found) > 0.97


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (2, "", 1.0), (3, "word " * 200_000, 1.0), (3, "word " * 200_000, 1.0), (None, "?!", None)],
                                 "doc_id long, text string, score double")
    nothing = spark.createDataFrame([], "doc_id long, toxic int")
    found = toxicity.with_evidence(docs, toxicity.learn(docs, nothing)).collect()
    assert len(found) == 5 and all(0 <= r.score < 0.3 for r in found)
    assert toxicity.with_evidence(docs.limit(0), toxicity.Model({})).count() == 0


def test_given_labels(spark, mid_dir):
    """Most toxic documents are found, and few others, though few labels are there to learn from."""
    found = toxicity.document_toxicity(spark, mid_dir).join(
        spark.read.parquet(os.path.join(mid_dir, "labels.parquet")), "doc_id").filter("held_out").collect()
    right = sum(r.predicted == r.toxic for r in found)
    assert right / len(found) >= 0.9
