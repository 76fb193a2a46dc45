"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

from pyspark.sql import functions as F

from spendcast.llm import near_duplicates
from spendcast.llm.components import components
from spendcast.llm.tables import table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(texts, size):
    """doc_id to (set size, component), by comparing every pair."""
    sets = {}
    for d, t in texts:
        ws = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets[d] = {tuple(ws[i:i + size]) for i in range(max(1, len(ws) - size + 1))} if ws else set()
    parent = {d: d for d in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 5 * min(len(x), len(y)) >= 4 * max(len(x), len(y)):
                same = len(x & y)
                if 100 * same >= 80 * (len(x) + len(y) - same):
                    a_, b_ = sorted((find(a), find(b)))
                    parent[b_] = a_
    return {d: (len(sets[d]), find(d)) for d in ids}


def groups(docs, size):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, size).collect()}


def test_documents_match_all_pairs(spark, mid_dir):
    docs = table(spark, mid_dir, "documents")
    expected = brute_force([(r.doc_id, r.text) for r in docs.collect()], 4)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.document_groups(spark, mid_dir).collect()} == expected


def test_edited_copies_and_odd_rows(spark):
    """Groups whose copies lie on both sides of the threshold."""
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "One", "one two", "one two three four", "same " * 50, "same " * 60]
    for _ in range(4):
        base = [f"w{rng.randrange(10**6)}" for _ in range(120)]
        for _ in range(40):
            copy = list(base)
            for _ in range(rng.randrange(9)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    assert groups(docs, 4) == brute_force([(d, t) for d, t, _ in rows], 4)


def test_a_large_group_is_not_compared_within_itself(spark):
    """One bucket of 1,000 linked texts and three others, and one bucket of a single group."""
    rows = spark.range(1000).selectExpr("1L key", "id node", "0L component").unionAll(
        spark.createDataFrame([(1, 2000, 2000), (1, 2001, 2000), (1, -5, -5), (2, 1, 0), (2, 2, 0)], "key long, node long, component long"))
    a, b, together = near_duplicates.across(near_duplicates.mixed_buckets(rows).cache())
    pairs = a.join(b, together).select("a.key", F.least("a.node", "b.node"), F.greatest("a.node", "b.node"))
    assert pairs.count() == pairs.distinct().count() == 3 * 1000 + 3
    assert pairs.filter("key = 2").isEmpty()


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(2, "a b c d e f"), (2, "a b c d e f"), (1, "A b c d e f")], "doc_id long, text string")
    assert near_duplicates.near_duplicates(docs).count() == 3
    assert [r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()] == [1]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_rows_without_an_id(spark):
    """They are linked like others, give way to rows with an id, and stay if
    they have no copy."""
    base = [f"w{k}" for k in range(60)]
    text, near, other = " ".join(base), " ".join([*base[:-1], "x"]), " ".join(f"v{k}" for k in range(60))
    rows = [(None, text, 1), (7, text, 2), (2**63 - 1, text.upper(), 3), (9, near, 4), (None, near, 5),
            (None, other, 6), (None, other, 6), (None, other + " z", 6), (None, "clean and alone", 7), (None, None, 8), (None, "", 9), (5, "with an id", 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, number int")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(docs, 4).collect()), key=str)
    assert got == sorted([(None, 7), (7, 7), (2**63 - 1, 7), (9, 7), (None, 7), *[(None, None)] * 6, (5, 5)], key=str)
    kept = near_duplicates.drop_near_duplicates(docs, 4)
    assert kept.columns == docs.columns and sorted(r.number for r in kept.collect()) == [2, 6, 7, 8, 9, 10]


def test_components_of_a_chain(spark):
    chain = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    other = spark.createDataFrame([(101, 100), (100, 102)], "a long, b long")
    got = {r.node: r.component for r in components(chain.unionAll(other)).collect()}
    assert got == {**{k: 0 for k in range(61)}, 100: 100, 101: 100, 102: 100}
