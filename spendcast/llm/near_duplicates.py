"""Near-duplicate documents: MinHash with tensored tables, then exact checks.

Two documents are linked if their sets of word shingles have a Jaccard
similarity of at least `percent`. The steps:

1. Each text gets its set's size, a digest and MinHash values. Texts with
   equal sets form one class, and only one of each class goes on.
2. PARTS small collections of PART_HASHES values each are hashed. A table key
   combines two of them, so few values serve PARTS * (PARTS - 1) / 2 tables.
   At a similarity of 0.8, two texts share a key with probability 0.9993.
   Parts that no other text has can't be in a shared key and are dropped first.
3. In each bucket of a table, every text is compared with the smallest only.
   Exact similarity on full sets decides, and links join into components.
4. Buckets that still hold several components may hide a link between two
   others. Most such pairs are ruled out without a comparison, by bitmaps in
   which each shingle flips one bit: two sets differ in at least as many
   shingles as their bitmaps differ in bits. The rest are compared exactly,
   each pair once. The largest component of a bucket isn't compared within
   itself, so a text beside a million copies costs a million tests at most.

So no bucket is expanded into all its pairs, however large a group of copies
is, and no candidate is dropped without proof.

A text of fewer words than a shingle is one shingle. Null and empty texts
have none and are linked with nothing. Rows with the same doc_id count as one
document, linked with all that any of their texts is linked with. Rows without
a doc_id count as one document if they have the same text, and come after all
documents with one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.components import components
from spendcast.llm.expressions import NUMBER, id_of, number, words
from spendcast.llm.shingle_sets import ODD, min_hashes, mix, shingle_sets
from spendcast.llm.tables import stored, table

PARTS = 14
PART_HASHES = 3
#: 64-bit words of a set's bitmap.
BITMAP_WORDS = 32
SLICE = 512


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, digest (two 64-bit sums over the set) and parts."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, SLICE):
                part = batch.slice(k, SLICE)
                sets = list(shingle_sets(part.column(1).to_pylist(), size))
                full = [s for s in sets if len(s)]
                keys = iter(())
                if full:
                    low = min_hashes(full, PARTS * PART_HASHES).reshape(len(full), PARTS, PART_HASHES)
                    joined = (low * ODD[:PART_HASHES]).sum(axis=2, dtype=np.uint64) + ODD[:PARTS]
                    keys = iter(mix(joined).view(np.int64).tolist())
                digest = [(int(mix(s).sum(dtype=np.uint64).view(np.int64)), int(mix(s ^ ODD[0]).sum(dtype=np.uint64).view(np.int64)))
                          for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(len, sets), pa.int64()), pa.array([a for a, _ in digest], pa.int64()),
                     pa.array([b for _, b in digest], pa.int64()),
                     pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "d1", "d2", "parts"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {NUMBER}, n_shingles long, d1 long, d2 long, parts array<long>")


def bitmap(grams: np.ndarray) -> np.ndarray:
    """One bit for each hash value, set if an odd number of shingles has it."""
    odd = np.bincount((grams >> np.uint64(20)) % np.uint64(64 * BITMAP_WORDS), minlength=64 * BITMAP_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """node, grams (the whole sorted shingle set) and its bitmap."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longs = pa.list_(pa.int64())
        for batch in batches:
            for k in range(0, batch.num_rows, SLICE):
                part = batch.slice(k, SLICE)
                sets = list(shingle_sets(part.column(1).to_pylist(), size))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([s.view(np.int64) for s in sets], longs), pa.array(map(bitmap, sets), longs)],
                    names=["node", "grams", "bitmap"])

    return docs.select("doc_id", "text").mapInArrow(
        gather, f"node {NUMBER}, grams array<long>, bitmap array<long>")


def bucket_rows(nodes: DataFrame) -> DataFrame:
    """key, node, n and parts (those that other nodes have too), for every
    table key that two nodes share or more."""
    parts = nodes.select("node", "n", F.explode("parts").alias("part"))
    common = parts.groupBy("part").agg(F.count("*").alias("c")).filter("c > 1").select("part")
    shared = parts.join(common, "part").groupBy("node", "n").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    keys = F.flatten(F.transform("parts", lambda x, i: F.transform(
        F.slice("parts", i + 2, F.lit(PARTS)), lambda y: F.xxhash64(x, y))))
    rows = shared.filter(F.size("parts") > 1).select("node", "n", "parts", F.explode(keys).alias("key"))
    return rows


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("grams").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("grams").alias("right"))
    both = pairs.join(left, "a").join(right, "b").withColumn("same", F.size(F.array_intersect("left", "right")))
    return both.filter(100 * F.col("same") >= percent * (F.size("left") + F.size("right") - F.col("same"))).select("a", "b")


def can_differ(by: Column, n: Column, other: Column, percent: int) -> Column:
    """Whether sets of n and other elements can be similar enough if they
    differ in `by` elements or more."""
    return (100 + percent) * by <= (100 - percent) * (n + other)


def mixed_buckets(labelled: DataFrame) -> DataFrame:
    """The rows (key, node, component, ...) of buckets with several components;
    main marks those of the bucket's largest component."""
    sizes = labelled.groupBy("key", "component").agg(F.count("*").alias("n_rows"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("n_rows", "component")).alias("largest"), F.count("*").alias("many"))
    mixed = largest.filter("many > 1").select("key", F.col("largest.component").alias("main"))
    return labelled.join(mixed, "key").withColumn("main", F.col("component") == F.col("main"))


def across(rows: DataFrame) -> tuple[DataFrame, DataFrame, Column]:
    """Both sides a and b of a join of mixed buckets, and its condition: every
    two nodes of a bucket once, but for those that are both of its largest
    component."""
    return rows.alias("a"), rows.filter("not main").alias("b"), (
        (F.col("a.key") == F.col("b.key")) & (F.col("a.main") | (F.col("a.node") < F.col("b.node"))))


def open_pairs(rows: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) from one bucket and different components that could be
    similar, each once."""
    labelled = rows.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    rows = stored(mixed_buckets(labelled).join(sets.select("node", "bitmap"), "node"), "near_duplicates")

    a, b, together = across(rows)
    differing = sum((F.bit_count(F.get("a.bitmap", F.lit(k)).bitwiseXOR(F.get("b.bitmap", F.lit(k)))) for k in range(BITMAP_WORDS)), F.lit(0))
    both = F.array_intersect("a.parts", "b.parts")
    fits = (together & (F.col("a.component") != F.col("b.component"))
            & can_differ(F.abs(F.col("a.n") - F.col("b.n")), F.col("a.n"), F.col("b.n"), percent)
            & can_differ(differing, F.col("a.n"), F.col("b.n"), percent)
            & (F.xxhash64(F.get(both, F.lit(0)), F.get(both, F.lit(1))) == F.col("a.key")))  # the pair's first key alone
    return a.join(b, fits).select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))


def numbered_groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """One row per row of docs (doc_id, text): its number, n_shingles, and
    component, the smallest number that it is linked with, itself included."""
    docs = docs.select(number(F.col("doc_id"), F.col("text")).alias("doc_id"), "text")
    signed = stored(signatures(docs, size), "near_duplicates")
    same_set = ["n_shingles", "d1", "d2"]
    classes = signed.filter("n_shingles > 0").groupBy(*same_set).agg(F.min(F.struct("doc_id", "parts")).alias("first"))
    nodes = stored(classes.select(*same_set, F.col("first.doc_id").alias("node"), "first.parts"), "near_duplicates")

    rows = stored(bucket_rows(nodes.select("node", F.col("n_shingles").alias("n"), "parts")), "near_duplicates")
    centers = rows.groupBy("key").agg(F.min(F.struct("node", "n")).alias("c"), F.count("*").alias("many")).filter("many > 1")
    rows = stored(rows.join(centers, "key"), "near_duplicates")
    candidates = docs.join(rows.select(F.col("node").alias("doc_id")).distinct(), "doc_id")
    sets = stored(full_sets(candidates, size), "near_duplicates")

    near = can_differ(F.abs(F.col("n") - F.col("c.n")), F.col("n"), F.col("c.n"), percent)
    stars = rows.filter((F.col("node") > F.col("c.node")) & near).select(F.col("c.node").alias("a"), F.col("node").alias("b")).distinct()
    links = components(similar(stars, sets, percent))
    rest = similar(open_pairs(rows.select("key", "node", "n", "parts"), links, sets, percent), sets, percent)
    links = components(links.select(F.col("component").alias("a"), F.col("node").alias("b")).unionAll(rest))

    found = signed.join(nodes.select(*same_set, "node"), same_set, "left").join(links, "node", "left")
    return found.select(F.col("doc_id").alias("number"), "n_shingles", F.coalesce("component", "node", "doc_id").alias("component"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of docs (doc_id, text): doc_id, n_shingles, and
    component_id, the smallest doc_id that it is linked with, itself included;
    null if none of them has one."""
    return numbered_groups(docs, size, percent).select(
        id_of(F.col("number")).alias("doc_id"), "n_shingles", id_of(F.col("component")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of docs with the smallest doc_id of their component. Where no
    row has a doc_id, one row stays."""
    unnamed = F.col("doc_id").isNull() & (F.size(words(F.col("text"))) > 0)
    docs = docs.filter(~unnamed).unionAll(docs.filter(unnamed).dropDuplicates(["text"]))
    first = numbered_groups(docs, size, percent).filter("number = component").select("number").distinct()
    return docs.join(first, number(docs["doc_id"], docs["text"]) == first["number"], "left_semi")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document with its group of near duplicates, on shingles of
    four words; kept marks the one document of each group that stays."""
    return numbered_groups(table(spark, folder, "documents"), 4, 80).select(
        id_of(F.col("number")).alias("doc_id"), "n_shingles", id_of(F.col("component")).alias("component_id"),
        (F.col("number") == F.col("component")).alias("kept"))
