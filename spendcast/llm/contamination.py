"""Documents that contain items of a benchmark.

Test items are short and documents long, so similarity says little; what
counts is containment, the share of an item's shingles (runs of five words)
that a document holds. The search is an exact prefix filter: it looks for each
item's smallest shingle hashes among all shingles of the documents. How many
depends on the item's size: for n shingles of which a share t must be present,
at most n - ceil(t * n) can be missing, so one more than that many always
includes a shingle that the document has. Documents with such a shingle are the
candidates; exact containment over all shingles confirms them.

Case and punctuation are ignored. An item or document of fewer than five
words is one shingle. Null and empty texts contain nothing and are found
nowhere. Repeated items and documents are reported as often as they occur
with different ids, once for each pair of ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.expressions import number, plain_words, shingles
from spendcast.llm.tables import stored, table

SHINGLE_WORDS = 5
CONTAINMENT_PERCENT = 80


def item_sketches(items: DataFrame, percent: int = CONTAINMENT_PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """item_id, grams (all shingles) and sketch, the smallest by hash; how
    many follows from the item's size."""
    n = F.size("grams")
    needed = F.ceil(n * F.lit(percent) / 100)
    return (items.select("item_id", F.array_sort(shingles(plain_words(F.col("text")), size)).alias("grams"))
            .filter(n > 0).distinct()
            .withColumn("sketch", F.slice("grams", F.lit(1), (n - needed + 1).cast("int"))))


def find_contained(docs: DataFrame, items: DataFrame, percent: int = CONTAINMENT_PERCENT,
                   size: int = SHINGLE_WORDS) -> DataFrame:
    """Pairs (doc_id, item_id) where the document holds at least percent of
    the item's shingles, with the counts shared and item_shingles."""
    sketched = item_sketches(items, percent, size)
    probes = sketched.select("item_id", F.explode("sketch").alias("gram"))
    held = docs.select("doc_id", F.explode(shingles(plain_words(F.col("text")), size)).alias("gram"))
    candidates = stored(held.join(probes, "gram").select("doc_id", "item_id").distinct(), "contamination")
    texts = docs.select("doc_id", "text").join(candidates.select("doc_id").distinct(), "doc_id")
    grams = texts.select("doc_id", shingles(plain_words(F.col("text")), size).alias("doc_grams"))
    pairs = candidates.join(grams, "doc_id").join(sketched.select("item_id", "grams"), "item_id")
    return (pairs.select("doc_id", "item_id", F.size(F.array_intersect("grams", "doc_grams")).cast("long").alias("shared"),
                         F.size("grams").cast("long").alias("item_shingles"))
            .filter(100 * F.col("shared") >= percent * F.col("item_shingles"))
            .groupBy("doc_id", "item_id").agg(F.max_by(F.struct("shared", "item_shingles"), "shared").alias("m"))
            .select("doc_id", "item_id", "m.shared", "m.item_shingles"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of docs that contain no item."""
    numbered = docs.select(number(F.col("doc_id"), F.col("text")).alias("doc_id"), "text")
    found = find_contained(numbered, items).select(F.col("doc_id").alias("number")).distinct()
    return docs.join(found, number(docs["doc_id"], docs["text"]) == found["number"], "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return find_contained(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
