"""Token ids in compact files, written and read back by Spark.

The file format is a Parquet table with one row per segment, so that writing
is atomic, survives lost executors and works on any store. A segment holds
whole documents in doc_id order: their ids and lengths, and the token ids as
patched frame-of-reference blocks. Each block of BLOCK ids stores its
smallest value once and the differences from it in `width` bits, a width that
fits PERCENTILE percent of them. The few larger differences are kept whole in
an exception list. `starts` holds the byte at which each block begins, so a
reader can open any block without the ones before it.

A null text is empty: it has the end id alone. Documents with equal doc_id
follow each other by text. An empty table gives an empty file.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.llm.tables import table
from spendcast.llm.tokens import encoder, vocabulary
from spendcast.session import run_dir

BLOCK = 128
PERCENTILE = 95
#: A segment is written once it has this many ids; a longer document is one segment.
SEGMENT_IDS = 1 << 20
END_ID = 2
#: Documents that are encoded at once.
TOGETHER = 256
#: Of a block: its smallest id, the width, and the number of exceptions.
HEADER = struct.Struct("<IBB")


def pack(ids: np.ndarray) -> tuple[bytes, bytes]:
    """(blocks, starts) of an array of 32-bit ids."""
    ids = np.asarray(ids, dtype=np.uint32)
    if not len(ids):
        return b"", b""
    rows = np.concatenate([ids, np.repeat(ids[-1:], -len(ids) % BLOCK)]).reshape(-1, BLOCK)
    low = rows.min(axis=1)
    rest = rows - low[:, None]
    fits = np.partition(rest, BLOCK * PERCENTILE // 100, axis=1)[:, BLOCK * PERCENTILE // 100]
    width = np.frexp(fits.astype(np.float64))[1]
    large = (rest.astype(np.uint64) >> width[:, None].astype(np.uint64)) > 0
    packed: list[bytes] = [b""] * len(rows)
    for w in np.unique(width[width > 0]).tolist():
        at = np.flatnonzero(width == w)
        bits = (rest[at][:, :, None] >> np.arange(w, dtype=np.uint32)) & np.uint32(1)
        for k, row in zip(at.tolist(), np.packbits(bits.astype(np.uint8).reshape(len(at), -1), axis=1)):
            packed[k] = row.tobytes()
    blocks = []
    for k, (lowest, w, body, some) in enumerate(zip(low.tolist(), width.tolist(), packed, large.any(axis=1).tolist())):
        places = np.flatnonzero(large[k]) if some else ()
        blocks.append(HEADER.pack(lowest, w, len(places)) + body)
        if some:
            blocks[-1] += places.astype(np.uint8).tobytes() + rest[k, places].astype("<u4").tobytes()
    starts = np.cumsum([0, *map(len, blocks[:-1])]).astype("<u4")
    return b"".join(blocks), starts.tobytes()


def unpack(blocks: bytes, starts: bytes, count: int) -> np.ndarray:
    """The count ids that pack() was given."""
    begin = np.frombuffer(starts, "<u4").tolist()
    heads = [HEADER.unpack_from(blocks, b) for b in begin]
    out = np.empty((len(begin), BLOCK), dtype=np.uint32)
    width = np.array([w for _, w, _ in heads], dtype=np.int64)
    for w in np.unique(width).tolist():
        at = np.flatnonzero(width == w)
        size = BLOCK * w // 8
        body = b"".join(blocks[begin[k] + HEADER.size:begin[k] + HEADER.size + size] for k in at.tolist())
        bits = np.unpackbits(np.frombuffer(body, np.uint8)).reshape(len(at), BLOCK, w)
        value = np.zeros((len(at), BLOCK), dtype=np.uint32)
        for k in range(w):  # several times faster than a product of integer matrices
            value |= bits[:, :, k].astype(np.uint32) << np.uint32(k)
        out[at] = value
    for k, (low, w, some) in enumerate(heads):
        if some:
            at = begin[k] + HEADER.size + BLOCK * w // 8
            out[k, np.frombuffer(blocks, np.uint8, some, at)] = np.frombuffer(blocks, "<u4", some, at + some)
    out += np.array([low for low, _, _ in heads], dtype=np.uint32)[:, None]
    return out.reshape(-1)[:count]


SEGMENTS = pa.schema([("part", pa.int64()), ("segment", pa.int64()), ("n_tokens", pa.int64()),
                      ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                      ("blocks", pa.binary()), ("starts", pa.binary())])
SEGMENT_TYPE = ("part long, segment long, n_tokens long, doc_ids array<long>, lengths array<long>, "
                "blocks binary, starts binary")


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encodes every text of docs (doc_id, text), appends end_id to each, and
    writes the ids to path in doc_id order."""
    end = end_id.to_bytes(4, "little")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, number = encoder(tokenizer, keeps_blanks=False), TaskContext.get().partitionId(), 0
        names: list[int] = []
        texts: list[bytes] = []

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            row = [part, number, len(ids), names, [len(t) // 4 for t in texts], *pack(ids)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, SEGMENTS)], schema=SEGMENTS)

        waiting = 0
        for batch in batches:
            for k in range(0, batch.num_rows, TOGETHER):
                some = batch.slice(k, TOGETHER)
                for doc_id, ids in zip(some.column(0).to_pylist(), coder.encode_all(some.column(1).to_pylist())):
                    names.append(doc_id)
                    texts.append(ids + end)
                    waiting += len(texts[-1]) // 4
                    if waiting >= SEGMENT_IDS:
                        yield segment()
                        names, texts, waiting, number = [], [], 0, number + 1
        if names:
            yield segment()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, SEGMENT_TYPE).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token file: doc_id, start (ids of all
    documents before it), n_tokens and ids, as little-endian 32-bit integers."""
    files = spark.read.schema(SEGMENT_TYPE).parquet(path)
    return with_starts(documents_of(files), files)


def documents_of(files: DataFrame) -> DataFrame:
    """The documents of each segment; `first` counts the ids before one there."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                s = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                data = unpack(s["blocks"], s["starts"], s["n_tokens"]).astype("<u4").tobytes()
                ends = np.cumsum(s["lengths"])
                first = ends - s["lengths"]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s["part"]] * n, pa.int64()), pa.array([s["segment"]] * n, pa.int64()),
                     pa.array(s["doc_ids"], pa.int64()), pa.array(first, pa.int64()), pa.array(s["lengths"], pa.int64()),
                     pa.array([data[4 * a:4 * b] for a, b in zip(first.tolist(), ends.tolist())], pa.binary())],
                    names=["part", "segment", "doc_id", "first", "n_tokens", "ids"])

    return files.mapInArrow(documents, "part long, segment long, doc_id long, first long, n_tokens long, ids binary")


def with_starts(docs: DataFrame, files: DataFrame) -> DataFrame:
    """`start` instead of the segment and the place in it."""
    return docs.join(segment_starts(files), ["part", "segment"]).select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"),
        *[c for c in docs.columns if c not in ("part", "segment", "doc_id", "first")])


def segment_starts(files: DataFrame) -> DataFrame:
    """The number of ids before each segment: a running sum within each part,
    after the total of the parts before it, of which there is one per task."""
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(ahead), F.lit(0)).alias("earlier"))
    own = files.select("part", "segment", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)).alias("within"))
    return own.join(parts, "part").select("part", "segment", (F.col("earlier") + F.col("within")).alias("before"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to a file, read it back, and give
    each document's place in it with a checksum of its ids."""
    path = run_dir(spark, "token_files")
    write_tokens(table(spark, folder, "documents"), path, vocabulary("word_bpe_49k.json"))
    files = spark.read.schema(SEGMENT_TYPE).parquet(path)
    # Checksums first, so that no ids are shuffled.
    return with_starts(documents_of(files).withColumn("ids_crc32", F.crc32("ids")).drop("ids"), files)
