"""Training sequences filled with whole or cut examples.

Each sequence has room for three things at once: tokens, segments (examples
or pieces of them) and tokens that bear loss. This is vector bin packing. The
open sequence takes the example whose needs have the largest dot product with
the room that is left, among those that fit. If none fits, one is cut to fill
the rest exactly. Examples longer than a sequence fill whole ones first.

Each task packs its own rows and holds a bounded number of waiting examples,
so nothing is shuffled and a lost task is simply done again. A sequence that
stays short, such as the last one of a task, is laid out as sequences of
powers of two, which need no padding.

A null text is empty: it has the end id alone. Repeated rows are packed as
often as they occur. Columns other than those named are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.tables import table
from spendcast.llm.tokens import encoder, vocabulary

END_ID = 1
#: Examples that a task holds while it chooses among them.
WAITING = 1024


@dataclass(frozen=True)
class Limits:
    """What a sequence may hold. A power of two for segments means that one
    filled by single tokens needs no padding either."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass
class Example:
    """The part of an example that isn't placed yet: ids from `start` on.
    Ids before `learned` are a prompt and bear no loss."""

    doc_id: int
    ids: bytes
    start: int
    learned: int

    @property
    def total(self) -> int:
        return len(self.ids) // 4

    def needs(self, tokens: int | None = None) -> tuple[int, int, int]:
        end = self.total if tokens is None else self.start + tokens
        return end - self.start, 1, max(0, end - max(self.start, self.learned))

    def cut(self, room: tuple[int, int, int]) -> int:
        """The most tokens from the start that fit into the room."""
        most = min(self.total - self.start, room[0])
        spare = max(0, self.learned - self.start) + room[2]
        return min(most, spare) if room[1] else 0


Piece = tuple[Example, int, int]


class Packer:
    def __init__(self, limits: Limits) -> None:
        self.size = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=np.int64)
        self.examples: list[Example] = []
        self.needs = np.empty((0, 3), dtype=np.int64)

    def add(self, examples: list[Example]) -> Iterator[list[Piece]]:
        """Takes examples; gives the sequences that are full."""
        for example in examples:
            while example.needs()[0] >= self.size[0]:
                tokens = example.cut(tuple(self.size.tolist()))
                yield [(example, example.start, tokens)]
                example.start += tokens
        self.examples += [e for e in examples if e.start < e.total]
        self.needs = np.array([e.needs() for e in self.examples], dtype=np.int64).reshape(-1, 3)
        while len(self.examples) > WAITING:
            yield self.fill()

    def finish(self) -> Iterator[list[Piece]]:
        while self.examples:
            yield self.fill()

    def fill(self) -> list[Piece]:
        room, pieces, taken = self.size.copy(), [], np.zeros(len(self.examples), dtype=bool)
        shares = self.needs / self.size
        while room.all() and not taken.all():
            fits = (self.needs <= room).all(axis=1) & ~taken
            if fits.any():
                k = int(np.where(fits, shares @ (room / self.size), -1).argmax())
                example, tokens = self.examples[k], int(self.needs[k, 0])
                taken[k] = True
            else:
                k = int(np.where(taken, -1, self.needs[:, 0]).argmax())
                example = self.examples[k]
                tokens = example.cut(tuple(room.tolist()))
                if not tokens:
                    break
            pieces.append((example, example.start, tokens))
            room -= example.needs(tokens)
            example.start += tokens
            if not taken[k]:
                self.needs[k] = example.needs()
                shares[k] = self.needs[k] / self.size
        self.examples = [e for e, gone in zip(self.examples, taken.tolist()) if not gone]
        self.needs = self.needs[~taken]
        return pieces


def unpadded(pieces: list[Piece], size: int) -> Iterator[list[Piece]]:
    """The sequence itself if it is full; otherwise the same tokens as
    sequences whose lengths are powers of two, the longest first."""
    left = sum(tokens for _, _, tokens in pieces)
    if left == size:
        yield pieces
        return
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        part = []
        while room:
            example, start, tokens = pieces.pop()
            taken = min(room, tokens)
            part.append((example, start, taken))
            room -= taken
            if taken < tokens:
                pieces.append((example, start + taken, tokens - taken))
        yield part


PLACED = pa.schema([(n, pa.int64()) for n in
                    ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])


def pack(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), end_id: int = END_ID,
         prompt: str | None = None) -> DataFrame:
    """Packs every example of docs: doc_id and text, and before it the column
    named by prompt, if any, which bears no loss. One row per piece: which ids
    of which example it has, and its sequence and offset there."""
    end = end_id.to_bytes(4, "little")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, packer = encoder(tokenizer, keeps_blanks=True), Packer(limits)
        sequence = TaskContext.get().partitionId() << 40

        def rows(full: Iterator[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for filled in full:
                for pieces in unpadded(filled, limits.tokens):
                    offset = 0
                    for e, start, tokens in pieces:
                        crc = zlib.crc32(memoryview(e.ids)[4 * start:4 * (start + tokens)])
                        out.append((e.doc_id, start, tokens, crc, e.total, sequence, offset))
                        offset += tokens
                    sequence += 1
            columns = list(zip(*out)) or [()] * len(PLACED)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=PLACED)

        def examples(batch: pa.RecordBatch) -> Iterator[Example]:
            doc_ids, asked, texts = (c.to_pylist() for c in batch.columns)
            for doc_id, before, ids in zip(doc_ids, coder.encode_all(asked), coder.encode_all(texts)):
                yield Example(doc_id, before + ids + end, 0, len(before) // 4)

        for batch in batches:
            for k in range(0, batch.num_rows, WAITING):
                yield rows(packer.add(list(examples(batch.slice(k, WAITING)))))
        yield rows(packer.finish())

    asked = F.col(prompt) if prompt else F.lit(None).cast("string")
    return docs.select(F.col("doc_id").cast("long"), asked.alias("prompt"), "text").mapInArrow(
        place, ", ".join(f"{name} long" for name in PLACED.names))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and where they lie in sequences of 2048 tokens."""
    return pack(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))
