"""Token files and packing: exact round trips against the tokenizers library."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendcast.llm import packing, token_files
from spendcast.llm.tables import table
from spendcast.llm.tokens import encoder, vocabulary

ODD = ["", " ", "a  b", "a\n\n b \n", "it's I'LL 12 3!!\r\n\tq", "é e\u0301a", "\x1c a\x1fb", "A\x0bB\x0cC", "  lead", "tail  ",
       "\u3000 a\u2003b", "ΣΑΣ İi", "日本語 テキスト", "a \x85 b\xa0c", "word. word.%%% word!! it's. x... ok) é,, .. a.b.", "ªº ʼn ǅ ⅷ 𝒜b ſt", None]


def library_ids(name, texts):
    tokenizer = Tokenizer.from_file(vocabulary(name))
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name, keeps_blanks", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_ids_equal_the_library(name, keeps_blanks):
    coder = encoder(vocabulary(name), keeps_blanks)
    assert [np.frombuffer(coder.encode(t), "<u4").tolist() for t in ODD] == library_ids(name, ODD)


@pytest.mark.parametrize("ids", [
    [], [7], [5] * 300, [0, 2**32 - 1] * 100, list(range(1000)), [3] * 127 + [60_000], [1] * 200 + [2**31] * 3 + [9] * 100])
def test_blocks_round_trip(ids):
    blocks, starts = token_files.pack(np.array(ids, dtype=np.uint32))
    assert token_files.unpack(blocks, starts, len(ids)).tolist() == ids


def test_token_file_holds_all_documents_in_order(spark, small_dir, scratch):
    docs = table(spark, small_dir, "documents").select("doc_id", "text").unionByName(
        spark.createDataFrame([(-k - 1, t) for k, t in enumerate(ODD)], "doc_id long, text string"))
    token_files.write_tokens(docs, f"{scratch}/ids", vocabulary("word_bpe_49k.json"))
    got = sorted(token_files.read_tokens(spark, f"{scratch}/ids").collect(), key=lambda r: r.doc_id)
    rows = sorted(docs.collect(), key=lambda r: r.doc_id)
    before = 0
    for row, ids, read in zip(rows, library_ids("word_bpe_49k.json", [r.text for r in rows]), got, strict=True):
        assert (read.doc_id, read.start, np.frombuffer(read.ids, "<u4").tolist()) == (row.doc_id, before, [*ids, token_files.END_ID])
        before += len(ids) + 1


def test_empty_token_file(spark, scratch):
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", vocabulary("word_bpe_49k.json"))
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0


def check_packed(rows, texts, limits):
    """Every id lies in one piece, sequences have no gap and keep the limits."""
    ids = {d: np.array([*i, packing.END_ID], "<u4") for d, i in zip(texts, library_ids("byte_bpe_50k.json", texts.values()))}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.doc_tokens == len(ids[r.doc_id]) and r.length > 0
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == ids.keys()
    for d, parts in pieces.items():
        assert [s for s, _ in sorted(parts)] == np.cumsum([0, *[n for _, n in sorted(parts)]]).tolist()[:-1]
        assert sum(n for _, n in parts) == len(ids[d])
    for parts in sequences.values():
        total = sum(n for _, n in parts)
        assert [s for s, _ in sorted(parts)] == np.cumsum([0, *[n for _, n in sorted(parts)]]).tolist()[:-1]
        assert len(parts) <= limits.segments and total <= limits.tokens
        assert total == limits.tokens or total & (total - 1) == 0  # nothing to pad
    return sequences


def test_documents_are_packed_whole(spark, small_dir):
    texts = {r.doc_id: r.text for r in table(spark, small_dir, "documents").collect()}
    sequences = check_packed(packing.pack_documents(spark, small_dir).collect(), texts, packing.Limits())
    assert len(sequences) < sum(len(i) + 1 for i in library_ids("byte_bpe_50k.json", texts.values())) / 2048 + 20


def test_odd_examples_keep_all_limits(spark):
    texts = dict(enumerate(ODD + ["word " * 5000, "x" * 9000] + ["tiny"] * 300))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    limits = packing.Limits(tokens=256, segments=16, loss_tokens=200)
    rows = packing.pack(docs, vocabulary("byte_bpe_50k.json"), limits).collect()
    assert all(sum(n for _, n in s) <= 200 for s in check_packed(rows, texts, limits).values())
    assert packing.pack(docs.limit(0), vocabulary("byte_bpe_50k.json")).count() == 0


def test_a_prompt_bears_no_loss(spark):
    docs = spark.createDataFrame([(k, "ask " * 50, "answer " * 10) for k in range(40)], "doc_id long, question string, text string").coalesce(1)
    limits = packing.Limits(tokens=256, segments=8, loss_tokens=24)
    rows = packing.pack(docs, vocabulary("byte_bpe_50k.json"), limits, prompt="question").collect()
    loss = defaultdict(int)
    prompt = len(library_ids("byte_bpe_50k.json", ["ask " * 50])[0])
    for r in rows:
        loss[r.sequence_id] += max(0, r.start + r.length - max(r.start, prompt))
    assert max(loss.values()) <= 24 and sum(r.length for r in rows) == sum({r.doc_id: r.doc_tokens for r in rows}.values())
