"""Packing, coded id files and word-wise encoding against plain encoding."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from supplyline.llm import id_store
from supplyline.llm.binary_buckets import split_documents, write_buckets
from supplyline.llm.id_coder import BadBlock, decode_frame, encode_frame
from supplyline.llm.packing import pack_documents, plan_sweeps
from supplyline.llm.token_ids import WordEncoder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts with odd characters, marks and spaces.
TEXTS = ["", None, " ", "\n\n a  b\t", "It's we'LL 'S don't.'s", "é É, \u0301 İstanbul! ΑΣ. K x\u0085y", "a|b ** c!! (d) 1,234.5 x1",
         "<|endoftext|> <|ENDOFTEXT|>x", "\x01 a\x01 \x01", "word " * 9000, "日本語 テキスト", "word word"]
SCHEMA = "doc_id long, text string, shard string, place int, start string"


def table(spark, texts):
    rows = [(None if i == 3 else i // 2 * 2, t, "x", 1, "y") for i, t in enumerate(texts)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def plain(text, end):
    ids = Tokenizer.from_file(VOCABULARY).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end], "<u4")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" \n.,'!sStTaAéÉ\u0301|<>1"), st.characters(codec="utf-8"))), max_size=8))
def test_words_encode_like_whole_texts(texts):
    ids, starts = WordEncoder(VOCABULARY).encode(pa.array(texts, pa.large_string()), 7)
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [plain(t, 7).tolist() for t in texts]


@pytest.mark.parametrize("n", [0, 1, 1023, 1025, 30_000])
def test_frames_round_trip(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.zipf(1.3, n), 49_000).astype(np.uint32)
    ids[n // 3:n // 2] = ids[:n // 2 - n // 3]
    assert (decode_frame(encode_frame(ids)) == ids).all()
    assert (decode_frame(encode_frame(np.full(n, 5, np.uint32))) == 5).all()


def test_damage_is_noticed():
    data = bytearray(encode_frame(np.arange(5000, dtype=np.uint32) % 900))
    data[-300] ^= 1  # deliberately damaged
    with pytest.raises(BadBlock):
        decode_frame(bytes(data))
    with pytest.raises(BadBlock):
        decode_frame(b"no frame")


def test_id_files(spark, scratch):
    rows, docs = table(spark, TEXTS)
    id_store.write_ids(docs, scratch + "/ids", VOCABULARY, 2)
    got = sorted(id_store.read_ids(spark, scratch + "/ids", keep_ids=True).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    at = 0
    for r in got:
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(r.ids) // 4, zlib.crc32(r.ids))
        at += r.n_tokens
    assert sorted(bytes(r.ids) for r in got) == sorted(plain(t, 2).tobytes() for t in TEXTS)
    id_store.write_ids(docs.limit(0), scratch + "/none", VOCABULARY, 2)
    assert id_store.read_ids(spark, scratch + "/none").count() == 0


def test_packing(spark):
    rows, docs = table(spark, TEXTS)
    got = pack_documents(docs, VOCABULARY, 64, 1, keep_ids=True).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in got:
        assert r.length == len(r.ids) // 4 and r.ids_crc32 == zlib.crc32(r.ids) and r.start == 64 * r.piece
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert sum(r.length for r in got) == sum(len(plain(t, 1)) for t in TEXTS)
    assert len(sequences) == -(-sum(r.length for r in got) // 64)
    assert pack_documents(docs.limit(0), VOCABULARY).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30), max_size=8))
def test_sweeps_fill_like_sequential_best_fit(counts):
    runs = [*plan_sweeps(counts, 20), (sum(counts.values()), 0, 0)]
    lengths = [n for n in sorted(counts, reverse=True) for _ in range(counts[n])]
    used = defaultdict(int)
    for (at, first, offset), (to, _, _) in zip(runs, runs[1:]):
        for i in range(at, to):
            assert used[first + i - at] == offset
            used[first + i - at] += lengths[i]
    assert all(n <= 20 for n in used.values())
    gaps: list[int] = []
    for n in lengths:
        best = min((g for g in gaps if g >= n), default=None)
        if best is None:
            gaps.append(20 - n)
        else:
            gaps[gaps.index(best)] -= n
    assert len(used) <= len(gaps) * 1.1 + 1


def test_binary_buckets(spark, scratch):
    rows, docs = table(spark, TEXTS)
    got = split_documents(docs, VOCABULARY, 64, 2, keep_ids=True).collect()
    assert len({r.sequence_id for r in got}) == len(got) and {r.offset for r in got} == {0}
    ordered = [r.length for r in sorted(got, key=lambda r: r.sequence_id)]
    assert ordered == sorted(ordered)
    documents = []
    for r in got:  # a document's sequences follow each other
        assert r.length == len(r.ids) // 4 and r.ids_crc32 == zlib.crc32(r.ids)
        if r.start == 0:
            documents.append((r.doc_id, r.doc_tokens, []))
        assert r.start == sum(len(p) // 4 for p in documents[-1][2]) and documents[-1][:2] == (r.doc_id, r.doc_tokens)
        documents[-1][2].append(bytes(r.ids))
    for _, size, parts in documents:
        bits = [1 << k for k in range(5, -1, -1) if size >> k & 1]
        assert [len(p) // 4 for p in parts] == [64] * (size // 64) + bits
    assert sorted((str(i), b"".join(parts)) for i, _, parts in documents) == sorted((str(r[0]), plain(r[1], 2).tobytes()) for r in rows)

    write_buckets(docs, scratch + "/buckets", VOCABULARY, 64)
    stored = spark.read.parquet(scratch + "/buckets")
    assert sorted(map(tuple, stored.select("length", "doc_id", "ids").collect()), key=repr) == sorted(
        ((r.length, r.doc_id, r.ids) for r in got), key=repr)
    assert split_documents(docs.limit(0), VOCABULARY).count() == 0
    with pytest.raises(ValueError):
        split_documents(docs, VOCABULARY, 100)
