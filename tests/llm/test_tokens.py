"""Counts, ids and stored ids against the tokenizers library, over tables and odd texts."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from affinity.llm import bpe_codec, elias_fano, queries, token_store
from affinity.llm.bpe_codec import ChunkCodec
from affinity.llm.token_counts import PairMerger

ODD = ["", " ", "  a  b ", "it's\n\n he'll  \t x", "a<|endoftext|> b <|endoftext|>", "  x  y",
       "aaaa" * 3000, "你好" * 4000, "x\n y" * 2000, "é ́e", "\U0001f600" * 50,
       "don't" * 2500, "1234567890" * 900 + "\n\n  \n" + "!?" * 3000]


def library(name):
    return Tokenizer.from_file(queries.tokenizer_file(name))


def table(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    return data, [(r.doc_id, r.text or "") for r in queries.read(spark, data, "documents").collect()]


def test_counts_and_ids_of_odd_texts():
    lib, path = library("byte_bpe_50k.json"), queries.tokenizer_file("byte_bpe_50k.json")
    rng = random.Random(1)
    made = ["".join(rng.choices(["a", "the", " ", "  ", "'s", "\n", "é", "9", "!", "\t", "_"], k=400))
            for _ in range(100)]
    merger, codec = PairMerger(path), ChunkCodec(path, longest=40)
    for text in ODD + made:
        ids = lib.encode(text, add_special_tokens=False).ids
        assert merger.count(text) == len(ids)
        assert codec.ids(text).tolist() == ids
        assert codec.ids(text.replace(" ", "")).tolist() == lib.encode(
            text.replace(" ", ""), add_special_tokens=False).ids


def test_special_tokens_beside_long_stretches_without_spaces():
    lib, codec = library("byte_bpe_50k.json"), ChunkCodec(queries.tokenizer_file("byte_bpe_50k.json"))
    rng = random.Random(6)
    chinese = [chr(c) for c in range(0x4E00, 0x4F00)] + ["\u3002", "\uff0c"]
    base64 = [*"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"]
    for _ in range(60):
        parts = [rng.choice(["".join(rng.choices(rng.choice([chinese, base64]), k=rng.choice([40, 3000, 9000]))),
                             "<|endoftext|>", " ", "\n", "It's a test. ", "<|endof"]) for _ in range(8)]
        text = "".join(parts)
        assert codec.ids(text).tolist() == lib.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_queries_agree_with_the_library(spark, data_root, folder):
    data, docs = table(spark, data_root, folder)
    lib = library("byte_bpe_50k.json")
    want_counts, want_round = [], []
    for doc_id, text in docs:
        ids = lib.encode(text, add_special_tokens=False).ids
        want_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 1024))
        digest = [hashlib.sha256(x.encode()).hexdigest() for x in (
            ",".join(map(str, ids)), lib.decode(ids, skip_special_tokens=False))]
        want_round.append((doc_id, len(ids), *digest))
    assert sorted(map(tuple, queries.document_token_counts(spark, data).collect())) == sorted(want_counts)
    assert sorted(map(tuple, queries.byte_pair_round_trip(spark, data).collect())) == sorted(want_round)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_ids_read_back(spark, data_root, folder):
    data, docs = table(spark, data_root, folder)
    lib, start, want = library("word_bpe_49k.json"), 0, []
    for doc_id, text in sorted(docs):
        ids = [*lib.encode(text, add_special_tokens=False).ids, 1]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.stored_token_ids(spark, data).collect())) == want


def test_store_keeps_null_and_repeated_ids_over_many_segments(spark, scratch):
    rows = [(None, "b b"), (None, None), (7, "a"), (7, "a"), (-3, "x y z"), (9, "")] + [
        (7, f"word {i}") for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    path = os.path.join(scratch, "ids")
    token_store.write(df, path, queries.tokenizer_file("word_bpe_49k.json"), 1, segment_tokens=10)
    assert token_store.segments(spark, path).count() > 5
    got = sorted(token_store.read(spark, path).collect(), key=lambda r: r.start)
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert [r.doc_id for r in got] == [r[0] for r in order]
    lib = library("word_bpe_49k.json")
    for r, (_, text) in zip(got, order):
        assert np.frombuffer(r.token_ids, "<u4").tolist() == [
            *lib.encode(text or "", add_special_tokens=False).ids, 1]
    empty = os.path.join(scratch, "none")
    token_store.write(df.limit(0), empty, queries.tokenizer_file("word_bpe_49k.json"), 1)
    assert token_store.read(spark, empty).count() == 0


def test_packed_numbers_are_selected_exactly():
    rng = np.random.default_rng(5)
    for n, top in ((0, 1), (1, 1), (700, 3), (5000, 10**12), (300, 300)):
        values = np.sort(rng.integers(-top, top, n))
        packed = elias_fano.Packed(elias_fano.pack(values))
        assert packed.numbers().tolist() == values.tolist()
        assert [packed.select(i) for i in range(n)] == values.tolist()


def test_encoding_keeps_other_columns(spark):
    df = spark.createDataFrame([("hello", 1, "x"), (None, 2, None)], "text string, ids int, `others.x` string")
    path = queries.tokenizer_file("byte_bpe_50k.json")
    back = bpe_codec.decode(bpe_codec.encode(df, path), path)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == [
        ("hello", 1, "x", "hello"), (None, 2, None, "")]


def test_any_ids_decode_as_the_library_does():
    """Also ids whose bytes are no valid text."""
    codec = bpe_codec.codec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = np.random.default_rng(3)
    for ids in rng.integers(0, codec.tokenizer.get_vocab_size(), (500, 20)).tolist() + [[]]:
        assert codec.text(ids) == codec.tokenizer.decode(ids, skip_special_tokens=False)
