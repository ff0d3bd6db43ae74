"""Token files, packing and piece encoding against the tokenizer libraries on whole texts."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import packing, sentence_pieces, simple8b, token_files
from quarry.sources.workspace import fresh_dir
from tests.llm.rows import documents, odd_texts, prose

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def whole_text_ids(texts, plain_names=False):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    tokenizer.encode_special_tokens = plain_names
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60000), st.integers(0, 2**64 - 1)), max_size=3000), st.integers(0, 1500))
def test_simple8b_round_trip(values, zeros):
    values = np.array(values + [0] * zeros, np.uint64)
    words, offsets, escapes = simple8b.encode(values)
    assert (simple8b.decode(words, offsets, escapes, len(values)) == values).all()
    assert len(escapes) == (values >> np.uint64(60) != 0).sum()


def test_simple8b_packs_small_values_densely():
    words, _, _ = simple8b.encode(np.ones(1024, np.uint64))
    assert len(words) == 18  # 60 one-bit values in a word


@pytest.mark.parametrize("plain_names", [False, True])
def test_token_files_hold_every_document_in_order(spark, plain_names):
    texts = [*odd_texts(300), prose(3000, 1)]
    ids = [None, None, *range(len(texts) - 4, 0, -1), 7, 7]
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, texts, ids).withColumn("start", F.lit("clash")), path, BYTE_BPE, plain_names=plain_names)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    got = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows]
    want = [(i, [*found, 0]) for i, found in zip(ids, whole_text_ids(texts, plain_names), strict=True)]
    def key(row):
        return row[0] is not None, row[0] or 0, row[1]

    assert sorted(got, key=key) == sorted(want, key=key)
    assert [r["doc_id"] or -1 for r in rows] == sorted(r["doc_id"] or -1 for r in rows)
    before = 0
    for r in rows:
        assert (r["start"], r["n_tokens"]) == (before, len(r["ids"]) // 4)
        before += r["n_tokens"]


def test_token_files_of_an_empty_table(spark):
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, []), path, BYTE_BPE)
    assert token_files.read_token_files(spark, path).count() == 0


@pytest.mark.parametrize("sequence", [16, 64])
def test_packed_pieces_cover_every_id_once(spark, sequence):
    texts = [*odd_texts(200), *(prose(n, n) for n in range(5, 300, 7)), *["same text"] * 400]
    pieces = packing.text_pieces(documents(spark, texts).withColumn("offset", F.lit(1)), BYTE_BPE, sequence)
    rows = packing.pack_pieces(pieces, sequence).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, ids in enumerate(whole_text_ids(texts)):
        ids, at = np.array([*ids, 1], "<u4"), 0
        for r in sorted(docs[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= sequence
    padding = 1 - sum(r["length"] for r in rows) / (sequence * len(sequences))
    assert padding < 0.02


def test_packing_an_empty_table(spark):
    assert packing.pack_pieces(packing.text_pieces(documents(spark, []), BYTE_BPE)).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 500), max_size=25))
def test_patterns_hold_the_histogram(histogram):
    held = defaultdict(int)
    for count, lengths in packing.shortest_pack_first(histogram, 40):
        assert sum(lengths) <= 40
        for length in lengths:
            held[length] += count
    assert held == histogram


def test_pieces_equal_the_library_on_whole_texts(spark):
    texts = [*odd_texts(1500), prose(2000, 2)]
    docs = documents(spark, texts).withColumn("decoded", F.lit(0))
    encoded = sentence_pieces.encode_pieces(docs, PIECES)
    rows = sentence_pieces.decode_pieces(encoded, PIECES).orderBy("doc_id").collect()
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for r, text in zip(rows, texts, strict=True):
        want = model.encode(text or "")
        assert r["piece_ids"] == want, repr(text)
        assert r["decoded"] == model.decode(want)
