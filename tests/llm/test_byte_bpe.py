"""Byte-level ids against the tiktoken library on uncut texts, and the way back to the same bytes."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from casebook.llm import byte_bpe, queries
from casebook.llm.bpe import BYTE_LEVEL_PATTERN
from tests.conftest import dataset
from tests.llm.rows import documents, tokenizer_file

RANKS = tokenizer_file("byte_bpe_multi_50k.tiktoken")
# Made-up texts with what the split pattern treats apart.
TEXTS = [None, "", " ", "It's we'll CAN'T 12 345's", "a  b\n\n c\t", "日本 語 テキスト <|endoftext|>", "\x00\x1c\x85　é",
         "The same words. " * 9000, "The same words. " * 9000]


def library():
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("plain", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})


PLAIN = library()


def test_documents_encode_as_by_the_library_and_decode_to_their_text(spark):
    docs = documents(spark, TEXTS)
    rows = docs.select("*", byte_bpe.encoded("text", RANKS).alias("own")).select(
        "doc_id", "own", byte_bpe.decoded("own", RANKS).alias("back")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        assert np.frombuffer(row["own"], "<u4").tolist() == PLAIN.encode_ordinary(text)
        assert bytes(row["back"]).decode() == text


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from("ab  \n\t'’s.!é²ßΣ́ 日1٣\x1c\x85᠎　​"), min_size=1, max_size=60))
def test_cut_texts_give_the_ids_of_the_whole(text):
    before = byte_bpe.PART_CHARS
    byte_bpe.PART_CHARS = 4
    try:
        assert byte_bpe.byte_bpe(RANKS).encode(text) == PLAIN.encode_ordinary(text)
    finally:
        byte_bpe.PART_CHARS = before


@pytest.mark.parametrize("text", ["x" + " " * 2_000_000 + "y", "\n" * 1_500_000, "ab" * 200_000 + " c"])
def test_very_long_runs_come_back_whole(text):
    bpe = byte_bpe.byte_bpe(RANKS)
    assert bpe.decode(bpe.encode(text)).decode() == text


def test_single_ids_decode_to_parts_of_characters():
    bpe = byte_bpe.byte_bpe(RANKS)
    ids = bpe.encode("\U00010348")
    assert len(ids) > 1 and b"".join(bpe.decode([i]) for i in ids) == "\U00010348".encode()


def test_round_trip_query_digests_ids_and_bytes(spark):
    rows = queries.byte_bpe_round_trip(spark, dataset("odd")).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in queries.documents(spark, dataset("odd")).collect()}
    assert len(rows) == len(texts)
    for row in rows:
        ids = PLAIN.encode_ordinary(texts[row["doc_id"]])
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()


def test_an_empty_table_stays_empty(spark):
    assert documents(spark, ["x"]).limit(0).select(byte_bpe.encoded("text", RANKS)).count() == 0
