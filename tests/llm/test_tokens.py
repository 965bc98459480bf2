"""Token ids of whole texts, token files and packed sequences against the tokenizers library."""

from __future__ import annotations

import os
from functools import cache
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casebook.llm import chunk_reuse, packing, token_files
from casebook.llm.bpe import piece_encoder
from casebook.llm.textbytes import flat_texts
from tests.conftest import dataset
from tests.llm.rows import documents, tokenizer_file

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Made-up texts with what tokenizers treat apart: contractions, white space runs, accents, special tokens.
ODD_TEXTS = [None, "", " ", "a", "  a  b\n\n c\t", "It's we'll CAN'T 12 345's", "é b Ünï 　 ΣΑΣ  x",
             "日本 語 テキスト", "x <|endoftext|> <|startoftext|>y", "ab" * 5000, "The same words. " * 400,
             "The same words. " * 400, "é ½ ³ \x00 \x0b z"]


@cache
def library_tokenizer(name):
    return Tokenizer.from_file(tokenizer_file(name))


def by_library(name, texts):
    library = library_tokenizer(name)
    return [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)], library


def split(ids, starts):
    return [own.tolist() for own in np.split(ids, starts[1:-1])]


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_the_librarys(name):
    texts = pq.read_table(os.path.join(dataset("sf0.001"), "documents.parquet"))["text"].to_pylist() + ODD_TEXTS
    expected, _ = by_library(name, texts)
    encoder, flat = piece_encoder(tokenizer_file(name)), flat_texts(pa.array(texts))
    assert split(*encoder.encode(*flat)) == expected
    assert split(*chunk_reuse.encode_shared(encoder, *flat)) == expected


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("abcABC  \n\t'’s.!<|>é²ßÀΣ́ 日1٣")), min_size=1, max_size=5))
def test_ids_of_random_texts_equal_the_librarys(name, texts):
    expected, _ = by_library(name, texts)
    assert split(*piece_encoder(tokenizer_file(name)).encode(*flat_texts(pa.array(texts)))) == expected


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("abcABC  \n\t'’s.!<|>é²ßÀΣ́ 日1٣"), max_size=60), min_size=1, max_size=5))
def test_cuts_inside_tokens_are_mended(name, texts):
    # With so short chunks most tokens are cut, and texts hold the same chunks again and again.
    texts = [*texts, *("".join(texts[i:]) * 3 for i in range(len(texts)))]
    expected, _ = by_library(name, texts)
    with mock.patch.multiple(chunk_reuse, WINDOW_BYTES=2, MEAN_CHUNK_BYTES=3):
        assert split(*chunk_reuse.encode_shared(piece_encoder(tokenizer_file(name)), *flat_texts(pa.array(texts)))) == expected


def test_joins_grow_until_both_sides_agree():
    encoder, (flat, starts) = piece_encoder(tokenizer_file(FILES[1])), flat_texts(pa.array(["one two three four " * 300]))
    expected = encoder.encode(flat, starts)[0].tolist()
    encode_chunks = chunk_reuse.encode_chunks

    def with_errors(*args):
        # Wrong ids for the pieces next to those that were cut, as if a cut had changed them too.
        pieces = encode_chunks(*args)
        near = np.isin(pieces.bounds[:-1], args[2])
        near = np.flatnonzero(np.roll(near, -2) | np.roll(near, 1))
        ids, first = pieces.ids.copy(), pieces.first.copy()
        first[near] = len(ids) + np.arange(len(near))
        return pieces._replace(ids=np.append(ids, np.zeros(len(near) + 8, ids.dtype)), first=first)

    with mock.patch.object(chunk_reuse, "encode_chunks", with_errors):
        assert chunk_reuse.encode_shared(encoder, flat, starts)[0].tolist() == expected


@pytest.mark.parametrize("ids", [[], [7], [0] * 3000, [0, 2**32 - 1] * 900, list(range(5000)), [3] * 1500 + [10**9]])
def test_packed_ids_unpack_to_themselves(ids):
    ids = np.array(ids, "<u4")
    assert (token_files.unpack_ids(*token_files.pack_ids(ids), len(ids)) == ids).all()


def test_token_files_hold_documents_in_order(spark):
    texts = ODD_TEXTS * 3
    expected, _ = by_library(FILES[0], texts)
    docs = documents(spark, texts).repartition(5)
    files = token_files.write_token_files(docs, tokenizer_file(FILES[0]), end_id=1)
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r["doc_id"])
    start = 0
    assert [r["doc_id"] for r in rows] == list(range(len(texts)))
    for row, ids in zip(rows, expected, strict=True):
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, [*ids, 1])
        start += len(ids) + 1


def test_round_trip_through_ids(spark):
    expected, library = by_library(FILES[0], ODD_TEXTS)
    rows = chunk_reuse.encode_documents(documents(spark, ODD_TEXTS), tokenizer_file(FILES[0]), decode=True).collect()
    for row in rows:
        assert row["ids"] == expected[row["doc_id"]]
        assert row["decoded"] == library.decode(row["ids"], skip_special_tokens=False)


def test_packed_pieces_rebuild_every_document(spark):
    texts = [t for i in range(60) for t in ODD_TEXTS[:9] + ["word " * (37 * i)]]
    expected, _ = by_library(FILES[1], texts)
    pieces = packing.token_pieces(documents(spark, texts).repartition(3), tokenizer_file(FILES[1]), end_id=0,
                                  sequence_tokens=128)
    rows = packing.pack(pieces, 128).collect()
    found = {}
    for r in sorted(rows, key=lambda r: r["start"]):
        found.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert found == {i: [*ids, 0] for i, ids in enumerate(expected)}
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 128
    # Pieces of over half a sequence need one each; worst-fit packing stays well below 5 / 4 of the least.
    least = max(sum(ends.values()) / 128, sum(r["length"] > 64 for r in rows))
    assert len(ends) <= 1.1 * least + 1


def test_patterns_place_every_piece_once():
    histogram = {5: 7, 3: 10, 2: 4, 1: 1}
    patterns = packing.shortest_pack_first(histogram, 8)
    placed = {}
    for pattern, packs in patterns:
        assert sum(pattern) <= 8
        for length in pattern:
            placed[length] = placed.get(length, 0) + packs
    assert placed == histogram


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, ["x"]).limit(0)
    path = tokenizer_file(FILES[0])
    assert packing.pack(packing.token_pieces(docs, path, 0)).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(docs, path, 1)).count() == 0
    assert chunk_reuse.encode_documents(docs, path, decode=True).count() == 0
