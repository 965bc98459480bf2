"""What the queries on dataset folders return, against the tokenizer library and plain checksums."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from casebook.llm import queries
from tests.conftest import dataset
from tests.llm.rows import tokenizer_file


@pytest.fixture(scope="module")
def texts(spark):
    rows = spark.read.parquet(f"{dataset('sf0.001')}/documents.parquet").select("doc_id", "text").collect()
    return {r["doc_id"]: r["text"] or "" for r in sorted(rows, key=lambda r: r["doc_id"])}


def library_ids(texts, name):
    """Each text's ids, with the strings of special tokens as the file has them."""
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return tokenizer, {i: e.ids for i, e in zip(texts, encoded, strict=True)}


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_give_places_and_checksums(spark, texts):
    expected, start = {}, 0
    for i, ids in library_ids(texts, "word_bpe_49k.json")[1].items():
        expected[i] = (start, len(ids) + 1, checksum([*ids, 1]))
        start += len(ids) + 1
    found = queries.token_file_contents(spark, dataset("sf0.001")).collect()
    assert {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in found} == expected


def test_round_trip_digests(spark, texts):
    tokenizer, encoded = library_ids(texts, "word_bpe_49k.json")
    expected = {i: (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                    hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest())
                for i, ids in encoded.items()}
    found = queries.bpe_round_trip(spark, dataset("sf0.001")).collect()
    assert {r["doc_id"]: (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) for r in found} == expected


def test_packed_pieces_cover_every_document_and_fill_sequences(spark, texts):
    encoded = {i: [*ids, 0] for i, ids in library_ids(texts, "byte_bpe_50k.json")[1].items()}
    pieces = sorted(queries.packed_sequences(spark, dataset("sf0.001")).collect(), key=lambda r: (r["doc_id"], r["start"]))
    reached, sequences = dict.fromkeys(encoded, 0), {}
    for r in pieces:
        ids = encoded[r["doc_id"]]
        assert r["start"] == reached[r["doc_id"]] and r["doc_tokens"] == len(ids)
        reached[r["doc_id"]] += r["length"]
        assert r["ids_crc32"] == checksum(ids[r["start"]:reached[r["doc_id"]]])
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert reached == {i: len(ids) for i, ids in encoded.items()}
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_languages_are_predicted_for_every_document(spark, texts):
    found = queries.predicted_languages(spark, dataset("sf0.001")).collect()
    assert {r["doc_id"]: r["held_out"] for r in found} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in texts}
    assert all(0 <= r["score"] <= 1 for r in found)
    assert all((r["lang_pred"] == "und") == (not any(c.isalpha() for c in texts[r["doc_id"]])) for r in found)
