"""Encode and decode whole texts with a BPE tokenizer, encoding text that documents share only once.

A rolling hash of the bytes chooses where to cut, so equal passages are cut
alike wherever they stand in a document. Each distinct chunk of a block of
documents is encoded once, and all its copies take over its ids. Since a cut may
fall inside a token, the text around each is then encoded again: a few pieces
(words, mostly) on both sides, whose outermost ones must get the ids that they
have in their chunks. As long as they differ, twice as many pieces are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casebook.llm.bpe import PieceEncoder, gather, piece_encoder
from casebook.llm.textbytes import BYTE_VALUES, flat_texts, mix, piece_hashes, safe_cuts, text_blocks

WINDOW_BYTES = 16
MEAN_CHUNK_BYTES = 256
# Pieces on each side of a cut that are encoded again at first: the one that was cut, and one to compare.
JOINED_PIECES = 2


def rolling_cuts(flat: np.ndarray) -> np.ndarray:
    """Starts of characters at which the hash of the ``WINDOW_BYTES`` before is a multiple of ``MEAN_CHUNK_BYTES``."""
    if len(flat) <= WINDOW_BYTES:
        return np.zeros(0, np.int64)
    values = BYTE_VALUES[flat]
    rolling = values[WINDOW_BYTES - 1:-1].copy()
    for back in range(1, WINDOW_BYTES):
        turned = values[WINDOW_BYTES - 1 - back:len(flat) - 1 - back]
        rolling ^= (turned << np.uint64(back)) | (turned >> np.uint64(64 - back))
    chosen = (mix(rolling) % np.uint64(MEAN_CHUNK_BYTES) == 0) & (flat[WINDOW_BYTES:] & 0xC0 != 0x80)
    return np.flatnonzero(chosen) + WINDOW_BYTES


def distinct(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ones of some stretches of ``flat`` one after another, their bounds, and the number of each stretch."""
    own = gather(flat, starts, sizes)
    bounds = np.append(0, np.cumsum(sizes))
    _, first, number = np.unique(piece_hashes(own, bounds), return_index=True, return_inverse=True)
    return gather(own, bounds[first], sizes[first]), np.append(0, np.cumsum(sizes[first])), number


class EncodedPieces(NamedTuple):
    """Pieces of text in order: where each starts (and the last ends), where its ids start among ``ids``, and how many."""

    bounds: np.ndarray
    ids: np.ndarray
    first: np.ndarray
    counts: np.ndarray


def encode_chunks(encoder: PieceEncoder, flat: np.ndarray, bounds: np.ndarray) -> EncodedPieces:
    """The pieces of all chunks between ``bounds``, each distinct chunk encoded once and on its own."""
    once, starts, number = distinct(flat, bounds[:-1], np.diff(bounds))
    cuts = safe_cuts(once, starts)
    ids, counts = encoder.encode_pieces(once, cuts)
    first = np.searchsorted(cuts, starts)
    own = gather(np.arange(len(counts)), first[number], np.diff(first)[number])
    return EncodedPieces(np.append(0, np.cumsum(np.diff(cuts)[own])), ids, (np.cumsum(counts) - counts)[own], counts[own])


def differ(a: np.ndarray, a_first: np.ndarray, b: np.ndarray, b_first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which of the runs of ``a`` and ``b`` that start at given places, ``counts`` long, are not equal."""
    unequal = gather(a, a_first, counts) != gather(np.append(b, np.zeros(counts.max(), b.dtype)), b_first, counts)
    return np.bincount(np.repeat(np.arange(len(counts)), counts), unequal, len(counts)) > 0


def encode_shared(encoder: PieceEncoder, flat: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after another, and where each text's ids start (one more than texts)."""
    cuts = np.setdiff1d(rolling_cuts(flat), starts)
    if not len(cuts):
        return encoder.encode(flat, starts)
    pieces = encode_chunks(encoder, flat, np.union1d(cuts, starts))
    text = np.searchsorted(starts, cuts, side="right")
    low, cut, high = (np.searchsorted(pieces.bounds, places) for places in (starts[text - 1], cuts, starts[text]))
    reach = np.full(len(cuts), JOINED_PIECES)
    while True:
        left, right = np.maximum(cut - reach, low), np.minimum(cut + reach, high)
        # Joins that overlap are one.
        order = np.argsort(left, kind="stable")
        until = np.maximum.accumulate(right[order])
        opens = np.append(True, left[order][1:] >= until[:-1])
        join = np.empty_like(order)
        join[order] = np.cumsum(opens) - 1
        begin, end = left[order][opens], until[np.append(np.flatnonzero(opens)[1:], len(order)) - 1]
        once, bounds, number = distinct(flat, pieces.bounds[begin], pieces.bounds[end] - pieces.bounds[begin])
        ids, id_starts = encoder.encode(once, bounds)
        first, after = id_starts[number], id_starts[number + 1]
        last = end - 1
        wrong = differ(pieces.ids, pieces.first[begin], ids, first, pieces.counts[begin]) & ~np.isin(begin, low)
        wrong |= (differ(pieces.ids, pieces.first[last], ids, np.maximum(after - pieces.counts[last], 0),
                         pieces.counts[last]) & ~np.isin(end, high))
        if not wrong.any():
            break
        reach[wrong[join]] *= 2
    # Joins take the place of the pieces that they cover.
    covered = np.cumsum(np.bincount(begin, minlength=len(pieces.counts) + 1)
                        - np.bincount(end, minlength=len(pieces.counts) + 1))[:-1] > 0
    kept = np.flatnonzero(~covered)
    place = np.append(kept, begin)
    order = np.argsort(place)
    counts = np.append(pieces.counts[kept], after - first)[order]
    found = gather(np.append(pieces.ids, ids), np.append(pieces.first[kept], len(pieces.ids) + first)[order], counts)
    texts = np.searchsorted(place[order], np.searchsorted(pieces.bounds, starts))
    return found, np.append(0, np.cumsum(counts))[texts]


def encode_documents(docs: DataFrame, tokenizer: str, decode: bool = False,
                     id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's id and its token ids (``ids``), as the ``tokenizers`` library gives them for the whole text.

    No special tokens are added, and nothing is cut off or padded. With
    ``decode``, ``decoded`` holds the library's text of those ids, special
    tokens included. A null or empty text has no ids and decodes to an empty
    text; repeated rows are kept.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        for rows in text_blocks(batches, text):
            ids, starts = encode_shared(encoder, *flat_texts(rows.column(text)))
            columns = [rows.column(id_column), pa.ListArray.from_arrays(
                pa.array(starts, pa.int32()), pa.array(ids.astype(np.int32)))]
            if decode:
                each = [own.tolist() for own in np.split(ids, starts[1:-1])]
                columns.append(pa.array(encoder.library.decode_batch(each, skip_special_tokens=False), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=[id_column, "ids", "decoded"][:len(columns)])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text).mapInArrow(
        encode, f"`{id_column}` {kind}, ids array<int>" + ", decoded string" * decode)
