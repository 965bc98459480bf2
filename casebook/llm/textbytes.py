"""Whole texts of Arrow batches as flat byte arrays, for work that is vectorised over many documents.

A batch is taken in blocks of bounded text size, so memory stays bounded
whatever the number of rows a batch holds; a single longer text is a block of
its own. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)


def flat_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after another, and each text's start (one more than texts)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[ends[0]:ends[-1]], ends - ends[0]


def text_blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold at most ``block_bytes``, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + block_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def safe_cuts(flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places where every tokenizer used here can be run apart without changing its ids.

    These are the starts and ends of texts and each white-space byte that follows a
    visible character: no token, normalisation or split pattern reaches over
    such a place. Visible here means ASCII or a Latin letter of two bytes; a
    place after any other character is left out, which makes pieces longer
    but no less exact.
    """
    space = (flat == 32) | ((flat >= 9) & (flat <= 13) & (flat != 11) & (flat != 12))
    visible = (flat > 32) & (flat < 127)
    visible[1:] |= (flat[1:] >= 128) & (flat[:-1] == 0xC3)
    cut = np.zeros(len(flat) + 1, bool)
    cut[1:-1] = space[1:] & visible[:-1]
    cut[starts] = True
    return np.flatnonzero(cut)


def pieces(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The strings between successive ``bounds`` of ``flat``, without copying them."""
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1,
                                 [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(flat)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all bits of the input."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def piece_hashes(flat: np.ndarray, bounds: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of the bytes between successive ``bounds``; bytes whose value is 0 at the end don't count."""
    sizes = np.diff(bounds)
    if not len(sizes):
        return np.zeros(0, np.uint64)
    powers = np.full(sizes.max(), MULTIPLIER)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    place = np.arange(bounds[0], bounds[-1]) - np.repeat(bounds[:-1], sizes)
    return mix(np.add.reduceat(values[flat[bounds[0]:bounds[-1]]] * powers[place], bounds[:-1] - bounds[0]))
