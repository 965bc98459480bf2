"""Byte-level BPE by a local rank file with the ``tiktoken`` library, and its inverse on raw bytes.

The library's split pattern can overflow its stack on long runs of white space, so
texts of more than ``PART_CHARS`` characters are cut first, at places that no match
of the pattern reaches over. The ids are those of the uncut text.
"""

from __future__ import annotations

import base64
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from casebook.llm.bpe import BYTE_LEVEL_PATTERN

PART_CHARS = 1 << 16
# Every match that holds white space starts with it, so none reaches from a visible character into white space.
SAFE_PLACE = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")
MATCH = regex.compile(BYTE_LEVEL_PATTERN.replace(r"[^\s", r"[^\p{White_Space}")
                      .replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))


class ByteBpe:
    """Encodes whole texts and decodes ids by the ranks of one file."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self._library = tiktoken.Encoding("split", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._unsplit = tiktoken.Encoding("unsplit", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """The ids that the library gives for ``text`` as ordinary text."""
        if len(text) <= PART_CHARS:
            return self._library.encode_ordinary(text)
        ids, start = [], 0
        while start < len(text):
            cut = SAFE_PLACE.search(text, start + PART_CHARS // 2)
            part = text[start:cut.start() if cut else len(text)]
            if len(part) <= PART_CHARS:
                ids += self._library.encode_ordinary(part)
            else:
                # A single word or gap is longer than a part: take the matches one by one.
                for match in MATCH.finditer(part):
                    ids += self._unsplit.encode_ordinary(match.group())
            start += len(part)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ``ids`` stand for, which need not be valid UTF-8."""
        return self._library.decode_bytes(ids)


@cache
def byte_bpe(path: str) -> ByteBpe:
    """One encoder for each Python worker and rank file."""
    return ByteBpe(path)


def encoded(text: Column | str, ranks: str) -> Column:
    """Token ids of whole texts by the rank file ``ranks``, as little-endian unsigned 32-bit integers.

    Text that looks like a special token is ordinary text. A null or empty text has no ids (an empty value).
    """
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = byte_bpe(ranks)
        return pa.array((np.array(bpe.encode(t.as_py() or ""), "<u4").tobytes() for t in texts), pa.binary())

    return encode(text)


def decoded(ids: Column | str, ranks: str) -> Column:
    """The raw bytes of ids made by ``encoded``; null stands for no ids."""
    @F.arrow_udf("binary")
    def decode(values: pa.Array) -> pa.Array:
        bpe = byte_bpe(ranks)
        return pa.array((bpe.decode(np.frombuffer(v.as_py() or b"", "<u4").tolist()) for v in values), pa.binary())

    return decode(ids)
