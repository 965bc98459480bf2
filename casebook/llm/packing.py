"""Pack tokenised documents into training sequences of fixed length with little padding.

Documents are cut into pieces of at most one sequence. Packing sees only how
many pieces there are of each length: shortest-pack-first places lengths from
the longest to the shortest, always into the emptiest packs that still have
room, and handles all equal packs at once as one pattern with a count. The
patterns are joined back to the pieces by each piece's rank among those of its
length, so neither the driver nor any task sees more than its share of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.llm.bpe import piece_encoder
from casebook.llm.scratch import saved
from casebook.llm.textbytes import flat_texts, text_blocks


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, sequence_tokens: int = 1024,
                 id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise whole texts, append ``end_id`` to each and cut them into pieces of at most ``sequence_tokens``.

    Returns a row for each piece: the document's id, ``start`` (its ids before
    the piece), ``length``, ``ids`` (unsigned 32-bit little-endian),
    ``doc_tokens``, and the piece's place (``part``, ``part_rank``) among
    those of its length. A null or empty text is one piece with the end id;
    repeated rows are packed as often as they occur.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = piece_encoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(sequence_tokens + 1, np.int64)
        for rows in text_blocks(batches, text):
            ids, starts = encoder.encode(*flat_texts(rows.column(text)))
            ids = np.insert(ids.astype("<u4"), starts[1:], end_id)
            starts = starts + np.arange(len(starts))
            totals = np.diff(starts)
            counts = -(-totals // sequence_tokens)
            doc = np.repeat(np.arange(len(totals)), counts)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)) * sequence_tokens
            length = np.minimum(totals[doc] - start, sequence_tokens)
            order = np.argsort(length, kind="stable")
            of_length = np.bincount(length, minlength=len(seen))
            rank = np.empty(len(doc), np.int64)
            rank[order] = np.arange(len(doc)) - np.repeat(np.cumsum(of_length) - of_length, of_length)
            rank += seen[length]
            seen += of_length
            ends = np.append(0, np.cumsum(length)) * 4
            binary = pa.Array.from_buffers(
                pa.large_binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [rows.column(id_column).take(pa.array(doc)), pa.array(start), pa.array(length), binary,
                 pa.array(totals[doc]), pa.array(np.full(len(doc), part)), pa.array(rank)],
                names=[id_column, "start", "length", "ids", "doc_tokens", "part", "part_rank"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text).mapInArrow(
        cut, f"`{id_column}` {kind}, start long, length long, ids binary, doc_tokens long, part long, part_rank long")


def shortest_pack_first(histogram: dict[int, int], sequence_tokens: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns (the lengths in a pack, in order) and how many packs follow each.

    ``histogram`` counts the pieces of each length, so the work here is
    bounded by the sequence length and not by the number of pieces.
    """
    by_room: list[Counter] = [Counter() for _ in range(sequence_tokens + 1)]
    for length in sorted(histogram, reverse=True):
        left, room = histogram[length], sequence_tokens
        while left:
            room = next((r for r in range(room, length - 1, -1) if by_room[r]), None)
            if room is None:
                by_room[sequence_tokens - length][(length,)] += left
                break
            pattern, packs = by_room[room].popitem()
            used = min(packs, left)
            if packs > used:
                by_room[room][pattern] = packs - used
            by_room[room - length][(*pattern, length)] += used
            left -= used
    return [item for patterns in by_room for item in patterns.items()]


def pack(pieces: DataFrame, sequence_tokens: int = 1024) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` in that sequence.

    ``pieces`` are rows of ``token_pieces``, with or without their ids. Each
    sequence is filled from offset 0 without gaps. No pieces, no sequences.
    """
    pieces = saved(pieces, "pieces")
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("pieces"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    # For each length, the ranks that each slot of each pattern takes, as (length, first rank).
    slots, taken, sequence = [], Counter(), 0
    for pattern, packs in shortest_pack_first(histogram, sequence_tokens):
        offset = 0
        for length in pattern:
            slots.append((length, taken[length], sequence, offset))
            taken[length] += packs
            offset += length
        sequence += packs
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    keys = (table[:, 0] << 48) + table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            length, rank = rows.column("length").to_numpy(), rows.column("rank").to_numpy()
            slot = np.searchsorted(keys, (length << 48) + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:-1], pa.array(table[slot, 2] + rank - table[slot, 1]), pa.array(table[slot, 3])],
                names=[*rows.schema.names[:-1], "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("part", "length", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("first"))
    ranked = (pieces.join(firsts, ["part", "length"])
              .select(*(c for c in pieces.columns if c not in ("part", "part_rank")),
                      (F.col("first") + F.col("part_rank")).alias("rank")))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema.fields[:-1])
    return ranked.mapInArrow(place, f"{kept}, sequence_id long, offset long")
