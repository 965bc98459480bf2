"""Token ids of a corpus as compact binary files in document order.

A file holds the ids of a run of documents in patched frame-of-reference
blocks of 1024 ids: each block stores its smallest id, and every id's distance
from it in as many bits as the distances at a chosen percentile need. The
few larger distances are kept whole in exception lists. An index of block
starts lets a reader unpack any block alone.

File layout, all numbers little-endian:

- header: magic ``PFOR``, then four unsigned 64-bit numbers: documents, ids,
  blocks, exceptions;
- documents: id (signed 64-bit) each, then 1 byte each that is 1 for a null id,
  then the number of ids (64-bit) each;
- index: for each block its first byte in the packed ids (64-bit), its first
  exception (64-bit), its smallest id (32-bit) and its width in bits (8-bit);
- exceptions: place in the block (16-bit) each, then the distance (32-bit) each;
- packed ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.llm.bpe import piece_encoder
from casebook.llm.scratch import saved, scratch_path
from casebook.llm.textbytes import flat_texts, text_blocks

MAGIC = b"PFOR"
BLOCK_IDS = 1024
FILE_IDS = 8 << 20
PERCENTILE = 95
INDEX = (("first_byte", "<u8"), ("first_exception", "<u8"), ("smallest", "<u4"), ("width", "u1"))


def pack_ids(ids: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """The index, the exceptions' places and distances, and the packed bytes of ``ids``."""
    blocks = -(-len(ids) // BLOCK_IDS)
    values = np.full(blocks * BLOCK_IDS, ids[-1] if len(ids) else 0, "<u4")
    values[:len(ids)] = ids
    values = values.reshape(blocks, BLOCK_IDS)
    smallest = values.min(axis=1) if blocks else np.zeros(0, "<u4")
    values = values - smallest[:, None]
    at = BLOCK_IDS * PERCENTILE // 100 - 1
    common = np.partition(values, at, axis=1)[:, at] if blocks else smallest
    width = np.maximum(np.ceil(np.log2(common.astype(np.float64) + 1)), 1).astype(np.uint8)
    block, place = np.nonzero(values >> np.minimum(width, 31)[:, None].astype(np.uint32) * (width < 32)[:, None])
    larger = values[block, place]
    sizes = width.astype(np.int64) * (BLOCK_IDS // 8)
    first_byte = np.cumsum(sizes) - sizes
    packed = np.zeros(sizes.sum(), np.uint8)
    for bits in np.unique(width):
        rows = np.flatnonzero(width == bits)
        signs = np.unpackbits(values[rows].view(np.uint8).reshape(-1, 4), axis=1, count=int(bits), bitorder="little")
        size = int(bits) * BLOCK_IDS // 8
        packed[first_byte[rows][:, None] + np.arange(size)] = np.packbits(
            signs.reshape(len(rows), -1), axis=1, bitorder="little")
    exceptions = np.bincount(block, minlength=blocks)
    index = {"first_byte": first_byte, "first_exception": np.cumsum(exceptions) - exceptions,
             "smallest": smallest, "width": width}
    return index, place.astype("<u2"), larger.astype("<u4"), packed


def unpack_ids(index: dict[str, np.ndarray], places: np.ndarray, larger: np.ndarray, packed: np.ndarray,
               count: int) -> np.ndarray:
    """The ``count`` ids that ``pack_ids`` packed."""
    blocks = len(index["width"])
    values = np.zeros((blocks, BLOCK_IDS), "<u4")
    for bits in np.unique(index["width"]):
        rows = np.flatnonzero(index["width"] == bits)
        size = int(bits) * BLOCK_IDS // 8
        taken = packed[index["first_byte"][rows].astype(np.int64)[:, None] + np.arange(size)]
        signs = np.zeros((len(rows) * BLOCK_IDS, 32), np.uint8)
        signs[:, :bits] = np.unpackbits(taken, axis=1, bitorder="little").reshape(-1, bits)
        values[rows] = np.packbits(signs, axis=1, bitorder="little").view("<u4").reshape(-1, BLOCK_IDS)
    ends = np.append(index["first_exception"], len(places)).astype(np.int64)
    values[np.repeat(np.arange(blocks), np.diff(ends)), places] = larger
    return (values + index["smallest"][:, None]).reshape(-1)[:count]


def to_bytes(doc_ids: pa.Array, counts: np.ndarray, ids: list[np.ndarray]) -> bytes:
    """One file's content: the documents, and their ids in runs of whole blocks but for the last."""
    runs = [pack_ids(run) for run in ids]
    byte = exception = 0
    for index, places, _, packed in runs:
        index["first_byte"] = index["first_byte"] + byte
        index["first_exception"] = index["first_exception"] + exception
        byte, exception = byte + len(packed), exception + len(places)
    header = [len(doc_ids), counts.sum(), sum(len(run[0]["width"]) for run in runs), exception]
    parts = [np.array(header, "<u8"), pc.fill_null(doc_ids, 0).to_numpy(zero_copy_only=False).astype("<i8"),
             doc_ids.is_null().to_numpy(zero_copy_only=False).astype("u1"), counts.astype("<u8")]
    parts += [run[0][name].astype(kind) for name, kind in INDEX for run in runs]
    parts += [run[i] for i in (1, 2, 3) for run in runs]
    return MAGIC + b"".join(p.tobytes() for p in parts)


def from_bytes(data: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """A file's document ids, their numbers of token ids, and all token ids."""
    if data[:4] != MAGIC:
        raise ValueError("not a token file")
    at = 4

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, int(count), at)
        at += found.nbytes
        return found

    docs, total, blocks, exceptions = take("<u8", 4)
    doc_ids, missing, counts = take("<i8", docs), take("u1", docs), take("<u8", docs)
    index = {name: take(kind, blocks) for name, kind in INDEX}
    places, larger = take("<u2", exceptions), take("<u4", exceptions)
    ids = unpack_ids(index, places, larger, np.frombuffer(data, np.uint8, offset=at), int(total))
    return pa.array(doc_ids, mask=missing.astype(bool)), counts.astype(np.int64), ids


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder given as a path or an address, and the path in it."""
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None,
                      id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise whole texts, append ``end_id`` to each, and write the ids in ascending order of ``id_column``.

    Returns the written files in order, one row each: ``path``, ``docs``,
    ``tokens`` and ``start`` (ids in all files before it). Files lie in
    ``folder`` (a new one in the cluster's shared folder by default). A task
    that runs again writes new names, and only the files of the tasks that
    counted are listed. Null texts are empty, null ids come first, rows that
    repeat are written as often as they occur. An empty table gives no files.
    """
    folder = folder or scratch_path(docs, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = piece_encoder(tokenizer), TaskContext.get().partitionId()
        store, base = file_system(folder)
        store.create_dir(base, recursive=True)
        doc_ids, counts, runs, open_run, number = [], [], [], np.zeros(0, "<u4"), 0

        def close() -> pa.RecordBatch:
            name = f"{folder}/part-{part:06d}-{number:04d}-{uuid.uuid4().hex}.tok"
            ids = pa.concat_arrays(doc_ids).cast(pa.int64())
            sizes = np.concatenate(counts)
            with store.open_output_stream(file_system(name)[1]) as out:
                out.write(to_bytes(ids, sizes, [*runs, open_run]))
            return pa.RecordBatch.from_pylist([{
                "path": name, "part": part, "number": number, "docs": len(ids), "tokens": int(sizes.sum())}])

        for rows in text_blocks(batches, text):
            ids, starts = encoder.encode(*flat_texts(rows.column(text)))
            doc_ids.append(rows.column(id_column))
            counts.append(np.diff(starts) + 1)
            open_run = np.concatenate([open_run, np.insert(ids.astype("<u4"), starts[1:], end_id)])
            whole = len(open_run) // BLOCK_IDS * BLOCK_IDS
            runs.append(open_run[:whole])
            open_run = open_run[whole:]
            if sum(map(len, runs)) >= FILE_IDS:
                yield close()
                doc_ids, counts, runs, open_run, number = [], [], [], open_run[:0], number + 1
        if doc_ids:
            yield close()

    files = (docs.select(id_column, text).repartitionByRange(F.col(id_column).asc_nulls_first())
             .sortWithinPartitions(F.col(id_column).asc_nulls_first(), text)
             .mapInArrow(write, "path string, part long, number long, docs long, tokens long"))
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return saved(files, "token-file-list").select(
        "path", "docs", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Each document of the listed files: its id, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` are unsigned 32-bit little-endian numbers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                store, path = file_system(file["path"])
                with store.open_input_stream(path) as source:
                    doc_ids, counts, ids = from_bytes(source.read())
                ends = np.append(0, np.cumsum(counts))
                for first in range(0, len(doc_ids), 1000):
                    part = ends[first:first + 1001]
                    own = np.ascontiguousarray(ids[part[0]:part[-1]])
                    binary = pa.Array.from_buffers(pa.large_binary(), len(part) - 1, [
                        None, pa.py_buffer((part - part[0]) * 4), pa.py_buffer(own)]).cast(pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids[first:first + 1000], pa.array(file["start"] + part[:-1]),
                         pa.array(np.diff(part)), binary], names=[id_column, "start", "n_tokens", "ids"])

    # A task for each file: Spark would read so few rows in one task.
    return (files.select("path", "start").repartition(max(1, files.count()))
            .mapInArrow(read, f"`{id_column}` long, start long, n_tokens long, ids binary"))
