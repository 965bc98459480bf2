"""Vector tables as blocks of matrices, and lists of best matches merged as a tree."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One block's matrix of 4096 vectors of 1000 dimensions takes 16 MB.
BLOCK_ROWS = 4096
QUERY_ROWS = 1024
MERGED_LISTS = 16


def usable(vectors: DataFrame, id_column: str, vector: str) -> DataFrame:
    """Rows that can be compared, as ``id`` and ``v``: those with an id and a vector of finite components.

    Of vectors of different lengths, only those of the most frequent length are kept.
    """
    def broken(x: Column) -> Column:
        return F.coalesce(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(True))

    found = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("v"))
             .filter("id IS NOT NULL AND size(v) > 0").filter(~F.exists("v", broken)))
    length = found.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return found.filter(F.size("v") == length["length"]) if length else found


def in_blocks(vectors: DataFrame, blocks: Column | int, *keys: str) -> DataFrame:
    """The vectors with equal ``keys`` dealt into ``blocks`` blocks, a row each.

    Columns: the keys, ``block``, ``ids`` (64-bit, ascending) and ``matrix`` (32-bit, a vector after another).
    An id that occurs more than once counts once, with its smallest vector.
    """
    names = [*keys, "block"]

    def stack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table["id"].to_numpy()
        matrix = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        order = np.lexsort([*matrix.T[::-1], ids]) if len(np.unique(ids)) < len(ids) else np.argsort(ids)
        ids, matrix = ids[order], matrix[order]
        first = np.append(True, ids[1:] != ids[:-1])
        return pa.table({**{n: table[n][:1] for n in names}, "ids": [ids[first].tobytes()],
                         "matrix": [matrix[first].astype("<f4").tobytes()]})

    number = F.pmod(F.xxhash64("id"), F.lit(blocks) if isinstance(blocks, int) else blocks)
    return (vectors.withColumn("block", number).groupBy(*names)
            .applyInArrow(stack, ", ".join(f"{n} long" for n in names) + ", ids binary, matrix binary"))


def unpack(ids: bytes, matrix: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a block and its matrix, a row for each id."""
    ids = np.frombuffer(ids, "<i8")
    return ids, np.frombuffer(matrix, "<f4").reshape(len(ids), -1)


def largest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` largest finite scores; of equal scores the first columns."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k][:, None]
        above, equal = scores > least, scores == least
        keep = above | (equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True)))
    else:
        keep = np.ones(scores.shape, bool)
    return np.nonzero(keep & np.isfinite(scores))


def best_lists(query_ids: np.ndarray, tile: int, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    """One list for each query: its matches in a tile as (negated score, id). ``rows`` ascend."""
    counts = np.bincount(rows, minlength=len(query_ids))
    lists = pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(counts)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(-scores), pa.array(ids)], names=["less", "vec_id"]))
    return pa.RecordBatch.from_arrays([pa.array(query_ids), pa.array(np.full(len(query_ids), tile)), lists],
                                      names=["query_id", "tile", "best"])


def merged(lists: DataFrame, tiles: int, k: int) -> DataFrame:
    """Each query's ``k`` best over all tiles: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Lists are merged a few at a time, level by level, so that no task gathers a query's lists from all tiles.
    """
    while True:
        tiles = -(-tiles // MERGED_LISTS)
        lists = lists.groupBy("query_id", F.floor(F.col("tile") / MERGED_LISTS).alias("tile")).agg(
            F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best"))
        if tiles <= 1:
            break
    return lists.select("query_id", F.posexplode("best").alias("place", "match")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "match.vec_id", (-F.col("match.less")).alias("score"))
