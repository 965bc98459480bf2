"""Exact search for the largest integer inner products.

Queries and candidates are cut into blocks. Each pair of blocks is multiplied
in parts that fit a processor's cache. After the first part only scores above a
query's worst kept match are looked at, so nearly all the time goes into the
products. The lists of best matches are merged as a tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.llm.vectors import BLOCK_ROWS, QUERY_ROWS, best_lists, in_blocks, largest, merged, unpack, usable

LONG = np.iinfo(np.int64)
PART_QUERIES = 512
PART_ROWS = 512


def products(queries: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact; those beyond 64 bits become the nearest 64-bit number."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(shard).max(initial=0)) * queries.shape[1]
    if most < 2**53:
        return (queries @ shard.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(queries) @ whole(shard).T, LONG.min + 1, LONG.max).astype(np.int64)


def exact_floats(queries: np.ndarray, shard: np.ndarray) -> type | None:
    """The smallest float type in which all inner products of these whole numbers, and their partial sums, are exact."""
    most = np.sqrt((queries**2).sum(axis=1).max(initial=0)) * np.sqrt((shard**2).sum(axis=1).max(initial=0))
    return next((kind for kind, limit in ((np.float32, 2**24), (np.float64, 2**53)) if most * 1.001 < limit), None)


def best_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, shard: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` largest products with rows of other ids: query's row (ascending), shard's row, score.

    Of equal scores the first rows of the shard are kept.
    """
    kind = exact_floats(queries, shard)
    if kind is None:
        scores = products(queries, shard)
        # Places among the distinct scores keep 64-bit scores apart, which floats may not.
        order = np.unique(scores, return_inverse=True)[1].reshape(scores.shape).astype(np.float64)
        order[query_ids[:, None] == ids] = -np.inf
        rows, columns = largest(order, k)
        return rows, columns, scores[rows, columns]
    queries, shard = queries.astype(kind), shard.astype(kind)
    found = []
    for top in range(0, len(queries), PART_QUERIES):
        own, part = query_ids[top:top + PART_QUERIES], queries[top:top + PART_QUERIES]
        rows = columns = np.zeros(0, np.int64)
        best, least = np.zeros(0, kind), np.full((len(own), 1), -np.inf, kind)
        for first in range(0, len(shard), PART_ROWS):
            scores = part @ shard[first:first + PART_ROWS].T
            above = scores > least
            if np.count_nonzero(above) > scores.size // 16:
                scores[own[:, None] == ids[first:first + PART_ROWS]] = -np.inf
                row, column = largest(np.where(above, scores, -np.inf), k)
            else:
                row, column = np.divmod(np.flatnonzero(above), scores.shape[1])
                other = own[row] != ids[first + column]
                row, column = row[other], column[other]
            if not len(row):
                continue
            rows, columns = np.append(rows, row), np.append(columns, first + column)
            best = np.append(best, scores[row, column])
            order = np.lexsort([columns, -best, rows])
            rows, columns, best = rows[order], columns[order], best[order]
            place = np.arange(len(rows)) - np.searchsorted(rows, rows)
            least[rows[place == k - 1], 0] = best[place == k - 1]
            rows, columns, best = rows[place < k], columns[place < k], best[place < k]
        found.append((rows + top, columns, best.astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def largest_products(vectors: DataFrame, is_query: Column, k: int, scale: int = 256,
                     id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` largest inner products of vectors whose components are ``floor(scale * x)``.

    Rows for which ``is_query``, a condition on ``id``, holds are compared with every row but their
    own. Returns ``query_id``, ``rank``, ``vec_id``, ``score``; equal scores
    go by id. Vectors that are null or hold null or non-finite components,
    and ids that are null, take no part. An id that repeats counts once.
    """
    found = usable(vectors, id_column, vector)
    queries = found.filter(is_query)
    shards = max(1, -(-found.count() // BLOCK_ROWS))
    left = in_blocks(queries, max(1, -(-queries.count() // QUERY_ROWS))).select(
        F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<bigint>")).alias("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                tile = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                query_ids, query = unpack(tile["query_ids"], tile["queries"])
                ids, shard = unpack(tile["ids"], tile["matrix"])
                rows, columns, scores = best_products(
                    query_ids, np.floor(query.astype(np.float64) * scale), ids, np.floor(shard.astype(np.float64) * scale), k)
                yield best_lists(query_ids, tile["block"], rows, ids[columns], scores)

    tiles = left.join(in_blocks(found, shards), "block")
    lists = tiles.mapInArrow(search, "query_id long, tile long, best array<struct<less:long,vec_id:long>>")
    return merged(lists, shards, k)
