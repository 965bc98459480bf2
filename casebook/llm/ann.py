"""Approximate nearest neighbours by inner product, with an adaptive scan of dimensions in each probed list.

Vectors get one more component that makes them equally long, so that the
largest inner product is the smallest distance; a random rotation then spreads
the distance evenly over the dimensions. Vectors much longer than most would
leave nothing of the others but that component, so each range of lengths has
an index of its own. Vectors are grouped into lists around centres, and each
list is kept by columns. A query scans the lists nearest to
it one block of columns at a time: from the distance so far, a hypothesis test
tells whether a candidate can still be among the best, and candidates that
fail are abandoned before their other dimensions are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.llm.samples import sampled
from casebook.llm.scratch import saved
from casebook.llm.vectors import BLOCK_ROWS, QUERY_ROWS, best_lists, in_blocks, largest, merged, unpack, usable

LIST_ROWS = 1024
MAX_LISTS = 1024
COLUMNS_AT_ONCE = 16
# The test abandons a candidate whose distance would be this many deviations off.
CONFIDENCE = 2.1


@dataclass
class Index:
    """What tasks need to know to place queries and the vectors of one range of lengths.

    Its lists are numbered from ``first``; no vector is longer than ``length``.
    """

    first: int
    length: float
    rotation: np.ndarray
    centres: np.ndarray
    probed: int
    sample: np.ndarray
    sample_lists: np.ndarray

    def turned(self, vectors: np.ndarray, is_query: bool = False) -> np.ndarray:
        """Rotated vectors with the component that gives candidates equal length.

        Queries have 0 there and are themselves brought to this length, which leaves their nearest as they are.
        """
        squares = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
        last = np.zeros(len(vectors)) if is_query else np.sqrt(np.maximum(self.length**2 - squares, 0))
        if is_query:
            vectors = vectors * (self.length / np.sqrt(squares))[:, None]
        return (np.column_stack([vectors, last]) @ self.rotation).astype(np.float32)


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two matrices."""
    return ((left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T).clip(0)


def in_ranges(found: DataFrame) -> DataFrame:
    """``found`` with each vector's ``length`` and its ``range``: 0 up to twice the median length, then one per doubling."""
    found = found.withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") ** 2)))
    median = found.agg(F.percentile_approx("length", 0.5)).first()[0]
    doublings = F.ceil(F.log2(F.col("length") / F.lit(median))) - 1
    return found.withColumn("range", F.greatest(doublings, F.lit(0)).cast("int"))


def fit(found: DataFrame, k: int, recall: float = 0.95, sample_rows: int = 20_000, seed: int = 0) -> dict[int, Index]:
    """An index for each ``range`` that occurs, from about ``sample_rows`` vectors of each."""
    rng = np.random.default_rng(seed)
    ranges = found.groupBy("range").agg(F.count("*").alias("rows"), F.max("length").alias("length")).orderBy("range").collect()
    if not ranges:
        return {}
    samples: dict[int, list] = {r["range"]: [] for r in ranges}
    for row in sampled(found, sample_rows, "id", F.col("range")).dropDuplicates(["id"]).collect():
        samples[row["range"]].append(row["v"])
    # At least half of all vectors are in the first range, which therefore stands for the queries.
    most = np.array(samples[0], np.float32)
    asked = rng.choice(len(most), min(500, len(most)), replace=False)
    indexes: dict[int, Index] = {}
    first = 0
    for r in ranges:
        # A range can be so small that the sample has none of it; its vectors then share one list.
        rows = np.array(samples[r["range"]], np.float32).reshape(-1, most.shape[1])
        itself = asked if r["range"] == 0 else None
        indexes[r["range"]] = fit_range(rows, most[asked], itself, r["rows"], first, r["length"], k, recall, rng)
        first += len(indexes[r["range"]].centres)
    return indexes


def fit_range(rows: np.ndarray, queries: np.ndarray, itself: np.ndarray | None, count: int, first: int, length: float,
              k: int, recall: float, rng: np.random.Generator) -> Index:
    """Choose rotation, centres and the number of probed lists for ``count`` vectors, of which ``rows`` are a sample.

    As many lists are probed as hold a share ``recall`` of the true nearest rows of the
    queries. ``itself`` gives each query's own row, if the queries are among the rows.
    """
    rotation = np.linalg.qr(rng.normal(size=(rows.shape[1] + 1,) * 2))[0]
    index = Index(first, length, rotation, np.zeros((1, len(rotation)), np.float32), 1, np.zeros(0), np.zeros(0, np.int64))
    sample = index.sample = index.turned(rows)
    if not len(sample):
        return index
    lists = int(np.clip(count // LIST_ROWS, 1, min(MAX_LISTS, len(sample))))
    centres = sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(10):
        nearest = distances(sample, centres).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=lists)
        sums = np.stack([np.bincount(nearest, column, lists) for column in sample.T], axis=1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres).astype(np.float32)
    index.centres = centres
    nearest = index.sample_lists = distances(sample, centres).argmin(axis=1)
    queries = index.turned(queries, is_query=True)
    apart = distances(queries, sample)
    if itself is not None:
        apart[np.arange(len(itself)), itself] = np.inf
    best = np.argsort(apart, axis=1)[:, :min(k, max(1, len(sample) - 1))]
    place = distances(queries, centres).argsort(axis=1).argsort(axis=1)
    needed = np.sort(np.take_along_axis(place, nearest[best], axis=1), axis=None)
    index.probed = int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1
    return index


def scan(query: np.ndarray, shard: np.ndarray, bound: np.ndarray, k: int) -> np.ndarray:
    """Which candidates (columns) may be within the squared distance ``bound`` of each query (rows).

    Reads the dimensions in blocks; a candidate stays while its distance so
    far, carried on over all dimensions, passes the test. At least ``k`` stay,
    so that wrong tests never leave a query with fewer matches.
    """
    size = query.shape[1]
    shard = np.ascontiguousarray(shard.T)
    alive = np.ones((len(query), shard.shape[1]), bool)
    so_far = np.zeros(alive.shape, np.float32)
    for start in range(0, size, COLUMNS_AT_ONCE):
        own, other = query[:, start:start + COLUMNS_AT_ONCE], shard[start:start + COLUMNS_AT_ONCE]
        if alive.mean() > 0.1:
            so_far += (own**2).sum(axis=1)[:, None] + (other**2).sum(axis=0) - 2 * own @ other
        else:
            rows, columns = np.nonzero(alive)
            so_far[rows, columns] += ((own[rows] - other[:, columns].T) ** 2).sum(axis=1)
        read = min(start + COLUMNS_AT_ONCE, size)
        slack = (1 + CONFIDENCE / np.sqrt(read)) ** 2 * read / size if read < size else 1
        alive &= so_far <= slack * bound[:, None]
    few = np.flatnonzero(alive.sum(axis=1) < k)
    if len(few) and k < alive.shape[1]:
        closest = np.argpartition(np.where(alive[few], -1, so_far[few]), k, axis=1)[:, :k]
        alive[few[:, None], closest] = True
        return alive
    alive[few] = True
    return alive


def sample_bounds(index: Index, turned: np.ndarray, probed: np.ndarray, k: int) -> np.ndarray:
    """A squared distance within which each query has ``k`` vectors besides itself in its probed lists.

    Taken from the sample; infinite where the sample has too few vectors in those lists.
    """
    bounds = np.full(len(turned), np.inf, np.float32)
    for at in range(0, len(turned) if len(index.sample) > k else 0, 256):
        scanned = np.zeros((len(turned[at:at + 256]), len(index.centres)), bool)
        np.put_along_axis(scanned, probed[at:at + 256], True, axis=1)
        apart = np.where(scanned[:, index.sample_lists], distances(turned[at:at + 256], index.sample), np.inf)
        bounds[at:at + 256] = np.partition(apart, k, axis=1)[:, k]
    # Distances of 32-bit numbers are off by some millionths of the vectors' squared length.
    return bounds + np.float32(1e-5 * index.length**2)


def nearest(vectors: DataFrame, is_query: Column, k: int, recall: float = 0.95,
            id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest vectors found, by largest inner product in double precision.

    Rows for which ``is_query``, a condition on ``id``, holds are compared
    with every row but their own. Returns ``query_id``, ``rank``, ``vec_id``,
    ``score``; equal scores go by id. Vectors that are null, zero or hold null
    or non-finite components, and ids that are null, take no part. An id that
    repeats counts once.
    """
    found = usable(vectors, id_column, vector).filter(F.exists("v", lambda x: x != 0))
    found = in_ranges(found)
    indexes = fit(found, k, recall)
    if not indexes:
        return found.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"),
                            F.lit(0.0).alias("score"))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack(batch.column("v").to_numpy(zero_copy_only=False)) if batch.num_rows else np.zeros((0, 1))
            ranges, lists = batch.column("range").to_numpy(), np.zeros(len(rows), np.int64)
            for number in np.unique(ranges):
                index, own = indexes[number], ranges == number
                lists[own] = index.first + distances(index.turned(rows[own]), index.centres).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("v"), pa.array(lists)], names=["id", "v", "list"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids, rows = unpack(block["ids"], block["matrix"])
                for index in indexes.values():
                    turned = index.turned(rows, is_query=True)
                    probed = np.argsort(distances(turned, index.centres), axis=1)[:, :index.probed]
                    bounds = sample_bounds(index, turned, probed, k)
                    for number in np.unique(probed):
                        own = (probed == number).any(axis=1)
                        yield pa.RecordBatch.from_pylist([{
                            "list": index.first + int(number), "query_ids": ids[own].tobytes(),
                            "queries": rows[own].tobytes(), "bounds": bounds[own].astype("<f4").tobytes()}])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_pylist():
                query_ids, query = unpack(tile["query_ids"], tile["queries"])
                ids, shard = unpack(tile["ids"], tile["matrix"])
                index = [x for x in indexes.values() if x.first <= tile["list"]][-1]
                alive = scan(index.turned(query, is_query=True), index.turned(shard), np.frombuffer(tile["bounds"], "<f4"), k + 1)
                rows, columns = np.nonzero(alive & (query_ids[:, None] != ids))
                exact = np.zeros(len(rows))
                for own, other in zip(query.T.astype(np.float64), shard.T.astype(np.float64), strict=True):
                    exact += own[rows] * other[columns]
                scores = np.full(alive.shape, -np.inf)
                scores[rows, columns] = exact
                rows, columns = largest(scores, k)
                yield best_lists(query_ids, tile["tile"], rows, ids[columns], scores[rows, columns])

    assigned = saved(found.mapInArrow(assign, "id long, v array<float>, list long"), "vector-lists")
    # A list with many vectors, such as one of copies, is cut into blocks; tiles are numbered over all lists.
    sizes = {r["list"]: -(-r["count"] // BLOCK_ROWS) for r in assigned.groupBy("list").count().collect()}
    firsts = dict(zip(sizes, np.cumsum([0, *sizes.values()]).tolist(), strict=False))
    blocks_of, first_of = (F.create_map(*(F.lit(x) for item in d.items() for x in item)) for d in (sizes, firsts))
    blocks = in_blocks(assigned, blocks_of[F.col("list")], "list").withColumn("tile", first_of[F.col("list")] + F.col("block"))
    asked = found.filter(is_query).select("id", "v")
    queries = in_blocks(asked, max(1, -(-asked.count() // QUERY_ROWS))).mapInArrow(
        route, "list long, query_ids binary, queries binary, bounds binary")
    lists = queries.join(blocks, "list").mapInArrow(
        search, "query_id long, tile long, best array<struct<less:double,vec_id:long>>")
    return merged(lists, sum(sizes.values()), k)
