"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from casebook.llm import ann, exact_search, vectors


def table(spark, seed, rows=3000, size=8):
    """Made-up vectors: many equal ones, and broken, empty, short and repeated rows."""
    rng = np.random.default_rng(seed)
    values = rng.normal(size=(rows, size)).astype(np.float32)
    values[::3] = values[0]
    found = [(int(i), v.tolist(), "x") for i, v in enumerate(values)]
    odd = [(9001, None, "x"), (9002, [], "x"), (9003, [1.0] * 3, "x"), (9004, [float("nan")] * size, "x"),
           (9005, [None] * size, "x"), (9006, [float("inf")] * size, "x"), (None, [1.0] * size, "x"), found[-1]]
    return spark.createDataFrame(found + odd, "vec_id long, embedding array<float>, score string"), values.astype(np.float64)


def brute(values, step, k):
    found = {}
    for i in range(0, len(values), step):
        scores = sum(values[i, d] * values[:, d] for d in range(values.shape[1]))
        scores[i] = -np.inf
        found[i] = [(int(j), scores[j]) for j in np.lexsort([np.arange(len(scores)), -scores])[:k]]
    return found


def lists(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def test_exact_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "BLOCK_ROWS", 100)
    monkeypatch.setattr(exact_search, "QUERY_ROWS", 20)
    rows, values = table(spark, 1)
    found = exact_search.largest_products(rows, F.col("id") % 50 == 0, k=5).collect()
    assert lists(found) == brute(np.floor(values * 256), 50, 5)


def test_products_stay_exact_beyond_floats():
    queries, shard = np.array([[2.0**40, 1.0], [2.0**62, 0.0]]), np.array([[2.0**20, 1.0], [2.0**20, 0.0]])
    assert exact_search.products(queries, shard).tolist() == [[2**60 + 1, 2**60], [2**63 - 1] * 2]


@pytest.mark.parametrize("most", [1, 250, 2**20, 2**40])
def test_best_products_equal_a_full_sort(most):
    rng = np.random.default_rng(5)
    # Made-up rows: many equal scores, and shards in which scores rise to the end.
    shard = rng.integers(-most, most + 1, (5000, 4)).astype(np.float64)
    shard = shard[np.argsort(shard[:, 0], kind="stable")]
    ids, places = np.arange(5000) * 3, np.arange(0, 5000, 17)
    rows, columns, scores = exact_search.best_products(ids[places], shard[places], ids, shard, 5)
    true = exact_search.products(shard[places], shard)
    for i, place in enumerate(places):
        order = [j for j in np.lexsort([ids, -true[i]])[:6] if j != place][:5]
        assert sorted(columns[rows == i]) == sorted(order)
        assert sorted(scores[rows == i]) == sorted(true[i][order])


def test_most_scores_are_never_sorted(monkeypatch):
    rng = np.random.default_rng(6)
    shard = np.floor(rng.normal(size=(40_000, 16)) * 256)
    sorted_scores = []
    monkeypatch.setattr(exact_search, "largest", lambda scores, k: sorted_scores.append(scores.size) or vectors.largest(scores, k))
    exact_search.best_products(np.arange(100), shard[:100], np.arange(40_000), shard, 5)
    assert sum(sorted_scores) < 0.1 * 100 * 40_000


def test_approximate_search_finds_nearly_all(spark):
    rows, values = table(spark, 2, size=16)
    found, true = lists(ann.nearest(rows, F.col("id") % 20 == 0, k=10).collect()), brute(values, 20, 10)
    assert found.keys() == true.keys()
    assert all(len(x) == 10 for x in found.values())
    assert all(abs(values[q] @ values[i] - s) < 1e-9 for q, own in found.items() for i, s in own)
    # Of equal scores any order of ids would be as near, so scores are compared.
    hits = [sum(s >= true[q][-1][1] - 1e-9 for _, s in own) / 10 for q, own in found.items()]
    assert np.mean(hits) >= 0.9


def test_very_long_vectors_leave_the_others_findable(spark, monkeypatch):
    monkeypatch.setattr(ann, "LIST_ROWS", 100)
    rng = np.random.default_rng(4)
    values = rng.normal(size=(4000, 16)).astype(np.float32)
    values[40] *= 100_000
    values[1:40] *= np.arange(1, 40, dtype=np.float32)[:, None]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<float>")
    # Only a few long vectors are among the nearest, so most must come from the many short ones.
    found, true = lists(ann.nearest(rows, F.col("id") % 20 == 0, k=60).collect()), brute(values.astype(np.float64), 20, 60)
    assert found.keys() == true.keys()
    hits = [len({i for i, _ in own} & {i for i, _ in true[q]}) / 60 for q, own in found.items()]
    assert np.mean(hits) >= 0.9
    assert min(hits) >= 0.7


@pytest.mark.parametrize("rows", [0, 1, 4])
def test_few_vectors_give_all_others(spark, rows):
    few = table(spark, 3, rows=5)[0].filter(F.col("vec_id") < rows)
    for found in (ann.nearest(few, F.lit(True), k=10), exact_search.largest_products(few, F.lit(True), k=10)):
        assert found.columns == ["query_id", "rank", "vec_id", "score"]
        assert found.count() == rows * (rows - 1)


def test_largest_keeps_the_first_of_equal_scores():
    rows, columns = vectors.largest(np.array([[1.0, 3, 3, 2, 3], [-np.inf, 0, 0, 0, 0]]), 2)
    assert list(zip(rows.tolist(), columns.tolist(), strict=True)) == [(0, 1), (0, 2), (1, 1), (1, 2)]
