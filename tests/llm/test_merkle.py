"""Manifests against a plain recursive tree, and witnesses that show changed rows."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from casebook.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(digests):
    while len(digests) > 1:
        digests = [sha("".join(digests[i:i + 16])) for i in range(0, len(digests), 16)]
    return digests[0]


def made_up_rows(spark, sizes):
    """Rows of groups of the given sizes, the first without a name, with columns named like the operator's own."""
    rows = [(f"g{g}" if g else None, i, f"text {i % 7}", "x") for g, size in enumerate(sizes) for i in range(size)]
    df = spark.createDataFrame(rows, "source string, id long, text string, place string").repartition(7)
    return df.withColumn("digest", merkle.row_digest(["source", "id", "text"]))


@pytest.mark.parametrize("sizes", [[1], [16], [17, 1, 256], [257, 4096], [3, 4097, 0, 9000], [1] * 18])
def test_roots_and_witnesses_equal_a_plain_tree(spark, sizes):
    df = made_up_rows(spark, sizes)
    listed = merkle.manifest(df, "digest", "source", ["id"])
    rows = listed.select("source", "id", "digest", "place", "subroot", "root", F.size("witness").alias("levels"),
                         merkle.folded("digest", "witness").alias("folded"),
                         merkle.folded(F.sha2("digest", 256), "witness").alias("forged")).collect()
    rows.sort(key=lambda r: (r["source"] or "", r["id"]))
    groups = [(name, [r["digest"] for r in own]) for name, own in groupby(rows, key=lambda r: r["source"])]
    assert len(rows) == sum(sizes)
    subroots = {name: plain_root(digests) for name, digests in groups}
    root = plain_root(list(subroots.values()))
    for row in rows:
        assert (row["subroot"], row["root"], row["folded"]) == (subroots[row["source"]], root, root)
        assert row["forged"] != root and row["place"] == "x"


def test_values_and_nulls_read_apart(spark):
    df = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("é", "")], "x string, y string")
    digests = [r[0] for r in df.select(merkle.row_digest(["x", "y"])).collect()]
    assert len(set(digests)) == 5 and digests[2] == sha("-1:-") and digests[4] == sha("2:é0:")


def test_repeated_rows_and_an_empty_table(spark):
    df = made_up_rows(spark, [5])
    twice = merkle.manifest(df.union(df), "digest", "source", ["id"])
    assert twice.select(merkle.folded("digest", "witness") == F.col("root")).distinct().collect() == [(True,)]
    assert twice.count() == 10
    assert merkle.manifest(df.limit(0), "digest", "source", ["id"]).count() == 0
