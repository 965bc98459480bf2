"""A Merkle manifest of a dataset: a digest for every row and a witness that ties it to one root.

Rows are grouped (by source, say) and ordered. Every ``FAN`` consecutive digests
of a group become one, level by level, until one is left; the groups' digests
become the root in the same way.

Witnesses grow while digests are appended in order. An appended digest opens a
subtree with an empty witness; when the last sibling of a run arrives, the
siblings extend the witnesses of all subtrees of the run, which then are one
subtree of the next level. An aligned block of ``BLOCK`` digests is appended by
one task. The roots of the blocks are appended in turn in the same way, and the
witness of a block's root extends those of its rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.llm.places import with_places
from casebook.llm.scratch import saved

FAN = 16
BLOCK_LEVELS = 3
BLOCK = FAN**BLOCK_LEVELS


def row_digest(columns: Sequence[Column | str]) -> Column:
    """SHA-256 of a row's values in order, each with its length in bytes so that no two rows read alike."""
    def part(column: Column | str) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def folded(digest: Column | str, witness: Column | str) -> Column:
    """The root that a row's digest and witness lead to; another root than the manifest's shows a changed row."""
    return F.aggregate(witness, F.col(digest) if isinstance(digest, str) else digest,
                       lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


class Subtree:
    """A digest, and its siblings and parent once their run is complete."""

    def __init__(self, digest: str):
        self.digest, self.siblings, self.parent = digest, None, None

    def witness(self) -> list[dict[str, str]]:
        """The siblings before and after, from this level up to the highest that is complete."""
        found, node = [], self
        while node.parent:
            found.append(node.siblings)
            node = node.parent
        return found


class OpenTree:
    """A tree that takes one digest after another and keeps only unfinished runs open."""

    def __init__(self):
        self.runs: list[list[Subtree]] = [[]]

    def append(self, node: Subtree, level: int = 0) -> None:
        """Add a subtree to its level's run, which is complete with ``FAN`` of them."""
        if level == len(self.runs):
            self.runs.append([])
        self.runs[level].append(node)
        if len(self.runs[level]) == FAN:
            self.complete(level)

    def complete(self, level: int) -> None:
        """Extend the witnesses of a run by its siblings and append the run to the next level."""
        run, self.runs[level] = self.runs[level], []
        digests = "".join(node.digest for node in run)
        parent = Subtree(hashlib.sha256(digests.encode()).hexdigest())
        for i, node in enumerate(run):
            start, end = i * len(node.digest), (i + 1) * len(node.digest)
            node.siblings, node.parent = {"before": digests[:start], "after": digests[end:]}, parent
        self.append(parent, level + 1)

    def root(self, least_level: int) -> Subtree:
        """Complete all open runs until a single subtree is left, at ``least_level`` or above."""
        level = 0
        while level < least_level or level + 1 < len(self.runs) or len(self.runs[level]) > 1:
            if self.runs[level]:
                self.complete(level)
            level += 1
        return self.runs[level][0]


def appended(rows: list[dict]) -> tuple[list[Subtree], str]:
    """The subtrees of a block's digests, and the block's root."""
    tree, nodes = OpenTree(), [Subtree(row["digest"]) for row in rows]
    for node in nodes:
        tree.append(node)
    # Any but a tree's first block stands beside full ones, so it is as high as they are.
    return nodes, tree.root(BLOCK_LEVELS if rows[0]["block"] else 0).digest


def block_root(rows: list[dict]) -> list[dict]:
    """A block's root, to be appended to the roots of the tree's other blocks."""
    return [{"tree": rows[0]["tree"], "place": rows[0]["block"], "digest": appended(rows)[1]}]


def extended(rows: list[dict]) -> list[dict]:
    """A block's rows with their witnesses, each extended by that of the block's root, which comes first."""
    above, *rows = rows
    for row, node in zip(rows, appended(rows)[0], strict=True):
        row["witness"] = node.witness() + above["witness"]
        row["subroot"], row["root"] = row["subroot"] or above["subroot"], above["root"]
    return rows


def by_block(nodes: DataFrame, work: Callable[[list[dict]], list[dict]]) -> DataFrame:
    """Apply ``work`` to the rows of each block in order of their places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        rows = (row for batch in chain([first], batches) for start in range(0, batch.num_rows, BLOCK)
                for row in batch.slice(start, BLOCK).to_pylist())
        for _, block in groupby(rows, lambda row: (row["tree"], row["block"])):
            yield pa.RecordBatch.from_pylist(work(list(block)), first.schema)

    return (nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
            .mapInArrow(run, nodes.schema))


def in_blocks(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the number of the block that holds their place."""
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def witnessed(nodes: DataFrame) -> DataFrame:
    """Fill in ``witness``, ``subroot`` and ``root`` of the digests of all trees."""
    roots = saved(by_block(nodes, block_root), "block-roots")
    last_block, blocks = roots.agg(F.max("place"), F.count("*")).first()
    if last_block:
        above = witnessed(in_blocks(roots))
    elif blocks > 1:
        # Every tree is down to its root, and these are the digests of one more tree.
        trees = roots.withColumns({"below": F.col("tree"), "subroot": F.col("digest")}).drop("place")
        above = witnessed(in_blocks(with_places(trees, [], ["below"], "tree-roots")
                                    .withColumn("tree", F.lit(None).cast("string"))))
        above = above.withColumns({"tree": F.col("below"), "place": F.lit(0).cast("long")})
    else:
        above = roots.withColumns({"witness": F.array().cast(nodes.schema["witness"].dataType),
                                   "subroot": F.col("digest"), "root": F.col("digest")})
    first = above.withColumns({"block": F.col("place"), "place": F.lit(-1).cast("long")})
    return by_block(nodes.unionByName(first.select(nodes.columns)), extended)


def manifest(rows: DataFrame, digest: str, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``witness``, their group's digest ``subroot`` and the ``root`` of all rows.

    ``digest`` names the column with each row's digest (``row_digest``).
    ``witness`` holds the siblings before and after, from the row's run up to the
    root. Groups go by their values as text, null first, and rows within a
    group by ``order``, then by digest. Rows that repeat are rows of their own.
    An empty table has an empty manifest. Large columns are best left out of
    ``rows``, since they are sorted with it.
    """
    own = rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"))
    nodes = own.select("row", F.col("row")[group].cast("string").alias("tree"), F.col("row")[digest].alias("digest"),
                       F.lit(None).cast("string").alias("below"), F.lit(None).cast("string").alias("subroot"),
                       F.lit(None).cast("string").alias("root"),
                       F.lit(None).cast("array<struct<before:string,after:string>>").alias("witness"),
                       *(F.col("row")[c].alias(f"order{i}") for i, c in enumerate(order)))
    keys = [f"order{i}" for i in range(len(order))]
    placed = with_places(nodes, ["tree"], [*keys, "digest"], "digests").drop(*keys)
    return witnessed(in_blocks(placed)).select("row.*", "witness", "subroot", "root")
