"""Join documents whose sets of word n-grams have a high Jaccard similarity.

The join is aware of set sizes. Two small sets are similar only if they share
a subset of a fixed size, so small sets list their subsets of that size as
keys. Large sets would have too many subsets; they are looked up in inverted
lists instead. A list is kept not for each n-gram but for each group of them:
a set's n-grams are dealt by hash into more groups than two similar sets can
have differences, so at least one group must be equal, and unlike single
frequent n-grams whole groups are rarely shared by other texts. Groups that
hold nothing but the corpus's most common n-grams are only used for sets that
have little else. The size up to which subsets are listed is the one that gives the fewest keys for the sizes
that occur.

Sets that share a key are compared exactly. Within a list each set is compared
with one other first, which joins most copies of a text at one comparison
each. Sets that share a key and are still in different components are then
compared in blocks: one matrix product gives the intersections of all sets of
two blocks, and only links that join components come out. No link is lost, and
no table of pairs grows with the square of a group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import blake2b
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.llm.components import components
from casebook.llm.samples import sampled
from casebook.llm.scratch import passing_tables, saved
from casebook.llm.textbytes import BYTE_VALUES, flat_texts, mix, piece_hashes, text_blocks

WHITE = [9, 10, 11, 12, 13, 32]
# White space counts nothing in a word's hash, and A-Z count as a-z.
WORD_VALUES = BYTE_VALUES.copy()
WORD_VALUES[65:91] = WORD_VALUES[97:123]
WORD_VALUES[WHITE] = 0
MAX_LISTED_SIZE = 40
ODD = np.uint64(0x9FB21C651E98DF25)
BLOCK_SETS = 256
BLOCK_MEMBERS = 1 << 20
COLUMNS_AT_ONCE = 8192
# An n-gram is common if it is in so many of the different texts looked at. Which
# ones count as common decides how long lists get, never which pairs are found.
COMMON_SAMPLE = 10_000
COMMON_TEXTS = 5


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct word n-grams, text after text, and each text's number of them.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text with fewer words is one n-gram; a text without words has none.
    """
    flat, starts = flat_texts(column)
    white = WORD_VALUES[flat] == 0
    first = ~white
    first[1:] &= white[:-1]
    inner = starts[:-1][np.diff(starts) > 0]
    first[inner] = ~white[inner]
    begins = np.flatnonzero(first)
    count = np.searchsorted(begins, starts)
    # Each word reaches to the next one; the white space between them adds nothing.
    hashes = piece_hashes(flat, np.append(begins, len(flat)), WORD_VALUES) if len(begins) else np.zeros(0, np.uint64)
    total = np.diff(count)
    size = np.minimum(total, words)
    text = np.repeat(np.arange(len(total)), np.where(size > 0, total - size + 1, 0))
    at = count[text] + np.arange(len(text)) - np.searchsorted(text, text)
    grams = np.zeros(len(text), np.uint64)
    for step in range(words):
        use = step < size[text]
        grams[use] = mix(grams[use] * ODD + hashes[at[use] + step])
    order = np.lexsort([grams, text])
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.bincount(text[new], minlength=len(total))


@dataclass(frozen=True)
class SizeRules:
    """Which keys a set of a given size needs so that every similar pair shares one.

    Sets are similar if 100 * intersection >= ``percent`` * union. Pairs whose
    larger set has at most ``listed`` members share a subset, others a group.
    """

    percent: int
    listed: int = 0

    def partners(self, size: int) -> range:
        """Sizes that a set similar to one of ``size`` can have."""
        return range(-(-self.percent * size // 100), 100 * size // self.percent + 1)

    def subset_sizes(self, size: int) -> list[tuple[int, int, int]]:
        """For each partner size in the listed range: smaller size, larger size, members they must share."""
        found = [(min(size, other), max(size, other)) for other in self.partners(size)
                 if max(size, other) <= self.listed]
        shared = [(a, b, -(-self.percent * (a + b) // (100 + self.percent))) for a, b in found]
        return [x for x in shared if x != (size, size, size)]

    def band(self, size: int) -> int:
        """The number of the size band of a set; similar sets are in the same band or in neighbours."""
        return next(i for i in range(10_000) if size < band_start(self.percent, i + 1))

    def differences(self, band: int) -> int:
        """The most members in which two similar sets can differ if the smaller one is in ``band``."""
        return (band_start(self.percent, band + 1) - 1) * (100 - self.percent) // self.percent

    @cache
    def groups(self, band: int) -> int:
        """How many groups sets are dealt into: more than differences, with some to spare for empty groups."""
        least, size = self.differences(band) + 1, band_start(self.percent, band)
        count = least
        while True:
            empty = count * (1 - 1 / count) ** size
            if count - empty - 5 * math.sqrt(empty) >= least or count > 2 * least + 20:
                return count
            count += 1

    def bands(self, size: int) -> list[int]:
        """The bands whose groups a set needs: its own, and the one below for smaller partners."""
        own = self.band(size)
        if size > self.listed:
            return [own, own - 1] if own else [own]
        return [own] if self.partners(size).stop - 1 > self.listed else []

    def keys(self, size: int) -> int:
        """The number of keys of a set of ``size``."""
        return (sum(math.comb(size, shared) for _, _, shared in self.subset_sizes(size))
                + sum(self.groups(band) for band in self.bands(size)))


@cache
def band_start(percent: int, band: int) -> int:
    """The smallest set size in a band."""
    return 1 if band == 0 else 100 * band_start(percent, band - 1) // percent + 1


def cheapest_rules(percent: int, sizes: dict[int, int]) -> SizeRules:
    """The rules with the fewest keys for small sets of these sizes (size: number of sets)."""
    options = [SizeRules(percent, listed) for listed in range(MAX_LISTED_SIZE + 1)]
    return min(options, key=lambda rules: (sum(n * rules.keys(size) for size, n in sizes.items() if size), rules.listed))


def set_keys(grams: np.ndarray, sizes: np.ndarray, rules: SizeRules,
             common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the given sets, and for each key the number of its set. ``common`` n-grams ascend."""
    telling = common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] != grams if len(common) else grams == grams
    starts = np.append(0, np.cumsum(sizes))
    keys, owners = [], []
    for i in np.flatnonzero((sizes > 0) & (sizes <= rules.listed)):
        own = mix(grams[starts[i]:starts[i + 1]] * ODD)
        for a, b, shared in rules.subset_sizes(len(own)):
            left_out = list(combinations(range(len(own)), len(own) - shared))
            dropped = own[np.array(left_out, np.int64)].sum(axis=1, dtype=np.uint64) if left_out[0] else np.zeros(1, np.uint64)
            keys.append(mix((own.sum(dtype=np.uint64) - dropped) * ODD + np.uint64(a << 32 | b)))
            owners.append(np.full(len(dropped), i))
    needs = {int(size): rules.bands(int(size)) for size in np.unique(sizes[sizes > 0])}
    for turn in (0, 1):
        band = np.array([needs[int(s)][turn] if s and len(needs[int(s)]) > turn else -1 for s in sizes], np.int64)
        known = {int(b): (rules.groups(int(b)), rules.differences(int(b))) for b in np.unique(band[band >= 0])}
        groups = np.array([known[int(b)][0] if b >= 0 else 0 for b in band], np.int64)
        most = np.array([known[int(b)][1] if b >= 0 else 0 for b in band], np.int64)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        used = groups[owner] > 0
        first, owner, own = np.cumsum(groups) - groups, owner[used], grams[used]
        place = first[owner] + (own % np.maximum(groups[owner], 1).astype(np.uint64)).astype(np.int64)
        total = np.zeros(groups.sum(), np.uint64)
        np.add.at(total, place, mix(own * ODD))
        filled = np.bincount(place, telling[used], len(total)) > 0
        owner = np.repeat(np.arange(len(sizes)), groups)
        # Empty and common groups count only for a set with so few others that all of those may differ.
        few = np.bincount(owner, filled, len(sizes)) <= most
        number = (np.arange(len(total)) - first[owner]).astype(np.uint64)
        label = mix(band[owner].astype(np.uint64) << np.uint64(32) | number)
        use = filled | few[owner]
        keys.append(mix(total + label)[use])
        owners.append(owner[use])
    return np.concatenate(keys), np.concatenate(owners)


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose sets are similar, by their exact intersection."""
    left = sets.select(F.col("id").alias("a"), F.col("grams").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("grams").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .filter((100 + percent) * shared >= percent * (F.size("x") + F.size("y"))).select("a", "b"))


def intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The sizes of the intersections of every set on the left with every set on the right."""
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    found = np.zeros((len(left), len(right)), np.float64)
    sides = []
    for sets in (left, right):
        members, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        column = np.minimum(np.searchsorted(both, members), max(0, len(both) - 1))
        shared = both[column] == members if len(both) else np.zeros(len(members), bool)
        order = np.argsort(column[shared], kind="stable")
        sides.append((column[shared][order], owner[shared][order]))
    for first in range(0, len(both), COLUMNS_AT_ONCE):
        tiles = []
        for (column, owner), sets in zip(sides, (left, right), strict=True):
            part = slice(*np.searchsorted(column, [first, first + COLUMNS_AT_ONCE]))
            tiles.append(np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32))
            tiles[-1][owner[part], column[part] - first] = 1
        found += tiles[0] @ tiles[1].T
    return found.astype(np.int64)


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links (row, column) that connect all that ``linked`` connects, fewer than there are rows and columns."""
    free_rows, free_columns, links = np.ones(len(linked), bool), np.ones(linked.shape[1], bool), []
    for start in np.flatnonzero(linked.any(axis=1)):
        waiting = [start] if free_rows[start] else []
        free_rows[start] = False
        while waiting:
            row = waiting.pop()
            for column in np.flatnonzero(linked[row] & free_columns):
                free_columns[column] = False
                rows = np.flatnonzero(linked[:, column] & free_rows)
                free_rows[rows] = False
                waiting.extend(rows)
                links.extend([(row, column), *((r, column) for r in rows)])
    return links


def links_between_parts(lists: DataFrame, parts: DataFrame, sets: DataFrame, percent: int,
                        passing: Callable[[DataFrame, str], DataFrame] = saved) -> DataFrame:
    """Links (``a``, ``b``) that join sets of one inverted list which ``parts`` leaves in different components.

    ``lists`` has a row for each ``key`` and member ``a``, with ``b`` the same member for a whole key.
    ``passing`` saves the tables that the result reads.
    """
    placed = lists.join(parts.select(F.col("node").alias("a"), "component"), "a", "left").select(
        "key", "a", "b", F.coalesce("component", "a").alias("part"))
    mixed = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low < high")
    placed = passing(placed.join(mixed.select("key"), "key"), "mixed-lists")
    # Sets that any chain of such lists connects form a family; all pairs left to compare are inside families.
    families = components(placed.select("a", "b")).select(F.col("node").alias("a"), F.col("component").alias("family"))
    members = (placed.select("a", "part").distinct().join(families, "a", "left")
               .select("a", "part", F.coalesce("family", "a").alias("family"))
               .join(sets.select(F.col("id").alias("a"), "grams"), "a"))
    # Members of a family's largest part are linked already and only compared with the others.
    by_part = members.groupBy("family", "part").agg(F.count("*").alias("n"))
    largest = by_part.groupBy("family").agg(F.max_by("part", F.struct("n", "part")).alias("largest"))
    # Sizes of similar sets are in the same band or in neighbours.
    band = F.floor(F.log(F.size("grams")) / math.log(100 / percent)).alias("band")
    pooled = members.join(largest, "family").select(
        "family", "a", "grams", (F.col("part") != F.col("largest")).alias("apart"), band)
    names = ["family", "apart", "band"]
    blocks_of = pooled.groupBy(*names).agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_SETS, F.sum(F.size("grams")) / BLOCK_MEMBERS)).alias("blocks"))

    def stack(table: pa.Table) -> pa.Table:
        return pa.table({**{name: table[name][:1] for name in (*names, "block")},
                         "ids": [table["a"].to_pylist()], "sets": [table["grams"].to_pylist()]}, schema=pa.schema([
                             ("family", pa.int64()), ("apart", pa.bool_()), ("band", pa.int64()), ("block", pa.int64()),
                             ("ids", pa.list_(pa.int64())), ("sets", pa.list_(pa.list_(pa.int64())))]))

    blocks = passing(pooled.join(blocks_of, names)
                   .select(*names, F.pmod(F.xxhash64("a"), "blocks").alias("block"), "a", "grams")
                   .groupBy(*names, "block").applyInArrow(
                       stack, "family long, apart boolean, band long, block long, ids array<long>, sets array<array<long>>"),
                   "set-blocks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sides = []
                for ids, own in (("ids", "sets"), ("other_ids", "other_sets")):
                    rows = batch.column(own)[i].values
                    sides.append((batch.column(ids)[i].values.to_numpy(), [row.values.to_numpy() for row in rows]))
                (ids, left), (other_ids, right) = sides
                sizes = np.add.outer([len(x) for x in left], [len(x) for x in right])
                linked = (100 + percent) * intersections(left, right) >= percent * sizes
                links = np.array(spanning_links(linked & (ids[:, None] != other_ids)), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[links[:, 0]]), pa.array(other_ids[links[:, 1]])], names=["a", "b"])

    # Pairs of blocks are found by their numbers alone. The sets are joined to them block by
    # block, so that a large family is spread over as many tasks as it has blocks.
    label = F.struct(*names, "block")
    numbers = blocks.select(*names, "block")
    others = numbers.select("family", *(F.col(name).alias(f"other_{name}") for name in ("apart", "band", "block")))
    near = F.abs(F.col("band") - F.col("other_band")) <= 1
    once = ~F.col("other_apart") | (F.struct("other_band", "other_block") >= F.struct("band", "block"))
    other = F.struct("family", F.col("other_apart").alias("apart"), F.col("other_band").alias("band"),
                     F.col("other_block").alias("block"))
    pairs = numbers.filter("apart").join(others, "family").filter(near & once).select(
        label.alias("left"), other.alias("right"))
    tiles = (pairs.join(blocks.select(label.alias("left"), "ids", "sets"), "left")
             .join(blocks.select(label.alias("right"), F.col("ids").alias("other_ids"), F.col("sets").alias("other_sets")),
                   "right"))
    return tiles.select("ids", "sets", "other_ids", "other_sets").mapInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80,
                      id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's group of similar texts: ``id_column``, ``n_shingles``, ``component_id``.

    Two documents are linked if 100 * intersection >= ``percent`` * union of
    their sets of ``words``-grams. ``component_id`` is the smallest id that
    links lead to, a document's own included. Null texts and texts without
    words have an empty set and no links. Rows with the same id count as one
    document. Rows with a null id are left without a component.
    """
    ids = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_blocks(batches):
            grams, sizes = shingle_sets(rows.column("text"), words)
            ends = np.append(0, np.cumsum(sizes))
            sums = [np.append(np.uint64(0), np.cumsum(mix(grams * np.uint64(odd)), dtype=np.uint64))
                    for odd in (0xA24BAED4963EE407, 0x9FB21C651E98DF25)]
            digests = [(s[ends[1:]] - s[ends[:-1]]).view(np.int64) for s in sums]
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(sizes), *map(pa.array, digests)],
                                             names=["id", "n", "digest_1", "digest_2"])

    measured = saved(ids.mapInArrow(measure, "id long, n long, digest_1 long, digest_2 long"), "set-sizes")
    small = measured.filter(F.col("n") <= 2 * MAX_LISTED_SIZE).groupBy("n").count()
    rules = cheapest_rules(percent, {r["n"]: r["count"] for r in small.collect()})

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_blocks(batches):
            grams, sizes = shingle_sets(rows.column("text"), words)
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(grams.view(np.int64)))], names=["id", "grams"])

    frequent = (sampled(ids, COMMON_SAMPLE, "id").dropDuplicates(["text"]).mapInArrow(sets_of, "id long, grams array<long>")
                .select(F.explode("grams").alias("gram")).groupBy("gram").count().filter(F.col("count") >= COMMON_TEXTS))
    common = np.sort(np.array([r["gram"] for r in frequent.collect()], np.int64).view(np.uint64))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for rows in text_blocks(batches):
            grams, sizes = shingle_sets(rows.column("text"), words)
            ends = np.append(0, np.cumsum(sizes))
            # Of equal sets in a task one is enough: equal sets are linked without keys.
            digests = [blake2b(grams[a:b], digest_size=16).digest() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            new = np.array([not (d in seen or seen.add(d)) for d in digests], bool) & (sizes > 0)
            keys, owner = set_keys(grams[np.repeat(new, sizes)], sizes[new], rules, common)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), rows.column("id").filter(pa.array(new)).take(pa.array(owner))],
                names=["key", "id"])

    # Equal sets: every document is linked to the smallest with the same set.
    same = ["n", "digest_1", "digest_2"]
    firsts = measured.filter("n > 0 AND id IS NOT NULL").groupBy(*same).agg(F.min("id").alias("first"))
    classes = saved(measured.filter("n > 0 AND id IS NOT NULL").join(firsts, same).select("id", "first").distinct(), "copies")
    # An id with several texts stands for itself and is linked to the copies of each.
    copies = classes.groupBy("id").agg(F.when(F.count("*") == 1, F.min("first")).otherwise(F.col("id")).alias("first"))
    several = classes.join(copies.withColumnRenamed("first", "own"), "id").filter("first <> own")
    of_key = Window.partitionBy("key")
    pivots = copies.select(F.col("id").alias("pivot"), F.col("first").alias("b"))
    with passing_tables() as passing:
        # Saved before the joins, so that the keys that only one set has are gone from the disk by then.
        shared = passing(ids.filter("id IS NOT NULL").mapInArrow(index, "key long, id long")
                         .withColumn("pivot", F.min("id").over(of_key)).withColumn("last", F.max("id").over(of_key))
                         .filter("pivot < last").select("key", "id", "pivot"), "shared-keys")
        lists = passing(shared.join(copies, "id").join(pivots, "pivot")
                        .select("key", F.col("first").alias("a"), "b").distinct(), "inverted-lists")
        pairs = lists.filter("a <> b").select("a", "b").distinct()

        compared = lists.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        sets = passing(ids.join(compared, "id", "left_semi").mapInArrow(sets_of, "id long, grams array<long>"), "sets")
        links = similar_pairs(pairs, sets, percent)
        found = components(links)
        more = links_between_parts(lists, found, sets, percent, passing)
        joined = components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)
                            .union(several.select("own", "first")))
    return (measured.join(copies, "id", "left")
            .join(joined.withColumnRenamed("node", "first"), "first", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "first", "id").alias("component_id")))


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80,
                      id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only the document of smallest id in each group of similar texts.

    Rows that repeat in id and text are one document, of which one row stays;
    different texts with the same id are documents of their own. Texts without
    words are similar to nothing and stay, as do rows with a null id.
    """
    named = docs.filter(F.col(id_column).isNotNull())
    digest = F.xxhash64(text)
    several = named.groupBy(id_column).agg(F.min(digest).alias("low"), F.max(digest).alias("high")).filter("low < high")
    # Ids that tell all texts apart are used as they are, since they take less room than hashes.
    key = F.col(id_column).cast("long") if several.isEmpty() else F.xxhash64(id_column, text)
    keyed = named.withColumn("_key", key)
    groups = similar_documents(keyed, words, percent, "_key", text).select("_key", "component_id")
    firsts = (groups.join(keyed.select("_key", F.col(id_column).alias("id")).distinct(), "_key")
              .groupBy("component_id").agg(F.min(F.struct("id", "_key")).alias("first")).select("first._key"))
    return (keyed.join(firsts, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)
            .union(docs.filter(F.col(id_column).isNull())))
