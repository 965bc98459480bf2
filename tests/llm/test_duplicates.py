"""Similar documents and repeated lines against brute-force versions."""

from __future__ import annotations

import random
import re
from pathlib import Path

import numpy as np
import pytest

from casebook.llm import jaccard
from casebook.llm.components import components
from casebook.llm.repeated_lines import without_repeated_lines
from casebook.sources.storage import shared_dir
from tests.llm.rows import documents


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def smallest_linked(sets, percent):
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def near_copies(seed):
    """Made-up texts of all sizes with copies that differ in a few words, some just over and some just under the limit."""
    rng, texts = random.Random(seed), [None, "", " \n", "one", "ONE", "one two", "Áb one two", "áb one two"]
    for size in [*range(3, 24), 30, 45, 80, 200]:
        words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        texts += [" ".join(edited(rng, words, rng.randrange(0, 1 + size // 20 + (size > 8)))) for _ in range(4)]
        texts.append(" ".join(words[:-1]))
        texts.append(" ".join([*words, "more"]))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_groups_equal_brute_force(spark, words, percent):
    texts = near_copies(words)
    rows = jaccard.similar_documents(documents(spark, texts).repartition(3), words, percent).collect()
    sets = [shingles(t, words) for t in texts]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, smallest_linked(sets, percent), strict=True))}


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_similar_sets_always_share_a_key(percent):
    rng = np.random.default_rng(percent)
    for listed in (0, 12):
        rules = jaccard.SizeRules(percent, listed)
        for size in rng.integers(1, 150, 150):
            one = rng.integers(1, 2**63, size, np.uint64)
            other = np.append(one[rng.integers(0, size // 10 + 1):], rng.integers(1, 2**63, rng.integers(0, size // 8 + 1), np.uint64))
            shared = len(np.intersect1d(one, other))
            common = np.sort(one[::rng.integers(1, 4)])
            if 100 * shared >= percent * (len(one) + len(other) - shared) and len(one) != shared:
                keys, owner = jaccard.set_keys(np.concatenate([one, other]), np.array([len(one), len(other)]), rules, common)
                assert set(keys[owner == 0]) & set(keys[owner == 1])


def test_an_id_with_two_texts_links_to_copies_of_both(spark):
    one, two = (" ".join(f"{name}{i}" for i in range(50)) for name in "ab")
    rows = [(1, one), (2, two), (3, one), (3, two + " end"), (4, "alone here"), (5, two)]
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(1, 1), (2, 1), (3, 1), (3, 1), (4, 4), (5, 1)]


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(60))
    docs = documents(spark, [long, long + " end", "other text here", None, "", long]).union(documents(spark, [long]))
    nameless = documents(spark, [long]).selectExpr("cast(null as long) doc_id", "text", "start", "length", "ids")
    kept = jaccard.one_of_each_group(docs.union(nameless))
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in kept.filter("doc_id is not null").collect()) == [
        (False, i) for i in (0, 2, 3, 4)]
    assert kept.filter("doc_id is null").count() == 1
    assert jaccard.one_of_each_group(docs.limit(0)).count() == 0


def test_every_group_keeps_a_text_if_ids_repeat(spark):
    one, two = (" ".join(f"{name}{i}" for i in range(50)) for name in "ab")
    rows = [(1, one), (2, two), (3, one), (3, two + " end"), (4, "alone here"), (4, "alone there"), (5, two), (5, two)]
    kept = jaccard.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [(1, one), (2, two), (4, "alone here"), (4, "alone there")]


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 160)}


def line(name, words):
    return " ".join(f"{name}{i}" for i in range(words))


def test_later_runs_of_lines_go(spark):
    passage = [line("a", 20), "", line("b", 25), line("c", 15)]
    texts = [
        "\n".join([line("x", 9), *passage, line("y", 3)]),
        "\n".join([line("z", 4), *passage[:2], "  " + passage[2], passage[3], line("y", 3), "own end"]),
        "\n".join([line("a", 20), "short runs stay"]),
        None, "", line("q", 60) + "\n" + line("q", 60), line("q", 60),
    ]
    docs = documents(spark, texts)
    rows = {r["doc_id"]: r for r in without_repeated_lines(docs).collect()}
    assert [rows[i]["text"] for i in range(7)] == [
        texts[0], line("z", 4) + "\n\nown end", texts[2], None, "", line("q", 60), ""]
    assert [rows[i]["removed_lines"] for i in range(7)] == [0, 4, 0, 0, 0, 1, 1]
    assert without_repeated_lines(docs).columns == [*docs.columns, "removed_lines"]
    assert without_repeated_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("sizes", [(10, 22, 93, 2), (100, 3), (4, 300, 30, 9), (39, 60, 39, 5)])
def test_short_lines_beside_long_ones_go_with_their_run(spark, sizes):
    text = "\n".join(line(f"l{i}_", size) for i, size in enumerate(sizes))
    rows = without_repeated_lines(documents(spark, [text, text, "own start\n" + text + "\nown end"])).collect()
    assert [r["text"] for r in sorted(rows, key=lambda r: r["doc_id"])] == [text, "", "own start\nown end"]


def test_a_run_goes_whole_if_its_beginning_or_end_occurred_elsewhere(spark):
    before, passage, after = line("b", 4), line("p", 60), line("a", 5)
    texts = [passage, f"{before}\n{passage}\n{after}", f"{before}\n{passage}\n{after}", f"{passage}\n{after}\nown end"]
    rows = without_repeated_lines(documents(spark, texts)).collect()
    assert [r["text"] for r in sorted(rows, key=lambda r: r["doc_id"])] == [passage, f"{before}\n{after}", "", "own end"]


def test_repeated_runs_against_every_earlier_run(spark):
    rng = random.Random(3)
    pool = [line(f"p{i}_", rng.randrange(5, 60)) for i in range(30)]
    texts = []
    for _ in range(40):
        start = rng.randrange(25)
        texts.append("\n".join([line(f"own{rng.random()}", 8), *pool[start:start + rng.randrange(1, 5)], line(f"end{rng.random()}", 8)]))
    rows = sorted(without_repeated_lines(documents(spark, texts)).collect(), key=lambda r: r["doc_id"])
    seen, before = set(), [t.split("\n") for t in texts]
    for own, row in zip(before, rows, strict=True):
        left = row["text"].split("\n")
        # No line is lost for good, and no run that is always found is left.
        assert all(x in left or x in seen for x in own)
        for i in range(len(left)):
            for j in range(i + 1, len(left) + 1):
                if sum(x.count(" ") + 1 for x in left[i:j]) >= 50:
                    assert not any(left[i:j] == other[k:k + j - i] for other in before[:row["doc_id"]] for k in range(len(other)))
        seen.update(own)


def test_only_tables_that_the_result_reads_stay_on_disk(spark):
    def tables():
        folder = Path(shared_dir(spark).removeprefix("file:")) / "llm"
        return set(folder.iterdir()) if folder.exists() else set()

    # Made-up texts: pairs of near copies.
    texts = [" ".join(f"w{i // 2}x{j}" for j in range(60)) + f" end{i}" for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    before = tables()
    groups, cut = jaccard.similar_documents(docs), without_repeated_lines(docs)
    left = {path.name.rsplit("-", 1)[0] for path in tables() - before}
    assert left == {"set-sizes", "copies", "links", "compared-lines"}
    assert {r["component_id"] for r in groups.collect()} == set(range(0, 20, 2))
    assert cut.count() == 20
