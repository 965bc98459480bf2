"""Tell a text's language from the probabilities of its pieces, whatever way the text is cut into them.

Each language gives every piece of a fixed public vocabulary a probability. A
word's probability is the sum over all ways to cut it into pieces, found by a
forward pass over its bytes, however many; a text's is the product over its words. The piece probabilities
are learned by expectation maximisation from labelled texts: each pass adds
up how often a piece is expected in all segmentations of the texts.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casebook.llm.samples import sampled
from casebook.llm.textbytes import flat_texts, piece_hashes, text_blocks

WORDS_AT_ONCE = 1 << 14
# Probabilities are brought back to about 1 after this many bytes, before they get too small for a float.
BYTES_TO_RESCALE = 16
UNKNOWN = "und"
SMOOTHING = 0.1


class Vocabulary:
    """The pieces of a vocabulary file, in a tree that is gone down byte by byte."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            found = {base64.b64decode(line.split()[0]) for line in f if line.strip()}
        # Every single byte is a piece, so every text can be cut into pieces.
        found = sorted(found | {bytes([b]) for b in range(256)})
        self.size, self.longest = len(found), max(map(len, found))
        # In this order the children of all nodes follow each other as their parents do, so a node's number is its place.
        nodes = sorted({p[:end] for p in found for end in range(len(p) + 1)}, key=lambda node: (len(node), node))
        number = {node: i for i, node in enumerate(nodes)}
        self._steps = np.array([number[node[:-1]] * 256 + node[-1] for node in nodes[1:]] + [len(nodes) * 256], np.int64)
        self._pieces = np.full(len(nodes), self.size)
        self._pieces[[number[p] for p in found]] = np.arange(self.size)

    def pieces_at(self, flat: np.ndarray, places: np.ndarray, room: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The pieces of ``flat`` that start at each of ``places`` and take at most ``room`` bytes.

        For each number of bytes these are the places' indices and the pieces, or ``size`` for the mere start of a piece.
        """
        at, node = np.arange(len(places)), np.zeros(len(places), np.int64)
        for taken in range(self.longest):
            if taken:
                fits = room[at] > taken
                at, node = at[fits], node[fits]
            step = node * 256 + flat[places[at] + taken]
            found = np.searchsorted(self._steps, step)
            known = self._steps[found] == step
            at, node = at[known], found[known] + 1
            if not len(at):
                return
            yield taken + 1, at, self._pieces[node]


@cache
def vocabulary(path: str) -> Vocabulary:
    """One vocabulary for each Python worker and file."""
    return Vocabulary(path)


@dataclass
class LanguageModel:
    """Probability of each piece (rows; the last is no piece) in each language (columns)."""

    languages: list[str]
    pieces: np.ndarray


class Words(NamedTuple):
    """Distinct words of some texts, the longest first: where each starts in ``flat``, and its size in bytes."""

    flat: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def groups(self) -> Iterator[slice]:
        """Words that are gone through together."""
        return (slice(at, at + WORDS_AT_ONCE) for at in range(0, len(self.sizes), WORDS_AT_ONCE))


def distinct_words(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The distinct words of all texts and, for each word in the texts, its number among them and its text's number.

    A word starts with the white space before it. No piece reaches from a visible character into white space.
    """
    flat, starts = flat_texts(pc.utf8_lower(pc.fill_null(column, "")))
    space = (flat == 32) | ((flat >= 9) & (flat <= 13))
    cut = np.zeros(len(flat) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1]
    cut[starts] = True
    bounds = np.flatnonzero(cut)
    text = np.searchsorted(starts, bounds[:-1], side="right") - 1
    _, first, number = np.unique(piece_hashes(flat, bounds), return_index=True, return_inverse=True)
    sizes = np.diff(bounds)[first]
    order = np.argsort(-sizes, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return Words(flat, bounds[first[order]], sizes[order]), place[number], text


def forward(vocabulary: Vocabulary, pieces: np.ndarray, words: Words) -> np.ndarray:
    """Log probability of each word in each language, summed over all its segmentations."""
    result = np.zeros((len(words.sizes), pieces.shape[1]))
    # What has been reached is needed for the length of a piece only.
    slots = vocabulary.longest + 1
    for group in words.groups():
        starts, sizes, logs = words.starts[group], words.sizes[group], result[group]
        reached = np.zeros((slots, len(sizes), pieces.shape[1]))
        reached[0] = 1
        for at in range(sizes[0] + 1):
            here = reached[at % slots]
            # Words before the first place go on, and those up to the second one end here.
            left, ended = np.searchsorted(-sizes, [-at, 1 - at])
            logs[left:ended] += np.log(here[left:ended])
            if not left:
                break
            if at and at % BYTES_TO_RESCALE == 0:
                most = reached[:, :left].max(axis=0)
                reached[:, :left] /= most
                logs[:left] += np.log(most)
            for size, rows, piece in vocabulary.pieces_at(words.flat, starts[:left] + at, sizes[:left] - at):
                reached[(at + size) % slots, rows] += here[rows] * pieces[piece]
            here[:left] = 0
    return result


def expected_pieces(vocabulary: Vocabulary, pieces: np.ndarray, words: Words, counts: np.ndarray) -> np.ndarray:
    """How often each piece is expected over all segmentations of words that occur ``counts`` times."""
    expected = np.zeros(vocabulary.size + 1)
    for group in words.groups():
        starts, sizes, each = words.starts[group], words.sizes[group], np.arange(len(words.sizes[group]))
        reached = np.zeros((sizes[0] + vocabulary.longest, len(sizes)))
        reached[0] = 1
        steps, scales = [], {}
        for at in range(sizes[0]):
            left = np.searchsorted(-sizes, -at)
            near = slice(at, at + vocabulary.longest), slice(left)
            if at and at % BYTES_TO_RESCALE == 0:
                scales[at] = reached[near].max(axis=0)
                reached[near] /= scales[at]
            steps.append([(at + size, rows, piece) for size, rows, piece in
                          vocabulary.pieces_at(words.flat, starts[:left] + at, sizes[:left] - at)])
            for end, rows, piece in steps[at]:
                reached[end, rows] += reached[at, rows] * pieces[piece]
        rest = np.zeros_like(reached)
        rest[sizes, each] = counts[group] / reached[sizes, each]
        for at in reversed(range(sizes[0])):
            shares = [pieces[piece] * rest[end, rows] for end, rows, piece in steps[at]]
            for (_, rows, _), share in zip(steps[at], shares, strict=True):
                rest[at, rows] += share
            expected += np.bincount(
                np.concatenate([piece for _, _, piece in steps[at]]),
                np.concatenate([share * reached[at, rows] for (_, rows, _), share in zip(steps[at], shares, strict=True)]),
                len(expected))
            if at in scales:
                rest[at:at + vocabulary.longest, :len(scales[at])] /= scales[at]
    return expected[:-1]


def fit(docs: DataFrame, vocabulary_file: str, texts_per_language: int = 3000, passes: int = 2,
        longest_word: int = 256, id_column: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn piece probabilities from about ``texts_per_language`` labelled texts of each language.

    Rows without a language are left out, and so are the texts' words of more than ``longest_word``
    bytes. Without labelled rows the model knows no language.
    """
    known = sampled(docs.select(id_column, text, language), texts_per_language, id_column, F.col(language))
    languages = sorted(r[0] for r in known.select(language).distinct().collect())
    size = vocabulary(vocabulary_file).size
    pieces = np.full((size + 1, len(languages)), 1 / size)
    for _ in range(passes if languages else 0):
        pieces[size] = 0
        model = pieces

        def count(batches: Iterator[pa.RecordBatch], model: np.ndarray = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(languages), size))
            for rows in text_blocks(batches, text):
                for k, name in enumerate(languages):
                    own = rows.column(text).filter(pc.equal(rows.column(language), name))
                    words, number, _ = distinct_words(own)
                    long = np.searchsorted(-words.sizes, -longest_word)
                    learned = Words(words.flat, words.starts[long:], words.sizes[long:])
                    total[k] += expected_pieces(vocabulary(vocabulary_file), model[:, k], learned,
                                                np.bincount(number, minlength=len(words.sizes))[long:])
            at = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(total[at])],
                                             names=["language", "piece", "n"])

        counted = known.mapInArrow(count, "language long, piece long, n double").groupBy("language", "piece")
        pieces = np.full((size + 1, len(languages)), SMOOTHING)
        for r in counted.agg(F.sum("n").alias("n")).collect():
            pieces[r["piece"], r["language"]] += r["n"]
        pieces /= pieces[:size].sum(axis=0)
    pieces[size] = 0
    return LanguageModel(languages, pieces)


def identify(docs: DataFrame, model: LanguageModel, vocabulary_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language among those known.

    Whole texts are scored. A text that is null or has no letter is ``und``
    with score 0, as is every text if the model knows no language. Equal
    probabilities go to the language that comes first by name.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for rows in text_blocks(batches, text):
            column = pc.fill_null(rows.column(text), "")
            best, score = np.full(len(column), len(names) - 1), np.zeros(len(column))
            if model.languages:
                words, number, owner = distinct_words(column)
                by_word = forward(vocabulary(vocabulary_file), model.pieces, words)
                total = np.stack([np.bincount(owner, by_word[number, k], len(column))
                                  for k in range(len(model.languages))], axis=1)
                readable = pc.match_substring_regex(column, r"\p{L}").to_numpy(zero_copy_only=False)
                best = np.where(readable, total.argmax(axis=1), best)
                likely = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                score = np.where(readable, likely, 0.0)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(names[best], pa.string()), pa.array(score)],
                                             names=[*rows.schema.names, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    return docs.mapInArrow(add, T.StructType([
        *docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
