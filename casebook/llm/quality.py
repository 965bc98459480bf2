"""Choose documents that resemble a target set by importance resampling over hashed n-grams.

Two generative models give each hashed n-gram its frequency, one in the
target documents and one in all raw documents. A document's weight is the log
ratio of the two, taken for a text of standard length so that long documents
are neither favoured nor punished. Adding Gumbel noise and keeping the
largest sums samples documents without replacement in proportion to their
weights. The n-grams are four bytes each, and a word that repeats the word
before it counts as one n-gram more, so that text of one word over and over
has a frequency of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casebook.llm.samples import sampled
from casebook.llm.scratch import saved
from casebook.llm.textbytes import flat_texts, piece_hashes, safe_cuts, text_blocks

HASH_BITS = 16
REPEATED_WORD = 1 << HASH_BITS
BUCKETS = REPEATED_WORD + 1
STANDARD_NGRAMS = 1000
# A short text is taken as if it went on with this many n-grams of ratio 1.
PRIOR_NGRAMS = 200


def hashed_ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of all texts, and the number of the text it is from."""
    flat, starts = flat_texts(column)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    if len(flat) < 4:
        return np.zeros(0, np.int64), text[:0]
    wide = flat.astype(np.uint32)
    grams = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    buckets = (grams * np.uint32(0x9E3779B1) >> np.uint32(32 - HASH_BITS)).astype(np.int64)
    whole = text[3:] == text[:-3]
    bounds = safe_cuts(flat, starts)
    words, owner = piece_hashes(flat, bounds), text[bounds[:-1]]
    repeated = owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])]
    return (np.append(buckets[whole], np.full(len(repeated), REPEATED_WORD)),
            np.append(text[:-3][whole], repeated))


def ngram_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each bucket occurs in all of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for rows in text_blocks(batches, text):
            total += np.bincount(hashed_ngrams(rows.column(text))[0], minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    totals = np.zeros(BUCKETS)
    counted = docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in counted.collect():
        totals[row["bucket"]] = row["n"]
    return totals


@dataclass
class QualityModel:
    """Log frequency ratios of the buckets, and the weight from which a document counts as target-like."""

    log_ratio: np.ndarray
    least_weight: float


def weigh(docs: DataFrame, log_ratio: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with ``log_weight`` added; a text without n-grams weighs 0."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_blocks(batches, text):
            buckets, owner = hashed_ngrams(rows.column(text))
            total = np.bincount(owner, log_ratio[buckets], rows.num_rows)
            size = np.bincount(owner, minlength=rows.num_rows)
            weight = STANDARD_NGRAMS * total / (size + PRIOR_NGRAMS)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(weight)], names=[*rows.schema.names, "log_weight"])

    docs = docs.drop("log_weight")
    return docs.mapInArrow(add, T.StructType([*docs.schema, T.StructField("log_weight", T.DoubleType())]))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, lost_share: float = 0.002,
        id_column: str = "doc_id") -> QualityModel:
    """Learn the two n-gram models and the least weight of a target-like document.

    The raw model counts all of ``docs``. The rest comes from about
    ``sample_rows`` labelled documents, of which target documents have
    ``quality`` 1: half of them make the target model, and the other half,
    which it has not seen, gives the least weight. That weight separates the
    two labels best, but is never above what ``lost_share`` of the target
    documents fall short of. Without target documents in a half every document
    counts as target-like.
    """
    known = (sampled(labels.filter(F.col("quality").isNotNull()), sample_rows, id_column)
             .groupBy(id_column).agg(F.min("quality").alias("is_target"))
             .withColumn("half", F.pmod(F.xxhash64(F.lit("half"), F.col(id_column)), F.lit(2))))
    # The sample is bounded by sample_rows, so it can go to every executor.
    marked = docs.select(id_column, "text").join(F.broadcast(known), id_column)
    raw, target = ngram_counts(docs), ngram_counts(marked.filter("is_target = 1 AND half = 0"))
    if not target.sum():
        return QualityModel(np.zeros(BUCKETS), -np.inf)
    log_ratio = np.log((target + 0.5) / (target.sum() + 0.5 * BUCKETS)) - np.log((raw + 0.5) / (raw.sum() + 0.5 * BUCKETS))
    rows = weigh(marked.filter("half = 1"), log_ratio).select("is_target", "log_weight").collect()
    weight, good = np.array([r["log_weight"] for r in rows]), np.array([r["is_target"] == 1 for r in rows], bool)
    if not good.any():
        return QualityModel(log_ratio, -np.inf)
    order = np.argsort(weight)
    # Cutting below place i loses the good documents before it and keeps the others from it on.
    lost = np.append(0, np.cumsum(good[order])) / good.sum()
    wrong = 1 - np.append(0, np.cumsum(~good[order])) / max(1, (~good).sum())
    best = weight[order][min(int(np.argmin(lost + wrong)), len(order) - 1)]
    return QualityModel(log_ratio, float(min(best, np.quantile(weight[good], lost_share))))


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The exact ``k``-th largest value of a column without nulls, from counts of ever narrower ranges."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    while low < high:
        place = F.width_bucket(F.col(column), F.lit(low), F.lit(high), F.lit(1024))
        ranges = values.filter(F.col(column).between(low, high)).groupBy(place).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        for found in sorted(ranges, key=lambda r: -r["low"]):
            if k <= found["n"]:
                break
            k -= found["n"]
        low, high = found["low"], found["high"]
    return low


def resample(docs: DataFrame, model: QualityModel, k: int | None = None, seed: int = 0,
             id_column: str = "doc_id") -> DataFrame:
    """Sample ``k`` documents in proportion to their weights, without replacement.

    By default ``k`` is the number of target-like documents. Rows keep their
    columns and get ``log_weight``. The noise is a hash of the document's id,
    so reruns choose the same rows and repeated rows stay or go together;
    ``k`` is exceeded only by rows that tie with the last one chosen.
    """
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit((1 << 52) - 1)) + 1) / F.lit(float(1 << 52))
    key = F.col("log_weight") - F.log(-F.log(draw))
    weighed = weigh(docs, model.log_ratio)
    keys = saved(weighed.select("log_weight", key.alias("key")), "quality-keys")
    if k is None:
        k = keys.filter(F.col("log_weight") >= model.least_weight).count()
    if k <= 0 or keys.isEmpty():
        return weighed.limit(0)
    return weighed.filter(key >= kth_largest(keys, "key", k))
