"""Language identification and quality sampling on held-out and made-up texts."""

from __future__ import annotations

import base64
import math
import os
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from casebook.llm import language, quality
from tests.conftest import dataset
from tests.llm.rows import documents, tokenizer_file

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def test_no_piece_reaches_from_a_visible_character_into_white_space():
    with open(tokenizer_file(VOCABULARY), "rb") as f:
        pieces = [base64.b64decode(line.split()[0]) for line in f]
    assert not [p for p in pieces if re.search(rb"[^ \t-\r][ \t-\r]", p)]


def test_all_segmentations_are_summed_however_long_the_word():
    with open(tokenizer_file(VOCABULARY), "rb") as f:
        known = sorted({base64.b64decode(line.split()[0]) for line in f} | {bytes([b]) for b in range(256)})
    numbers = {piece: i for i, piece in enumerate(known)}
    vocabulary = language.Vocabulary(tokenizer_file(VOCABULARY))
    pieces = np.append(np.random.default_rng(0).random((len(known), 2)) / 100, np.zeros((1, 2)), axis=0)
    long = "internationalisation" * 3 + "и так далее" + "素早い茶色の狐" * 40
    column = pa.array(["the then", None, "then the", long, "Ab" * 900])
    words, number, text = language.distinct_words(column)
    assert text.tolist() == [0, 0, 2, 2, 3, 3, 3, 4]
    totals = language.forward(vocabulary, pieces, words)
    counts = np.arange(1, len(words.sizes) + 1)
    expected = np.zeros(len(known))
    for start, size, total, count in zip(words.starts, words.sizes, totals, counts, strict=True):
        word = words.flat[start:start + size].tobytes()
        # Exact fractions of whole numbers don't get too small, whatever the word's length.
        ways = [[Fraction(1)] + [Fraction(0)] * size for _ in range(2)]
        spans = [(a, b, numbers[word[a:b]]) for b in range(1, size + 1)
                 for a in range(max(0, b - vocabulary.longest), b) if word[a:b] in numbers]
        for k, reached in enumerate(ways):
            for a, b, piece in spans:
                reached[b] += reached[a] * Fraction(int(pieces[piece, k] * 2**40), 2**40)
            whole = reached[size]
            log = math.log(whole.numerator) - math.log(whole.denominator)
            assert math.isclose(total[k], log, rel_tol=1e-6)
        if size < 100:
            rest = [Fraction(0)] * size + [Fraction(int(count)) / ways[0][size]]
            for a, b, piece in reversed(spans):
                share = Fraction(int(pieces[piece, 0] * 2**40), 2**40) * rest[b]
                rest[a] += share
                expected[piece] += float(share * ways[0][a])
    short = np.searchsorted(-words.sizes, -99)
    learned = language.Words(words.flat, words.starts[short:], words.sizes[short:])
    assert np.allclose(language.expected_pieces(vocabulary, pieces[:, 0], learned, counts[short:]), expected, rtol=1e-5)


def test_language_of_held_out_texts(spark):
    docs = spark.read.parquet(os.path.join(dataset("sf0.01"), "documents.parquet"))
    model = language.fit(docs.filter("doc_id % 3 <> 1"), tokenizer_file(VOCABULARY))
    found = language.identify(docs.filter("doc_id % 3 = 1"), model, tokenizer_file(VOCABULARY))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
    odd = language.identify(documents(spark, [None, "", "12 !", "der die das und ist"]), model, tokenizer_file(VOCABULARY))
    assert [r["lang_pred"] for r in odd.orderBy("doc_id").collect()][:3] == ["und"] * 3
    assert odd.filter("score < 0 or score > 1").count() == 0
    unknown = language.fit(docs.withColumn("lang", F.lit(None).cast("string")), tokenizer_file(VOCABULARY))
    assert language.identify(docs, unknown, tokenizer_file(VOCABULARY)).filter("lang_pred <> 'und'").count() == 0


def test_quality_of_held_out_texts(spark):
    root = dataset("sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(root, f"{name}.parquet")) for name in ("documents", "labels"))
    model = quality.fit(docs, labels.filter("doc_id % 2 = 0"))
    kept = quality.resample(docs, model).select("doc_id").withColumn("kept", F.lit(1))
    shares = dict(labels.filter("doc_id % 2 = 1").join(kept, "doc_id", "left").groupBy("quality")
                  .agg(F.avg(F.coalesce("kept", F.lit(0)))).collect())
    assert shares[1] > 0.97
    assert shares[0] < 0.15


def test_sampling_follows_weights_and_size(spark):
    docs = documents(spark, [None, "", "ab", *(f"plain text {i} of words" for i in range(300))])
    even = quality.QualityModel(np.zeros(quality.BUCKETS), 0.0)
    assert quality.resample(docs, even).count() == 303
    some = [{r["doc_id"] for r in quality.resample(docs, even, k=100, seed=s).collect()} for s in (1, 1, 2)]
    assert some[0] == some[1] != some[2]
    assert len(some[0]) == len(some[2]) == 100
    assert quality.resample(docs.limit(0), even).count() == 0
    assert quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int")).least_weight == -np.inf


def test_kth_largest_is_exact(spark):
    rng = np.random.default_rng(5)
    values = [float(x) for x in np.append(rng.normal(size=2000) ** 5, [3.0] * 50)]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 17, 1000, 2050):
        assert quality.kth_largest(table, "v", k) == sorted(values, reverse=True)[k - 1]
