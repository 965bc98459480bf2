"""The operators of this package applied to the tables of a dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm import (
    ann, byte_bpe, chat, chunk_reuse, exact_search, jaccard, language, packing, quality, repeated_lines, token_files)


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The document table of a dataset folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with their places in sequences of at most 1024 tokens."""
    pieces = packing.token_pieces(documents(spark, root), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place, size and checksum in the token files, read back from them."""
    files = token_files.write_token_files(documents(spark, root), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of token ids, and digests of the ids and of the text they decode to."""
    encoded = chunk_reuse.encode_documents(
        documents(spark, root), tokenizer_file("word_bpe_49k.json"), decode=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of byte-level ids, and digests of the ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ids = documents(spark, root).select("doc_id", byte_bpe.encoded("text", ranks).alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(byte_bpe.decoded("ids", ranks), 256).alias("decoded_sha256"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that importance resampling keeps for their likeness to those labelled good, with their weights."""
    docs = documents(spark, root)
    model = quality.fit(docs, spark.read.parquet(f"{root.rstrip('/')}/labels.parquet"))
    return quality.resample(docs, model).select("doc_id", "log_weight")


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's predicted language; a third of the documents is never learned from."""
    docs = documents(spark, root).select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    vocabulary = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    model = language.fit(docs.filter(~F.col("held_out")), vocabulary)
    return language.identify(docs.drop("lang"), model, vocabulary).select("doc_id", "held_out", "lang_pred", "score")


def embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The vector table of a dataset folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")


def exact_matches(spark: SparkSession, root: str) -> DataFrame:
    """The five largest integer inner products of every fiftieth vector with all others."""
    return exact_search.largest_products(embeddings(spark, root), F.col("id") % 50 == 0, k=5)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth vector."""
    return ann.nearest(embeddings(spark, root), F.col("id") % 20 == 0, k=20)


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of texts that share nine tenths of their word trigrams."""
    return jaccard.similar_documents(documents(spark, root), words=3, percent=90)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the passages that earlier documents hold, and how many lines that took."""
    docs = documents(spark, root).select("doc_id", "text")
    return repeated_lines.without_repeated_lines(docs)


def conversation_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as a training text for each of its speakers, with the spans to train on."""
    return chat.perspectives(spark.read.parquet(f"{root.rstrip('/')}/conversations.parquet"))
