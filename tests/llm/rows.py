"""Small made-up document tables for the tests."""

from __future__ import annotations

import os

SCHEMA = "doc_id long, text string, start string, length int, ids string"


def documents(spark, texts):
    """A document for each text, with extra columns named like those that operators add."""
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(texts)], SCHEMA)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
