"""A local session with a checkpoint folder, and documents with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, component_id long"


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and long texts, copies, a repeated row and clashing column names."""
    prose = "The committee met on Tuesday and agreed that the bridge over the river needs new railings before the winter comes. " * 3
    rows = [
        (1, prose, "en", "a", 1, 0.5, 9), (2, prose, "en", "a", 1, None, None), (2, prose, "en", "a", 1, None, None),
        (3, None, None, None, None, None, None), (4, "", "de", "b", 0, 1.0, 1), (None, "lost its id", "en", "b", 3, 1.0, 1),
        (5, "word " * 30_000, "en", "a", 5, 1.0, 1), (6, 'login: password = "hunter2hunter2" ok', "fr", None, 6, 1.0, 1),
        (7, " \n\t ", None, "a", 7, 1.0, 1), (8, "Ünïcode – “text”, ½ 日本語 <|endoftext|>", "es", "b", 8, 1.0, 1),
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
