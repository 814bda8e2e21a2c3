"""Prepare a folder of documents for training: filter, deduplicate, redact, mix and pack.

    python corpus_pipeline.py CORPUS_DIR OUTPUT_DIR

Each stage takes the documents that the one before kept. Its result is written as
Parquet below ``spark.checkpoint.dir`` and read again, so a lost executor costs at
most a part of one stage.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chaintables.llm import credentials, mixing, packing, quality, queries, simhash
from chaintables.llm.common import read, shared_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, queries.quality_network(spark, sf_dir, docs), least=0.3)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one(docs, shingle=3, bits=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their texts."""
    return credentials.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents for nine tenths of the tokens, none repeated, spread over domains, languages and sources."""
    return mixing.mix(docs, queries.MIX_LEVELS, mixing.WORD_COUNT, share=0.9, epochs=1, weights=queries.MIX_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1,024 tokens."""
    return packing.pack(docs, queries.tokenizer_file(), capacity=1024, end_id=2)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_text),
    ("SimHash near-dedup", drop_near_copies),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``sf_dir``; the result lists packed pieces."""
    docs = read(spark, sf_dir, "documents")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
