"""The corpus operators applied to the tables of a corpus folder.

Each function takes ``(spark, base_dir)``, reads whole tables and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintables.llm import credentials, mixing, neighbours, packing, paragraphs, quality, rules, simhash, sketches, toxicity
from chaintables.llm.common import fold, read

#: The tree in which sources are mixed. Long and short texts count as two domains of use.
MIX_LEVELS = {
    "domain": f"if({mixing.WORD_COUNT} >= 1000, 'long form', 'short form')",
    "lang": "lang",
    "source": "source",
}
MIX_WEIGHTS = {"domain": {"long form": 0.5, "short form": 0.5}}


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_network(spark: SparkSession, base_dir: str, docs: DataFrame) -> quality.Network:
    """Learn from the good documents among ``docs``; one fifth of all documents stays unseen."""
    good = read(spark, base_dir, "labels").where("quality = 1").where(fold("doc_id", 5) != 0)
    return quality.fit(docs.where(fold("doc_id", 5) != 0), good)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's chance of being good text, and whether it is kept at 0.3."""
    docs = read(spark, base_dir, "documents")
    return quality.score(docs, quality_network(spark, base_dir, docs)).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts, all spans, and a digest of those that the patterns find."""
    found = credentials.scan(read(spark, base_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    based = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(written(based).cast("binary"), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"), count("guess").alias("n_guess"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often a mix of as many tokens as the corpus has takes each document, in up to four epochs."""
    docs = read(spark, base_dir, "documents").select("doc_id", "lang", "source", "text")
    leaves = mixing.plan(docs, MIX_LEVELS, mixing.WORD_COUNT, share=1.0, epochs=4, weights=MIX_WEIGHTS)
    return mixing.copies(docs, leaves, MIX_LEVELS).select(
        "_row.doc_id", F.col("_level0").alias("domain"), F.col("_level1").alias("lang"), F.col("_level2").alias("source"),
        F.col("budget").alias("source_budget"), F.col("_copies").alias("copies"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash of every document over three-word shingles, and its group at up to three differing bits."""
    found = simhash.near_duplicates(read(spark, base_dir, "documents"), shingle=3, bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs; the first document of each is kept."""
    found = sketches.near_duplicates(read(spark, base_dir, "documents"), shingle=2, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document goes in training sequences of 1,024 tokens."""
    return packing.pack(read(spark, base_dir, "documents"), tokenizer_file(), capacity=1024, end_id=2)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of 19 words and more that several documents have, and in which documents to remove them."""
    return paragraphs.repeated_passages(read(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest of all embeddings for each whose id is a multiple of 100, by exact search."""
    vectors = read(spark, base_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10, relax=1.0)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's chance of being toxic, and whether its language's threshold flags it; one quarter of documents stays unseen."""
    docs = read(spark, base_dir, "documents")
    net = toxicity.fit(docs, read(spark, base_dir, "labels").where(fold("doc_id", 4) != 2))
    return toxicity.score(docs, net).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
                                            (F.col("score") >= F.col("threshold")).alias("flagged"))


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of every document that the quality rules use, and their verdict."""
    return rules.judge(read(spark, base_dir, "documents"))
