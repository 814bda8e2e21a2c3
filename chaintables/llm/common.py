"""Helpers shared by the corpus operators: reading, lineage cuts, hash folds, components."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``; all executors share it.

    Only a local session without that setting gets a temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so later steps read it instead of recomputing it."""
    df.sparkSession.sparkContext.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like ``checkpointed``, for large tables: written as Parquet, which takes less room than a checkpoint.

    Spark deletes the shuffle files of the write as soon as it is done, since later steps read the table.
    """
    spark = df.sparkSession
    path, cleanup = f"{shared_folder(spark)}/table-{uuid.uuid4().hex}", "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup, "false")
    spark.conf.set(cleanup, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(cleanup, before)
    return spark.read.parquet(path)


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its id as text, modulo ``folds``. A null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds


def hash_sample(df: DataFrame, key: str, rows: int, seed: int) -> DataFrame:
    """About ``rows`` rows chosen by the hash of ``key``; all rows if there are no more than that.

    The same rows come out on every run and after a lost task.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 40)) < int(rows / total * (1 << 40)))


def utf8(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a text column; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for work that needs much more memory than a row takes."""
    for batch in batches:
        yield from (batch.slice(low, rows) for low in range(0, len(batch), rows))


def rows_of(schema: pa.Schema, columns: Iterable) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of a graph given as edges ``(a, b)`` of longs.

    Returns ``(node, root)`` for every node of an edge, ``root`` being the
    smallest node that can be reached. Alternates two steps that hang every
    node on the smallest neighbour seen so far, until the edges form stars;
    the number of rounds grows with the logarithm of the longest path. Each
    round is written to the checkpoint folder. Nothing is gathered on the
    driver but a count and a sum.
    """
    down = checkpointed(edges.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct())
    before = None
    while True:
        state = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == before:
            return down.selectExpr("a node", "b root").union(down.selectExpr("b", "b").distinct())
        before = tuple(state)
        # Larger neighbours of a node move to the smallest of its neighbourhood.
        both = down.union(down.selectExpr("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) m")
        up = both.join(low, "a").where("b > a").selectExpr("b a", "m b").distinct()
        # So do its smaller neighbours, and the node itself.
        low = up.groupBy("a").agg(F.min("b").alias("m"))
        down = checkpointed(up.join(low, "a").selectExpr("b a", "m b").where("a <> b").union(low).distinct())
