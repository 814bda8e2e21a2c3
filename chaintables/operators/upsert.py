"""A table that keeps the latest row per key and is rewritten only where a merge changes it.

Rows lie in hash buckets of their key. A merge writes the buckets that gain a row as a new
version and then, in one small file, the list of the version that holds each bucket:

  {path}/data/version=N/bucket=K/...   rows of the buckets that merge N changed
  {path}/versions/version=N/...        version of every bucket after merge N

The list makes a merge visible as a whole. Readers take the newest one, so they see the table
before a merge or after it, and a merge that failed has changed nothing. Files of other
buckets stay as they are, and merging rows that the table already has writes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintables.session import materialize

#: Buckets of a new table. A bucket is written by one task, so choose more for tables beyond some 50 GB.
BUCKETS = 64


def bucket_versions(spark: SparkSession, path: str) -> tuple[int, dict[int, int]]:
    """Number of the last merge, and the version that holds each bucket; (0, {}) before the first merge."""
    try:
        lists = spark.read.parquet(f"{path}/versions")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    last = lists.agg(F.max("version")).first()[0]
    return last, {r["bucket"]: r["held_by"] for r in lists.where(F.col("version") == last).collect()}


def read_merged(spark: SparkSession, path: str) -> DataFrame | None:
    """The table's current rows; null before the first merge."""
    _, held = bucket_versions(spark, path)
    return _rows(spark, path, held).drop("version", "bucket") if held else None


def _rows(spark: SparkSession, path: str, held: dict[int, int]) -> DataFrame:
    by_version: dict[int, list[int]] = {}
    for bucket, version in held.items():
        by_version.setdefault(version, []).append(bucket)
    current = [(F.col("version") == v) & F.col("bucket").isin(buckets) for v, buckets in by_version.items()]
    return spark.read.parquet(f"{path}/data").where(reduce(lambda a, b: a | b, current, F.lit(False)))


def merge_by_key(rows: DataFrame, path: str, keys: list[str], order: list[str], buckets: int = BUCKETS) -> int:
    """Merge ``rows`` into the table at ``path``; returns how many buckets were written anew.

    Of all rows with equal ``keys`` the one with the greatest ``order`` columns stays; keys compare null-safe.
    ``buckets`` counts for a new table only. Of two merges at a time the later one to finish fails and has to run again.
    """
    spark = rows.sparkSession
    last, held = bucket_versions(spark, path)
    number = F.pmod(F.xxhash64(*keys), F.lit(len(held) or buckets)).cast("int")
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), F.struct(*order)).alias("_row")).select("_row.*").withColumn("bucket", number)
    same = reduce(lambda a, b: a & b, (F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in keys))
    if held:
        old = _rows(spark, path, held).drop("version")
        later = F.struct(*[F.col(f"new.{c}") for c in order]) > F.struct(*[F.col(f"old.{c}") for c in order])
        newest = newest.alias("new").join(old.alias("old"), same, "left").where(F.col("old.bucket").isNull() | later).select("new.*")
    newest = materialize(newest)
    touched = [r["bucket"] for r in newest.select("bucket").distinct().collect()]
    if held and not touched:
        return 0
    whole = newest
    if held:
        whole = newest.unionByName(old.where(F.col("bucket").isin(touched)).alias("old").join(newest.alias("new"), same, "left_anti"))
    whole.repartition("bucket").write.partitionBy("bucket").parquet(f"{path}/data/version={last + 1}")
    now = dict.fromkeys(range(buckets), last + 1) | held | dict.fromkeys(touched, last + 1)
    spark.createDataFrame(list(now.items()), "bucket int, held_by long").coalesce(1).write.parquet(f"{path}/versions/version={last + 1}")
    return len(touched)
