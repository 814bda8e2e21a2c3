"""Fixity audit of web archives: find damaged records of a replica without comparing every record.

Each record is hashed where it is stored. Hashes roll up into a Merkle tree per archive
whose nodes are ranges of offsets: a node's hash covers its children in offset order, and
each level joins ``2 ** STEP`` neighbouring ranges. Two copies of an archive are the same
if their roots are. Where roots differ, only children of differing nodes are compared,
down to single records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintables.llm import common

#: Levels join 2 ** STEP ranges; the lowest ranges span 2 ** RANGE bytes.
STEP, RANGE = 4, 20


def _node_hash() -> Column:
    """Hash over the places and hashes of a node's children in their order; repeated rows count once."""
    children = F.transform(F.sort_array(F.collect_set(F.struct("place", "hash"))), lambda c: F.concat_ws(":", c["place"], c["hash"]))
    return F.sha2(F.array_join(children, ",").cast("binary"), 256)


def tree(records: DataFrame, smallest_range: int = RANGE) -> list[DataFrame]:
    """Levels of the trees of all archives of all copies, leaves first and roots last.

    ``records`` has ``copy``, ``archive``, ``offset`` and the bytes ``record``; null bytes
    count as empty. Each level has ``copy``, ``archive``, ``place`` and ``hash``; ``place``
    is the offset of a record, then the number of a range.
    """
    leaves = records.select("copy", "archive", F.col("offset").cast("long").alias("place"),
                            F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256).alias("hash")).where("archive is not null and place is not null")
    levels = [common.checkpointed(leaves)]
    last = levels[0].agg(F.max("place")).first()[0] or 0
    shift = smallest_range
    while True:
        above = levels[-1].groupBy("copy", "archive", F.shiftright("place", shift).alias("range")).agg(_node_hash().alias("hash"))
        levels.append(common.checkpointed(above.withColumnRenamed("range", "place")))
        last >>= shift
        shift = STEP
        if not last:
            return levels


def audit(original: DataFrame, replica: DataFrame, smallest_range: int = RANGE) -> DataFrame:
    """Records in which ``replica`` differs from ``original``: ``archive``, ``offset``, ``damage``, both hashes.

    Both have ``archive``, ``offset`` and ``record``. ``damage`` is ``altered``,
    ``missing`` (from the replica) or ``extra``. Rows without archive or offset are not
    audited. If a copy holds different records at one offset, the smallest hash stands for them.
    """
    columns = ["archive", "offset", "record"]
    levels = tree(original.select(F.lit(0).alias("copy"), *columns).union(replica.select(F.lit(1).alias("copy"), *columns)), smallest_range)

    def differing(level: DataFrame) -> DataFrame:
        sides = [F.min(F.when(F.col("copy") == c, F.col("hash"))).alias(name) for c, name in enumerate(("original_hash", "replica_hash"))]
        many = [F.max(F.when(F.col("copy") == c, F.col("hash"))) for c in (0, 1)]
        found = level.groupBy("archive", "place").agg(*sides, many[0].alias("_a"), many[1].alias("_b"))
        return found.where("not (original_hash <=> replica_hash and _a <=> _b)").drop("_a", "_b")

    def below(above: DataFrame, level_and_shift: tuple[DataFrame, int]) -> DataFrame:
        level, shift = level_and_shift
        parents = above.select("archive", F.col("place").alias("parent"))
        inside = level.withColumn("parent", F.shiftright("place", shift)).join(parents, ["archive", "parent"], "left_semi")
        return differing(inside.select("copy", "archive", "place", "hash"))

    shifts = [smallest_range] + [STEP] * (len(levels) - 2)
    damaged = reduce(below, list(zip(levels[:-1], shifts))[::-1], differing(levels[-1]))
    damage = F.when(F.col("replica_hash").isNull(), "missing").when(F.col("original_hash").isNull(), "extra").otherwise("altered")
    return damaged.select("archive", F.col("place").alias("offset"), damage.alias("damage"), "original_hash", "replica_hash")
