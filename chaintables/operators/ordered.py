"""Running aggregates over long ordered sequences without one task per key.

A plain ``Window.partitionBy(chain).orderBy(time)`` sends every row of a chain
to one task; a busy chain can hold a large share of all rows. These helpers
split each key's sequence into buckets (ranges of about equally many rows, see
``in_ranges``, or fixed ranges of heights): the running value inside a bucket
is a window over (key, bucket), and the carry from earlier buckets is a prefix
over the small per-bucket summary table. Both windows are bounded by bucket
size or bucket count, never by the key's full history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaintables.session import materialize


def in_ranges(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``df`` with ``range``: a bucket that rises along ``order`` within each key.

    All ranges hold about the same number of rows, however fast a key's rows come, and
    there are as many as shuffle partitions. They are drawn from a sample of the rows, so the
    result is checkpointed to stay the same for every reader.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(parts, *keys, *order).withColumn("range", F.spark_partition_id()))


def _bucket_window(keys, order, end=0):
    return Window.partitionBy(*keys, "_bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)


def _carry(summary: DataFrame, keys: list[str], value: str, fn) -> DataFrame:
    earlier = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    return summary.select(*keys, "_bk", fn(value).over(earlier).alias("_carry"))


def prefix_max(df: DataFrame, keys: list[str], order: list[str], value: str, bucket: Column,
               out: str, inclusive: bool = True) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows of the same key up to this row.

    Rows are ordered by ``order``; ``bucket`` must be non-decreasing along that
    order (e.g. the range of ``in_ranges``). ``inclusive=False``
    excludes the row itself (the max over strictly earlier rows).
    """
    whole = Window.partitionBy(*keys, "_bk")
    b = (df.withColumn("_bk", bucket)
         .withColumn("_within", F.max(value).over(_bucket_window(keys, order, 0 if inclusive else -1)))
         .withColumn("_bmax", F.max(value).over(whole)))
    summary = b.select(*keys, "_bk", "_bmax").dropDuplicates([*keys, "_bk"])
    carry = _carry(summary, keys, "_bmax", F.max)
    return (b.join(carry, on=[*keys, "_bk"], how="left")
            .withColumn(out, F.greatest("_carry", "_within"))
            .drop("_bk", "_carry", "_within", "_bmax"))


def previous_value(df: DataFrame, keys: list[str], order: list[str], value: str, bucket: Column,
                   out: str) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row of the same key (null for the first)."""
    within = Window.partitionBy(*keys, "_bk").orderBy(*order)
    whole = Window.partitionBy(*keys, "_bk")
    b = (df.withColumn("_bk", bucket)
         .withColumn("_prev", F.lag(value).over(within))
         .withColumn("_first", F.row_number().over(within) == 1)
         .withColumn("_blast", F.max_by(F.col(value), F.struct(*order)).over(whole)))
    summary = b.select(*keys, "_bk", "_blast").dropDuplicates([*keys, "_bk"])
    earlier = Window.partitionBy(*keys).orderBy("_bk")
    carry = summary.select(*keys, "_bk", F.lag("_blast").over(earlier).alias("_carry"))
    return (b.join(carry, on=[*keys, "_bk"], how="left")
            .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev")))
            .drop("_bk", "_carry", "_prev", "_first", "_blast"))


def global_position(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                    out: str) -> DataFrame:
    """Add ``out`` = 1-based position of each row within its key, in ``order``.

    ``row_number`` inside each (key, bucket) plus the number of rows in the
    key's earlier buckets (a prefix over the small per-bucket table).
    ``bucket`` must be non-decreasing along ``order``.
    """
    within = Window.partitionBy(*keys, "_bk").orderBy(*order)
    whole = Window.partitionBy(*keys, "_bk")
    b = (df.withColumn("_bk", bucket)
         .withColumn("_rn", F.row_number().over(within))
         .withColumn("_n", F.count(F.lit(1)).over(whole)))
    summary = b.select(*keys, "_bk", "_n").dropDuplicates([*keys, "_bk"])
    carry = _carry(summary, keys, "_n", F.sum)
    return (b.join(carry, on=[*keys, "_bk"], how="left")
            .withColumn(out, (F.coalesce(F.col("_carry"), F.lit(0)) + F.col("_rn")).cast("bigint"))
            .drop("_bk", "_carry", "_rn", "_n"))
