"""Enrichment joins: receipts onto transactions, block context onto logs and traces.

All joins are equi-joins that Catalyst plans: the receipt side is first
reduced to one row per (chain_uid, block_number, transaction_hash), keeping the
receipt later in the array, and that reduction's hash partitioning is reused
by the join. Block headers are one row per block, so AQE can turn the block
side into a broadcast at run time when its measured size allows, and its skew
handling splits the log partitions of unusually large blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECEIPT_FIELDS = [
    ("status", "receipt_status"), ("gas_used", "receipt_gas_used"),
    ("cumulative_gas_used", "receipt_cumulative_gas_used"),
    ("contract_address", "receipt_contract_address"),
    ("effective_gas_price", "receipt_effective_gas_price"),
    ("transaction_type", "receipt_transaction_type"), ("l1_fee", "receipt_l1_fee"),
    ("l1_gas_used", "receipt_l1_gas_used"), ("l1_gas_price", "receipt_l1_gas_price"),
    ("l1_fee_scalar", "receipt_l1_fee_scalar"), ("blob_gas_price", "receipt_blob_gas_price"),
    ("blob_gas_used", "receipt_blob_gas_used"),
]
RECEIPT_OUTPUT = [out for _, out in RECEIPT_FIELDS]


def latest_receipt_per_hash(receipts: DataFrame) -> DataFrame:
    """One receipt per (chain_uid, block_number, transaction_hash): the later array element."""
    payload = F.struct(*[F.col(src).alias(out) for src, out in RECEIPT_FIELDS])
    return (receipts.where(F.col("transaction_hash").isNotNull())
            .groupBy("chain_uid", "block_number", "transaction_hash")
            .agg(F.max_by(payload, F.col("receipt_pos")).alias("_r"))
            .select("chain_uid", "block_number", F.col("transaction_hash").alias("hash"),
                    *[F.col(f"_r.{out}").alias(out) for out in RECEIPT_OUTPUT]))


def enrich_transactions(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Left join of transactions to their block's receipt by hash; adds receipt_* columns.

    ``receipts`` must carry ``receipt_pos`` (see ``parse_receipts(with_position=True)``).
    Null hashes never match; receipt key columns are not copied.
    """
    r = latest_receipt_per_hash(receipts)
    return transactions.join(r, on=["chain_uid", "block_number", "hash"], how="left")


def _block_context(blocks: DataFrame) -> DataFrame:
    return blocks.select("chain_uid", F.col("number").alias("block_number"),
                         F.col("hash").alias("_b_hash"), F.col("timestamp").alias("_b_ts"),
                         F.lit(True).alias("_b_match"))


def enrich_logs(logs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Give each log its block's hash and timestamp; a matched block overwrites both."""
    j = logs.join(_block_context(blocks), on=["chain_uid", "block_number"], how="left")
    matched = F.col("_b_match").isNotNull()
    return (j.withColumn("block_hash", F.when(matched, F.col("_b_hash")).otherwise(F.col("block_hash")))
             .withColumn("block_timestamp",
                         F.when(matched, F.col("_b_ts")).otherwise(F.col("block_timestamp")))
             .drop("_b_hash", "_b_ts", "_b_match"))


def enrich_traces(traces: DataFrame, blocks: DataFrame) -> DataFrame:
    """Give each trace row its block's hash and timestamp (null when no block matches)."""
    return (traces.join(_block_context(blocks), on=["chain_uid", "block_number"], how="left")
            .withColumnRenamed("_b_hash", "block_hash").withColumnRenamed("_b_ts", "block_timestamp")
            .drop("_b_match"))
