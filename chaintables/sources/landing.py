"""The landed tables of an ingestion service, read from a base folder.

Each table is one Parquet dataset ``{base}/{name}.parquet``. Reads are lazy,
so Catalyst prunes columns and pushes filters down to the Parquet scan.

  chain_profiles  chain dimension (small, fixed)
  rpc_landing     one row per JSON-RPC response as landed (the large table)
  head_polls      chain head observations per upstream
  ingest_runs     run requests typed by operators
  dlq_log         dead-letter topic, every state change appended
  cursor_log      cursor topic (compacted key space)
  delivery_log    broker delivery reports
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("chain_profiles", "rpc_landing", "head_polls", "ingest_runs",
          "dlq_log", "cursor_log", "delivery_log")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
