"""Sinks: message envelopes, sink-type normalisation and file outputs.

Entity rows leave as (topic, key, value) messages — the column contract of
Spark's Kafka sink — or as files. Values are compact JSON keeping nulls; big
integers stay decimal text so no consumer sees a rounded number.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintables.functions.hexnum import decode_hex_columns
from chaintables.functions.jsonv import has_key, json_string_only, select_parsed
from chaintables.operators.entities import header_ok
from chaintables.operators.identity import transaction_id
from chaintables.session import checkpoint_dir

JSON_OPTIONS = {"ignoreNullFields": "false"}


def json_value(cols: list[str]):
    """Compact JSON object of the given columns, in order, nulls kept."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_OPTIONS)


def sink_envelope(enriched: DataFrame, columns: list[str]) -> DataFrame:
    """key = the transaction's event id, value = JSON of ``columns`` plus id."""
    with_id = enriched.withColumn("id", transaction_id(F.col("block_hash"), F.col("transaction_index"),
                                                       F.col("hash")))
    return with_id.select(F.col("id").alias("key"), json_value([*columns, "id"]).alias("value"))


def normalize_entity(bundle: DataFrame) -> DataFrame:
    """Header fields coerced to sink types; ``nonce_ok`` false when the nonce overflows int64.

    Columns: chain_uid, number, nonce_ok, withdrawals (compact JSON, keys as
    received), total_difficulty and base_fee_per_gas (decimal text).
    """
    bv = F.col("_bv")
    parsed = (select_parsed(bundle, ["chain_uid", "block_payload"], _bv="block_payload")
              .where(header_ok("_bv")))
    nonce = json_string_only(bv, "nonce")
    texts = parsed.select(
        "chain_uid",
        json_string_only(bv, "number").alias("number"),
        nonce.alias("_nonce_big"), nonce.alias("_nonce_dec"),
        F.coalesce(F.get_json_object("block_payload", "$.withdrawals"), F.lit("[]")).alias("withdrawals"),
        # An absent key counts as zero; an explicit JSON null stays null.
        F.when(~has_key(bv, "totalDifficulty"), F.lit("0x0"))
         .otherwise(json_string_only(bv, "totalDifficulty")).alias("total_difficulty"),
        json_string_only(bv, "baseFeePerGas").alias("base_fee_per_gas"))
    values = decode_hex_columns(texts, ("number", "_nonce_big"),
                                ("_nonce_dec", "total_difficulty", "base_fee_per_gas"))
    overflow = F.col("_nonce_dec").isNotNull() & F.col("_nonce_big").isNull()
    return values.select("chain_uid", "number", (~overflow).alias("nonce_ok"), "withdrawals",
                         "total_difficulty", "base_fee_per_gas")


def overflow_failures(bundle: DataFrame) -> DataFrame:
    """Failure rows (as ``validation.capture_failures``) of headers whose nonce overflows int64."""
    return normalize_entity(bundle).where("not nonce_ok").select(
        "chain_uid", F.col("number").alias("block_number"), F.lit("block").alias("entity"), F.lit("sink").alias("stage"),
        F.lit("ValueOverflow").alias("error_type"), F.lit("nonce exceeds a signed 64-bit integer").alias("error_message"),
        F.to_json(F.struct("number", F.lit("nonce").alias("field"))).alias("payload"), F.lit("{}").alias("context"),
        F.lit(None).cast("string").alias("request_id"))


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run's outputs."""
    return f"{checkpoint_dir(spark)}/{name}/{uuid.uuid4().hex}"


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").json(path, ignoreNullFields=False)


def write_typed(df: DataFrame, path: str, partition_by=()) -> None:
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def sink_roundtrip(df: DataFrame, base_path: str) -> tuple[DataFrame, DataFrame]:
    """Write rows as JSON lines and as Parquet, read both back with the declared schema."""
    spark = df.sparkSession
    schema = df.schema
    write_json_lines(df, f"{base_path}/jsonl")
    write_typed(df, f"{base_path}/parquet")
    from_json_lines = spark.read.schema(schema).json(f"{base_path}/jsonl")
    from_typed = spark.read.schema(schema).parquet(f"{base_path}/parquet")
    return from_json_lines, from_typed
