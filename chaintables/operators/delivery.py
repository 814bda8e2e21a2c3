"""Delivery-side tables: routing of entity rows, broker delivery reports and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintables.operators.feed import wanted_routes


def route_entities(event_ids: DataFrame, routes: DataFrame, profiles: DataFrame) -> DataFrame:
    """(topic, id, chain_uid, block_number) for every row of an entity its chain requests.

    ``routes`` has a handful of rows per chain (one per entity), so it is
    joined together with the per-chain requested entity lists.
    """
    dest = wanted_routes(routes, profiles)
    return (event_ids.join(dest, on=["chain_uid", "entity"])
            .select("topic", "id", "chain_uid", "block_number"))


def topic_counters(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("batch_id").alias("batches"),
        F.count_if(F.col("delivered")).alias("delivered"),
        F.count_if(~F.col("delivered")).alias("failed"),
        F.count_distinct("msg_key").alias("distinct_keys"))


def dedup_by_id(deliveries: DataFrame) -> DataFrame:
    """Latest delivered message per (topic, key), as a compacted topic keeps it, with its ``append_time``."""
    d = deliveries.where(F.col("delivered"))
    latest = F.max(F.struct("append_time", "delivery_id"))
    return d.groupBy("topic", "msg_key").agg(latest.alias("_m"), F.count(F.lit(1)).alias("copies")).select(
        "topic", "msg_key", "_m.delivery_id", "copies", "_m.append_time")


def duplicate_delivery_report(deliveries: DataFrame) -> DataFrame:
    per_key = (deliveries.where(F.col("delivered"))
               .groupBy("topic", "msg_key").agg(F.count(F.lit(1)).alias("_n")))
    return per_key.groupBy("topic").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("_n") > 1).alias("duplicated_keys"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("surplus"))


def delivery_completeness(expected: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Expected (topic, id) messages with no delivered message of that topic and key.

    Both sides grow with what was ingested, so they are merged: keys compress well, and by
    the size of its files the log would pass for one that fits every task.
    """
    exp = expected.groupBy("topic", "id").agg(F.min("block_number").alias("block_number"))
    got = (deliveries.where(F.col("delivered"))
           .select("topic", F.col("msg_key").alias("id")).distinct())
    return exp.join(got.hint("merge"), on=["topic", "id"], how="left_anti")
