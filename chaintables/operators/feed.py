"""Everything that complete blocks hold, as full entity rows and as keyed messages."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintables.operators import enrich as J
from chaintables.operators import entities as E
from chaintables.operators import identity as I
from chaintables.operators import traces as T
from chaintables.operators.sinks import json_value
from chaintables.session import materialize

#: Wire fields that consumers get beside the columns of the parsers.
BLOCK_FIELDS = [*E.BLOCK_COLUMNS, *E.BLOCK_ROOTS]
TRANSACTION_FIELDS = [*E.TRANSACTION_COLUMNS, "v", "r", "s", *J.RECEIPT_OUTPUT]
TRACE_FIELDS = [*T.FLAT_COLUMNS, "block_hash", "block_timestamp", "status", "trace_method"]


def full_rows(done: DataFrame, blocks: DataFrame | None = None, now_ms: int | None = None) -> dict[str, DataFrame]:
    """Entity tables of a bundle of complete blocks with every field of their schema.

    Each row has its ``type`` (the entity), its event ``id`` and ``ingest_timestamp``
    (``now_ms``, else the present). ``blocks`` is the parsed block table when the caller has already written
    it; logs and traces then take their block context from it instead of parsing every header again.
    """
    blocks = E.parse_blocks(done) if blocks is None else blocks
    transactions = J.enrich_transactions(E.parse_transactions(done), E.parse_receipts(done, with_position=True))
    logs = J.enrich_logs(E.parse_logs(done), blocks)
    traces = J.enrich_traces(T.parse_traces(done, full=True), blocks).withColumns({
        "status": F.lit(None).cast("string"), "trace_method": F.when(F.col("trace_source") == "geth", "debug_trace").otherwise("trace_block")})
    ids = {"block": I.block_id(F.col("hash")), "log": I.log_id(F.col("transaction_hash"), F.col("log_index")),
           "transaction": I.transaction_id(F.col("block_hash"), F.col("transaction_index"), F.col("hash")), "trace": I.trace_event_id(F.col("trace_id"))}
    rows = {"block": (blocks, BLOCK_FIELDS), "transaction": (transactions, TRANSACTION_FIELDS), "log": (logs, E.LOG_COLUMNS), "trace": (traces, TRACE_FIELDS)}
    at = F.lit(int(time.time() * 1000) if now_ms is None else now_ms).cast("bigint")
    return {f"{entity}s": df.select(F.lit(entity).alias("type"), *fields, ids[entity].alias("id"), at.alias("ingest_timestamp"))
            for entity, (df, fields) in rows.items()}


def entity_feed(done: DataFrame, routes: DataFrame, profiles: DataFrame, now_ms: int) -> DataFrame:
    """One message per block, transaction, log and trace that its chain's profile lists.

    ``value`` is a JSON object with every field of the row, nulls kept; quantities beyond 64 bits are decimal text.
    Columns: topic, msg_key, chain_uid, block_number, value, ingest_timestamp. Headers are parsed once, for
    their own messages and as the context of logs and traces.
    """
    messages = None
    for df in full_rows(done, materialize(E.parse_blocks(done)), now_ms).values():
        height = "number" if "number" in df.columns else "block_number"
        fields = [c for c in df.columns if c not in ("chain_uid", "ingest_timestamp")]
        part = df.select(F.col("type").alias("entity"), F.col("id").alias("msg_key"), "chain_uid", F.col(height).alias("block_number"),
                         json_value(fields).alias("value"), "ingest_timestamp")
        messages = part if messages is None else messages.unionByName(part)
    return (messages.join(wanted_routes(routes, profiles), on=["chain_uid", "entity"])
            .select("topic", "msg_key", "chain_uid", "block_number", "value", "ingest_timestamp"))


def wanted_routes(routes: DataFrame, profiles: DataFrame) -> DataFrame:
    """The topics of the entities that each chain's profile lists, a handful of rows per chain.

    They go to every task that joins them: entity rows out of generators look small to
    the planner, which would otherwise gather and send those.
    """
    wanted = profiles.select("chain_uid", F.explode(F.transform("entities", lambda e: F.lower(F.trim(e)))).alias("entity")).distinct()
    return F.broadcast(routes.join(wanted, on=["chain_uid", "entity"]))


def write_topics(messages: DataFrame, path: str) -> DataFrame:
    """Write a new folder with one table per topic, all in one commit; returns the rows as written."""
    messages.write.partitionBy("topic").parquet(path)
    kept = messages.schema
    return messages.sparkSession.read.schema(kept).parquet(path).select(*kept.names)
