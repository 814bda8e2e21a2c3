"""All-or-nothing block validation and failure capture.

A block is *complete* when its current block, receipts and trace responses
all exist and every entity parses from them: a missing required key, an
explicit null list or unparsable text anywhere makes the whole block
incomplete, so none of its entity rows are published and it goes to the
dead-letter table instead. Validation reads the same bundle row as the
parsers and adds no exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintables.functions.jsonv import UNREAD, json_list, select_parsed
from chaintables.functions.settle import settle
from chaintables.operators.bundle import (
    ALL_METHODS, BLOCK_METHOD, FLAT_TRACE_METHOD, NESTED_TRACE_METHOD, RECEIPTS_METHOD,
)
from chaintables.operators.entities import header_ok, logs_ok, receipts_ok, transactions_ok
from chaintables.operators.rpc_errors import error_summary_text, expected_error, payload_summary_json
from chaintables.operators.traces import flat_traces_ok, with_call_nodes

# Entities in processing order, and the response each one parses from.
ENTITY_ORDER = ("block", "transaction", "receipt", "log", "trace")
ENTITY_METHOD = {"block": BLOCK_METHOD, "transaction": BLOCK_METHOD, "receipt": RECEIPTS_METHOD,
                 "log": RECEIPTS_METHOD, "trace": "traces"}


def _validated(bundle: DataFrame) -> DataFrame:
    """Bundle rows with per-entity validity flags and entity row counts."""
    bv, rv, tv = F.col("_bv"), F.col("_rv"), F.col("_tv")
    nodes = F.col("_nodes")
    all_logs = F.flatten(F.transform(
        json_list(rv, "", f"struct<logs:array<{UNREAD}>>"),
        lambda r: F.coalesce(r["logs"], F.array().cast(f"array<{UNREAD}>"))))
    parsed = select_parsed(
        bundle, ["chain_uid", "block_number", "traces_method", "fetched_at",
                 "block_payload", "receipts_payload", "traces_payload"],
        _bv="block_payload", _rv="receipts_payload", _tv="traces_payload")
    nested = F.col("traces_method") == NESTED_TRACE_METHOD
    if_nested = f"CASE WHEN traces_method = '{NESTED_TRACE_METHOD}' THEN %s END"
    parsed = with_call_nodes(parsed, if_nested % "_tv", if_nested % "traces_payload", "_nodes")
    flat = F.col("traces_method") == FLAT_TRACE_METHOD
    return settle(parsed.select(
        "chain_uid", "block_number", "fetched_at", "traces_method",
        "block_payload", "receipts_payload", "traces_payload",
        F.coalesce(header_ok("_bv"), F.lit(False)).alias("block_ok"),
        F.coalesce(header_ok("_bv") & transactions_ok("_bv"), F.lit(False)).alias("transaction_ok"),
        F.coalesce(receipts_ok("_rv"), F.lit(False)).alias("receipt_ok"),
        F.coalesce(logs_ok("_rv"), F.lit(False)).alias("log_ok"),
        F.coalesce(F.when(nested, nodes.isNotNull()).when(flat, flat_traces_ok("_tv")),
                   F.lit(False)).alias("trace_ok"),
        F.coalesce(F.size(json_list(bv, "transactions", UNREAD)), F.lit(0)).cast("bigint").alias("_ntx"),
        F.coalesce(F.size(all_logs), F.lit(0)).cast("bigint").alias("_nlogs"),
        F.coalesce(F.when(nested, F.size(nodes)).when(flat, F.size(json_list(tv, "", UNREAD))),
                   F.lit(0)).cast("bigint").alias("_ntraces"),
    ))


def _complete() -> Column:
    return (F.col("block_payload").isNotNull() & F.col("receipts_payload").isNotNull()
            & F.col("traces_payload").isNotNull() & F.col("block_ok") & F.col("transaction_ok")
            & F.col("receipt_ok") & F.col("log_ok") & F.col("trace_ok"))


BUNDLE_COLUMNS = ["chain_uid", "block_number", "block_payload", "receipts_payload",
                  "traces_payload", "traces_method", "fetched_at"]


def validate(bundle: DataFrame) -> DataFrame:
    """The bundle with per-entity validity flags and entity row counts.

    A job that needs several views of validity (complete blocks, block counts,
    failure records) validates once, cuts lineage on this result, and passes
    it to ``atomic_from``, ``complete_from`` and ``capture_failures``.
    """
    return _validated(bundle)


def atomic_blocks(bundle: DataFrame) -> DataFrame:
    """One row per bundled block: complete flag and entity row counts (0 when incomplete)."""
    return atomic_from(_validated(bundle))


def atomic_from(v: DataFrame) -> DataFrame:
    """``atomic_blocks`` of an already validated bundle (see ``validate``)."""
    complete = _complete()
    return v.select(
        "chain_uid", "block_number", complete.alias("complete"),
        F.when(complete, F.col("_ntx")).otherwise(0).cast("bigint").alias("transactions"),
        F.when(complete, F.col("_nlogs")).otherwise(0).cast("bigint").alias("logs"),
        F.when(complete, F.col("_ntraces")).otherwise(0).cast("bigint").alias("traces"),
    )


def entity_counts() -> list[Column]:
    """Aggregates over an already validated bundle: complete blocks with rows of an entity, and their rows."""
    found = []
    for entity, size in (("transaction", "_ntx"), ("log", "_nlogs"), ("trace", "_ntraces")):
        rows = F.when(_complete(), F.col(size)).otherwise(0)
        found += [F.count_if(rows > 0).alias(f"blocks {entity}"), F.coalesce(F.sum(rows), F.lit(0)).alias(f"rows {entity}")]
    return found


def complete_bundle(bundle: DataFrame) -> DataFrame:
    """Bundle rows of complete blocks only: the input of published entity tables."""
    return complete_from(_validated(bundle))


def complete_from(v: DataFrame) -> DataFrame:
    """``complete_bundle`` of an already validated bundle (see ``validate``)."""
    return v.where(_complete()).select(*BUNDLE_COLUMNS)


def _latest_failure(landing: DataFrame) -> DataFrame:
    """Per (chain, block, method): latest failed landed row, and whether any success exists."""
    method = F.when(F.col("method").isin(NESTED_TRACE_METHOD, FLAT_TRACE_METHOD),
                    F.lit("traces")).otherwise(F.col("method"))
    ok = (F.col("outcome") == "success") & F.col("payload").isNotNull()
    order = F.when(~ok, F.struct("fetched_at", "request_id"))
    return (landing.where(F.col("method").isin(list(ALL_METHODS)))
            .select("chain_uid", "block_number", method.alias("kind"), ok.alias("_ok"),
                    "fetched_at", "request_id", "error", "outcome", "method", "payload")
            .groupBy("chain_uid", "block_number", "kind")
            .agg(F.max(F.col("_ok").cast("int")).alias("has_success"),
                 F.max_by(F.struct("method", "request_id", "error", "outcome",
                                   "payload"),
                          order).alias("failure")))


def _never_landed(fails: DataFrame, needed: list[str]) -> DataFrame:
    """A failure for each needed kind of response of which a landed block has no row."""
    landed = fails.groupBy("chain_uid", "block_number").agg(F.collect_set("kind").alias("_kinds"))
    method = F.when(F.col("kind") == "traces", NESTED_TRACE_METHOD).otherwise(F.col("kind"))
    failure = F.struct(method.alias("method"), F.lit(None).cast("string").alias("request_id"), F.lit('"no response landed"').alias("error"),
                       F.lit("missing").alias("outcome"), F.lit(None).cast("string").alias("payload"))
    return (landed.select("chain_uid", "block_number", F.explode(F.array_except(F.array(*map(F.lit, needed)), "_kinds")).alias("kind"))
            .withColumn("failure", failure))


def capture_failures(landing: DataFrame, entities=ENTITY_ORDER,
                     validated: DataFrame | None = None) -> DataFrame:
    """Failure records of every landed block, in processing order of its entities.

    An RPC failure (no successful current response for a needed method, be it that
    all fetches failed or that no response landed at all) yields one record with stage 'rpc' for the first entity that needs it,
    and processing of the block stops there; parse failures yield one record
    per failing entity with stage 'processor'. Columns: chain_uid,
    block_number, entity, stage, error_type, error_message, payload (summary
    JSON), context (JSON), request_id. ``validated`` is the ``validate`` result
    of the same landing rows' bundle, when the caller already has it.
    """
    from chaintables.operators.bundle import raw_bundle

    wanted = [e for e in ENTITY_ORDER if e in set(entities)]
    fails = _latest_failure(landing)
    rpc = (fails.where(F.col("has_success") == 0)
           .select("chain_uid", "block_number", "kind", "failure")
           .unionByName(_never_landed(fails, sorted({ENTITY_METHOD[e] for e in wanted}))))
    # The first entity (in processing order) whose response failed at the RPC
    # layer. The entity table has at most five rows, so it is broadcast.
    entity_dim = landing.sparkSession.createDataFrame(
        [(e, ENTITY_METHOD[e], i) for i, e in enumerate(wanted)],
        "entity string, kind string, ord int")
    rpc_first = (rpc.join(F.broadcast(entity_dim), on="kind")
        .groupBy("chain_uid", "block_number")
        .agg(F.min_by(F.struct("entity", "failure"), F.col("ord")).alias("_f"),
             F.min("ord").alias("rpc_ord")))
    err = F.col("_f.failure.error")
    rpc_rows = rpc_first.select(
        "chain_uid", "block_number", F.col("_f.entity").alias("entity"),
        F.lit("rpc").alias("stage"), F.lit("RpcError").alias("error_type"),
        error_summary_text(F.col("_f.failure.method"), err, F.col("block_number")).alias("error_message"),
        payload_summary_json(F.col("_f.failure.payload")).alias("payload"),
        F.to_json(F.struct(F.col("_f.failure.method").alias("method"),
                           F.col("_f.failure.request_id").alias("request_id"),
                           err.alias("rpc_error"),
                           F.coalesce(expected_error(err), F.lit(False)).alias("expected")))
         .alias("context"),
        F.col("_f.failure.request_id").alias("request_id"),
        F.col("rpc_ord"))

    v = validated if validated is not None else _validated(raw_bundle(landing))
    checks = []
    for i, e in enumerate(wanted):
        text = {"block": "block_payload", "transaction": "block_payload",
                "receipt": "receipts_payload", "log": "receipts_payload",
                "trace": "traces_payload"}[e]
        present = F.col(text).isNotNull()
        checks.append(F.when(present & ~F.col(f"{e}_ok"), F.struct(
            F.lit(e).alias("entity"), F.lit(i).alias("ord"),
            F.lit("PayloadInvalid").alias("error_type"),
            F.concat(F.lit(f"{e} payload is malformed or misses a required key")).alias("error_message"),
            F.col(text).alias("payload"))))
    parse_rows = (v.select("chain_uid", "block_number",
                           F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("_p"))
                  .join(rpc_first.select("chain_uid", "block_number", "rpc_ord"),
                        on=["chain_uid", "block_number"], how="left")
                  .where(F.col("rpc_ord").isNull() | (F.col("_p.ord") < F.col("rpc_ord")))
                  .select("chain_uid", "block_number", F.col("_p.entity").alias("entity"),
                          F.lit("processor").alias("stage"), F.col("_p.error_type").alias("error_type"),
                          F.col("_p.error_message").alias("error_message"),
                          payload_summary_json(F.col("_p.payload")).alias("payload"), F.lit("{}").alias("context"),
                          F.lit(None).cast("string").alias("request_id")))
    return rpc_rows.drop("rpc_ord").unionByName(parse_rows)
