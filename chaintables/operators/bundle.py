"""Current responses per block: the shared input of every entity parser.

A block is fetched with up to three JSON-RPC methods (block with full
transactions, block receipts, traces). Responses can land twice, be refetched
hours later, or come first from a stale fork, so for each (chain, block,
method) the *current* response is the successful one fetched last (ties: the
greatest request id). All entities of a block then parse from that one payload.

The bundle is one aggregation keyed by (chain_uid, block_number): a single
hash exchange with map-side partial aggregation, so repeated copies of a hot
block collapse before the shuffle. Downstream parsers are narrow (no further
exchange), and a job that writes several entities reads the bundle once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintables.functions.jsonv import parse_variant

BLOCK_METHOD = "eth_getBlockByNumber"
RECEIPTS_METHOD = "eth_getBlockReceipts"
NESTED_TRACE_METHOD = "debug_traceBlockByNumber"
FLAT_TRACE_METHOD = "trace_block"
ALL_METHODS = (BLOCK_METHOD, RECEIPTS_METHOD, NESTED_TRACE_METHOD, FLAT_TRACE_METHOD)

BUNDLE_KEYS = ["chain_uid", "block_number"]


def counting_responses(landing: DataFrame, methods=ALL_METHODS) -> DataFrame:
    """Landed rows that count as a response: success with a payload."""
    return landing.where((F.col("outcome") == "success") & F.col("payload").isNotNull()
                         & F.col("method").isin(list(methods)))


def _latest(value: Column, method: str) -> Column:
    order = F.when(F.col("method") == method, F.struct("fetched_at", "request_id"))
    return F.max_by(value, order)


def raw_bundle(landing: DataFrame, methods=ALL_METHODS) -> DataFrame:
    """One row per (chain_uid, block_number) with the current payload of each method.

    Columns: chain_uid, block_number, block_payload, receipts_payload,
    traces_payload, traces_method, fetched_at. ``traces_payload`` prefers the
    nested call-tracer form and falls back to flat traces. Restricting
    ``methods`` prunes the scan to the payloads a caller needs.
    """
    methods = tuple(methods)
    rows = counting_responses(landing, methods)
    aggs = []
    for m, name in ((BLOCK_METHOD, "block"), (RECEIPTS_METHOD, "receipts"),
                    (NESTED_TRACE_METHOD, "nested"), (FLAT_TRACE_METHOD, "flat")):
        if m in methods:
            aggs.append(_latest(F.col("payload"), m).alias(f"{name}_payload"))
            aggs.append(_latest(F.col("fetched_at"), m).alias(f"{name}_fetched_at"))
        else:
            aggs.append(F.lit(None).cast("string").alias(f"{name}_payload"))
            aggs.append(F.lit(None).cast("timestamp").alias(f"{name}_fetched_at"))
    agg = rows.groupBy(*BUNDLE_KEYS).agg(*aggs)
    nested = F.col("nested_payload").isNotNull()
    flat = F.col("flat_payload").isNotNull()
    traces_fetched = F.when(nested, F.col("nested_fetched_at")).otherwise(F.col("flat_fetched_at"))
    return agg.select(
        *BUNDLE_KEYS,
        "block_payload",
        "receipts_payload",
        F.when(nested, F.col("nested_payload")).otherwise(F.col("flat_payload")).alias("traces_payload"),
        F.when(nested, F.lit(NESTED_TRACE_METHOD))
         .when(flat, F.lit(FLAT_TRACE_METHOD)).alias("traces_method"),
        F.greatest("block_fetched_at", "receipts_fetched_at", traces_fetched).alias("fetched_at"),
    )


def landing_quarantine(landing: DataFrame) -> DataFrame:
    """Classify every landed row (copies once) as usable or quarantined with a reason.

    reason, first rule that applies: 'rpc_error' (error set), 'empty_response'
    (payload and error both null), 'not_json' (payload is not JSON text),
    'null_result' (payload is JSON null); null when usable.
    """
    # Whether it is JSON at all is a question that nesting does not decide; no value is read from it.
    v = parse_variant("payload", nesting=2_500)
    reason = (F.when(F.col("error").isNotNull(), "rpc_error")
              .when(F.col("payload").isNull(), "empty_response")
              .when(v.isNull(), "not_json")
              .when(F.is_variant_null(v), "null_result"))
    # Classify first (narrow), then drop copies on the small projection, so
    # payload text never crosses the shuffle. Copies share a request id.
    return (landing.select("request_id", "chain_uid", "block_number", "method",
                           reason.alias("reason"))
            .dropDuplicates(["request_id"]))


def quarantined(landing: DataFrame, found: DataFrame) -> DataFrame:
    """The unusable rows of ``landing``, copies once, with the ``reason`` that ``landing_quarantine`` found."""
    bad = found.where(F.col("reason").isNotNull()).select("request_id", "reason")
    return landing.join(bad, on="request_id").dropDuplicates(["request_id"])
