"""Responses of one fork per block.

A block's header, receipts and traces are fetched one after another. If the chain reorganises
in between, the latest response of each kind may belong to different versions of the block,
and the entity tables would join rows that never stood together. Here each response is reduced
to the block hashes and transaction hashes that it names, and only responses that name those
of one version are taken together. Payloads stay where they are until a version is chosen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintables.functions.jsonv import select_parsed, sql_list, sql_text
from chaintables.functions.settle import settle
from chaintables.operators import bundle as B
from chaintables.operators.entities import header_ok, logs_ok, receipts_ok, transactions_ok
from chaintables.operators.traces import flat_traces_ok, with_call_nodes

RESPONSE = ["chain_uid", "block_number", "request_id", "fetched_at"]


def _names(hashes: str) -> str:
    """SQL: the distinct hashes of an array, nulls aside, as one text."""
    return f"array_join(array_sort(array_distinct(filter({hashes}, n_h -> n_h IS NOT NULL))), ',')"


def _texts(items: str, key: str) -> str:
    """SQL: the text under ``key`` of each element of a variant array."""
    return f"transform({items}, n_e -> {sql_text('n_e', key)})"


def _parsed(landing: DataFrame, method: str) -> DataFrame:
    return select_parsed(B.counting_responses(landing, [method]), [*RESPONSE, "payload"], _v="payload")


def block_responses(landing: DataFrame) -> DataFrame:
    """Usable block responses with their ``hash`` and the transactions they name."""
    transactions = f"coalesce({sql_list('_v', 'transactions')}, CAST(array() AS ARRAY<VARIANT>))"
    return _parsed(landing, B.BLOCK_METHOD).where(header_ok("_v") & transactions_ok("_v")).selectExpr(
        *RESPONSE, f"{sql_text('_v', 'hash')} AS hash", f"{_names(_texts(transactions, 'hash'))} AS names")


def other_responses(landing: DataFrame) -> DataFrame:
    """Usable receipts and trace responses: ``kind``, the transactions and the distinct block hashes they name."""
    items = sql_list("_v", "")
    logs = f"flatten(transform({items}, n_r -> coalesce({sql_list('n_r', 'logs')}, CAST(array() AS ARRAY<VARIANT>))))"
    held = "array_distinct(filter({}, n_h -> n_h IS NOT NULL)) AS held"
    receipts = _parsed(landing, B.RECEIPTS_METHOD).where(receipts_ok("_v") & logs_ok("_v")).selectExpr(
        *RESPONSE, "'receipts' AS kind", f"{_names(_texts(items, 'transactionHash'))} AS names",
        held.format(f"concat({_texts(items, 'blockHash')}, {_texts(logs, 'blockHash')})"))
    flat = _parsed(landing, B.FLAT_TRACE_METHOD).where(flat_traces_ok("_v")).selectExpr(
        *RESPONSE, "'flat' AS kind", f"{_names(_texts(items, 'transactionHash'))} AS names", held.format(_texts(items, "blockHash")))
    # A call tree too deep for the JVM's reader has no parsed value; its transactions are read off the text.
    tx = f"coalesce(nullif({sql_text('n_e', 'txHash')}, ''), {sql_text('n_e', 'transactionHash')})"
    in_text = "regexp_extract_all(payload, '\"(txHash|transactionHash)\" *: *\"([^\"]+)\"', 2)"
    nested = settle(with_call_nodes(_parsed(landing, B.NESTED_TRACE_METHOD), "_v", "payload").selectExpr(
        *RESPONSE, "'nested' AS kind", f"{_names(f'coalesce(transform({items}, n_e -> {tx}), {in_text})')} AS names",
        held.format(f"coalesce({_texts(items, 'blockHash')}, array())"), "_nodes IS NOT NULL AS _ok")).where("_ok").drop("_ok")
    return receipts.unionByName(flat).unionByName(nested)


def fork_consistent_requests(landing: DataFrame) -> DataFrame:
    """Per block the latest version that has receipts and traces of its own, and the requests that fetched them.

    Columns: chain_uid, block_number, block_hash, block_request, receipts_request, traces_request,
    and ``mixed``: whether the latest response of each kind would have been another choice.
    Blocks without a whole version give no row.
    """
    latest = F.struct("fetched_at", "request_id")
    versions = block_responses(landing).groupBy(*B.BUNDLE_KEYS, "hash").agg(
        F.max(latest).alias("seen"), F.max_by("names", latest).alias("names"))
    fits = versions.join(other_responses(landing), on=[*B.BUNDLE_KEYS, "names"]).where("size(held) = 0 OR held = array(hash)")

    def request(kind: str):
        return F.max_by("request_id", F.when(F.col("kind") == kind, latest))

    whole = (fits.groupBy(*B.BUNDLE_KEYS, "hash", "seen")
             .agg(request("receipts").alias("receipts_request"), F.coalesce(request("nested"), request("flat")).alias("traces_request"))
             .where("receipts_request IS NOT NULL AND traces_request IS NOT NULL"))
    chosen = whole.groupBy(*B.BUNDLE_KEYS).agg(F.max_by(F.struct(
        F.col("hash").alias("block_hash"), F.col("seen.request_id").alias("block_request"), "receipts_request", "traces_request"), "seen").alias("_c"))

    def current(method: str):
        return F.max_by("request_id", F.when(F.col("method") == method, latest))

    now = B.counting_responses(landing).groupBy(*B.BUNDLE_KEYS).agg(F.array(
        current(B.BLOCK_METHOD), current(B.RECEIPTS_METHOD), F.coalesce(current(B.NESTED_TRACE_METHOD), current(B.FLAT_TRACE_METHOD))).alias("_now"))
    return chosen.join(now, on=B.BUNDLE_KEYS).select(
        *B.BUNDLE_KEYS, "_c.*", (F.array("_c.block_request", "_c.receipts_request", "_c.traces_request") != F.col("_now")).alias("mixed"))


def fork_consistent_bundle(landing: DataFrame) -> DataFrame:
    """``raw_bundle`` of the responses that ``fork_consistent_requests`` chooses."""
    chosen = fork_consistent_requests(landing).select(F.explode(F.array("block_request", "receipts_request", "traces_request")).alias("request_id"))
    return B.raw_bundle(landing.join(chosen, on="request_id", how="left_semi"))
