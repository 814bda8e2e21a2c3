"""Trace rows from flat (``trace_block``) and nested (call-tracer) responses.

Nested call trees have no fixed depth. Rather than one Spark job per tree
level (a recursive CTE or a driver loop both pay a job per level), each
block's trees are expanded breadth-first inside one ``aggregate`` over the
block's own array: the accumulator holds the emitted levels and the frontier
of calls still to visit, and stops doing work once the frontier is empty. The
whole flattening is therefore one narrow pass over the bundle, followed by a
single ``explode``. Expansion runs in stages of growing depth so shallow
trees stop early.

The JVM's JSON reader takes 1,000 levels of nesting, which is about 500 nested
calls. Only responses that it rejects go to ``deep_nodes``, which reads
any depth that a chain allows.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintables.functions.hexnum import decode_hex_columns
from chaintables.functions.jsonv import (
    UNREAD, select_parsed, sql_field, sql_is_json_null, sql_list, sql_members, sql_string_only, sql_text,
)
from chaintables.operators.bundle import FLAT_TRACE_METHOD, NESTED_TRACE_METHOD

# The EVM limits call depth to 1024 frames below the first.
MAX_CALL_DEPTH = 1025
# Levels expanded per stage. Real trees are shallow, so most blocks finish in
# the first stage; later stages only run for blocks whose frontier is not empty.
EXPANSION_STAGES = (8, 56, 961)

_NODE = ("struct<tx:string,addr:array<bigint>,from_address:string,to_address:string,"
         "value:string,input:string,output:string,call_type:string,error:string,"
         "gas:string,gas_used:string,subtraces:bigint>")
_FRONTIER = "struct<tx:string,addr:array<bigint>,node:variant>"
_ACC = f"struct<levels:array<array<{_NODE}>>,frontier:array<{_FRONTIER}>,bad:boolean>"


def trace_id(tx: Column, addr: Column) -> Column:
    """``{tx}_root`` for the root, else ``{tx}_{a_b_c}``; a null tx prints 'None'."""
    t = F.coalesce(tx, F.lit("None"))
    return F.when(F.size(addr) == 0, F.concat(t, F.lit("_root"))).otherwise(
        F.concat(t, F.lit("_"), F.array_join(addr.cast("array<string>"), "_")))


def parent_trace_id(tx: Column, addr: Column) -> Column:
    return F.when(F.size(addr) > 0,
                  trace_id(tx, F.slice(addr, 1, F.greatest(F.size(addr) - 1, F.lit(0)))))


def _truthy_call(e: str) -> str:
    """SQL: the result of entry ``e`` is neither absent, JSON null nor an empty object."""
    return f"coalesce(size({sql_members(e, 'result')}) > 0, false)"


def _node_row(f: str) -> str:
    """SQL: the emitted row of a call: scalar fields only, so no subtree travels further."""
    n = f"{f}.node"
    calls = sql_list(n, "calls", UNREAD)
    return (f"named_struct('tx', {f}.tx, 'addr', {f}.addr, "
            f"'from_address', {sql_text(n, 'from')}, 'to_address', {sql_text(n, 'to')}, "
            f"'value', {sql_string_only(n, 'value')}, 'input', {sql_text(n, 'input')}, "
            f"'output', {sql_text(n, 'output')}, 'call_type', {sql_text(n, 'type')}, "
            f"'error', {sql_text(n, 'error')}, 'gas', {sql_string_only(n, 'gas')}, "
            f"'gas_used', {sql_string_only(n, 'gasUsed')}, "
            f"'subtraces', CAST(coalesce(size({calls}), 0) AS BIGINT))")


def _children(f: str) -> str:
    """SQL: the frontier entries of a call's subcalls, with their tree addresses."""
    calls = f"coalesce({sql_list(f + '.node', 'calls')}, CAST(array() AS ARRAY<VARIANT>))"
    return (f"transform({calls}, (tc_c, tc_i) -> named_struct('tx', {f}.tx, "
            f"'addr', concat({f}.addr, array(CAST(tc_i AS BIGINT))), 'node', tc_c))")


def _bad_node(f: str) -> str:
    """SQL: a call that is JSON null, or whose ``calls`` is. A list of calls is told by its type, without a copy of the subtree."""
    n = f"{f}.node"
    return f"(is_variant_null({n}) OR ({sql_list(n, 'calls', UNREAD)} IS NULL AND {sql_is_json_null(n, 'calls')}))"


def _expand(acc: str) -> str:
    """SQL: one breadth-first step; a finished accumulator is returned unchanged.

    The grown value has the accumulator's structure (aggregate ignores
    nullability), so no cast: a cast would deep-copy every level on every step.
    """
    fr = f"{acc}.frontier"
    grown = (f"named_struct('levels', concat({acc}.levels, array(transform({fr}, tc_f -> "
             f"{_node_row('tc_f')}))), "
             f"'frontier', flatten(transform({fr}, tc_f -> {_children('tc_f')})), "
             f"'bad', {acc}.bad OR exists({fr}, tc_f -> {_bad_node('tc_f')}))")
    return f"CASE WHEN size({fr}) = 0 THEN {acc} ELSE {grown} END"


_ARROW_NODE = pa.struct([(name, {"bigint": pa.int64(), "array<bigint>": pa.list_(pa.int64())}.get(kind, pa.string()))
                         for name, kind in (f.split(":", 1) for f in _NODE[7:-1].split(","))])


def _as_text(value) -> str | None:
    """A JSON value as the variant reader prints it."""
    return value if value is None or isinstance(value, str) else json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def call_rows(text: str, max_depth: int = MAX_CALL_DEPTH) -> list[dict] | None:
    """All calls of a call-tracer response as rows, by a walk without recursion; null when the block is invalid."""
    try:
        entries = json.loads(text)
    except (ValueError, RecursionError):
        return None
    if not isinstance(entries, list) or None in entries:
        return None
    rows = []
    for entry in entries:
        result = entry.get("result") if isinstance(entry, dict) else None
        if not isinstance(result, dict) or not result:
            continue
        tx = _as_text(entry.get("txHash")) or _as_text(entry.get("transactionHash"))
        left = [((), result)]
        while left:
            address, call = left.pop()
            if call is None or len(address) >= max_depth:
                return None
            call = call if isinstance(call, dict) else {}
            calls = call.get("calls", ())
            if calls is None:
                return None
            calls = calls if isinstance(calls, list) else ()
            left += [((*address, i), c) for i, c in enumerate(calls)]
            quantity = {k: call[k] if isinstance(call.get(k), str) else None for k in ("value", "gas", "gasUsed")}
            rows.append({"tx": tx, "addr": address, "from_address": _as_text(call.get("from")), "to_address": _as_text(call.get("to")),
                         "value": quantity["value"], "input": _as_text(call.get("input")), "output": _as_text(call.get("output")),
                         "call_type": _as_text(call.get("type")), "error": _as_text(call.get("error")),
                         "gas": quantity["gas"], "gas_used": quantity["gasUsed"], "subtraces": len(calls)})
    return rows


def deep_nodes(texts: pa.Array) -> pa.Array:
    """``call_rows`` of each response; null stays null."""
    return pa.array([None if t is None else call_rows(t) for t in texts.to_pylist()], pa.list_(_ARROW_NODE))


def with_call_nodes(df: DataFrame, tv: str, text: str, out: str = "_nodes",
                    max_depth: int = MAX_CALL_DEPTH) -> DataFrame:
    """Add ``out``: all call nodes of the parsed call-tracer array ``tv`` (SQL text
    of a variant), or null when the block is invalid (a null entry, ``calls``
    explicitly null, or deeper than ``max_depth``). ``text`` is SQL for the text of
    ``tv``, null for rows without a call-tracer response. Each stage is its own
    projection, so it runs once per row and only for rows whose frontier is not
    yet empty. The expansion is written as one SQL expression per stage."""
    entries = sql_list(f"({tv})", "")
    result = sql_field("tc_e", "result")
    tx = (f"coalesce(nullif({sql_text('tc_e', 'txHash')}, ''), "
          f"{sql_text('tc_e', 'transactionHash')})")
    roots = (f"transform(filter({entries}, tc_e -> {_truthy_call('tc_e')}), tc_e -> "
             f"named_struct('tx', {tx}, 'addr', CAST(array() AS ARRAY<BIGINT>), 'node', {result}))")
    zero = (f"CAST(named_struct('levels', CAST(array() AS ARRAY<ARRAY<{_NODE}>>), "
            f"'frontier', {roots}, 'bad', exists({entries}, tc_e -> is_variant_null(tc_e))) "
            f"AS {_ACC})")
    df = (df.withColumn("_entries_ok", F.expr(f"{sql_list(f'({tv})', '', UNREAD)} IS NOT NULL"))
            .withColumn("_acc", F.expr(zero)))
    budget = max_depth
    for levels in EXPANSION_STAGES:
        levels = min(levels, budget)
        if levels <= 0:
            break
        budget -= levels
        stage = f"aggregate(sequence(1, {levels}), _acc, (tc_acc, tc_step) -> {_expand('tc_acc')})"
        df = df.withColumn("_acc", F.expr(f"CASE WHEN size(_acc.frontier) = 0 THEN _acc ELSE {stage} END"))
    ok = "_entries_ok AND NOT _acc.bad AND size(_acc.frontier) = 0"
    rejected = F.expr(f"CASE WHEN ({tv}) IS NULL THEN {text} END")
    return (df.withColumn(out, F.coalesce(F.expr(f"CASE WHEN {ok} THEN flatten(_acc.levels) END"), F.arrow_udf(deep_nodes, f"array<{_NODE}>")(rejected)))
            .drop("_acc", "_entries_ok"))


NESTED_COLUMNS = ["chain_uid", "block_number", "transaction_hash", "trace_id", "parent_trace_id",
                  "depth", "trace_address", "from_address", "to_address", "value", "input",
                  "output", "call_type", "trace_type", "error", "gas", "gas_used", "subtraces",
                  "trace_source"]


def parse_traces_nested(bundle: DataFrame, max_depth: int = MAX_CALL_DEPTH) -> DataFrame:
    """One row per call node of every nested call tree."""
    parsed = select_parsed(bundle.where(F.col("traces_method") == NESTED_TRACE_METHOD),
                           ["chain_uid", "block_number", "traces_payload"], _tv="traces_payload")
    # explode_outer plus a filter on its output: a plain explode lets Catalyst
    # infer "nodes not empty" and push it below the expansion, which would
    # then be evaluated twice per block.
    rows = (with_call_nodes(parsed, "_tv", "traces_payload", "_nodes", max_depth)
            .select("chain_uid", "block_number", F.explode_outer("_nodes").alias("_n"))
            .where(F.col("_n").isNotNull()))
    n = F.col("_n")
    addr = n["addr"]
    raw = rows.select(
        "chain_uid", "block_number",
        n["tx"].alias("transaction_hash"),
        trace_id(n["tx"], addr).alias("trace_id"),
        parent_trace_id(n["tx"], addr).alias("parent_trace_id"),
        F.size(addr).cast("bigint").alias("depth"),
        addr.alias("trace_address"),
        *[n[c].alias(c) for c in ("from_address", "to_address", "value", "input", "output",
                                  "call_type")],
        F.lit("call").alias("trace_type"),
        *[n[c].alias(c) for c in ("error", "gas", "gas_used", "subtraces")],
        F.lit("geth").alias("trace_source"),
    )
    return decode_hex_columns(raw, ("gas", "gas_used"), ("value",))


def flat_traces_ok(tv: str) -> Column:
    """The variant column ``tv`` is a JSON array with no null element and no
    traceAddress explicitly null."""
    found = f"exists({sql_list(tv, '')}, en_e -> is_variant_null(en_e) OR {sql_is_json_null('en_e', 'traceAddress')})"
    return F.expr(f"coalesce(NOT {found}, false)")


FLAT_COLUMNS = ["chain_uid", "block_number", "transaction_hash", "trace_id", "parent_trace_id",
                "trace_index", "depth", "trace_address", "from_address", "to_address", "value",
                "input", "output", "call_type", "trace_type", "reward_type", "error", "gas",
                "gas_used", "subtraces", "trace_source"]


def parse_traces_flat(bundle: DataFrame) -> DataFrame:
    """One row per element of a flat trace array; ids and parents from traceAddress."""
    rows = (select_parsed(bundle.where(F.col("traces_method") == FLAT_TRACE_METHOD),
                          ["chain_uid", "block_number"], _tv="traces_payload")
            .where(flat_traces_ok("_tv"))
            .selectExpr("chain_uid", "block_number", f"explode({sql_list('_tv', '')}) AS _e"))
    # Entry fields first (SQL text, one call), then ids from the address.
    e = "_e"
    action, result = sql_field(e, "action"), sql_field(e, "result")
    fields = rows.selectExpr(
        "chain_uid", "block_number",
        f"{sql_text(e, 'transactionHash')} AS transaction_hash",
        f"try_variant_get({e}, '$.transactionPosition', 'bigint') AS trace_index",
        f"coalesce({sql_list(e, 'traceAddress', 'bigint')}, CAST(array() AS ARRAY<BIGINT>))"
        " AS trace_address",
        f"{sql_text(action, 'from')} AS from_address",
        f"{sql_text(action, 'to')} AS to_address",
        f"{sql_string_only(action, 'value')} AS value",
        f"{sql_text(action, 'input')} AS input",
        f"{sql_text(result, 'output')} AS output",
        f"{sql_text(action, 'callType')} AS call_type",
        f"{sql_text(e, 'type')} AS trace_type",
        f"{sql_text(action, 'rewardType')} AS reward_type",
        f"{sql_text(e, 'error')} AS error",
        f"{sql_string_only(action, 'gas')} AS gas",
        f"{sql_string_only(result, 'gasUsed')} AS gas_used",
        f"try_variant_get({e}, '$.subtraces', 'bigint') AS subtraces",
        "'parity' AS trace_source",
    )
    tx, addr = F.col("transaction_hash"), F.col("trace_address")
    raw = fields.select(
        "chain_uid", "block_number", "transaction_hash",
        trace_id(tx, addr).alias("trace_id"),
        parent_trace_id(tx, addr).alias("parent_trace_id"),
        "trace_index",
        F.size(addr).cast("bigint").alias("depth"),
        "trace_address", "from_address", "to_address", "value", "input", "output", "call_type",
        "trace_type", "reward_type", "error", "gas", "gas_used", "subtraces", "trace_source",
    )
    return decode_hex_columns(raw, ("gas", "gas_used"), ("value",))


TRACE_COLUMNS = ["chain_uid", "block_number", "transaction_hash", "trace_id", "parent_trace_id",
                 "trace_index", "depth", "call_type", "trace_type", "reward_type", "error",
                 "value", "gas", "gas_used", "subtraces", "trace_source"]


def parse_traces(bundle: DataFrame, full: bool = False) -> DataFrame:
    """Trace rows of each block from whichever form was fetched (never both).

    ``full`` keeps every column of both forms (trace_address, addresses,
    input/output), as the entity tables need; otherwise the common columns.
    """
    nested = parse_traces_nested(bundle).withColumn("trace_index", F.lit(None).cast("bigint")) \
        .withColumn("reward_type", F.lit(None).cast("string"))
    flat = parse_traces_flat(bundle)
    cols = TRACE_COLUMNS
    if full:
        cols = TRACE_COLUMNS + ["trace_address", "from_address", "to_address", "input", "output"]
    return nested.select(*cols).unionByName(flat.select(*cols))
