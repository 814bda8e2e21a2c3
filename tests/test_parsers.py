"""Entity parsers against the plain-Python statement of the wire rules."""

from __future__ import annotations

import json

import bruteforce as BF
import pytest
from helpers import assert_same_bag

from chaintables.operators import entities as E
from chaintables.operators import traces as T
from chaintables.operators.bundle import raw_bundle
from chaintables.sources import read_table

CASES = [
    ("blocks", lambda b: E.parse_blocks(b).select(*E.BLOCK_COLUMNS), BF.blocks),
    ("transactions", lambda b: E.parse_transactions(b).select(*E.TRANSACTION_COLUMNS), BF.transactions),
    ("receipts", lambda b: E.parse_receipts(b).select(*E.RECEIPT_COLUMNS), BF.receipts),
    ("logs", lambda b: E.parse_logs(b).select(*E.LOG_COLUMNS[:-1]), BF.logs),
    ("nested", lambda b: T.parse_traces_nested(b).select(*T.NESTED_COLUMNS), BF.nested_traces),
    ("flat", lambda b: T.parse_traces_flat(b).select(*T.FLAT_COLUMNS), BF.flat_traces),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,spark_fn,python_fn", CASES, ids=[c[0] for c in CASES])
def test_parser_matches_bruteforce(spark, request, folder, name, spark_fn, python_fn):
    base = request.getfixturevalue(folder)
    rows = BF.load(f"{base}/rpc_landing.parquet")
    bundle = raw_bundle(read_table(spark, base, "rpc_landing"))
    assert_same_bag(spark_fn(bundle).collect(), python_fn(rows), f"{name}@{folder}")


def test_nested_trees_of_a_block(spark):
    # Made up for the test: a transaction that fans out over three levels, and one without subcalls.
    def call(kind, value=None, *calls):
        return {"type": kind, "from": "0xa1", "to": "0xb2", "gas": "0xff"} | ({"value": value} if value else {}) | (
            {"calls": list(calls)} if calls else {})

    deep = call("CALL", "0x2a", call("DELEGATECALL", None, call("CREATE", "0x0"), call("CALL", "0x7")), call("STATICCALL"))
    payload = json.dumps([{"txHash": "0xf00d", "result": deep}, {"transactionHash": "0xbeef", "result": call("CALL", "0x100")}])
    bundle = spark.createDataFrame(
        [("c", 7, None, None, payload, "debug_traceBlockByNumber", None)],
        "chain_uid string, block_number long, block_payload string, receipts_payload string, "
        "traces_payload string, traces_method string, fetched_at timestamp")
    found = {r.trace_id: (r.parent_trace_id, r.depth, r.call_type, r.value and int(r.value), r.subtraces)
             for r in T.parse_traces_nested(bundle).collect()}
    assert found == {
        "0xf00d_root": (None, 0, "CALL", 42, 2),
        "0xf00d_0": ("0xf00d_root", 1, "DELEGATECALL", None, 2),
        "0xf00d_0_0": ("0xf00d_0", 2, "CREATE", 0, 0),
        "0xf00d_0_1": ("0xf00d_0", 2, "CALL", 7, 0),
        "0xf00d_1": ("0xf00d_root", 1, "STATICCALL", None, 0),
        "0xbeef_root": (None, 0, "CALL", 256, 0),
    }


def test_calls_null_voids_block(spark):
    # Made-up tree with an explicit null call list, which fails the whole block.
    payload = '[{"txHash":"0xabc","result":{"type":"CALL","calls":null}}]'
    bundle = spark.createDataFrame(
        [("c", 1, None, None, payload, "debug_traceBlockByNumber", None)],
        "chain_uid string, block_number long, block_payload string, receipts_payload string, "
        "traces_payload string, traces_method string, fetched_at timestamp")
    assert T.parse_traces_nested(bundle).count() == 0


def test_header_defaults_absent_versus_null(spark):
    # Made-up header: totalDifficulty absent (defaults to 0), size explicitly null.
    payload = '{"number":"0x10","hash":"0xh","parentHash":"0xp","size":null,"nonce":"0xffffffffffffffff"}'
    bundle = spark.createDataFrame(
        [("c", 16, payload, None, None, None, None)],
        "chain_uid string, block_number long, block_payload string, receipts_payload string, "
        "traces_payload string, traces_method string, fetched_at timestamp")
    r = E.parse_blocks(bundle).first()
    assert r.number == 16 and r.total_difficulty == "0" and r.size is None
    assert r.nonce is None and r.transaction_count == 0 and r.withdrawals == "[]"
