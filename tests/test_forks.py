"""Blocks whose responses come from one fork. Built payloads are made up for the tests."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import bruteforce as BF
import pytest

from chaintables.operators import bundle, entities, forks, traces
from chaintables.sources import read_table

LANDING = ("chain_uid string, block_number long, method string, request_id string, payload string, error string, "
           "outcome string, fetched_at timestamp")


def usable(method, payload):
    """(hash, transactions named, block hashes held) of a response that the parsers accept, else None."""
    try:
        o = json.loads(payload)
    except ValueError:
        return None
    if method == "eth_getBlockByNumber":
        txs = o.get("transactions", []) if isinstance(o, dict) and {"number", "hash", "parentHash"} <= set(o) else None
        if not isinstance(txs, list) or not all(isinstance(t, dict) for t in txs):
            return None
        return o["hash"], {t.get("hash") for t in txs} - {None}, set()
    if not isinstance(o, list) or any(e is None for e in o):
        return None
    if method == "eth_getBlockReceipts":
        logs = [r.get("logs", []) for r in o]
        if not all(isinstance(x, list) for x in logs) or not all(set(BF.RECEIPT_REQUIRED) <= set(r) for r in o):
            return None
        logs = [x for group in logs for x in group]
        if not all(set(BF.LOG_REQUIRED) <= set(x) for x in logs):
            return None
        return None, {r["transactionHash"] for r in o} - {None}, {x["blockHash"] for x in o + logs} - {None}
    if method == "trace_block":
        if any("traceAddress" in e and e["traceAddress"] is None for e in o):
            return None
        return None, {e.get("transactionHash") for e in o} - {None}, {e.get("blockHash") for e in o} - {None}
    left = [e.get("result") for e in o if e.get("result")]
    while left:
        call = left.pop()
        if call is None or "calls" in call and call["calls"] is None:
            return None
        left += call.get("calls", [])
    return None, {e.get("txHash") or e.get("transactionHash") for e in o} - {None}, {e.get("blockHash") for e in o} - {None}


def chosen(rows):
    """{block: (hash, requests, mixed)} stated plainly."""
    blocks = defaultdict(list)
    for r in rows:
        if r["outcome"] == "success" and r["payload"] is not None:
            blocks[r["chain_uid"], r["block_number"]].append(((r["fetched_at"], r["request_id"]), r["method"], r["payload"]))
    order = ("eth_getBlockByNumber", "eth_getBlockReceipts", "debug_traceBlockByNumber", "trace_block")
    found = {}
    for key, landed in blocks.items():
        now = {m: max(seen for seen, method, _ in landed if method == m)[1] for m in {x[1] for x in landed}}
        read = [(seen, method, what) for seen, method, payload in landed if (what := usable(method, payload))]
        for seen, method, (hash_, named, _) in sorted(read, key=lambda x: x[0], reverse=True):
            if method != order[0] or key in found:
                continue
            fit = {m: max((s for s, m2, w in read if m2 == m and w[1] == named and w[2] <= {hash_}), default=None) for m in order[1:]}
            trace = fit[order[2]] or fit[order[3]]
            if fit[order[1]] and trace:
                requests = (seen[1], fit[order[1]][1], trace[1])
                found[key] = (hash_, requests, requests != (now[order[0]], now[order[1]], now.get(order[2]) or now.get(order[3])))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_plain_python(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {(r.chain_uid, r.block_number): (r.block_hash, (r.block_request, r.receipts_request, r.traces_request), r.mixed)
           for r in forks.fork_consistent_requests(read_table(spark, base, "rpc_landing")).collect()}
    assert got == chosen(BF.load(f"{base}/rpc_landing.parquet"))


def version(name, *txs):
    """Block, receipts and traces of one version of a block."""
    block = {"number": "0x5", "hash": name, "parentHash": "0x4", "transactions": [{"hash": t} for t in txs]}
    receipts = [{"blockNumber": "0x5", "blockHash": name, "transactionHash": t, "transactionIndex": hex(i), "logs": []} for i, t in enumerate(txs)]
    return block, receipts, [{"txHash": t, "result": {"type": "CALL"}} for t in txs]
