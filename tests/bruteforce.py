"""Plain-Python statements of the parsing rules, used as test oracles.

Each function walks landed rows one block at a time with ``json`` and returns
plain tuples, so tests compare the Spark operators against a second,
independent statement of the same rules.
"""

from __future__ import annotations

import json
import re
import sys

import pyarrow.parquet as pq

sys.setrecursionlimit(20000)
HEX = re.compile(r"(0[xX])?[0-9a-fA-F]+")


def load(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def hexval(x):
    if not isinstance(x, str) or not HEX.fullmatch(x):
        return None
    return int(re.sub("^0[xX]", "", x), 16)


def hbig(x):
    v = hexval(x)
    return v if v is not None and v < 2 ** 63 else None


def hdec(x):
    v = hexval(x)
    return None if v is None else str(v)


def parse(text):
    if text is None:
        return None, False
    try:
        return json.loads(text), True
    except (ValueError, RecursionError):
        return None, False


def bundle(rows):
    """{(chain, block): {method: row}} of current responses."""
    cur = {}
    for r in rows:
        if r["outcome"] != "success" or r["payload"] is None:
            continue
        k = (r["chain_uid"], r["block_number"], r["method"])
        o = (r["fetched_at"], r["request_id"])
        if k not in cur or o > (cur[k]["fetched_at"], cur[k]["request_id"]):
            cur[k] = r
    out = {}
    for (c, b, m), r in cur.items():
        out.setdefault((c, b), {})[m] = r
    return out


def _txt(x):
    if x is None or isinstance(x, (dict, list)):
        return None if x is None else json.dumps(x, separators=(",", ":"))
    if isinstance(x, bool):
        return "true" if x else "false"
    return str(x)


def blocks(rows):
    out = []
    for (c, b), ms in bundle(rows).items():
        r = ms.get("eth_getBlockByNumber")
        if not r:
            continue
        o, ok = parse(r["payload"])
        if not ok or not isinstance(o, dict) or not all(k in o for k in ("number", "hash", "parentHash")):
            continue

        def d(k, conv):
            return conv("0x0") if k not in o else conv(o[k])
        txs = o.get("transactions", [])
        if not isinstance(txs, list):
            continue
        w = o.get("withdrawals")
        out.append((c, hbig(o["number"]), _txt(o["hash"]), _txt(o["parentHash"]), _txt(o.get("miner")),
                    hbig(o.get("nonce")), d("difficulty", hdec), d("totalDifficulty", hdec),
                    hdec(o.get("baseFeePerGas")), d("size", hbig), d("gasLimit", hbig),
                    d("gasUsed", hbig), d("timestamp", hbig), hbig(o.get("blobGasUsed")),
                    hbig(o.get("excessBlobGas")), len(txs),
                    "[]" if w is None else json.dumps(w, separators=(",", ":")), _txt(o.get("extraData"))))
    return out


def transactions(rows):
    out = []
    for (c, b), ms in bundle(rows).items():
        r = ms.get("eth_getBlockByNumber")
        if not r:
            continue
        o, ok = parse(r["payload"])
        if not ok or not isinstance(o, dict) or not all(k in o for k in ("number", "hash", "parentHash")):
            continue
        txs = o.get("transactions")
        if not isinstance(txs, list) or not all(isinstance(t, dict) for t in txs):
            continue
        ts = hbig("0x0") if "timestamp" not in o else hbig(o["timestamp"])
        for i, t in enumerate(txs):
            bvh = t.get("blobVersionedHashes")
            out.append((c, hbig(o["number"]), i, _txt(t.get("hash")), _txt(o["hash"]), ts,
                        _txt(t.get("from")), _txt(t.get("to")), hbig(t.get("nonce")), hdec(t.get("value")),
                        hbig(t.get("gas")), hdec(t.get("gasPrice")), hdec(t.get("maxFeePerGas")),
                        hdec(t.get("maxPriorityFeePerGas")), hdec(t.get("maxFeePerBlobGas")),
                        hbig(t.get("type")), hbig(t.get("chainId")), _txt(t.get("input")),
                        tuple(bvh) if isinstance(bvh, list) else ()))
    return out


RECEIPT_REQUIRED = ("blockNumber", "blockHash", "transactionHash", "transactionIndex")
LOG_REQUIRED = ("logIndex", "transactionHash", "transactionIndex", "blockHash", "blockNumber",
                "address", "data", "topics")


def receipts(rows, with_pos=False):
    out = []
    for (c, b), ms in bundle(rows).items():
        r = ms.get("eth_getBlockReceipts")
        if not r:
            continue
        o, ok = parse(r["payload"])
        if not ok or not isinstance(o, list):
            continue
        if not all(isinstance(x, dict) and all(k in x for k in RECEIPT_REQUIRED) for x in o):
            continue
        for i, x in enumerate(o):
            row = (c, hbig(x["blockNumber"]), _txt(x["transactionHash"]), hbig(x["transactionIndex"]),
                   _txt(x["blockHash"]), _txt(x.get("from")), _txt(x.get("to")),
                   _txt(x.get("contractAddress")), hbig(x.get("status")), hbig(x.get("gasUsed")),
                   hbig(x.get("cumulativeGasUsed")), hdec(x.get("effectiveGasPrice")),
                   hbig(x.get("type")), hdec(x.get("l1Fee")), hbig(x.get("l1GasUsed")),
                   hdec(x.get("l1GasPrice")), _txt(x.get("l1FeeScalar")),
                   hdec(x.get("blobGasPrice")), hbig(x.get("blobGasUsed")))
            out.append(row + ((i,) if with_pos else ()))
    return out


def logs(rows):
    out = []
    for (c, b), ms in bundle(rows).items():
        r = ms.get("eth_getBlockReceipts")
        if not r:
            continue
        o, ok = parse(r["payload"])
        if not ok or not isinstance(o, list):
            continue
        good, rows_b = True, []
        for x in o:
            if not isinstance(x, dict):
                good = False
                break
            if "logs" not in x:
                continue
            lgs = x["logs"]
            if not isinstance(lgs, list):
                good = False
                break
            for lg in lgs:
                if not isinstance(lg, dict) or not all(k in lg for k in LOG_REQUIRED):
                    good = False
                    break
                rm = lg["removed"] if "removed" in lg else False
                rows_b.append((c, hbig(lg["blockNumber"]), hbig(lg["logIndex"]), _txt(lg["transactionHash"]),
                               hbig(lg["transactionIndex"]), _txt(lg["blockHash"]), _txt(lg["address"]),
                               _txt(lg["data"]),
                               tuple(lg["topics"]) if isinstance(lg["topics"], list) else None,
                               rm if isinstance(rm, bool) else None))
            if not good:
                break
        if good:
            out.extend(rows_b)
    return out


def _tid(tx, addr):
    t = "None" if tx is None else tx
    return f"{t}_root" if not addr else f"{t}_" + "_".join(map(str, addr))


def nested_traces(rows):
    out = []
    for (c, b), ms in bundle(rows).items():
        r = ms.get("debug_traceBlockByNumber")
        if not r:
            continue
        o, ok = parse(r["payload"])
        if not ok or not isinstance(o, list) or any(e is None for e in o):
            continue
        rows_b, good = [], True
        for e in o:
            tx = (e.get("txHash") or None) or e.get("transactionHash")
            res = e.get("result")
            if not res:
                continue
            stack = [(res, [])]
            while stack:
                n, addr = stack.pop()
                if n is None or ("calls" in n and n["calls"] is None):
                    good = False
                    break
                calls = n.get("calls") or []
                rows_b.append((c, b, tx, _tid(tx, addr), _tid(tx, addr[:-1]) if addr else None, len(addr),
                               tuple(addr), _txt(n.get("from")), _txt(n.get("to")), hdec(n.get("value")),
                               _txt(n.get("input")), _txt(n.get("output")), _txt(n.get("type")), "call",
                               _txt(n.get("error")), hbig(n.get("gas")), hbig(n.get("gasUsed")),
                               len(calls), "geth"))
                for i, ch in enumerate(calls):
                    stack.append((ch, addr + [i]))
            if not good:
                break
        if good:
            out.extend(rows_b)
    return out


def flat_traces(rows):
    out = []
    for (c, b), ms in bundle(rows).items():
        if "debug_traceBlockByNumber" in ms:
            continue
        r = ms.get("trace_block")
        if not r:
            continue
        o, ok = parse(r["payload"])
        if not ok or not isinstance(o, list):
            continue
        if any(e is None or ("traceAddress" in e and e["traceAddress"] is None) for e in o):
            continue
        for e in o:
            a = e.get("action") or {}
            res = e.get("result") or {}
            addr = e.get("traceAddress") or []
            tx = e.get("transactionHash")
            out.append((c, b, _txt(tx), _tid(tx, addr), _tid(tx, addr[:-1]) if addr else None,
                        e.get("transactionPosition"), len(addr), tuple(addr), _txt(a.get("from")),
                        _txt(a.get("to")), hdec(a.get("value")), _txt(a.get("input")),
                        _txt(res.get("output")), _txt(a.get("callType")), _txt(e.get("type")),
                        _txt(a.get("rewardType")), _txt(e.get("error")), hbig(a.get("gas")),
                        hbig(res.get("gasUsed")), e.get("subtraces"), "parity"))
    return out


def latency_ema(rows):
    """Sequential EMA per method over distinct request ids in (fetched_at, request_id) order."""
    seen, uniq = set(), []
    for r in rows:
        if r["request_id"] not in seen:
            seen.add(r["request_id"])
            uniq.append(r)
    out = []
    by_method = {}
    for r in uniq:
        by_method.setdefault(r["method"], []).append(r)
    for method, rs in by_method.items():
        rs.sort(key=lambda r: (r["fetched_at"], r["request_id"]))
        lat = qw = None
        for r in rs:
            if r["latency_ms"] is None and r["queue_wait_ms"] is None:
                continue
            if r["latency_ms"] is not None:
                lat = r["latency_ms"] if lat is None else 0.2 * r["latency_ms"] + 0.8 * lat
            if r["queue_wait_ms"] is not None:
                qw = r["queue_wait_ms"] if qw is None else 0.2 * r["queue_wait_ms"] + 0.8 * qw
            out.append((r["request_id"], method, lat, qw))
    return out
