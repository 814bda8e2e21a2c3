"""Retry worker, poll gaps, producer earnings and compaction against plain Python."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import timezone

import bruteforce as BF
import pytest
from helpers import assert_same_bag
from test_forks import usable

from chaintables import catalog
from chaintables.operators import bundle, validation
from chaintables.operators.sinks import new_output_dir
from chaintables.plans import jobs, retries
from chaintables.sources import read_table

TRACES = ("debug_traceBlockByNumber", "trace_block")


def millis(at):
    return at.replace(tzinfo=at.tzinfo or timezone.utc).timestamp() * 1000


def complete(rows, at):
    """Whether any chain's latest responses among ``rows`` up to a time make a whole block."""
    latest = defaultdict(dict)
    for r in sorted(rows, key=lambda r: (r["fetched_at"], r["request_id"])):
        if r["outcome"] == "success" and r["payload"] is not None and millis(r["fetched_at"]) <= at:
            latest[r["chain_uid"]][r["method"]] = r["payload"]
    for found in latest.values():
        needed = ("eth_getBlockByNumber", "eth_getBlockReceipts", next((m for m in TRACES if m in found), None))
        if all(m in found and usable(m, found[m]) for m in needed):
            return True
    return False


def expected_retries(base):
    landing, records = defaultdict(list), {}
    for r in BF.load(f"{base}/rpc_landing.parquet"):
        landing[r["block_number"]].append(r)
    for r in sorted(BF.load(f"{base}/dlq_log.parquet"), key=lambda r: r["offset"]):
        records[r["id"]] = r
    for r in records.values():
        if r["status"] not in ("pending", "retrying") or r["retry_count"] >= r["max_retry"]:
            continue
        at, count, tries = r["next_retry_at"] or r["last_attempt_at"], r["retry_count"], 0
        while True:
            tries += 1
            if r["block_number"] and complete(landing[r["block_number"]], at):
                yield r["id"], "resolved", count, tries, at
                break
            count += 1
            if count >= r["max_retry"]:
                yield r["id"], "failed", count, tries, at
                break
            at += 1000 * 2 ** (count - 1)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_worker_retries_each_record_at_its_time(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_bag(catalog.dlq_retry_worker(spark, base).collect(), list(expected_retries(base)))


def test_stopped_worker_goes_on_where_it_ended(spark, sf001):
    out = new_output_dir(spark, "worker")
    want = list(expected_retries(sf001))
    # Stopped just before the last retry of all.
    middle = max(w[4] for w in want) - 1
    first = retries.retry_worker(spark, sf001, out, until_ms=middle).collect()
    rest = retries.retry_worker(spark, sf001, out).collect()
    assert rest and retries.retry_worker(spark, sf001, out).count() == 0
    last = {r.id: r for r in [*first, *rest]}
    tries = defaultdict(int)
    for r in [*first, *rest]:
        tries[r.id] += r.attempts
    assert_same_bag([(r.id, r.status, r.retry_count, tries[r.id], r.last_attempt_at) for r in last.values()], want)
    log = jobs.message_log(spark, sf001, out, "dlq_log")
    assert log.count() == read_table(spark, sf001, "dlq_log").count() + sum(tries.values())


def test_producer_earnings(spark, sf001):
    total = defaultdict(lambda: [0, 0, 0, 0])
    for r in validation.complete_bundle(bundle.raw_bundle(read_table(spark, sf001, "rpc_landing"))).collect():
        block, receipts = json.loads(r.block_payload), {x["transactionHash"]: x for x in json.loads(r.receipts_payload)}
        if block.get("miner") is None:
            continue
        sums = total[r.chain_uid, block["miner"].lower()]
        sums[0] += 1
        for t in block.get("transactions", []):
            receipt = receipts.get(t["hash"], {})
            gas = BF.hbig(receipt.get("gasUsed")) or 0
            sums[1] += 1
            sums[2] += gas * (BF.hexval(receipt.get("effectiveGasPrice")) or 0)
            sums[3] += gas * (BF.hexval(block.get("baseFeePerGas")) or 0)
    want = [(*key, blocks, txs, str(fees), str(burned), str(fees - burned)) for key, (blocks, txs, fees, burned) in total.items()]
    assert_same_bag(catalog.producer_earnings(spark, sf001).collect(), want)
