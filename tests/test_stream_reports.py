"""Reports fed by streams, and the fields of payloads, against plain Python."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict

import bruteforce as BF
import pytest
from helpers import assert_same_bag

from chaintables import catalog
from chaintables.operators.fields import payload_field_report
from chaintables.operators.sinks import new_output_dir
from chaintables.sources import read_table

HOUR, MINUTE = 3_600_000, 60_000


def minutes_of(rows):
    """Messages per topic and minute of (topic, key, time); copies less than an hour behind the last one don't count."""
    times = defaultdict(set)
    for topic, key, at in rows:
        times[topic, key].add(at)
    found = Counter()
    for (topic, _), at in times.items():
        last = None
        for t in sorted(at):
            found[topic, t // MINUTE * 60] += last is None or t - last > HOUR
            last = t
    return [(*k, n) for k, n in found.items() if n]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_topic_throughput_stream(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = [(r["topic"], r["msg_key"], r["ingest_timestamp"]) for r in BF.load(f"{base}/delivery_log.parquet") if r["delivered"]]
    got = catalog.topic_throughput_stream(spark, base).selectExpr("topic", "unix_seconds(minute)", "messages")
    assert_same_bag(got.collect(), minutes_of(rows))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_lag_timeline_equals_the_lag_at_every_poll(spark, request, folder):
    base = request.getfixturevalue(folder)
    lag = {r.poll_id: r for r in catalog.realtime_lag(spark, base).collect()}
    minutes = defaultdict(list)
    for r in read_table(spark, base, "head_polls").selectExpr("poll_id", "chain_uid", "unix_seconds(observed_at) at").collect():
        if r.poll_id in lag:
            minutes[r.chain_uid, r.at // 60 * 60].append(lag[r.poll_id])
    expected = []
    for key, polls in minutes.items():
        lags = [p.ingestion_lag for p in polls if p.ingestion_lag is not None]
        expected.append((*key, len(polls), max(lags, default=None), sum(lags) / len(lags) if lags else None,
                         max((p.processed for p in polls if p.processed is not None), default=None)))
    got = catalog.lag_timeline_stream(spark, base).selectExpr("chain_uid", "unix_seconds(minute)", "polls", "max_lag", "mean_lag", "processed")
    assert_same_bag(got.collect(), expected)


def test_payload_fields_at_any_depth_and_in_odd_payloads(spark):
    """Made-up responses: null fields, wrong types, text that isn't JSON, and calls 1,000 levels deep."""
    call = {"type": "CALL"}
    for _ in range(1_000):
        call = {"type": None, "calls": [call, 7]}
    text, found = [], {}
    while "calls" in call:  # the standard writer is recursive
        text.append('{"type":null,"calls":[')
        call = call["calls"][0]
    deep = "".join(text) + json.dumps(call) + ",7]}" * len(text)
    rows = [("x", '{"hash":null,"Hash":1,"transactions":[{"to":null},{"to":"0x1","v":{"inner":1}},5]}', '[{"logs":[{"data":"0x"}],"status":null},null]',
             '[{"result":' + deep + '},{"error":"e"}]', "debug_traceBlockByNumber"),
            ("x", '{"hash":"0x2","transactions":{"to":1}}', "no json", '[{"action":{"from":1}}]', "trace_block"),
            ("y", '{"hash":NaN}', None, "[]", "trace_block"), ("y", "[{}]", '{"logs":[]}', None, None)]
    schema = "chain_uid string, block_payload string, receipts_payload string, traces_payload string, traces_method string"
    for r in payload_field_report(spark.createDataFrame(rows, schema)).collect():
        assert r.chain_uid == "x"
        found[r.kind, r.field] = (r.objects, r.present, r.nulls)
    assert found == {
        ("block", "hash"): (2, 2, 1), ("block", "Hash"): (2, 1, 0), ("block", "transactions"): (2, 2, 0),
        ("transaction", "to"): (2, 2, 1), ("transaction", "v"): (2, 1, 0), ("receipt", "logs"): (1, 1, 0), ("receipt", "status"): (1, 1, 1),
        ("log", "data"): (1, 1, 0), ("trace", "type"): (1_002, 1_001, 1_000), ("trace", "calls"): (1_002, 1_000, 0), ("trace", "action"): (1_002, 1, 0)}


def test_payload_fields_of_transactions(spark, sf001):
    present, nulls, objects = Counter(), Counter(), Counter()
    for (chain, _), current in BF.bundle(BF.load(f"{sf001}/rpc_landing.parquet")).items():
        header = BF.parse(current.get("eth_getBlockByNumber", {}).get("payload"))[0] if "eth_getBlockByNumber" in current else None
        listed = header.get("transactions") if isinstance(header, dict) else None
        for t in listed if isinstance(listed, list) else ():
            if isinstance(t, dict):
                objects[chain] += 1
                present.update((chain, k) for k in t)
                nulls.update((chain, k) for k, v in t.items() if v is None)
    got = catalog.payload_field_report(spark, sf001).where("kind = 'transaction'").drop("kind")
    assert_same_bag(got.collect(), [(c, k, objects[c], n, nulls[c, k]) for (c, k), n in present.items()])
