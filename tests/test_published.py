"""What jobs publish: merged tables, full entity rows, topics and quarantine. Inputs of the merge are made up for the tests."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from helpers import assert_same_bag
from pyspark.sql import functions as F

from chaintables import catalog
from chaintables.operators import bundle, delivery, feed, upsert, validation
from chaintables.operators.sinks import new_output_dir
from chaintables.plans import runs
from chaintables.sources import read_table

ROWS = "topic string, key string, at long, text string"


def files(path):
    return {p: p.stat().st_mtime_ns for p in Path(path.removeprefix("file:")).rglob("data/**/*.parquet")}


def test_merge_rewrites_only_what_changes(spark):
    path = new_output_dir(spark, "merge")
    assert upsert.read_merged(spark, path) is None

    def merge(rows):
        return upsert.merge_by_key(spark.createDataFrame(rows, ROWS), path, ["topic", "key"], ["at"], buckets=8)

    first = [("t", f"k{i}", i, "old") for i in range(200)] + [(None, "k1", 5, "no topic"), ("t", "k3", 99, "newer copy")]
    merge(first)
    before = files(path)
    assert merge(first) == 0 and files(path) == before
    assert merge([("t", "k7", 1_000, "new"), ("t", "k8", 1, "too old"), (None, "k1", 6, "again")]) in (1, 2)
    assert before.items() <= files(path).items()
    found = {(r.topic, r.key): r.text for r in upsert.read_merged(spark, path).collect()}
    want = {("t", f"k{i}"): "old" for i in range(200)} | {("t", "k3"): "newer copy", ("t", "k7"): "new", (None, "k1"): "again"}
    assert found == want


def test_failed_merge_changes_nothing(spark, monkeypatch):
    path = new_output_dir(spark, "merge")
    upsert.merge_by_key(spark.createDataFrame([("t", "a", 1, "x")], ROWS), path, ["topic", "key"], ["at"])
    monkeypatch.setattr(type(spark), "createDataFrame", lambda *a, **k: pytest.fail("made up: dies before the list of versions"))
    newer = spark.range(1).selectExpr("'t' topic", "'a' key", "2L at", "'y' text")
    with pytest.raises(pytest.fail.Exception):
        upsert.merge_by_key(newer, path, ["topic", "key"], ["at"])
    assert [r.text for r in upsert.read_merged(spark, path).collect()] == ["x"]


def test_delivered_messages_are_merged(spark, sf001):
    expected = delivery.dedup_by_id(read_table(spark, sf001, "delivery_log")).drop("append_time")
    assert_same_bag(catalog.dedup_by_id(spark, sf001).collect(), expected.collect())


def test_feed_has_every_field(spark, sf001):
    landing, profiles = read_table(spark, sf001, "rpc_landing"), read_table(spark, sf001, "chain_profiles")
    done = validation.complete_bundle(bundle.raw_bundle(landing))
    messages = feed.entity_feed(done, runs.topic_route(profiles), profiles, now_ms=5).collect()
    assert_same_bag([(m.topic, m.msg_key, m.chain_uid, m.block_number) for m in messages], catalog.route_entities(spark, sf001).collect())
    payloads = {(r.chain_uid, r.block_number): json.loads(r.block_payload) for r in done.select("chain_uid", "block_number", "block_payload").collect()}
    for m in messages:
        value, block = json.loads(m.value), payloads[m.chain_uid, m.block_number]
        assert value["id"] == m.msg_key and m.ingest_timestamp == 5
        if value["type"] == "block":
            assert (value["logs_bloom"], value["state_root"], value["hash"]) == (block["logsBloom"], block["stateRoot"], block["hash"])
            assert len(value) == 25
        elif value["type"] == "transaction":
            sent = block["transactions"][value["transaction_index"]]
            assert (value["r"], value["s"], value["v"]) == (sent.get("r"), sent.get("s"), sent.get("v") and int(sent["v"], 16))
            assert len(value) == 35 and isinstance(value["value"], str)
        else:
            assert value["block_timestamp"] == int(block["timestamp"], 16)
            assert len(value) == (12 if value["type"] == "log" else 26)


def test_quarantine_keeps_whole_rows_once(spark, odd):
    landing = read_table(spark, odd, "rpc_landing")
    found = bundle.landing_quarantine(landing)
    kept = bundle.quarantined(landing, found)
    assert set(kept.columns) == {*landing.columns, "reason"}
    assert_same_bag(kept.select("request_id", "reason").collect(), found.where(F.col("reason").isNotNull()).select("request_id", "reason").collect())
