"""Values at the edge of what the wire and operators allow. All inputs are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from chaintables import catalog
from chaintables.functions.hexnum import hex_to_bigint
from chaintables.operators import bundle as bundles
from chaintables.operators import dlq, entities, traces, validation
from chaintables.plans import cursor, runs
from chaintables.sources.landing import read_table

BUNDLE = ("chain_uid string, block_number long, block_payload string, receipts_payload string, "
          "traces_payload string, traces_method string, fetched_at timestamp")


@pytest.mark.parametrize("depth", [480, 1025])
def test_call_tree_of_many_levels(spark, depth):
    tree = '{"type":"CALL","calls":[' * (depth - 1) + '{"type":"CALL","value":"0x10"}' + "]}" * (depth - 1)
    block = '{"number":"0x1","hash":"0xh","parentHash":"0xp","transactions":[]}'
    bundle = spark.createDataFrame([("c", 1, block, "[]", f'[{{"txHash":"0x1","result":{tree}}}]', "debug_traceBlockByNumber", None)], BUNDLE)
    r = traces.parse_traces_nested(bundle).agg(F.count("*"), F.max("depth"), F.max("value")).first()
    assert tuple(r) == (depth, depth - 1, "16")
    assert tuple(validation.atomic_blocks(bundle).first())[2:] == (True, 0, 0, depth)
    void = bundle.withColumn("traces_payload", F.expr("replace(traces_payload, ',\"value\":\"0x10\"', ',\"calls\":null')"))
    assert traces.parse_traces_nested(void).count() == 0


def test_missing_transaction_list_gives_no_header(spark):
    rows = [("c", i, f'{{"number":"0x{i}","hash":"0xh","parentHash":"0xp"{t}}}', None, None, None, None)
            for i, t in enumerate(["", ',"transactions":[]', ',"transactions":null', ',"transactions":"0x"'])]
    found = entities.parse_blocks(spark.createDataFrame(rows, BUNDLE)).select("number", "transaction_count").collect()
    assert sorted(map(tuple, found)) == [(0, 0), (1, 0)]


def test_response_that_never_landed_is_a_failure(spark, sf001):
    landing = read_table(spark, sf001, "rpc_landing")
    block = validation.atomic_blocks(bundles.raw_bundle(landing)).where("complete").first()
    only = landing.where((F.col("chain_uid") == block.chain_uid) & (F.col("block_number") == block.block_number))
    assert validation.capture_failures(only).count() == 0
    found = validation.capture_failures(only.where("method not in ('debug_traceBlockByNumber', 'trace_block')")).collect()
    assert [(r.entity, r.stage) for r in found] == [("trace", "rpc")] and "no response landed" in found[0].error_message
    assert validation.capture_failures(only.where("method = 'eth_getBlockByNumber'"), ["block", "transaction"]).count() == 0


def test_any_object_counts_as_transaction_or_call(spark):
    block = '{"number":"0x1","hash":"0xh","parentHash":"0xp","transactions":[{"value":"0x1"}]}'
    calls = '[{"txHash":"0x1","result":{"gasPrice":"0x1"}},{"txHash":"0x2","result":{}}]'
    bundle = spark.createDataFrame([("c", 1, block, None, calls, "debug_traceBlockByNumber", None)], BUNDLE)
    assert [r.value for r in entities.parse_transactions(bundle).collect()] == ["1"]
    assert [r.trace_id for r in traces.parse_traces_nested(bundle).collect()] == ["0x1_root"]


def test_keys_count_with_any_value_and_lists_only_as_lists(spark):
    receipt = '"blockNumber":null,"blockHash":[],"transactionHash":{},"transactionIndex":1'
    log = '{"logIndex":null,"transactionHash":[],"transactionIndex":{},"blockHash":1,"blockNumber":"","address":null,"data":"","topics":null}'
    cases = {f"[{{{receipt}}}]": (True, True), "[]": (True, True), "null": (False, False), "[null]": (False, True), None: (False, False),
             f"[{{{receipt.replace('blockHash', 'BlockHash')}}}]": (False, True)}
    cases |= {f'[{{{receipt},"logs":{logs}}}]': (True, ok) for logs, ok in {"[]": True, "null": False, "{}": False, f"[{log}]": True, f"[{log},null]": False,
                                                                               f"[{log.replace('topics', 'Topics')}]": False}.items()}
    rows = spark.createDataFrame([(text,) for text in cases], "text string").selectExpr("text", "try_parse_json(text) v")
    found = rows.select("text", entities.receipts_ok("v"), entities.logs_ok("v")).collect()
    assert {text: tuple(flags) for text, *flags in found} == cases


def test_hex_ends_with_the_text(spark):
    df = spark.createDataFrame([("0x1f",), ("0x1f\n",), ("",)], "h string")
    assert [r[0] for r in df.select(hex_to_bigint("h")).collect()] == [31, None, None]


def test_blank_dead_letter_payload_is_kept(spark):
    df = spark.createDataFrame([(1, "a", "failed", 0, 1, 0, " ", "")], "offset long, id string, status string, retry_count long, block_number long, next_retry_at long, payload string, context string")
    r = dlq.dlq_decode(df).first()
    assert json.loads(r.payload_json) == {"raw": " "} and r.context_json == "{}"


def test_replayed_blocks_ascend(spark, sf001):
    blocks = [r.block_number for r in dlq.replay_blocks(read_table(spark, sf001, "dlq_log")).collect()]
    assert blocks and blocks == sorted(blocks)


def test_realtime_key_keeps_the_mode(spark, sf001):
    keys = runs.run_keys(read_table(spark, sf001, "ingest_runs"), read_table(spark, sf001, "chain_profiles"))
    assert {r[0] for r in keys.select("mode").distinct().collect()} <= {"realtime", "backfill"}
    resumed = catalog.resume_start(spark, sf001).where("run_id = 4").first()
    assert resumed.start_mode == "number" and resumed.start_block == resumed.cursor + 1


def test_second_flush_writes_nothing(spark):
    rows = spark.createDataFrame([("k", 5, "running"), ("k", 9, "eos"), ("j", 1, "running")], "msg_key string, cursor long, status string")
    current = spark.createDataFrame([("j", 1, "running")], "msg_key string, cursor long, status string")
    written = cursor.checkpoint_flush(rows, current)
    assert [tuple(r) for r in written.collect()] == [("k", 9, "eos")]
    assert cursor.checkpoint_flush(rows, current.union(written)).count() == 0
