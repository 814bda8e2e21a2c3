"""Dead-letter state machine on small records built by the test."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import functions as F

from chaintables.operators import dlq as Q

SCHEMA = ("offset long, msg_key string, chain string, network string, pipeline string, entity string, "
          "block_number long, stage string, error_type string, error_message string, payload string, "
          "context string, retry_count long, max_retry long, status string, first_seen_at long, "
          "last_attempt_at long, next_retry_at long, id string, ingest_timestamp long")


def msg(offset, rid, status="pending", retry=0, max_retry=3, block=100, nxt=None, first=1000,
        message="boom", ingest=1000):
    return (offset, f"evm_transaction_{block}", "evm", "mainnet", "p", "transaction", block, "processor",
            "TypeError", message, "{}", "{}", retry, max_retry, status, first, first, nxt, rid, ingest)


def test_backoff_example(spark):
    df = spark.range(1).select(Q.backoff(0, F.lit(3), 1000).alias("v"))
    assert df.first().v == 4000


def test_retry_then_exhaustion(spark):
    dlq = spark.createDataFrame([msg(1, "a", retry=0), msg(2, "b", status="retrying", retry=2, nxt=10)], SCHEMA)
    rows = {r.id: r for r in Q.dlq_retry_transition(dlq, 5000).collect()}
    assert (rows["a"].retry_count, rows["a"].status, rows["a"].next_retry_at) == (1, "retrying", 6000)
    assert (rows["b"].retry_count, rows["b"].status, rows["b"].next_retry_at) == (3, "failed", None)
    assert rows["a"].last_attempt_at == 5000 and rows["a"].ingest_timestamp == 5000


def test_not_due_records_wait(spark):
    dlq = spark.createDataFrame([msg(1, "a", status="retrying", retry=1, nxt=9000)], SCHEMA)
    r = Q.dlq_eligible(dlq, 5000).first()
    assert (r.eligible, r.delay_ms) == (False, 4000)
    assert Q.dlq_retry_transition(dlq, 5000).count() == 0


def test_latest_message_per_id_wins(spark):
    dlq = spark.createDataFrame([msg(5, "a", status="retrying", retry=1), msg(2, "a"), msg(7, "a", status="failed",
                                                                                           retry=3)], SCHEMA)
    r = Q.dlq_latest(dlq).first()
    assert (r.offset, r.status, r.versions) == (7, "failed", 3)


def test_replay_cap_counts_blocks_not_records(spark):
    dlq = spark.createDataFrame([msg(1, "a", status="failed"), msg(2, "b", status="failed")], SCHEMA)
    assert [r.block_number for r in Q.replay_blocks(dlq, max_records=1).collect()] == [100]
    assert sorted(r.id for r in Q.replay_records(dlq, max_records=1).collect()) == ["a", "b"]


def test_replay_skips_block_zero_and_null(spark):
    dlq = spark.createDataFrame([msg(1, "a", status="failed", block=0), msg(2, "b", status="failed", block=None)],
                                SCHEMA)
    assert Q.replay_blocks(dlq).count() == 0


def test_record_id_is_sha256_of_canonical_json(spark):
    # Made-up message text with non-ASCII characters and quotes.
    text = 'bad "value" – ünïcode'
    dlq = spark.createDataFrame([msg(1, "x", message=text, block=0)], SCHEMA)
    canonical = json.dumps({"block_number": None, "chain": "evm", "entity": "transaction",
                            "error_message": text, "error_type": "TypeError", "first_seen_at": 1000,
                            "network": "mainnet", "pipeline": "p", "stage": "processor"},
                           sort_keys=True, separators=(",", ":"), ensure_ascii=True)
    assert Q.dlq_id(dlq).first().computed_id == hashlib.sha256(canonical.encode()).hexdigest()[:32]


def test_stored_ids_recompute(spark, sf001):
    from chaintables.sources import read_table
    rows = Q.dlq_id(read_table(spark, sf001, "dlq_log")).collect()
    assert rows and sum(r.matches for r in rows) >= len(rows) // 2


def test_build_records_key_and_pending_state(spark):
    failures = spark.createDataFrame(
        [("evm", "mainnet", "p", "transaction", 90000100, "processor", "KeyError", "'hash'", "{}", "{}")],
        "chain string, network string, pipeline string, entity string, block_number long, stage string, "
        "error_type string, error_message string, payload string, context string")
    r = Q.build_records(failures, 1234).first()
    assert r.msg_key == "evm_transaction_90000100" and len(r.id) == 32
    assert (r.status, r.retry_count, r.first_seen_at, r.next_retry_at) == ("pending", 0, 1234, None)
