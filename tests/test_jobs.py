"""Jobs that write: a second run over the same outputs adds nothing, and the logs can be read back."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chaintables.operators import bundle, dlq, sinks, validation
from chaintables.plans import cursor, jobs
from chaintables.sources import read_table
from chaintables.streaming.ingest import current_version


@pytest.fixture(scope="module")
def atomic(spark, sf001):
    return validation.atomic_blocks(bundle.raw_bundle(read_table(spark, sf001, "rpc_landing"))).checkpoint()


def test_retry_appends_whole_messages_once(spark, sf001, atomic):
    out = sinks.new_output_dir(spark, "retry")
    log = read_table(spark, sf001, "dlq_log")
    now = dlq.default_now_ms(log)
    first = {r.id: r for r in jobs.dlq_retry_job(spark, sf001, out, now).collect()}
    before = {r.id: r for r in dlq.current_records(log).collect()}
    done = {r.block_number for r in atomic.where("complete").collect()}
    due = {i for i, r in before.items() if r.status in ("pending", "retrying") and r.retry_count < r.max_retry and (r.next_retry_at or 0) <= now}
    assert set(first) == due and due
    for i, r in first.items():
        assert (r.status == "resolved") == (before[i].block_number in done and before[i].block_number != 0)
        assert (r.block_number, r.entity, r.max_retry, r.msg_key) == (before[i].block_number, before[i].entity, before[i].max_retry, before[i].msg_key)
    assert jobs.dlq_retry_job(spark, sf001, out, now).count() == 0
    latest = {r.id: r.status for r in dlq.dlq_latest(jobs.message_log(spark, sf001, out, "dlq_log")).collect()}
    assert latest == {i: first[i].status if i in first else r.status for i, r in before.items()}


def test_replay_resolves_and_records_once(spark, sf001, atomic):
    out = sinks.new_output_dir(spark, "replay")
    log = read_table(spark, sf001, "dlq_log")
    now = dlq.default_now_ms(log)
    found = jobs.dlq_replay_job(spark, sf001, out, now).collect()
    done = {r.block_number for r in atomic.where("complete").collect()}
    assert "resolved" in {r.status for r in found}
    assert {r.id for r in found if r.status == "resolved"} == {r.id for r in dlq.replay_records(log).collect() if r.block_number in done}
    assert jobs.dlq_replay_job(spark, sf001, out, now + 1).count() == 0
    rows = current_version(spark, out, "blocks")
    assert {r.number for r in rows.collect()} == {r.block_number for r in found if r.status == "resolved"}


def test_flushed_cursors_are_loaded_again(spark, sf001, atomic):
    # The saved cursors are put back by five blocks, so that there is progress to write.
    base, out = sinks.new_output_dir(spark, "base"), sinks.new_output_dir(spark, "flush")
    for t in ("ingest_runs", "chain_profiles"):
        read_table(spark, sf001, t).write.parquet(f"{base}/{t}.parquet")
    read_table(spark, sf001, "cursor_log").withColumn("cursor", F.col("cursor") - 5).write.parquet(f"{base}/cursor_log.parquet")
    first = jobs.flush_cursors(spark, base, out, atomic, 5).collect()
    assert first and jobs.flush_cursors(spark, base, out, atomic, 6).count() == 0
    loaded = cursor.checkpoint_load(jobs.message_log(spark, base, out, "cursor_log")).where(F.col("updated_at_ms") == 5)
    assert {(r.msg_key, r.cursor, r.status) for r in loaded.collect()} == {(r.msg_key, r.cursor, r.status) for r in first}


def test_orphaned_blocks_leave_all_tables(spark, sf0001):
    out = sinks.new_output_dir(spark, "orphans")
    jobs.publish(validation.complete_bundle(bundle.raw_bundle(read_table(spark, sf0001, "rpc_landing"))), out, 0)
    before = current_version(spark, out, "blocks").collect()
    gone = before[0]
    # Made-up verdict: one published block is orphaned.
    verdict = spark.createDataFrame([(r.chain_uid, r.number, r.hash, r != gone) for r in before],
                                    "chain_uid string, block_number long, hash string, canonical boolean")
    jobs.withdraw_orphans(spark, out, verdict, 1)
    for t, height in (("blocks", "number"), ("transactions", "block_number"), ("traces", "block_number")):
        assert (gone.chain_uid, gone.number) not in {(r.chain_uid, r[height]) for r in current_version(spark, out, t).collect()}
    assert current_version(spark, out, "blocks").count() == len(before) - 1
