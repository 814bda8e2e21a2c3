"""Head-following ingest: a batch that dies between two writes, gaps, and agreement with the batch tables."""

from __future__ import annotations

import pytest
from helpers import assert_same_bag

from chaintables import catalog
from chaintables.operators.sinks import new_output_dir
from chaintables.operators.validation import atomic_blocks, complete_bundle
from chaintables.operators.bundle import raw_bundle
from chaintables.plans import cursor, jobs
from chaintables.sources import read_table
from chaintables.streaming import ingest, realtime

TABLES = ("rpc_landing", "head_polls", "cursor_log", "dlq_log", "ingest_runs", "chain_profiles")


@pytest.fixture(scope="module")
def landed(spark, sf0001):
    """The landed tables with the responses in two files, so that a stream takes two batches."""
    base = new_output_dir(spark, "landed")
    for t in TABLES:
        df = read_table(spark, sf0001, t)
        df.repartition(2 if t == "rpc_landing" else 1).write.parquet(f"{base}/{t}.parquet")
    return base


def test_restart_after_a_half_written_batch(spark, landed, monkeypatch):
    out = new_output_dir(spark, "realtime")
    write = ingest.write_version

    def fail_once(df, path, batch_id):
        if batch_id == 1 and path.endswith("/logs"):
            raise OSError("made up: the executor's disk is gone")
        write(df, path, batch_id)

    monkeypatch.setattr(ingest, "write_version", fail_once)
    with pytest.raises(Exception, match="disk is gone"):
        realtime.realtime_ingest(spark, landed, out, max_files_per_trigger=1)
    monkeypatch.undo()
    realtime.realtime_ingest(spark, landed, out, max_files_per_trigger=1)

    bundle = raw_bundle(read_table(spark, landed, "rpc_landing"))
    expected = ingest.tables_of_complete(complete_bundle(bundle))
    for t in ("transactions", "logs", "traces"):
        keys = ["chain_uid", "block_number", "block_hash"]
        assert_same_bag(ingest.current_version(spark, out, t).select(keys).collect(), expected[t].select(keys).collect(), t)
    atomic = atomic_blocks(bundle).collect()
    assert_same_bag(ingest.current_version(spark, out, "atomic_blocks").select("chain_uid", "block_number", "complete").collect(),
                    [r[:3] for r in atomic])

    done = {(r.chain_uid, r.block_number) for r in atomic if r.complete}
    old = {r.msg_key: r.cursor for r in cursor.checkpoint_load(read_table(spark, landed, "cursor_log")).collect()}
    log = jobs.message_log(spark, landed, out, "cursor_log")
    for r in log.join(read_table(spark, landed, "cursor_log"), "offset", "left_anti").collect():
        first = old[r.msg_key] + 1 if old.get(r.msg_key) is not None else r.cursor
        assert all((r.chain_uid, b) in done for b in range(first, r.cursor + 1))
    letters = jobs.message_log(spark, landed, out, "dlq_log")
    assert letters.count() == letters.select("offset").distinct().count()


def test_batch_appears_as_a_whole(spark, landed, monkeypatch):
    """Whichever write of the second batch fails, readers see the first batch alone."""
    seen = []
    for table in ("dlq_log", "cursor_log"):
        out = new_output_dir(spark, "whole")
        write = ingest.write_version

        def fail(df, path, batch_id, table=table):
            if batch_id == 1 and path.endswith(f"/{table}"):
                raise OSError("made up: the network is gone")
            write(df, path, batch_id)

        with monkeypatch.context() as m:
            m.setattr(ingest, "write_version", fail)
            m.setattr(realtime, "write_version", fail)
            with pytest.raises(Exception, match="network is gone"):
                realtime.realtime_ingest(spark, landed, out, max_files_per_trigger=1)
        seen.append({r.table: r.rows for r in realtime.table_rows(spark, out).collect()})
        assert {r.batch_id for r in realtime.committed_batches(spark, out).collect()} == {0}
    assert seen[0]["blocks"] > 0 and all(s == seen[0] for s in seen)


def test_cursor_stops_at_a_gap(spark):
    starts = spark.createDataFrame([("k1", "a", 5), ("k2", "a", 9), ("k3", "b", 1), ("k4", "a", 8)], "msg_key string, chain_uid string, start_block long")
    complete = spark.createDataFrame([("a", n) for n in (3, 5, 6, 7, 9, 10)] + [("b", 2)], "chain_uid string, block_number long")
    assert {(r.msg_key, r.cursor) for r in realtime.advance(starts, complete).collect()} == {("k1", 7), ("k2", 10)}


def test_queries_report_what_was_written(spark, odd):
    rows = {r.table: r.rows for r in catalog.realtime_ingest_stream(spark, odd).collect()}
    assert rows["transactions"] == complete_bundle(raw_bundle(read_table(spark, odd, "rpc_landing"))).transform(
        ingest.enriched_transactions).count()
    assert rows["dlq_log"] > 0
