"""Named queries: each reads the landed tables under ``base_dir`` and returns a DataFrame.

Every function here takes ``(spark, base_dir)``, reads only the tables it
needs, and returns the published columns of one job. The operators they call
live in ``chaintables.operators`` and ``chaintables.plans`` and take
DataFrames, so the same logic runs on any source (files, tables, streams).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintables.operators import audit as A
from chaintables.operators import bundle as B
from chaintables.operators import delivery as DL
from chaintables.operators import dlq as Q
from chaintables.operators import enrich as J
from chaintables.operators import entities as E
from chaintables.operators import feed as W
from chaintables.operators import fields as FR
from chaintables.operators import forks as K
from chaintables.operators import identity as I
from chaintables.operators import metrics as M
from chaintables.operators import rpc_errors as R
from chaintables.operators import sinks as S
from chaintables.operators import traces as T
from chaintables.operators import upsert as U
from chaintables.operators import validation as V
from chaintables.plans import cursor as C
from chaintables.plans import heads as H
from chaintables.plans import runs as P
from chaintables.session import ensure_settings, materialize
from chaintables.sources import read_table

# Default evaluation time of the retry schedule (2026-01-01T00:00:00Z, epoch ms).
DEFAULT_NOW_MS = 1767225600000

ENRICHED_TX_COLUMNS = ["chain_uid", "block_number", "transaction_index", "hash", "block_hash",
                       "block_timestamp", "from_address", "to_address", "value", "gas",
                       *J.RECEIPT_OUTPUT]


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    ensure_settings(spark)
    return read_table(spark, base_dir, name)


def _bundle(spark, base_dir, methods=B.ALL_METHODS) -> DataFrame:
    return B.raw_bundle(_t(spark, base_dir, "rpc_landing"), methods)


def _dlq_now(spark, base_dir) -> int:
    return Q.default_now_ms(_t(spark, base_dir, "dlq_log"))


# ---- landing, bundle and parsing -------------------------------------------------------

def raw_bundle(spark, base_dir):
    return _bundle(spark, base_dir)


def fork_consistent_bundle(spark, base_dir):
    return K.fork_consistent_requests(_t(spark, base_dir, "rpc_landing"))


def landing_quarantine(spark, base_dir):
    landing = _t(spark, base_dir, "rpc_landing")
    found = materialize(B.landing_quarantine(landing))
    S.write_typed(B.quarantined(landing, found), S.new_output_dir(spark, "landing_quarantine"), ["reason"])
    return found


def hex_decode(spark, base_dir):
    return H.hex_decode(_t(spark, base_dir, "head_polls"))


def parse_blocks(spark, base_dir):
    return E.parse_blocks(_bundle(spark, base_dir, [B.BLOCK_METHOD])).select(*E.BLOCK_COLUMNS)


def parse_transactions(spark, base_dir):
    return E.parse_transactions(_bundle(spark, base_dir, [B.BLOCK_METHOD])).select(*E.TRANSACTION_COLUMNS)


def parse_receipts(spark, base_dir):
    return E.parse_receipts(_bundle(spark, base_dir, [B.RECEIPTS_METHOD])).select(*E.RECEIPT_COLUMNS)


def parse_logs(spark, base_dir):
    return E.parse_logs(_bundle(spark, base_dir, [B.RECEIPTS_METHOD])).select(*E.LOG_COLUMNS)


_TRACE_METHODS = [B.NESTED_TRACE_METHOD, B.FLAT_TRACE_METHOD]


def parse_traces_flat(spark, base_dir):
    return T.parse_traces_flat(_bundle(spark, base_dir, _TRACE_METHODS)).select(*T.FLAT_COLUMNS)


def parse_traces_nested(spark, base_dir):
    return T.parse_traces_nested(_bundle(spark, base_dir, _TRACE_METHODS)).select(*T.NESTED_COLUMNS)


def parse_traces(spark, base_dir):
    return T.parse_traces(_bundle(spark, base_dir, _TRACE_METHODS))


def event_ids(spark, base_dir):
    blocks = _bundle(spark, base_dir, [B.BLOCK_METHOD])
    receipts = _bundle(spark, base_dir, [B.RECEIPTS_METHOD])
    traces = _bundle(spark, base_dir, _TRACE_METHODS)
    return I.event_ids(E.parse_blocks(blocks), E.parse_transactions(blocks), E.parse_logs(receipts),
                       T.parse_traces(traces))


def event_time(spark, base_dir):
    return I.event_time(E.parse_blocks(_bundle(spark, base_dir, [B.BLOCK_METHOD])))


def enrich_transactions(spark, base_dir):
    # One bundle per method: disjoint scans (pruned to separate partitions when the
    # landing table is partitioned by method) and each payload shuffled once.
    tx = E.parse_transactions(_bundle(spark, base_dir, [B.BLOCK_METHOD]))
    rc = E.parse_receipts(_bundle(spark, base_dir, [B.RECEIPTS_METHOD]), with_position=True)
    return J.enrich_transactions(tx, rc).select(*ENRICHED_TX_COLUMNS)


def enrich_logs(spark, base_dir):
    logs = E.parse_logs(_bundle(spark, base_dir, [B.RECEIPTS_METHOD]))
    blocks = E.parse_blocks(_bundle(spark, base_dir, [B.BLOCK_METHOD]))
    return J.enrich_logs(logs, blocks).select(
        "chain_uid", "block_number", "log_index", "transaction_hash", "block_hash", "block_timestamp",
        "address", "topics")


def enrich_traces(spark, base_dir):
    traces = T.parse_traces(_bundle(spark, base_dir, _TRACE_METHODS))
    blocks = E.parse_blocks(_bundle(spark, base_dir, [B.BLOCK_METHOD]))
    return J.enrich_traces(traces, blocks).select(
        "chain_uid", "block_number", "trace_id", "block_hash", "block_timestamp", "trace_type", "depth")


def atomic_blocks(spark, base_dir):
    return V.atomic_blocks(_bundle(spark, base_dir))


def capture_failures(spark, base_dir):
    return V.capture_failures(_t(spark, base_dir, "rpc_landing"))


def rpc_error_summary(spark, base_dir):
    return R.rpc_error_summary(_t(spark, base_dir, "rpc_landing")).select(
        "request_id", "method", "block_number", "code", "message", "summary")


def rpc_error_class(spark, base_dir):
    return R.rpc_error_class(_t(spark, base_dir, "rpc_landing"))


def rpc_error_fields(spark, base_dir):
    return R.rpc_error_fields(_t(spark, base_dir, "rpc_landing"))


def payload_field_report(spark, base_dir):
    return FR.payload_field_report(_bundle(spark, base_dir))


def payload_summary(spark, base_dir):
    return R.payload_summary(_t(spark, base_dir, "rpc_landing"))


# ---- dead-letter table -----------------------------------------------------------------

def dlq_decode(spark, base_dir):
    return Q.dlq_decode(_t(spark, base_dir, "dlq_log"))


def dlq_latest(spark, base_dir):
    return Q.dlq_latest(_t(spark, base_dir, "dlq_log"))


def dlq_inspect(spark, base_dir):
    return Q.dlq_inspect(_t(spark, base_dir, "dlq_log"), limit=20, status="failed")


def dlq_id(spark, base_dir):
    return Q.dlq_id(_t(spark, base_dir, "dlq_log"))


def dlq_backoff(spark, base_dir):
    return Q.dlq_backoff(_t(spark, base_dir, "dlq_log"), DEFAULT_NOW_MS)


def dlq_eligible(spark, base_dir):
    return Q.dlq_eligible(_t(spark, base_dir, "dlq_log"), _dlq_now(spark, base_dir))


def dlq_retry_transition(spark, base_dir):
    return Q.dlq_retry_transition(_t(spark, base_dir, "dlq_log"), _dlq_now(spark, base_dir))


def dlq_resolve(spark, base_dir):
    return Q.dlq_resolve(_t(spark, base_dir, "dlq_log"), V.atomic_blocks(_bundle(spark, base_dir)),
                         _dlq_now(spark, base_dir))


def dlq_backlog_report(spark, base_dir):
    return Q.dlq_backlog_report(_t(spark, base_dir, "dlq_log"), _dlq_now(spark, base_dir))


def dlq_retry_pass(spark, base_dir):
    from chaintables.plans.jobs import dlq_retry_job
    return dlq_retry_job(spark, base_dir, S.new_output_dir(spark, "dlq_retry"), _dlq_now(spark, base_dir)).select(
        "id", "status", "retry_count", "next_retry_at", "last_attempt_at")


def dlq_replay_pass(spark, base_dir):
    from chaintables.plans.jobs import dlq_replay_job
    messages = dlq_replay_job(spark, base_dir, S.new_output_dir(spark, "dlq_replay"), _dlq_now(spark, base_dir))
    return messages.where("status = 'resolved'").select("id", "block_number", "status", "last_attempt_at")


def dlq_retry_worker(spark, base_dir):
    from chaintables.plans.retries import retry_worker
    return retry_worker(spark, base_dir, S.new_output_dir(spark, "dlq_retry_worker"))


def replay_blocks(spark, base_dir):
    return Q.replay_blocks(_t(spark, base_dir, "dlq_log"), max_records=100)


def replay_records(spark, base_dir):
    return Q.replay_records(_t(spark, base_dir, "dlq_log"), max_records=100)


def replay_stats(spark, base_dir):
    return Q.replay_stats(_t(spark, base_dir, "dlq_log"), max_records=100)


# ---- planning, heads and cursors ---------------------------------------------------------

def block_range(spark, base_dir):
    return P.block_range(_t(spark, base_dir, "ingest_runs"))


def request_plan(spark, base_dir):
    return P.request_plan(_t(spark, base_dir, "ingest_runs"))


def chain_profile_lookup(spark, base_dir):
    return P.chain_profile_lookup(_t(spark, base_dir, "ingest_runs"), _t(spark, base_dir, "chain_profiles"))


def normalize_names(spark, base_dir):
    return P.normalize_names(_t(spark, base_dir, "ingest_runs"))


def topic_route(spark, base_dir):
    return P.topic_route(_t(spark, base_dir, "chain_profiles"))


def head_follow(spark, base_dir):
    return H.head_follow(_t(spark, base_dir, "head_polls"))


def head_poll_gaps(spark, base_dir):
    return H.head_poll_gaps(_t(spark, base_dir, "head_polls"), _t(spark, base_dir, "chain_profiles"))


def landing_compaction(spark, base_dir):
    from chaintables.plans.jobs import compact_landing
    return compact_landing(spark, base_dir, S.new_output_dir(spark, "landing_compaction")).select("request_id", "chain_uid", "block_number", "method")


def finality_filter(spark, base_dir):
    return H.finality_filter(_t(spark, base_dir, "rpc_landing"), _t(spark, base_dir, "head_polls"),
                             _t(spark, base_dir, "chain_profiles"))


def reorg_versions(spark, base_dir):
    return H.reorg_versions(_t(spark, base_dir, "rpc_landing"))


def reorg_reconcile(spark, base_dir):
    from chaintables.plans import jobs, reorg
    out_dir = S.new_output_dir(spark, "reorg_reconcile")
    versions = materialize(reorg.reconcile(reorg.block_versions(_t(spark, base_dir, "rpc_landing"))))
    jobs.publish(V.complete_from(_checked(spark, base_dir)), out_dir, 0)
    jobs.withdraw_orphans(spark, out_dir, versions, 1)
    return versions


def upstream_head_lag(spark, base_dir):
    return H.upstream_head_lag(_t(spark, base_dir, "head_polls"))


def checkpoint_load(spark, base_dir):
    return C.checkpoint_load(_t(spark, base_dir, "cursor_log"))


def resume_start(spark, base_dir):
    return C.resume_start(_t(spark, base_dir, "ingest_runs"), _t(spark, base_dir, "chain_profiles"),
                          C.checkpoint_load(_t(spark, base_dir, "cursor_log")))


def _cursors(spark, base_dir):
    return C.contiguous_cursor(_t(spark, base_dir, "ingest_runs"), _t(spark, base_dir, "chain_profiles"),
                               V.atomic_blocks(_bundle(spark, base_dir)))


def contiguous_cursor(spark, base_dir):
    return _cursors(spark, base_dir).select("run_id", "cursor", "first_gap", "completed")


def backfill_lag(spark, base_dir):
    return C.backfill_lag(_cursors(spark, base_dir))


def checkpoint_row(spark, base_dir):
    return C.checkpoint_row(_t(spark, base_dir, "ingest_runs"), _t(spark, base_dir, "chain_profiles"),
                            V.atomic_blocks(_bundle(spark, base_dir)), DEFAULT_NOW_MS)


def checkpoint_flush(spark, base_dir):
    from chaintables.plans.jobs import flush_cursors
    atomic = V.atomic_blocks(_bundle(spark, base_dir))
    return flush_cursors(spark, base_dir, S.new_output_dir(spark, "checkpoint_flush"), atomic, DEFAULT_NOW_MS).select(
        "msg_key", "cursor", "status")


# ---- reports ---------------------------------------------------------------------------

def engine_counters(spark, base_dir):
    return M.engine_counters(V.atomic_blocks(_bundle(spark, base_dir)),
                             Q.current_records(_t(spark, base_dir, "dlq_log")))


def latency_histogram(spark, base_dir):
    return M.latency_histogram(_t(spark, base_dir, "rpc_landing"))


def rpc_counters(spark, base_dir):
    return M.rpc_counters(_t(spark, base_dir, "rpc_landing"))


def topic_counters(spark, base_dir):
    return DL.topic_counters(_t(spark, base_dir, "delivery_log"))


def health_report(spark, base_dir):
    return M.health_report(_t(spark, base_dir, "rpc_landing"))


def latency_percentiles(spark, base_dir):
    return M.latency_percentiles(_t(spark, base_dir, "rpc_landing"))


def top_slowest(spark, base_dir):
    return M.top_slowest(_t(spark, base_dir, "rpc_landing"))


def top_heaviest(spark, base_dir):
    return M.top_heaviest(_t(spark, base_dir, "rpc_landing"))


def stuck_blocks(spark, base_dir):
    return M.stuck_blocks(_t(spark, base_dir, "rpc_landing"))


def _complete_blocks_with_time(spark, base_dir):
    b = _bundle(spark, base_dir)
    done = V.atomic_blocks(b).where(F.col("complete")).select("chain_uid", "block_number")
    return materialize(b.select("chain_uid", "block_number", "fetched_at")
                       .join(done, on=["chain_uid", "block_number"]))


def realtime_lag(spark, base_dir):
    return M.realtime_lag(_t(spark, base_dir, "head_polls"), _complete_blocks_with_time(spark, base_dir),
                          _t(spark, base_dir, "rpc_landing"))


def e2e_latency(spark, base_dir):
    return M.e2e_latency(_t(spark, base_dir, "delivery_log"))


def _checked(spark, base_dir) -> DataFrame:
    """The validated bundle, cut to the checkpoint folder: queries that parse several
    entities from complete blocks validate (and expand call trees) once."""
    return materialize(V.validate(_bundle(spark, base_dir)))


def chain_daily_activity(spark, base_dir):
    checked = _checked(spark, base_dir)
    b = V.complete_from(checked)
    enriched = J.enrich_transactions(E.parse_transactions(b), E.parse_receipts(b, with_position=True))
    return M.chain_daily_activity(E.parse_blocks(b), V.atomic_from(checked), enriched)


# ---- delivery ----------------------------------------------------------------------------

def _routed(spark, base_dir):
    b = V.complete_from(_checked(spark, base_dir))
    ids = I.event_ids(E.parse_blocks(b), E.parse_transactions(b), E.parse_logs(b), T.parse_traces(b))
    profiles = _t(spark, base_dir, "chain_profiles")
    return DL.route_entities(ids, P.topic_route(profiles), profiles)


def route_entities(spark, base_dir):
    return W.write_topics(_routed(spark, base_dir), S.new_output_dir(spark, "route_entities"))


def entity_feed(spark, base_dir):
    profiles = _t(spark, base_dir, "chain_profiles")
    messages = W.entity_feed(V.complete_from(_checked(spark, base_dir)), P.topic_route(profiles), profiles, DEFAULT_NOW_MS)
    return W.write_topics(messages, S.new_output_dir(spark, "entity_feed"))


def dedup_by_id(spark, base_dir):
    target = S.new_output_dir(spark, "dedup_by_id")
    U.merge_by_key(DL.dedup_by_id(_t(spark, base_dir, "delivery_log")), target, ["topic", "msg_key"], ["append_time", "delivery_id", "copies"])
    return U.read_merged(spark, target).select("topic", "msg_key", "delivery_id", "copies")


def duplicate_delivery_report(spark, base_dir):
    return DL.duplicate_delivery_report(_t(spark, base_dir, "delivery_log"))


def delivery_completeness(spark, base_dir):
    return DL.delivery_completeness(_routed(spark, base_dir), _t(spark, base_dir, "delivery_log"))


# ---- sinks -------------------------------------------------------------------------------

def sink_envelope(spark, base_dir):
    return S.sink_envelope(enrich_transactions(spark, base_dir), ENRICHED_TX_COLUMNS)


def normalize_entity(spark, base_dir):
    from chaintables.plans.jobs import record_overflows
    bundle = _bundle(spark, base_dir, [B.BLOCK_METHOD])
    record_overflows(spark, base_dir, S.new_output_dir(spark, "normalize_entity"), bundle, DEFAULT_NOW_MS)
    return S.normalize_entity(bundle)


def sink_roundtrip(spark, base_dir):
    rows = enrich_logs(spark, base_dir).select("chain_uid", "block_number", "log_index",
                                               "transaction_hash", "topics")
    _, typed = S.sink_roundtrip(rows, S.new_output_dir(spark, "sink_roundtrip"))
    return typed


# ---- jobs and streams ----------------------------------------------------------------------

def dlq_build(spark, base_dir):
    from chaintables.plans.jobs import failure_records
    failures = V.capture_failures(_t(spark, base_dir, "rpc_landing"))
    return failure_records(failures, _t(spark, base_dir, "chain_profiles"), _t(spark, base_dir, "ingest_runs"),
                           DEFAULT_NOW_MS)


def _table_counts(spark, written: dict[str, str]) -> DataFrame:
    # A table without rows has no files to take a schema from.
    parts = [spark.read.schema("batch_id long").parquet(path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table"), "rows") for name, path in sorted(written.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def backfill_ingest(spark, base_dir):
    from chaintables.plans.jobs import backfill_ingest as job
    written = job(spark, base_dir, S.new_output_dir(spark, "backfill_ingest"), DEFAULT_NOW_MS)
    return _table_counts(spark, written)


def contract_creations(bundle: DataFrame) -> dict[str, DataFrame]:
    """Example user processor: contract-creating transactions of complete blocks."""
    tx = E.parse_transactions(bundle)
    created = tx.where(F.col("to_address").isNull()).select(
        "chain_uid", "block_number", "hash", F.col("from_address").alias("creator"),
        F.greatest((F.length("input") - 2) / 2, F.lit(0)).cast("bigint").alias("init_code_bytes"))
    return {"creations": created}


def custom_processor(spark, base_dir):
    from chaintables.plans.jobs import run_processors
    out = run_processors(_bundle(spark, base_dir), {"contracts": contract_creations})
    return out["contracts_creations"]


def stream_ingest(spark, base_dir):
    from chaintables.streaming.ingest import stream_ingest as run
    df = run(spark, base_dir, S.new_output_dir(spark, "stream_ingest"))
    return df.select("chain_uid", "block_number", "transaction_index", "hash", "block_hash",
                     "receipt_status", "receipt_gas_used")


def realtime_ingest_stream(spark, base_dir):
    from chaintables.streaming import realtime
    out_dir = S.new_output_dir(spark, "realtime_ingest")
    realtime.realtime_ingest(spark, base_dir, out_dir)
    return realtime.table_rows(spark, out_dir)


def stream_exactly_once(spark, base_dir):
    from chaintables.streaming import realtime
    out_dir = S.new_output_dir(spark, "exactly_once")
    realtime.realtime_ingest(spark, base_dir, out_dir)
    return realtime.committed_batches(spark, out_dir)


def dlq_latest_stream(spark, base_dir):
    from chaintables.streaming.state import dlq_latest_stream as run
    return run(spark, base_dir, S.new_output_dir(spark, "dlq_latest_stream"))


def topic_counters_stream(spark, base_dir):
    from chaintables.streaming.state import topic_counters_stream as run
    return run(spark, base_dir, S.new_output_dir(spark, "topic_counters_stream"))


def head_follow_stream(spark, base_dir):
    from chaintables.streaming.state import head_follow_stream as run
    return run(spark, base_dir, S.new_output_dir(spark, "head_follow_stream"))


def contiguous_cursor_stream(spark, base_dir):
    from chaintables.streaming.state import contiguous_cursor_stream as run
    return run(spark, base_dir, S.new_output_dir(spark, "contiguous_cursor_stream"))


def topic_throughput_stream(spark, base_dir):
    from chaintables.streaming.reports import count_messages
    ensure_settings(spark)
    return count_messages(spark, base_dir, S.new_output_dir(spark, "topic_throughput_stream"))


def lag_timeline_stream(spark, base_dir):
    from chaintables.streaming.reports import follow_lag
    ensure_settings(spark)
    return follow_lag(spark, base_dir, S.new_output_dir(spark, "lag_timeline_stream"))


def block_coverage_gaps(spark, base_dir):
    return C.block_coverage_gaps(_t(spark, base_dir, "ingest_runs"), _t(spark, base_dir, "chain_profiles"),
                                 V.atomic_blocks(_bundle(spark, base_dir)))


def latency_ema(spark, base_dir):
    return M.latency_ema(_t(spark, base_dir, "rpc_landing"))


# ---- audits ------------------------------------------------------------------------------

def block_audit(spark, base_dir):
    b = V.complete_from(_checked(spark, base_dir))
    return A.block_audit(E.parse_blocks(b), E.parse_transactions(b), E.parse_receipts(b), E.parse_logs(b), T.parse_traces(b))


def address_value_flows(spark, base_dir):
    return A.address_value_flows(T.parse_traces(V.complete_bundle(_bundle(spark, base_dir)), full=True))


def producer_earnings(spark, base_dir):
    b = V.complete_from(_checked(spark, base_dir))
    return A.producer_earnings(E.parse_blocks(b), J.enrich_transactions(E.parse_transactions(b), E.parse_receipts(b, with_position=True)))


def block_interval_report(spark, base_dir):
    blocks = materialize(E.parse_blocks(V.complete_bundle(_bundle(spark, base_dir))).select("chain_uid", "number", "timestamp"))
    return A.block_interval_report(blocks, _t(spark, base_dir, "chain_profiles"))


def reorg_depth_report(spark, base_dir):
    return A.reorg_depth_report(H.reorg_versions(_t(spark, base_dir, "rpc_landing")), _t(spark, base_dir, "chain_profiles"))
