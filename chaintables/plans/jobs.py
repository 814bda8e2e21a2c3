"""Batch jobs: backfill ingest, dead-letter retry and replay passes.

Each job reads the landed tables, runs the operators, and writes its outputs
below ``out_dir``: entity tables with a version per run, so that a block that
is ingested again replaces its rows (``streaming.ingest.current_version`` reads
them), and the ``dlq_log`` and ``cursor_log`` messages to append to the input
tables of those names. A later run over the same ``out_dir`` continues from both,
so running a job twice adds nothing. The bundle of current responses
is computed once per job and checkpointed to the shared checkpoint folder,
so every entity table, the failure records and the cursors are derived from
the same snapshot without re-reading the landing table, and a lost executor
only recomputes from that checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chaintables.operators import bundle as B
from chaintables.operators import dlq as Q
from chaintables.operators import sinks as S
from chaintables.operators import validation as V
from chaintables.plans import cursor as C
from chaintables.plans import runs as P
from chaintables.plans.heads import finality_filter
from chaintables.session import checkpoint_dir, materialize
from chaintables.sources import read_table
from chaintables.streaming.ingest import current_version, tables_of_complete, write_version

# A user processor maps the bundle of complete blocks to extra entity tables.
Processor = Callable[[DataFrame], dict[str, DataFrame]]


def message_log(spark: SparkSession, base_dir: str, out_dir: str, name: str, before: int | None = None) -> DataFrame:
    """Messages of a landed log table and those that earlier runs appended below ``out_dir``.

    For a log that a stream keeps, ``before`` leaves out that micro-batch and later ones.
    """
    landed = read_table(spark, base_dir, name)
    try:
        added = spark.read.schema(landed.schema.add("batch_id", "long")).parquet(f"{out_dir}/{name}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return landed
    return landed.unionByName((added if before is None else added.where(F.col("batch_id") < before)).drop("batch_id"))


def _last_offset(log: DataFrame) -> int:
    return log.agg(F.coalesce(F.max("offset"), F.lit(-1))).first()[0]


def as_messages(messages: DataFrame, log: DataFrame, last: int | None = None) -> DataFrame:
    """Messages with all columns of ``log``, their offsets rising from its last one, with gaps."""
    last = _last_offset(log) if last is None else last
    rows = messages.withColumn("offset", F.monotonically_increasing_id() + F.lit(last + 1))
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in log.schema])


def append_messages(messages: DataFrame, log: DataFrame, path: str) -> DataFrame:
    """Append messages to the folder of a log; returns them as written."""
    last = _last_offset(log)
    as_messages(messages, log, last).write.mode("append").parquet(path)
    return log.sparkSession.read.schema(log.schema).parquet(path).where(F.col("offset") > last)


def planned_landing(landing: DataFrame, runs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Landed rows of the blocks the backfill runs requested (with a resolved chain)."""
    planned = C.run_blocks(runs, profiles).select("chain_uid", "block_number").distinct()
    return landing.join(planned, on=["chain_uid", "block_number"], how="left_semi")


def failure_records(failures: DataFrame, profiles: DataFrame, runs: DataFrame, now_ms: int,
                    max_retry: int = Q.DEFAULT_MAX_RETRY) -> DataFrame:
    """Pending dead-letter messages for captured failures, tagged with chain and backfill pipeline."""
    names = P.normalize_names(runs)
    covering = (C.run_blocks(runs, profiles).join(names.select("run_id", "pipeline_name"), on="run_id")
                .groupBy("chain_uid", "block_number").agg(F.min("pipeline_name").alias("pipeline")))
    return tagged_records(failures.join(covering, on=["chain_uid", "block_number"], how="left"), profiles, now_ms, max_retry)


def tagged_records(failures: DataFrame, profiles: DataFrame, now_ms: int, max_retry: int = Q.DEFAULT_MAX_RETRY) -> DataFrame:
    """Pending dead-letter messages for failures that carry their ``pipeline`` (null: unknown)."""
    prof = profiles.select("chain_uid", F.col("chain_type").alias("chain"),
                           F.lower(F.trim("network")).alias("network"))
    tagged = (failures.join(prof, on="chain_uid", how="left")
              .withColumn("pipeline", F.coalesce(F.col("pipeline"), F.lit("unknown"))))
    return Q.build_records(tagged, now_ms, max_retry)


#: Entity that a run must ask for to get each table.
TABLE_ENTITY = {"blocks": "block", "transactions": "transaction", "logs": "log", "traces": "trace"}


#: Where a block can fail: fetching, parsing, or the types of the tables.
FAILURE_STAGES = ("rpc", "processor", "sink")


def requested_blocks(runs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Blocks of the backfill runs, with a flag for each table that a run over the block asked for.

    Entities that a requested one depends on count as requested.
    """
    wanted = runs.select("run_id", P.entity_closure(P.requested_entities()).alias("_e"))
    return (C.run_blocks(runs, profiles).join(wanted, on="run_id").groupBy("chain_uid", "block_number")
            .agg(*[F.bool_or(F.array_contains("_e", e)).alias(f"wants_{t}") for t, e in TABLE_ENTITY.items()]))


def backfill_ingest(spark: SparkSession, base_dir: str, out_dir: str, now_ms: int,
                    processors: dict[str, Processor] | None = None) -> dict[str, str]:
    """Run every backfill request end to end; returns the folders written.

    Each run goes on behind its saved cursor and gets the entities it asked for.
    Steps: plan blocks per run, restrict the landing table to them, build the
    bundle, keep complete blocks only (all-or-nothing), write the entity
    tables, send failures to the dead-letter folder, and append cursor
    messages only where a cursor moved (compact cursor topic). The folder
    ``counters`` gets the run's counts of blocks, rows and failures, taken while
    writing.
    """
    checkpoint_dir(spark)
    profiles = read_table(spark, base_dir, "chain_profiles")
    saved = C.checkpoint_load(message_log(spark, base_dir, out_dir, "cursor_log"))
    runs = materialize(C.remaining(read_table(spark, base_dir, "ingest_runs"), profiles, saved))
    P.require_known_chains(P.chain_profile_lookup(runs, profiles).join(
        P.qualifying_backfills(runs).select("run_id"), on="run_id"))
    landing = planned_landing(read_table(spark, base_dir, "rpc_landing"), runs, profiles)
    # Validated once and checkpointed: entity tables, failure records and
    # cursors all read this snapshot, and the call-tree check runs once.
    counted = Observation()
    checked = V.validate(B.raw_bundle(landing)).observe(counted, *V.entity_counts()).checkpoint()
    done = materialize(V.complete_from(checked).join(requested_blocks(runs, profiles), on=["chain_uid", "block_number"]))
    written = {}

    def write(name: str, df: DataFrame) -> None:
        written[name] = f"{out_dir}/{name}"
        write_version(df, written[name], now_ms)

    # Headers are parsed once; logs and traces take block context from the
    # written table.
    headers = tables_of_complete(done.where("wants_blocks"))["blocks"]
    write("blocks", headers)
    stored = spark.read.schema(headers.withColumn("batch_id", F.lit(now_ms).cast("bigint")).schema).parquet(written["blocks"])
    stored = stored.where(F.col("batch_id") == now_ms).drop("batch_id")
    tables = {t: tables_of_complete(done.where(f"wants_{t}"), stored)[t] for t in TABLE_ENTITY if t != "blocks"}
    tables.update(run_processors(done, processors or {}, complete=True))
    for name, df in tables.items():
        write(name, df)
    write_version(done.select("chain_uid", "block_number"), f"{out_dir}/block_versions", now_ms)
    log = message_log(spark, base_dir, out_dir, "dlq_log")
    failures = V.capture_failures(landing, validated=checked).unionByName(S.overflow_failures(done))
    records = failure_records(failures, profiles, runs, now_ms)
    written["dlq"] = f"{out_dir}/dlq_log"
    failed = Observation()
    append_messages(materialize(Q.unrecorded(records, log).observe(failed, *failure_counts())), log, written["dlq"])
    write("counters", run_counters(spark, counted.get, failed.get))
    written["cursor"] = f"{out_dir}/cursor_log"
    flush_cursors(spark, base_dir, out_dir, V.atomic_from(checked), now_ms, runs)
    return written


def failure_counts() -> list:
    """Aggregates over dead-letter messages: how many there are of each entity and stage."""
    return [F.count_if((F.col("entity") == e) & (F.col("stage") == s)).alias(f"{e} {s}") for e in V.ENTITY_ORDER for s in FAILURE_STAGES]


def run_counters(spark: SparkSession, counted: dict[str, int], failed: dict[str, int]) -> DataFrame:
    """The counters of ``metrics.engine_counters`` for one run, from what it observed while writing."""
    rows = [(*name.split(" "), None, n) for name, n in counted.items()]
    rows += [("dlq", *name.split(" "), n) for name, n in failed.items() if n]
    per_stage = {s: sum(n for name, n in failed.items() if name.endswith(f" {s}")) for s in FAILURE_STAGES}
    rows += [("errors", None, s, n) for s, n in per_stage.items() if n]
    return spark.createDataFrame(rows, "metric string, entity string, stage string, value long").coalesce(1)


def flush_cursors(spark: SparkSession, base_dir: str, out_dir: str, atomic: DataFrame, now_ms: int,
                  runs: DataFrame | None = None) -> DataFrame:
    """Append the cursor messages of backfill runs whose cursor moved or that ended; returns them.

    ``runs`` stands for the landed run requests when the caller has moved their starts."""
    log = message_log(spark, base_dir, out_dir, "cursor_log")
    rows = C.checkpoint_row(read_table(spark, base_dir, "ingest_runs") if runs is None else runs,
                            read_table(spark, base_dir, "chain_profiles"), atomic, now_ms)
    return append_messages(materialize(C.checkpoint_flush(rows, C.checkpoint_load(log))), log, f"{out_dir}/cursor_log")


def run_processors(bundle: DataFrame, processors: dict[str, Processor],
                   complete: bool = False) -> dict[str, DataFrame]:
    """Apply user processors to the complete blocks of a bundle
    (``complete=True`` when ``bundle`` holds complete blocks only)."""
    done = bundle if complete else V.complete_bundle(bundle)
    out = {}
    for name, fn in processors.items():
        out.update({f"{name}_{k}": v for k, v in fn(done).items()})
    return out


def dlq_retry_job(spark: SparkSession, base_dir: str, out_dir: str, now_ms: int) -> DataFrame:
    """Retry pass: re-ingest the recovered blocks of due records, then append and return
    their resolved / retry / failed messages. The cursor is never moved by a retry."""
    log = message_log(spark, base_dir, out_dir, "dlq_log")
    due = (Q.current_records(log, ["status", "retry_count", "max_retry", "next_retry_at", "block_number"])
           .where(Q.eligible(now_ms)).select("block_number").distinct())
    landing = read_table(spark, base_dir, "rpc_landing").join(due, on="block_number", how="left_semi")
    checked = materialize(V.validate(B.raw_bundle(landing)))
    messages = materialize(Q.retry_messages(log, V.atomic_from(checked), now_ms))
    publish(V.complete_from(checked), out_dir, now_ms)
    return append_messages(messages, log, f"{out_dir}/dlq_log")


def dlq_replay_job(spark: SparkSession, base_dir: str, out_dir: str, now_ms: int,
                   max_records: int = 100, **filters) -> DataFrame:
    """Replay pass: re-ingest selected blocks, then append and return the resolved messages of
    the blocks that succeed and a new pending record for each failure that has none open.
    The cursor never moves."""
    log = message_log(spark, base_dir, out_dir, "dlq_log")
    chosen = materialize(Q.replay_blocks(log, max_records, **filters).select("block_number"))
    landing = read_table(spark, base_dir, "rpc_landing").join(chosen, on="block_number", how="left_semi")
    checked = materialize(V.validate(B.raw_bundle(landing)))
    resolved = Q.replay_messages(log, V.atomic_from(checked), now_ms, max_records, **filters)
    again = failure_records(V.capture_failures(landing, validated=checked), read_table(spark, base_dir, "chain_profiles"),
                            read_table(spark, base_dir, "ingest_runs"), now_ms)
    messages = materialize(resolved.unionByName(Q.unrecorded(again, log), allowMissingColumns=True))
    publish(V.complete_from(checked), out_dir, now_ms)
    return append_messages(messages, log, f"{out_dir}/dlq_log")


def publish(done: DataFrame, out_dir: str, version: int) -> None:
    """Write the entity rows of complete blocks as their newest version."""
    for name, df in tables_of_complete(done).items():
        write_version(df, f"{out_dir}/{name}", version)
    write_version(done.select("chain_uid", "block_number"), f"{out_dir}/block_versions", version)


def record_overflows(spark: SparkSession, base_dir: str, out_dir: str, bundle: DataFrame, now_ms: int) -> DataFrame:
    """Append and return a dead letter for each block header that the sink's types cannot hold."""
    log = message_log(spark, base_dir, out_dir, "dlq_log")
    records = failure_records(S.overflow_failures(bundle), read_table(spark, base_dir, "chain_profiles"),
                              read_table(spark, base_dir, "ingest_runs"), now_ms)
    return append_messages(materialize(Q.unrecorded(records, log)), log, f"{out_dir}/dlq_log")


def withdraw_orphans(spark: SparkSession, out_dir: str, reconciled: DataFrame, version: int) -> DataFrame:
    """Take blocks whose published header is an orphaned version out of all entity tables; returns them.

    They get a newer version without rows, so a later ingest of the canonical block fills them again.
    """
    orphans = reconciled.where("not canonical").select("chain_uid", F.col("block_number").alias("number"), "hash")
    gone = materialize(current_version(spark, out_dir, "blocks").join(orphans, on=["chain_uid", "number", "hash"], how="left_semi")
                       .select("chain_uid", F.col("number").alias("block_number")))
    write_version(gone, f"{out_dir}/block_versions", version)
    return gone


def compact_landing(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Write the landing table without rows that no job reads any more to the new folder ``path``; returns it.

    Of blocks that are complete and final only the current responses stay, of all others every row; copies
    become one. The old table stays as it is.
    """
    landing = read_table(spark, base_dir, "rpc_landing")
    latest = F.struct("fetched_at", "request_id")
    current = (B.counting_responses(landing).groupBy(*B.BUNDLE_KEYS, "method").agg(F.max_by("request_id", latest).alias("request_id"))
               .select("request_id", F.lit(True).alias("_current")))
    final = finality_filter(landing, read_table(spark, base_dir, "head_polls"), read_table(spark, base_dir, "chain_profiles"))
    settled = (V.atomic_blocks(B.raw_bundle(landing)).where("complete").join(final, on=B.BUNDLE_KEYS, how="left_semi")
               .select(*B.BUNDLE_KEYS, F.lit(True).alias("_settled")))
    # Decided on narrow rows; payloads are read once more and only dealt out where ids don't fit a broadcast.
    kept = (landing.select("request_id", *B.BUNDLE_KEYS).distinct().join(current, on="request_id", how="left").join(settled, on=B.BUNDLE_KEYS, how="left")
            .where("_current is not null or _settled is null").select("request_id"))
    landing.join(kept, on="request_id", how="left_semi").dropDuplicates(["request_id"]).select(*landing.columns).write.parquet(path)
    return spark.read.schema(landing.schema).parquet(path)
