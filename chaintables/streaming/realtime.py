"""Head-following ingest: entity tables, dead letters and cursors, kept up to date by a stream.

A micro-batch writes everything under its own ``batch_id``, the cursors last, and reads
only what earlier batches wrote. One small file then makes its rows, dead letters and cursors visible together. A batch that fails between two writes is run
again by Structured Streaming and replaces its own output: no row is lost or doubled,
and no cursor stands above a block that is not there.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintables.operators import dlq as Q
from chaintables.operators import sinks as S
from chaintables.operators import validation as V
from chaintables.plans import cursor as C
from chaintables.plans import jobs as K
from chaintables.plans import runs as P
from chaintables.plans.heads import decoded_heads
from chaintables.session import materialize
from chaintables.sources import read_table
from chaintables.streaming.ingest import (
    KEYS, BlockRecompute, commit, committed, current_version, read_stream, run_available, tables_of_complete, write_version,
)

ENTITY_TABLES = ("blocks", "transactions", "logs", "traces")


def first_blocks(runs: DataFrame, profiles: DataFrame, current: DataFrame, polls: DataFrame) -> DataFrame:
    """First block that each realtime cursor still needs, with the cursor message's fixed columns.

    That is the one behind the saved cursor, else the requested number, else the first
    head observed. Runs that share a cursor give one row; without any start there is none.
    """
    live = runs.where(F.lower(F.trim("mode")) == "realtime")
    heads = decoded_heads(polls).groupBy("chain_uid").agg(F.min_by("head", F.struct("observed_at", "poll_id")).alias("_head"))
    fixed = [F.col("pipeline_name").alias("pipeline"), "chain_uid", "chain_type", "network", "mode", "primary_unit", "entities"]
    rows = (P.run_keys(live, profiles).where("lookup_status = 'ok'")
            .join(C.resume_start(live, profiles, current).select("run_id", "start_block"), on="run_id")
            .join(heads, on="chain_uid", how="left")
            .select(F.col("run_key").alias("msg_key"), F.coalesce("start_block", "_head").alias("start_block"), F.struct(*fixed).alias("_c")))
    return (rows.where(F.col("start_block").isNotNull()).groupBy("msg_key")
            .agg(F.min("start_block").alias("start_block"), F.first("_c").alias("_c")).select("msg_key", "start_block", "_c.*"))


def advance(starts: DataFrame, complete: DataFrame) -> DataFrame:
    """``starts`` whose first block is complete, with ``cursor`` = the last block before the next gap."""
    above = complete.select("chain_uid", (F.col("block_number") - 1).alias("block_number"))
    ends = complete.join(above, on=KEYS, how="left_anti").select("chain_uid", F.col("block_number").alias("_end"))
    begun = starts.join(complete.select("chain_uid", F.col("block_number").alias("start_block")), on=["chain_uid", "start_block"], how="left_semi")
    cursor = (begun.join(ends, on="chain_uid").where("_end >= start_block")
              .groupBy("msg_key").agg(F.min("_end").alias("cursor")))
    return begun.join(cursor, on="msg_key")


def realtime_ingest(spark: SparkSession, base_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Ingest what has landed since the last call with this ``out_dir``.

    Writes the entity tables of complete blocks and ``atomic_blocks`` (read them with
    ``current_version``, with ``whole_batches``), and messages in the columns of ``dlq_log`` and ``cursor_log``.
    """
    profiles = read_table(spark, base_dir, "chain_profiles")
    runs = read_table(spark, base_dir, "ingest_runs")
    saved = C.checkpoint_load(read_table(spark, base_dir, "cursor_log"))
    starts = materialize(first_blocks(runs, profiles, saved, read_table(spark, base_dir, "head_polls")))
    pipelines = starts.groupBy("chain_uid").agg(F.min("pipeline").alias("pipeline"))

    def tables(checked: DataFrame, landed: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        done = V.complete_from(checked)
        log = K.message_log(spark, base_dir, out_dir, "dlq_log", before=batch_id)
        failures = V.capture_failures(landed, validated=checked).unionByName(S.overflow_failures(done))
        records = K.tagged_records(failures.join(pipelines, on="chain_uid", how="left"), profiles, _now_ms())
        return tables_of_complete(done) | {"atomic_blocks": V.atomic_from(checked),
                                           "dlq_log": K.as_messages(Q.unrecorded(records, log), log)}

    def write_cursors(batch_id: int) -> None:
        log = K.message_log(spark, base_dir, out_dir, "cursor_log", before=batch_id)
        reached = log.groupBy("msg_key").agg((F.max("cursor") + 1).alias("_next"))
        todo = materialize(starts.join(reached, on="msg_key", how="left")
                           .withColumn("start_block", F.greatest("start_block", "_next")).drop("_next"))
        # One row per chain: only blocks above its lowest cursor are read.
        needed = F.lit(False)
        for r in todo.groupBy("chain_uid").agg(F.min("start_block").alias("lo")).collect():
            needed = needed | ((F.col("chain_uid") == r["chain_uid"]) & (F.col("block_number") >= r["lo"]))
        complete = current_version(spark, out_dir, "atomic_blocks").where(F.col("complete") & needed).select(*KEYS)
        now = F.lit(_now_ms())
        rows = advance(todo, complete).withColumns({
            "id": F.col("msg_key"), "status": F.lit("running"), "updated_at_ms": now, "ingest_timestamp": now})
        write_version(K.as_messages(rows, log), f"{out_dir}/cursor_log", batch_id)
        commit(spark, out_dir, batch_id)

    handler = BlockRecompute(lambda: read_table(spark, base_dir, "rpc_landing"), out_dir, tables, validated=True, finish=write_cursors)
    run_available(read_stream(spark, base_dir, "rpc_landing", max_files_per_trigger).select(*KEYS), handler, f"{out_dir}/_checkpoint")


def _now_ms() -> int:
    return int(time.time() * 1000)


def table_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Columns table, rows: what the entity tables hold now, and the messages written so far."""
    counts = [current_version(spark, out_dir, t, whole_batches=True).agg(F.count("*").alias("rows")).select(F.lit(t).alias("table"), "rows")
              for t in (*ENTITY_TABLES, "atomic_blocks")]
    counts += [committed(spark.read.schema("msg_key string, batch_id long").parquet(f"{out_dir}/{t}"), out_dir).agg(F.count("*").alias("rows"))
               .select(F.lit(t).alias("table"), "rows") for t in ("dlq_log", "cursor_log")]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def committed_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """What each micro-batch committed per chain: batch_id, chain_uid, blocks, complete_blocks, transactions."""
    return (committed(spark.read.parquet(f"{out_dir}/atomic_blocks"), out_dir).groupBy("batch_id", "chain_uid")
            .agg(F.count("*").alias("blocks"), F.count_if("complete").alias("complete_blocks"), F.sum("transactions").alias("transactions")))
