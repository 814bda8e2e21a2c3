"""Cursors: load the compacted cursor topic, compute gap-aware progress, build and flush rows.

Progress is gap-aware: a backfill cursor only advances through a contiguous
run of complete blocks, so a failed block holds the cursor until it is
repaired. The computation is an anti-join-free aggregate per run (the first
incomplete block of the range), not an ordered scan, so it is one shuffle
whatever the range length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintables.plans.runs import block_range, chain_profile_lookup, qualifying_backfills, run_keys

CURSOR_VALUE_COLUMNS = ["cursor", "status", "updated_at_ms", "pipeline", "chain_uid", "chain_type",
                        "network", "mode", "primary_unit", "entities", "error", "id", "ingest_timestamp"]


def checkpoint_load(cursor_log: DataFrame) -> DataFrame:
    """Current cursor per identity key; tombstones and null keys give no row."""
    cols = [c for c in CURSOR_VALUE_COLUMNS if c in cursor_log.columns]
    latest = (cursor_log.where(F.col("msg_key").isNotNull())
              .groupBy("msg_key")
              .agg(F.max_by(F.struct("offset", *cols), F.col("offset")).alias("_m"))
              .select("msg_key", "_m.*"))
    tombstone = F.lit(True)
    for c in cols:
        tombstone = tombstone & F.col(c).isNull()
    return latest.where(~tombstone).select(
        "msg_key", "offset", "cursor",
        F.coalesce(F.col("status"), F.lit("running")).alias("status"),
        F.coalesce(F.col("updated_at_ms"), F.lit(0).cast("bigint")).alias("updated_at_ms"),
        "pipeline", "mode", "error")


def run_blocks(runs: DataFrame, profiles: DataFrame, chunk_blocks: int = 10_000) -> DataFrame:
    """(run_id, chain_uid, block_number) of qualifying backfill runs whose chain resolved."""
    lookup = chain_profile_lookup(runs, profiles).where(F.col("lookup_status") == "ok")
    return block_range(runs, chunk_blocks).join(lookup.select("run_id", "chain_uid"), on="run_id")


def contiguous_cursor(runs: DataFrame, profiles: DataFrame, atomic: DataFrame) -> DataFrame:
    """run_id, cursor (last block of the complete prefix of the range), first_gap, completed."""
    complete = atomic.where(F.col("complete")).select("chain_uid", "block_number",
                                                      F.lit(True).alias("_done"))
    blocks = run_blocks(runs, profiles).join(complete, on=["chain_uid", "block_number"], how="left")
    done = F.col("_done").isNotNull()
    per_run = blocks.groupBy("run_id").agg(
        F.min(F.when(~done, F.col("block_number"))).alias("first_gap"),
        F.count_if(done).alias("completed"))
    ranges = qualifying_backfills(runs).select("run_id", "from_n", "to_n")
    j = ranges.join(per_run, on="run_id", how="left")
    first_gap = F.when(F.col("completed").isNull(), F.col("from_n")).otherwise(F.col("first_gap"))
    return j.select(
        "run_id",
        F.when(first_gap.isNull(), F.col("to_n")).otherwise(first_gap - 1).alias("cursor"),
        first_gap.alias("first_gap"),
        F.coalesce(F.col("completed"), F.lit(0).cast("bigint")).alias("completed"),
        F.col("to_n").alias("to_block"))


def backfill_lag(cursors: DataFrame) -> DataFrame:
    """Blocks left between each run's cursor and its requested end."""
    return cursors.select("run_id",
                          F.greatest(F.col("to_block") - F.col("cursor"), F.lit(0)).alias("lag"),
                          F.lit(None).cast("bigint").alias("chain_lag"))


def checkpoint_row(runs: DataFrame, profiles: DataFrame, atomic: DataFrame, now_ms: int) -> DataFrame:
    """Cursor message of each qualifying backfill run, ready to append to the cursor topic."""
    return cursor_messages(contiguous_cursor(runs, profiles, atomic), runs, profiles, now_ms)


def cursor_messages(cursors: DataFrame, runs: DataFrame, profiles: DataFrame, now_ms: int) -> DataFrame:
    """Messages for cursors ``(run_id, cursor, to_block)``; a run at its end has reached the end of its stream."""
    now = F.lit(now_ms).cast("bigint")
    return cursors.join(run_keys(runs, profiles), on="run_id").select(
        F.col("run_key").alias("msg_key"), F.col("run_key").alias("id"), "cursor",
        F.when(F.col("cursor") == F.col("to_block"), F.lit("eos")).otherwise(F.lit("running")).alias("status"),
        now.alias("updated_at_ms"), F.col("pipeline_name").alias("pipeline"), "chain_uid", "chain_type",
        "network", "mode", "primary_unit", "entities", F.lit(None).cast("string").alias("error"),
        now.alias("ingest_timestamp"))


def checkpoint_flush(rows: DataFrame, current: DataFrame) -> DataFrame:
    """Cursor rows worth writing: new key, moved cursor, or a first end-of-stream status.

    Runs that share a key write one row, that of the furthest cursor, so a
    second flush of the same rows finds nothing to write.
    """
    furthest = F.struct(F.coalesce("cursor", F.lit(-1)), F.col("status") == "eos")
    rows = rows.groupBy("msg_key").agg(F.max_by(F.struct(*rows.columns), furthest).alias("_r")).select("_r.*")
    cur = current.select("msg_key", F.col("cursor").alias("_cur"), F.col("status").alias("_st"),
                         F.lit(True).alias("_has"))
    j = rows.join(cur, on="msg_key", how="left")
    write = (F.col("_has").isNull() | ~F.col("cursor").eqNullSafe(F.col("_cur"))
             | ((F.col("status") == "eos") & ~F.col("_st").eqNullSafe(F.lit("eos"))))
    return j.where(write).drop("_cur", "_st", "_has")


def resume_start(runs: DataFrame, profiles: DataFrame, current: DataFrame) -> DataFrame:
    """Where each run resumes: saved cursor + 1, bounded below by a numeric backfill start."""
    keys = run_keys(runs, profiles).select("run_id", "run_key")
    cur = current.select(F.col("msg_key").alias("run_key"), "cursor")
    f = F.trim(F.col("from_block"))
    numeric = F.when(f.rlike(r"^[0-9]+\z"), f.try_cast("bigint"))
    mode = F.lower(F.trim(F.col("mode")))
    j = runs.select("run_id", numeric.alias("_f"), mode.alias("_mode")).join(keys, on="run_id") \
        .join(cur, on="run_key", how="left")
    c = F.col("cursor")
    backfill = (F.col("_mode") == "backfill") & F.col("_f").isNotNull()
    start = (F.when(backfill, F.when(c.isNull(), F.col("_f")).otherwise(F.greatest(F.col("_f"), c + 1)))
             .when(c.isNotNull(), c + 1)
             .otherwise(F.col("_f")))
    return j.select("run_id", "cursor", start.alias("start_block"),
                    F.when(start.isNull(), F.lit("latest")).otherwise(F.lit("number")).alias("start_mode"))


def remaining(runs: DataFrame, profiles: DataFrame, current: DataFrame) -> DataFrame:
    """The run requests, each backfill starting behind its saved cursor.

    A backfill that has reached its end starts above it, and so no longer qualifies.
    """
    starts = resume_start(runs, profiles, current).select("run_id", F.col("start_block").cast("string").alias("_start"))
    backfill = (F.lower(F.trim("mode")) == "backfill") & F.col("_start").isNotNull()
    return (runs.join(starts, on="run_id", how="left")
            .withColumn("from_block", F.when(backfill, F.col("_start")).otherwise(F.col("from_block"))).drop("_start"))


# Blocks per bucket when numbering missing blocks of a chain.
GAP_BUCKET_BLOCKS = 100_000


def block_coverage_gaps(runs: DataFrame, profiles: DataFrame, atomic: DataFrame) -> DataFrame:
    """Maximal ranges of requested blocks without complete landed data, per chain.

    Missing blocks are numbered per chain (``global_position``); consecutive
    missing blocks share ``block_number - position``, so each range is one
    group of a plain aggregation.
    """
    from chaintables.operators.ordered import global_position
    from chaintables.session import materialize

    requested = run_blocks(runs, profiles).select("chain_uid", "block_number").distinct()
    complete = atomic.where(F.col("complete")).select("chain_uid", "block_number")
    missing = materialize(requested.join(complete, on=["chain_uid", "block_number"], how="left_anti"))
    numbered = global_position(missing, ["chain_uid"], ["block_number"],
                               F.floor(F.col("block_number") / GAP_BUCKET_BLOCKS), "_pos")
    return (numbered.groupBy("chain_uid", (F.col("block_number") - F.col("_pos")).alias("_island"))
            .agg(F.min("block_number").alias("gap_start"), F.max("block_number").alias("gap_end"))
            .select("chain_uid", "gap_start", "gap_end",
                    (F.col("gap_end") - F.col("gap_start") + 1).alias("blocks")))
