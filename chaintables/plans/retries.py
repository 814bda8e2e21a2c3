"""Retry worker: dead-letter records are tried again when their time has come.

A record's waiting times follow from its retry count, so its next attempts can be listed
ahead. Each attempt looks at the responses that had landed by then. The worker takes all attempts
up to a point in time in one pass and appends one message for each. What is left to do stands
in the log alone, so a worker that was stopped goes on where it ended: no attempt is skipped or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintables.operators import bundle as B
from chaintables.operators import dlq as Q
from chaintables.operators import forks as K
from chaintables.operators import validation as V
from chaintables.plans.jobs import append_messages, message_log, publish
from chaintables.session import materialize
from chaintables.sources import read_table


def attempts(records: DataFrame, until_ms: int | None = None) -> DataFrame:
    """``records`` once per attempt that is left up to ``until_ms`` (null: all), with ``retry_at`` and ``nth`` (from 0).

    A record is due at ``next_retry_at``, or at its last attempt if that is unset.
    """
    first = F.coalesce(Q.zero_as_null("next_retry_at"), "last_attempt_at")
    waits = F.lit(Q.DEFAULT_BASE_MS) * (F.pow(F.lit(2.0), F.col("retry_count") + F.col("nth")) - F.pow(F.lit(2.0), "retry_count")).cast("bigint")
    listed = (records.where(F.col("status").isin(*Q.OPEN_STATUSES) & (F.col("retry_count") < F.col("max_retry")))
              .withColumn("nth", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("max_retry") - F.col("retry_count") - 1)))
              .withColumn("retry_at", first + waits))
    return listed if until_ms is None else listed.where(F.col("retry_at") <= until_ms)


def complete_at(times: DataFrame, landing: DataFrame) -> DataFrame:
    """Those of the distinct ``(block_number, retry_at)`` whose block was complete by then, on any chain."""
    wanted = landing.join(times.select("block_number").distinct(), on="block_number", how="left_semi")
    usable = K.block_responses(wanted).select("request_id").union(K.other_responses(wanted).select("request_id")).distinct().withColumn("_ok", F.lit(True))
    responses = (B.counting_responses(wanted).select(*B.BUNDLE_KEYS, "method", "request_id", "fetched_at").distinct()
                 .join(usable, on="request_id", how="left"))
    seen = times.join(responses, on="block_number").where(F.unix_micros("fetched_at") <= F.col("retry_at") * 1000)

    def latest(method: str):
        return F.max_by(F.coalesce("_ok", F.lit(False)), F.when(F.col("method") == method, F.struct("fetched_at", "request_id")))

    return (seen.groupBy("block_number", "retry_at", "chain_uid")
            .agg((latest(B.BLOCK_METHOD) & latest(B.RECEIPTS_METHOD)
                  & F.coalesce(latest(B.NESTED_TRACE_METHOD), latest(B.FLAT_TRACE_METHOD))).alias("complete"))
            .where("complete").select("block_number", "retry_at").distinct())


def retry_messages(records: DataFrame, landing: DataFrame, until_ms: int | None = None) -> DataFrame:
    """One message per attempt of ``records`` up to ``until_ms``, the last one of each record its success if there is one."""
    due = materialize(attempts(records, until_ms))
    good = complete_at(due.where("block_number <> 0").select("block_number", "retry_at").distinct(), landing).withColumn("_good", F.lit(True))
    tried = due.join(good, on=["block_number", "retry_at"], how="left")
    success = tried.where("_good").groupBy("id").agg(F.min("nth").alias("_success"))
    count = F.col("retry_count") + F.col("nth")
    done, spent = F.col("nth") == F.col("_success"), count + 1 >= F.col("max_retry")
    return (tried.join(success, on="id", how="left").where("_success is null or nth <= _success").withColumns({
        "status": F.when(F.coalesce(done, F.lit(False)), "resolved").when(spent, "failed").otherwise("retrying"),
        "retry_count": F.when(done, count).otherwise(count + 1),
        "next_retry_at": F.when(F.coalesce(done, F.lit(False)) | spent, F.lit(None)).otherwise(Q.backoff(F.col("retry_at"), count + 1)),
        "last_attempt_at": F.col("retry_at"), "ingest_timestamp": F.col("retry_at")}).drop("_good", "_success"))


def retry_worker(spark: SparkSession, base_dir: str, out_dir: str, until_ms: int | None = None) -> DataFrame:
    """Make every retry that falls due up to ``until_ms`` (null: until none is left); returns what became of each record.

    Appends the messages to the dead-letter log below ``out_dir`` and writes recovered blocks to the entity
    tables there. Cursors don't move. Columns: id, status, retry_count, attempts, last_attempt_at.
    """
    log = message_log(spark, base_dir, out_dir, "dlq_log")
    landing = read_table(spark, base_dir, "rpc_landing")
    # Ordered by attempt, so that the last message of a record has its greatest offset.
    messages = materialize(retry_messages(Q.current_records(log), landing, until_ms).repartition("id").sortWithinPartitions("id", "nth"))
    recovered = messages.where("status = 'resolved'").groupBy("block_number").agg(F.max("retry_at").alias("_by"))
    by_then = landing.join(recovered, on="block_number").where(F.unix_micros("fetched_at") <= F.col("_by") * 1000).drop("_by")
    publish(materialize(V.complete_bundle(B.raw_bundle(by_then))), out_dir, _version(messages))
    append_messages(messages, log, f"{out_dir}/dlq_log")
    return messages.groupBy("id").agg(F.max_by(F.struct("status", "retry_count", "last_attempt_at"), "nth").alias("_m"), F.count("*").alias("attempts")).select(
        "id", "_m.status", "_m.retry_count", "attempts", "_m.last_attempt_at")


def _version(messages: DataFrame) -> int:
    """Version of the entity rows: the time of the last attempt."""
    return messages.agg(F.coalesce(F.max("retry_at"), F.lit(0))).first()[0]
