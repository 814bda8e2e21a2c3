"""Dead-letter table: decode, current state per record, retry and replay logic.

The dead-letter topic is an append-only log: every state change of a record
(pending -> retrying -> failed / resolved) is a new message with the record's
stable ``id``. The current state of a record is its message with the greatest
offset, computed with one ``groupBy(id)`` and ``max_by`` (partial aggregation
collapses hot ids before the shuffle). Transitions are column arithmetic on
current records, so a retry or replay pass is one batch job whose output is
appended back to the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintables.functions.jsontext import json_number_literal, json_object, json_string_literal

OPEN_STATUSES = ("pending", "retrying")
DEFAULT_BASE_MS = 1000
DEFAULT_MAX_RETRY = 3

MESSAGE_COLUMNS = ["offset", "msg_key", "chain", "network", "pipeline", "entity", "block_number",
                   "stage", "error_type", "error_message", "payload", "context", "retry_count",
                   "max_retry", "status", "first_seen_at", "last_attempt_at", "next_retry_at", "id",
                   "ingest_timestamp"]


def zero_as_null(c) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x != 0, x)


def default_now_ms(dlq: DataFrame) -> int:
    """The default evaluation time: the greatest ingest_timestamp in the log (one scalar)."""
    value = dlq.agg(F.max("ingest_timestamp")).first()[0]
    return int(value) if value is not None else 0


def _json_or(text: Column) -> Column:
    """Object JSON text as is; '{}' for empty text; else {"raw": text}."""
    v = F.try_parse_json(text)
    is_obj = v.isNotNull() & text.rlike(r"^\s*\{")
    return (F.when(is_obj, text)
            .when(text.isNull() | (text == ""), F.lit("{}"))
            .otherwise(F.concat(F.lit('{"raw":'), json_string_literal(text), F.lit("}"))))


def dlq_decode(dlq: DataFrame) -> DataFrame:
    """Messages with protobuf defaults undone: 0 -> null, payload/context as JSON objects."""
    return dlq.select(
        "offset", "id", "status", "retry_count",
        zero_as_null("block_number").alias("block_number"),
        zero_as_null("next_retry_at").alias("next_retry_at"),
        _json_or(F.col("payload")).alias("payload_json"),
        _json_or(F.col("context")).alias("context_json"))


def current_records(dlq: DataFrame, columns=None) -> DataFrame:
    """The latest message of every id plus ``versions`` and ``first_offset`` (offset of
    the id's first message). ``columns`` limits the carried message columns, so the
    scan reads only those (a struct inside ``max_by`` is not pruned by the optimizer)."""
    wanted = set(columns) | {"offset", "id"} if columns else set(MESSAGE_COLUMNS)
    cols = [c for c in MESSAGE_COLUMNS if c in dlq.columns and c in wanted]
    latest = (dlq.groupBy("id")
              .agg(F.max_by(F.struct(*[c for c in cols if c != "id"]), F.col("offset")).alias("_m"),
                   F.count(F.lit(1)).alias("versions"),
                   F.min("offset").alias("first_offset")))
    return latest.select("id", "_m.*", "versions", "first_offset")


def dlq_latest(dlq: DataFrame) -> DataFrame:
    """Current state per id, with 0 defaults shown as null and the number of messages."""
    cur = current_records(dlq, ["status", "retry_count", "max_retry", "next_retry_at", "block_number",
                                "entity", "stage", "first_seen_at", "last_attempt_at"])
    return cur.select("id", "offset", "status", "retry_count", "max_retry",
                      zero_as_null("next_retry_at").alias("next_retry_at"),
                      zero_as_null("block_number").alias("block_number"),
                      "entity", "stage", "first_seen_at", "last_attempt_at", "versions")


def record_filter(entity=None, status=None, stage=None, pipeline=None, chain=None) -> Column:
    """Conjunction of the set equality filters; unset filters do not restrict."""
    cond = F.lit(True)
    for name, value in (("entity", entity), ("status", status), ("stage", stage),
                        ("pipeline", pipeline), ("chain", chain)):
        if value is not None:
            cond = cond & (F.col(name) == F.lit(value))
    return cond


def dlq_inspect(dlq: DataFrame, limit: int = 20, **filters) -> DataFrame:
    """The ``limit`` smallest-offset messages meeting the filters, with context keys listed."""
    ctx = F.col("context")
    keys = F.when(F.try_parse_json(ctx).isNotNull() & ctx.rlike(r"^\s*\{"),
                  F.array_sort(F.json_object_keys(ctx))).otherwise(F.array().cast("array<string>"))
    return (dlq.where(record_filter(**filters))
            .select("offset", "id", "block_number", "entity", "stage", "status", "retry_count",
                    "error_type", "error_message", keys.alias("context_keys"))
            .orderBy("offset").limit(limit))


def canonical_record_json(df: DataFrame | None = None) -> Column:
    """Canonical JSON of a record's identity fields (keys sorted, ASCII-escaped)."""
    return json_object([
        ("block_number", json_number_literal(zero_as_null("block_number"))),
        ("chain", json_string_literal("chain")),
        ("entity", json_string_literal("entity")),
        ("error_message", json_string_literal("error_message")),
        ("error_type", json_string_literal("error_type")),
        ("first_seen_at", json_number_literal("first_seen_at")),
        ("network", json_string_literal("network")),
        ("pipeline", json_string_literal("pipeline")),
        ("stage", json_string_literal("stage")),
    ])


def record_id() -> Column:
    """First 32 hex characters of SHA-256 over the canonical identity JSON."""
    return F.substring(F.sha2(canonical_record_json(), 256), 1, 32)


def dlq_id(dlq: DataFrame) -> DataFrame:
    """Recomputed id of every message and whether the stored id agrees."""
    return (dlq.select("offset", "id", record_id().alias("computed_id"))
            .withColumn("matches", F.col("id") == F.col("computed_id")))


def backoff(now_ms, retry_count, base_ms=DEFAULT_BASE_MS) -> Column:
    """now + base * 2^max(retry_count - 1, 0)."""
    n = F.col(retry_count) if isinstance(retry_count, str) else retry_count
    now = now_ms if isinstance(now_ms, Column) else F.lit(now_ms).cast("bigint")
    # Powers of two are exact in a double, so the cast back to bigint is exact.
    factor = F.pow(F.lit(2.0), F.greatest(n - 1, F.lit(0))).cast("bigint")
    return now + F.lit(base_ms).cast("bigint") * factor


def dlq_backoff(dlq: DataFrame, now_ms: int, base_ms: int = DEFAULT_BASE_MS) -> DataFrame:
    return dlq_latest(dlq).select("id", "retry_count",
                                  backoff(now_ms, "retry_count", base_ms).alias("next_retry"))


def eligible(now_ms) -> Column:
    nxt = F.col("next_retry_at")
    now = F.lit(now_ms).cast("bigint")
    return (F.col("status").isin(*OPEN_STATUSES) & (F.col("retry_count") < F.col("max_retry"))
            & (nxt.isNull() | (nxt == 0) | (nxt <= now)))


def delay_ms(now_ms) -> Column:
    nxt = F.col("next_retry_at")
    return F.when(nxt.isNull() | (nxt == 0), F.lit(0).cast("bigint")).otherwise(
        F.greatest(nxt - F.lit(now_ms).cast("bigint"), F.lit(0).cast("bigint")))


def dlq_eligible(dlq: DataFrame, now_ms: int) -> DataFrame:
    return current_records(dlq, ["status", "retry_count", "max_retry", "next_retry_at"]).select("id", "status", eligible(now_ms).alias("eligible"),
                                       delay_ms(now_ms).alias("delay_ms"))


def retry_transition(records: DataFrame, now_ms: int, base_ms: int = DEFAULT_BASE_MS) -> DataFrame:
    """Next message of records whose retry failed again: 'retrying' with backoff, or 'failed'."""
    now = F.lit(now_ms).cast("bigint")
    count = F.col("retry_count") + 1
    exhausted = count >= F.col("max_retry")
    fs = F.col("first_seen_at")
    return records.withColumns({
        "retry_count": count,
        "status": F.when(exhausted, F.lit("failed")).otherwise(F.lit("retrying")),
        "next_retry_at": F.when(~exhausted, backoff(now, count, base_ms)),
        "last_attempt_at": now,
        "ingest_timestamp": now,
        "first_seen_at": F.when(fs.isNull() | (fs == 0), now).otherwise(fs),
    })


def dlq_retry_transition(dlq: DataFrame, now_ms: int) -> DataFrame:
    due = current_records(dlq).where(eligible(now_ms))
    return retry_transition(due, now_ms).select(
        "id", "retry_count", "status", "next_retry_at", "last_attempt_at", "first_seen_at",
        "ingest_timestamp")


def resolve_transition(records: DataFrame, now_ms: int) -> DataFrame:
    now = F.lit(now_ms).cast("bigint")
    return records.withColumns({
        "status": F.lit("resolved"),
        "next_retry_at": F.lit(None).cast("bigint"),
        "last_attempt_at": now,
        "ingest_timestamp": now,
    })


def _completed_block_numbers(atomic: DataFrame) -> DataFrame:
    return atomic.where(F.col("complete")).select("block_number").distinct()


def dlq_resolve(dlq: DataFrame, atomic: DataFrame, now_ms: int) -> DataFrame:
    """Resolved message of each open record whose block is now complete (any chain)."""
    open_recs = current_records(dlq).where(
        F.col("status").isin(*OPEN_STATUSES) & (F.col("block_number") != 0))
    hits = open_recs.join(_completed_block_numbers(atomic), on="block_number", how="left_semi")
    return resolve_transition(hits, now_ms).select(
        "id", "block_number", "status", "retry_count", "next_retry_at", "last_attempt_at",
        "ingest_timestamp")


def retry_messages(dlq: DataFrame, atomic: DataFrame, now_ms: int) -> DataFrame:
    """Complete messages a retry pass appends: due records resolve when their block is complete,
    otherwise they take the retry/failed transition. Records not yet due are untouched."""
    due = current_records(dlq).where(eligible(now_ms))
    done = _completed_block_numbers(atomic).withColumn("_recovered", F.lit(True))
    marked = due.join(done, on="block_number", how="left")
    recovered = F.col("_recovered").isNotNull() & (F.col("block_number") != 0)
    resolved = resolve_transition(marked.where(recovered), now_ms)
    return resolved.unionByName(retry_transition(marked.where(~recovered), now_ms))


def unrecorded(records: DataFrame, dlq: DataFrame) -> DataFrame:
    """New records without those that the log already holds open, whenever they were first seen."""
    same = ["chain", "network", "pipeline", "entity", "block_number", "stage", "error_type", "error_message"]
    known = current_records(dlq, [*same, "status"]).where(F.col("status").isin(*OPEN_STATUSES))
    return records.join(known.select(*same).distinct(), on=same, how="left_anti")


def build_records(failures: DataFrame, now_ms: int, max_retry: int = DEFAULT_MAX_RETRY) -> DataFrame:
    """New pending dead-letter messages from failure rows.

    ``failures`` carries chain (chain type), network, pipeline, entity,
    block_number, stage, error_type, error_message, payload, context.
    Adds the partition key ``{chain}_{entity}_{block or 'unknown'}`` and the
    content-derived id.
    """
    now = F.lit(now_ms).cast("bigint")
    rec = failures.withColumns({
        "retry_count": F.lit(0).cast("bigint"),
        "max_retry": F.lit(max_retry).cast("bigint"),
        "status": F.lit("pending"),
        "first_seen_at": now,
        "last_attempt_at": now,
        "next_retry_at": F.lit(None).cast("bigint"),
        "ingest_timestamp": now,
    })
    key = F.concat_ws("_", F.col("chain"), F.col("entity"),
                      F.coalesce(zero_as_null("block_number").cast("string"), F.lit("unknown")))
    return rec.withColumn("msg_key", key).withColumn("id", record_id())


def dlq_backlog_report(dlq: DataFrame, now_ms: int) -> DataFrame:
    cur = current_records(dlq, ["entity", "stage", "status", "block_number", "first_seen_at"])
    return (cur.groupBy("entity", "stage", "status")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct(zero_as_null("block_number")).alias("blocks"),
                 F.count_if(F.col("stage") == "rpc").alias("rpc_errors"),
                 F.min("first_seen_at").alias("oldest_first_seen_at"))
            .withColumn("max_age_ms", F.lit(now_ms).cast("bigint") - F.col("oldest_first_seen_at")))


def replay_candidates(dlq: DataFrame, **filters) -> DataFrame:
    """Current records matching the filters whose block is neither null nor 0."""
    if not filters:
        filters = {"status": "failed"}
    return (current_records(dlq, ["entity", "status", "stage", "pipeline", "chain", "block_number"])
            .where(record_filter(**filters))
            .where(F.col("block_number").isNotNull() & (F.col("block_number") != 0)))


def replay_blocks(dlq: DataFrame, max_records: int = 100, **filters) -> DataFrame:
    """The first ``max_records`` distinct blocks of matching records as first seen, by ascending number."""
    kept = replay_candidates(dlq, **filters)
    per_block = kept.groupBy("block_number").agg(F.min("first_offset").alias("first_offset"))
    return per_block.orderBy("first_offset").limit(max_records).orderBy("block_number")


def replay_records(dlq: DataFrame, max_records: int = 100, **filters) -> DataFrame:
    """Every matching current record of each replayed block (the cap counts blocks)."""
    kept = replay_candidates(dlq, **filters)
    blocks = replay_blocks(dlq, max_records, **filters).select("block_number")
    return (kept.join(blocks, on="block_number", how="left_semi")
            .select("block_number", "id", "status", "entity", "stage"))


def replay_stats(dlq: DataFrame, max_records: int = 100, **filters) -> DataFrame:
    if not filters:
        filters = {"status": "failed"}
    cur = current_records(dlq, ["entity", "status", "stage", "pipeline", "chain", "block_number"])
    match = record_filter(**filters) & F.col("block_number").isNotNull() & (F.col("block_number") != 0)
    counts = cur.agg(F.sum("versions").cast("bigint").alias("scanned"),
                     F.count(F.lit(1)).alias("latest"),
                     F.count_if(match).alias("matched")).withColumn("_k", F.lit(1))
    blocks = (replay_blocks(dlq, max_records, **filters).agg(F.count(F.lit(1)).alias("blocks"))
              .withColumn("_k", F.lit(1)))
    return counts.join(blocks, on="_k").select("scanned", "latest", "matched", "blocks")


def replay_messages(dlq: DataFrame, atomic: DataFrame, now_ms: int, max_records: int = 100,
                    **filters) -> DataFrame:
    """Complete resolved message of each replayed record whose block is now complete."""
    recs = replay_records(dlq, max_records, **filters).select("id")
    hits = (current_records(dlq).join(recs, on="id", how="left_semi")
            .join(_completed_block_numbers(atomic), on="block_number", how="left_semi"))
    return resolve_transition(hits, now_ms)
