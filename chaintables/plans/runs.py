"""Run requests: names, chain lookup, block ranges, request plans, topics, run keys.

Run requests are typed by operators, so names are normalised before use and
chains are resolved against the chain dimension. Block ranges are expanded
in two steps (chunks of ``chunk_blocks``, repartitioned, then blocks), so a
run asking for millions of blocks spreads over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintables.functions.names import norm_name

KNOWN_ENTITIES = ("block", "transaction", "receipt", "log", "trace")
SINK_ENTITIES = ("block", "transaction", "log", "trace")
DEFAULT_CHUNK_BLOCKS = 10_000


def _mode() -> Column:
    return F.lower(F.trim(F.col("mode")))


def normalize_names(runs: DataFrame) -> DataFrame:
    """Canonical pipeline, chain, network and mode identifiers of each run."""
    mode = norm_name("mode")
    checkpointed = (mode == "realtime") & (F.lower(F.trim(F.col("from_block"))) == "checkpoint")
    return runs.select(
        "run_id",
        norm_name("pipeline").alias("pipeline_name"),
        norm_name("chain_name").alias("chain_name"),
        norm_name("network").alias("network"),
        F.when(checkpointed, F.lit("checkpointed_latest")).otherwise(mode).alias("mode"))


def _profile_key(name: str, network: str) -> list[Column]:
    return [F.lower(F.trim(F.col(name))).alias("_k_name"), F.lower(F.trim(F.col(network))).alias("_k_net")]


def chain_profile_lookup(runs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach the matching chain profile to each run; flag 'missing' and 'duplicate' chains.

    The chain dimension holds one row per chain; Spark broadcasts it when its size allows.
    """
    prof = profiles.select(*_profile_key("chain_name", "network"), "chain_uid", "chain_type",
                           "interval_seconds", "primary_unit", "finality_blocks")
    r = runs.select("run_id", *_profile_key("chain_name", "network"))
    j = r.join(prof, on=["_k_name", "_k_net"], how="left")
    agg = j.groupBy("run_id").agg(
        F.count("chain_uid").alias("_n"),
        F.first(F.struct("chain_uid", "chain_type", "interval_seconds", "primary_unit",
                         "finality_blocks"), ignorenulls=True).alias("_p"))
    status = F.when(F.col("_n") == 1, "ok").when(F.col("_n") == 0, "missing").otherwise("duplicate")
    ok = F.col("_n") == 1
    return agg.select(
        "run_id", status.alias("lookup_status"),
        *[F.when(ok, F.col(f"_p.{c}")).alias(c)
          for c in ("chain_uid", "chain_type", "interval_seconds", "primary_unit", "finality_blocks")])


def require_known_chains(lookup: DataFrame) -> None:
    """Fail when any run names a missing or ambiguous chain (one small aggregate)."""
    bad = lookup.where(F.col("lookup_status") != "ok").select("run_id", "lookup_status").limit(21).collect()
    if bad:
        raise ValueError("runs with unknown or ambiguous chains: "
                         + ", ".join(f"{r.run_id}:{r.lookup_status}" for r in bad[:20])
                         + (", and more" if len(bad) > 20 else ""))


def qualifying_backfills(runs: DataFrame) -> DataFrame:
    """Backfill runs whose from/to are decimal digits with from <= to; adds from_n, to_n."""
    f, t = F.trim(F.col("from_block")), F.trim(F.col("to_block"))
    digits = r"^[0-9]+\z"
    out = runs.withColumns({
        "from_n": F.when(f.rlike(digits), f.try_cast("bigint")),
        "to_n": F.when(t.rlike(digits), t.try_cast("bigint")),
    })
    return out.where((_mode() == "backfill") & F.col("from_n").isNotNull() & F.col("to_n").isNotNull()
                     & (F.col("from_n") <= F.col("to_n")))


def block_range(runs: DataFrame, chunk_blocks: int = DEFAULT_CHUNK_BLOCKS,
                partitions: int | None = None, extra_cols=()) -> DataFrame:
    """(run_id, block_number) for every block of every qualifying backfill run, ends included."""
    q = qualifying_backfills(runs)
    chunks = q.select("run_id", *extra_cols, "to_n",
                      F.explode(F.sequence("from_n", "to_n", F.lit(chunk_blocks).cast("bigint")))
                      .alias("_start"))
    # A fixed number of partitions: chunks are tiny rows that would otherwise be coalesced into one task.
    partitions = partitions or int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = chunks.repartition(partitions, "run_id", "_start")
    end = F.least(F.col("_start") + F.lit(chunk_blocks - 1).cast("bigint"), F.col("to_n"))
    return chunks.select("run_id", *extra_cols,
                         F.explode(F.sequence("_start", end)).alias("block_number"))


def requested_entities(c="entities") -> Column:
    """Entity list trimmed, lower-cased, de-duplicated, unknown names dropped, sorted."""
    norm = F.transform(F.col(c), lambda e: F.lower(F.trim(e)))
    known = F.array(*[F.lit(e) for e in KNOWN_ENTITIES])
    return F.array_sort(F.array_distinct(F.filter(norm, lambda e: F.array_contains(known, e))))


def entity_closure(entities: Column) -> Column:
    """Close an entity list over its dependencies, sorted ascending."""
    def has(e):
        return F.array_contains(entities, F.lit(e))
    empty = F.array().cast("array<string>")
    adds = F.concat(
        F.when(has("transaction"), F.array(F.lit("receipt"), F.lit("block"))).otherwise(empty),
        F.when(has("log"), F.array(F.lit("block"), F.lit("receipt"))).otherwise(empty),
        F.when(has("trace"), F.array(F.lit("block"))).otherwise(empty))
    return F.array_sort(F.array_distinct(F.concat(entities, adds)))


def block_hex(n: Column) -> Column:
    return F.concat(F.lit("0x"), F.lower(F.hex(n)))


def request_methods(closure: Column, n: Column) -> Column:
    """array<struct<method, params>> of the requests one block needs."""
    def has(e):
        return F.array_contains(closure, F.lit(e))
    q = F.concat(F.lit('"'), block_hex(n), F.lit('"'))
    empty = F.array().cast("array<struct<method:string,params:string>>")

    def req(method, params):
        return F.array(F.struct(F.lit(method).alias("method"), params.alias("params")))
    block_req = (F.when(has("transaction"),
                        req("eth_getBlockByNumber", F.concat(F.lit("["), q, F.lit(",true]"))))
                 .when(has("block"), req("eth_getBlockByNumber", F.concat(F.lit("["), q, F.lit(",false]"))))
                 .otherwise(empty))
    receipts_req = F.when(has("receipt") | has("log"),
                          req("eth_getBlockReceipts", F.concat(F.lit("["), q, F.lit("]")))).otherwise(empty)
    trace_req = F.when(has("trace"), req("debug_traceBlockByNumber",
                                         F.concat(F.lit("["), q, F.lit(',{"tracer":"callTracer"}]')))
                       ).otherwise(empty)
    return F.concat(block_req, receipts_req, trace_req)


def request_plan(runs: DataFrame, chunk_blocks: int = DEFAULT_CHUNK_BLOCKS) -> DataFrame:
    """One JSON-RPC request per (run, block, method) with compact JSON params."""
    with_closure = runs.withColumn("_closure", entity_closure(requested_entities()))
    blocks = block_range(with_closure, chunk_blocks, extra_cols=("_closure",))
    return (blocks.select("run_id", "block_number", F.col("_closure").alias("entities"),
                          F.explode(request_methods(F.col("_closure"), F.col("block_number"))).alias("_r"))
            .select("run_id", "block_number", "_r.method", "_r.params", "entities"))


def topic_route(profiles: DataFrame) -> DataFrame:
    """Destination topic of each sink entity, the dead-letter and the cursor topic per chain."""
    prefix = F.concat_ws(".", F.col("chain_type"), norm_name("chain_name"), norm_name("network"))
    kinds = [(e, F.concat(prefix, F.lit("." + ("enriched_" if e == "transaction" else "raw_") + e)))
             for e in SINK_ENTITIES]
    kinds.append(("dlq", F.concat(prefix, F.lit(".dlq"))))
    kinds.append(("cursor", F.concat(prefix, F.lit(".checkpoint_cursor"))))
    routes = F.array(*[F.struct(F.lit(e).alias("entity"), t.alias("topic")) for e, t in kinds])
    return profiles.select("chain_uid", F.explode(routes).alias("_r")).select("chain_uid", "_r.entity", "_r.topic")


def run_keys(runs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Identity key of each run's cursor, with its parts.

    ``pipeline=..|chain=..|network=..|mode=..|unit=..|entities=a,b`` where unit
    is 'checkpoint' for move chains and 'block' otherwise.
    """
    # Keys carry the mode as typed, in lower case: a restart finds the cursor of the run before it.
    names = normalize_names(runs).drop("mode").join(runs.select("run_id", _mode().alias("mode")), on="run_id")
    lookup = chain_profile_lookup(runs, profiles)
    ents = runs.select("run_id", requested_entities().alias("entities"))
    j = names.join(lookup, on="run_id").join(ents, on="run_id")
    unit = F.when(F.col("chain_type") == "move", F.lit("checkpoint")).otherwise(F.lit("block"))
    key = F.concat(F.lit("pipeline="), F.col("pipeline_name"), F.lit("|chain="), F.col("chain_name"),
                   F.lit("|network="), F.col("network"), F.lit("|mode="), F.col("mode"),
                   F.lit("|unit="), unit, F.lit("|entities="), F.array_join("entities", ","))
    return j.select("run_id", key.alias("run_key"), "pipeline_name", "chain_name", "network", "mode",
                    unit.alias("primary_unit"), "entities", "chain_uid", "chain_type", "lookup_status")
