"""Streaming ingest: the batch transformations, driven by landed responses as they arrive.

A micro-batch of landed rows only says *which blocks changed*. For those
blocks the job re-reads every landed response from the landing table (a
height-range filter per chain, which the Parquet scan uses to skip files and
row groups, then a semi-join on the changed keys), runs
the same bundle/validate/parse/enrich operators as the batch job, and writes
the results as a new *version* of those blocks:

  {out}/<table>/batch_id=N/...      entity rows produced by micro-batch N
  {out}/block_versions/batch_id=N/  (chain_uid, block_number) recomputed by N

Each micro-batch overwrites only its own ``batch_id`` partition (dynamic
partition overwrite), so a batch replayed after a failure replaces its own
output instead of duplicating it. The current table is, per block, the rows
of the latest batch that recomputed it; a later response for a block
therefore replaces that block's rows, and the final state equals the batch
result over the same landed data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintables.operators import bundle as B
from chaintables.operators import enrich as J
from chaintables.operators import entities as E
from chaintables.operators import validation as V
from chaintables.operators.feed import full_rows
from chaintables.sources import read_table

KEYS = ["chain_uid", "block_number"]


def source_path(base_dir: str, name: str) -> str:
    """Glob of a landed table, valid for a single file or a folder of files."""
    return f"{base_dir.rstrip('/')}/{name}.parquet*"


def read_stream(spark: SparkSession, base_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a stream of newly arriving files."""
    schema = read_table(spark, base_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path(base_dir, name))


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id``, replacing that batch only."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))


def commit(spark: SparkSession, out_dir: str, batch_id: int) -> None:
    """Make everything that a batch wrote visible to readers of committed batches, by one small file."""
    write_version(spark.range(1).select(F.lit(True).alias("done")).coalesce(1), f"{out_dir}/commits", batch_id)


def committed(rows: DataFrame, out_dir: str) -> DataFrame:
    """Those of ``rows`` (with a ``batch_id``) whose batch has written all its tables."""
    batches = rows.sparkSession.read.schema("done boolean, batch_id long").parquet(f"{out_dir}/commits")
    return rows.join(batches.select("batch_id"), on="batch_id", how="left_semi")


def current_version(spark: SparkSession, out_dir: str, table: str, whole_batches: bool = False) -> DataFrame:
    """Rows of ``table`` from the latest batch that recomputed each block.

    With ``whole_batches``, only batches count that ``commit`` has named.
    """
    versions = spark.read.parquet(f"{out_dir}/block_versions")
    if whole_batches:
        versions = committed(versions, out_dir)
    latest = versions.groupBy(*KEYS).agg(F.max("batch_id").alias("batch_id"))
    rows = spark.read.parquet(f"{out_dir}/{table}")
    if "block_number" not in rows.columns:
        # Block header rows carry their height as ``number``.
        latest = latest.withColumnRenamed("block_number", "number")
        return rows.join(latest, on=["chain_uid", "number", "batch_id"], how="left_semi").drop("batch_id")
    return rows.join(latest, on=[*KEYS, "batch_id"], how="left_semi").drop("batch_id")


def enriched_transactions(bundle: DataFrame) -> DataFrame:
    """Enriched transactions of complete or incomplete blocks alike (as the batch table)."""
    return J.enrich_transactions(E.parse_transactions(bundle), E.parse_receipts(bundle, with_position=True))


def entity_tables(bundle: DataFrame) -> dict[str, DataFrame]:
    """Published entity tables of the complete blocks of a bundle."""
    return tables_of_complete(V.complete_bundle(bundle))


def tables_of_complete(done: DataFrame, blocks: DataFrame | None = None) -> dict[str, DataFrame]:
    """Entity tables of a bundle of complete blocks.

    ``blocks`` is the parsed block table when the caller has already written
    it; logs and traces then take their block context from it instead of
    parsing every header again.
    """
    return full_rows(done, blocks)


#: Height ranges that a micro-batch may read per chain.
RANGES_PER_CHAIN = 32


def touched_span(touched: DataFrame) -> Column:
    """Filter: block_number within the height ranges of its chain that ``touched`` falls into.

    ``touched`` holds distinct keys. A chain gives one range if at least half of it was touched.
    Otherwise its heights are cut into ``RANGES_PER_CHAIN`` equal parts, each narrowed to
    what it holds, so one late row for an old block does not add all blocks since. The driver
    gets one row per range.
    """
    def ranges(*by) -> list:
        return touched.groupBy("chain_uid", *by).agg(F.min("block_number").alias("lo"), F.max("block_number").alias("hi"),
                                                     F.count("*").alias("n")).collect()

    found = ranges()
    sparse = [r for r in found if r["hi"] - r["lo"] + 1 > 2 * r["n"]]
    if sparse:
        part = F.lit(0)
        for r in sparse:
            width = -(-(r["hi"] - r["lo"] + 1) // RANGES_PER_CHAIN)
            part = F.when(F.col("chain_uid") == r["chain_uid"], F.floor((F.col("block_number") - r["lo"]) / width)).otherwise(part)
        found = ranges(part.alias("part"))
    cond = F.lit(False)
    for r in found:
        cond = cond | ((F.col("chain_uid") == r["chain_uid"])
                       & F.col("block_number").between(r["lo"], r["hi"]))
    return cond


class BlockRecompute:
    """foreachBatch handler: recompute the blocks a micro-batch touched and write versions.

    ``tables`` maps the bundle of the touched blocks, their landed rows and the
    batch id to the DataFrames to write (one folder each). ``landing_reader`` returns the
    landed table as a batch DataFrame; it is read on every micro-batch, so newly landed files
    are visible. ``methods`` limits the bundle to the responses that the tables need. With
    ``validated=True`` the bundle handed to ``tables`` is already validated
    (``validation.validate``), so tables that need complete blocks and block counts share one
    validation per batch. The bundle is cached for the tables to share; ``read_once=True`` says that they
    read it only once, so its payloads are not kept. ``finish`` gets the batch id once the batch's rows are current.
    """

    def __init__(self, landing_reader: Callable[[], DataFrame], out_dir: str,
                 tables: Callable[[DataFrame, DataFrame, int], dict[str, DataFrame]], methods=B.ALL_METHODS,
                 validated: bool = False, finish: Callable[[int], None] | None = None, read_once: bool = False):
        self.landing_reader = landing_reader
        self.out_dir = out_dir.rstrip("/")
        self.tables = tables
        self.methods = methods
        self.validated = validated
        self.finish = finish
        self.read_once = read_once

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The key set is read several times (ranges, semi-join, versions); kept in
        # cache so the batch's new files are scanned once.
        touched = batch.select(*KEYS).distinct().persist()
        bundle = None
        try:
            # Touched height ranges become a literal filter, which reaches the Parquet
            # scan: files and row groups outside them are skipped instead of read.
            landed = self.landing_reader().where(touched_span(touched))
            # The touched keys grow with the trigger size, so the join strategy is
            # left to the runtime's measured size (broadcast only when small).
            landed = landed.join(touched, on=KEYS, how="left_semi")
            bundle = B.raw_bundle(landed, self.methods)
            if self.validated:
                bundle = V.validate(bundle)
            if not self.read_once:
                bundle = bundle.persist()
            for name, df in self.tables(bundle, landed, batch_id).items():
                write_version(df, f"{self.out_dir}/{name}", batch_id)
            # Written after them: a version becomes current only once its rows are in place.
            write_version(touched, f"{self.out_dir}/block_versions", batch_id)
            if self.finish is not None:
                self.finish(batch_id)
        finally:
            if bundle is not None:
                bundle.unpersist()
            touched.unpersist()


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything present now, then stop (restartable from ``checkpoint``)."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_ingest(spark: SparkSession, base_dir: str, out_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Enriched transactions maintained by a stream over the landing table."""
    methods = [B.BLOCK_METHOD, B.RECEIPTS_METHOD]
    # Only responses that count can change a transaction; failed fetches start no work.
    landing = B.counting_responses(read_stream(spark, base_dir, "rpc_landing", max_files_per_trigger), methods)
    handler = BlockRecompute(lambda: read_table(spark, base_dir, "rpc_landing"), out_dir,
                             lambda b, *_: {"transactions": enriched_transactions(b)}, methods)
    run_available(landing.select(*KEYS), handler, f"{out_dir}/_checkpoint")
    return current_version(spark, out_dir, "transactions")
