"""Prefix trie of conversations: what they share from their first turn on.

A node is a sequence of turns with which at least one conversation begins; the root
is the empty one. Training code that computes a node once for all its conversations saves
its last turn for all but one of them.

Totals over subtrees come from an Euler tour: one arc enters each node and one leaves
it, each arc knows the next, and sums from every arc to the end of the tour give
a subtree's total as the difference between its two arcs. Those sums are found by list
ranking in two steps. Arcs are dealt by conversation, and each task follows the tour as far
as it stays among its own arcs. The few arcs where the tour comes in from another
task then double the distance they look ahead, round by round, until all see the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintables.llm import common
from chaintables.operators.ordered import in_ranges, previous_value

ROOT = bytes(16)
#: Arcs that a task follows at once.
ARCS = 2_000_000
#: Conversation ids that are joined to one text before the texts of a node are hashed.
IDS = 4_096


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``(node, parent, depth, chars, conv_id, ends)`` for every conversation and each of its beginnings, the empty one included."""
    schema = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("chars", pa.int64()), ("conv_id", pa.int64()), ("ends", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # a row is held back until it is known whether the conversation goes on
        for batch in batches:
            rows = []
            for conv, is_turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "is_turn", "role", "text"))):
                if last is None or last[4] != conv:
                    if last:
                        rows.append((*last, True))
                    last = (ROOT, None, 0, 0, conv)
                if is_turn:
                    rows.append((*last, False))
                    role = role.encode()
                    node = hashlib.blake2b(last[0] + len(role).to_bytes(8) + role + text.encode(), digest_size=16).digest()
                    last = (node, last[0], last[2] + 1, len(text), conv)
            yield common.rows_of(schema, zip(*rows) if rows else [[]] * 6)
        if last:
            yield common.rows_of(schema, zip((*last, True)))

    rows = turns.selectExpr("cast(conv_id as bigint) conv_id", "true is_turn", "cast(turn as bigint) turn", "coalesce(role, '') role", "coalesce(text, '') text")
    alone = conversations.selectExpr("cast(conv_id as bigint) conv_id", "false is_turn", "cast(null as bigint) turn", "'' role", "'' text").distinct()
    ordered = rows.union(alone).where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text")
    return ordered.mapInArrow(run, "node binary, parent binary, depth long, chars long, conv_id long, ends boolean")


def follow(arcs: DataFrame) -> DataFrame:
    """``(arc, next, leaves, saved)`` with every arc's ``next`` moved on to the first arc that another task holds (null: none), and sums up to it."""
    schema = pa.schema([(c, pa.int64()) for c in ("arc", "next", "leaves", "saved")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches([pa.RecordBatch.from_arrays(b.columns, schema=schema) for b in batches], schema).sort_by("arc")
        arc, after = held["arc"].to_numpy(), held["next"].fill_null(-1).to_numpy()
        sums = np.stack([held["leaves"].to_numpy(), held["saved"].to_numpy()])
        if not len(arc):
            return
        # Each arc's place here, or one past the end.
        def place(of: np.ndarray) -> np.ndarray:
            at = np.minimum(np.searchsorted(arc, of), len(arc) - 1)
            return np.where(arc[at] == of, at, len(arc))
        ahead, after, sums = np.append(place(after), len(arc)), np.append(after, -1), np.append(sums, [[0], [0]], axis=1)
        while (going := ahead[:-1] < len(arc)).any():
            i = np.flatnonzero(going)
            j = ahead[i]
            sums[:, i] += sums[:, j]
            after[i], ahead[i] = after[j], ahead[j]
        after = pa.array(after[:-1], mask=after[:-1] < 0)
        yield pa.RecordBatch.from_arrays([pa.array(arc), after, *map(pa.array, sums[:, :-1])], schema=schema)

    return arcs.select("arc", "next", "leaves", "saved").mapInArrow(run, "arc long, next long, leaves long, saved long")


def sums_to_end(arcs: DataFrame) -> DataFrame:
    """``(arc, leaves, saved)``: sums from each arc to the end of the tour. ``arcs`` come dealt so that neighbours are often together."""
    near = common.stored(follow(arcs))
    gates = near.select(F.col("next").alias("arc")).where("arc is not null").distinct()
    far = common.checkpointed(near.join(gates, "arc"))
    while far.where("next is not null").limit(1).count():
        on = far.selectExpr("arc next", "next _next", "leaves _leaves", "saved _saved")
        far = common.checkpointed(far.join(on, "next", "left").selectExpr(
            "arc", "_next next", "leaves + coalesce(_leaves, 0) leaves", "saved + coalesce(_saved, 0) saved"))
    rest = far.selectExpr("arc next", "leaves _leaves", "saved _saved")
    return near.join(rest, "next", "left").selectExpr("arc", "leaves + coalesce(_leaves, 0) leaves", "saved + coalesce(_saved, 0) saved")


def trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: ``conv_id``, ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens``, ``ends_sha256``.

    ``conv_id`` is the smallest conversation that begins with the node's turns; with ``depth``, the number
    of turns, it names the node. ``parent_conv_id`` is that of the node one turn shorter (root: null).
    ``n_leaves`` counts the nodes below without children, itself included, ``saved_tokens`` what sharing saves in it and
    below it, in code points. ``ends_sha256`` is the digest of the ids of the conversations that end there, ascending, with commas.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read. A null turn comes first,
    equal turns follow role and text, a null role or text is empty, and rows without ``conv_id`` are left out. ``conversations``
    lists ids (``conv_id``) that count even without turns. Without any conversation there are no rows.
    """
    begun = common.stored(prefixes(turns, turns if conversations is None else conversations.select("conv_id")))
    nodes = common.stored(begun.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("chars").alias("chars")))
    above = nodes.selectExpr("node parent", "conv_id parent_conv_id")
    below = nodes.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children"), F.min("conv_id").alias("first_child")).withColumnRenamed("parent", "node")
    placed = nodes.join(above, "parent", "left").join(below, "node", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "first_child", "chars")
    # Siblings follow each other by conversation id; going backwards, the next one is the previous.
    back = placed.withColumn("_back", -F.col("conv_id"))
    lined = previous_value(in_ranges(back, ["depth", "parent_conv_id"], ["_back"]), ["depth", "parent_conv_id"], ["_back"], "conv_id", F.col("range"), "sibling")
    lined = common.stored(lined.drop("range", "_back").withColumn("number", F.monotonically_increasing_id()))
    number = lined.select(F.col("conv_id").alias("_conv"), F.col("depth").alias("_depth"), F.col("number").alias("_number"))

    def numbered(conv: str, depth: str) -> DataFrame:
        """The number of the node that each node names by these columns, where it names one."""
        asks = lined.selectExpr("number", f"{conv} _conv", f"{depth} _depth").where("_conv is not null")
        return asks.join(number, ["_conv", "_depth"]).select("number", "_number")

    child = numbered("first_child", "depth + 1").withColumnRenamed("_number", "child")
    sibling = numbered("sibling", "depth").withColumnRenamed("_number", "sibling_number")
    parent = numbered("if(sibling is null, parent_conv_id, null)", "depth - 1").withColumnRenamed("_number", "parent_number")
    wired = lined.join(child, "number", "left").join(sibling, "number", "left").join(parent, "number", "left")
    arcs = wired.selectExpr("conv_id", "depth", "inline(array("
                            "struct(2 * number arc, coalesce(2 * child, 2 * number + 1) next, if(child is null, 1L, 0L) leaves, (n_convs - 1) * chars saved), "
                            "struct(2 * number + 1 arc, coalesce(2 * sibling_number, 2 * parent_number + 1) next, 0L leaves, 0L saved)))")
    parts = max(int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * nodes.count() // ARCS)
    ranked = common.stored(sums_to_end(arcs.repartitionByRange(parts, "conv_id", "depth")))
    totals = ranked.groupBy((F.col("arc") / 2).cast("bigint").alias("number")).agg(
        *(F.sum(F.when(F.col("arc") % 2 == 0, F.col(c)).otherwise(-F.col(c))).alias(c) for c in ("leaves", "saved")))
    # Ids are joined to texts by ranges first, so many conversations that end alike are not gathered one by one.
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    ends = begun.where("ends").groupBy("node", F.floor(F.col("conv_id") / IDS).alias("range")).agg(ids.alias("ids"))
    return (lined.join(totals, "number").join(digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))


def digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: SHA-256 of the ``ids`` of each node, joined in the order of ``range``."""
    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, digest = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if node == here:
                    digest.update(b",")
                else:
                    if here is not None:
                        done.append((here, digest.hexdigest()))
                    here, digest = node, hashlib.sha256()
                digest.update(ids.encode())
            yield common.rows_of(schema, zip(*done) if done else [[], []])
        if here is not None:
            yield common.rows_of(schema, zip((here, digest.hexdigest())))

    return ends.repartition("node").sortWithinPartitions("node", "range").select("node", "ids").mapInArrow(run, "node binary, ends_sha256 string")
