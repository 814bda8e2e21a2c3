"""Mix the sources of a corpus to target weights under a token budget.

Sources form a tree, for instance domain, language, source. The budget flows from
the root down: the children of a node share its budget by their weights. A child
that holds less text than its share gets what it holds, and the shortage goes to
its siblings; only when a whole family is exhausted does the rest reach the
siblings of its parent. This is water-filling in each family, done with window
functions over the table of tree nodes.

Text may be repeated in up to ``epochs`` epochs. Each epoch has an order of its own,
drawn from the seed. A leaf takes as many whole epochs as its budget covers, and then
the longest run from the start of the next one that fits. The cut in that order is
found from token sums of hash ranges, so no leaf is ever sorted as a whole.

All of it is DataFrame expressions; documents are only read, and only narrow rows shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintables.llm import common

#: Leaves whose table is small enough to send to every executor: about 10 MB.
SMALL_TABLE = 100_000


#: Words of a text, cut at ASCII white space; 0 for null. A cheap stand-in for tokens.
WORD_COUNT = r"cast(coalesce(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0) as bigint)"


def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, null taken as a value. Other columns must differ in name."""
    right = right.withColumnsRenamed({k: f"{k}_right" for k in keys})
    same = F.expr(" and ".join(f"{k} <=> {k}_right" for k in keys) or "true")
    return left.join(right, same, how).drop(*(f"{k}_right" for k in keys))


def _share_out(leaves: DataFrame, keys: list[str], budget: float, weights: list[Mapping | None], power: float) -> DataFrame:
    """``leaves`` (keys, ``tokens``, ``room``, ``rows``) with the ``budget`` of each."""
    above = None
    for depth in range(1, len(keys) + 1):
        path, family = keys[:depth], keys[: depth - 1]
        nodes = leaves.groupBy(*path).agg(F.sum("tokens").alias("tokens"), F.sum("room").alias("room"), F.sum("rows").alias("rows"))
        natural = F.pow(F.greatest(F.col("tokens"), F.lit(1)).cast("double"), F.lit(power))
        if weights[depth - 1]:
            given = F.create_map(*(F.lit(x) for pair in weights[depth - 1].items() for x in pair))
            natural = F.greatest(F.coalesce(given[F.coalesce(F.col(path[-1]).cast("string"), F.lit(""))].cast("double"), F.lit(0.0)), F.lit(1e-12))
        nodes = nodes.withColumn("weight", natural)
        if above is None:
            nodes = nodes.withColumn("given", F.lit(float(budget)))
        else:
            nodes = _join(nodes, above.withColumnRenamed("budget", "given"), family)
        whole = Window.partitionBy(*family)
        order = whole.orderBy(F.col("room") / F.col("weight"), path[-1])
        # With the fullest shares first: does the level at which this child is used up stay within the budget?
        before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
        level = F.coalesce(F.sum("room").over(before), F.lit(0)) + F.col("room") / F.col("weight") * F.sum("weight").over(rest)
        nodes = nodes.withColumn("full", level <= F.col("given"))
        left = F.col("given") - F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(whole), F.lit(0))
        open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(whole)
        nodes = nodes.withColumn("budget", F.when(F.col("full"), F.col("room").cast("double")).otherwise(F.least(F.col("room"), left * F.col("weight") / open_weight)))
        above = nodes.select(*path, "budget", *(["tokens", "rows"] if depth == len(keys) else []))
    return above


def plan(docs: DataFrame, levels: Mapping[str, str], tokens: str, share: float = 1.0, epochs: int = 1,
         weights: Mapping[str, Mapping[str, float]] | None = None, power: float = 0.5, seed: int = 17) -> DataFrame:
    """The leaves of the tree with their budgets, and up to where the order of the last epoch is taken.

    ``levels`` names the levels from the root down, each with the SQL expression of
    its value; null is a value of its own. ``tokens`` is the expression of a row's tokens. The
    budget is ``share`` of all tokens. ``weights`` may give weights for values of a
    level (values not listed get none unless all else is used up); other levels
    weigh children by their tokens to the ``power``, so 1 keeps proportions and 0
    makes siblings equal. An empty table gives no leaves.
    """
    keys = [f"_level{i}" for i in range(len(levels))]
    sized = common.checkpointed(docs.select(*(F.expr(c).alias(k) for k, c in zip(keys, levels.values())), F.col("doc_id").alias("_id"), F.expr(tokens).alias("tokens")))
    leaves = common.checkpointed(sized.groupBy(*keys).agg(F.sum("tokens").alias("tokens"), (F.sum("tokens") * epochs).alias("room"), F.count("*").alias("rows")))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    shared = _share_out(leaves, keys, share * total, [(weights or {}).get(name) for name in levels], power)
    size = F.greatest(F.col("tokens"), F.lit(1))
    shared = common.checkpointed(shared.withColumn("budget", F.floor("budget")).withColumn("epochs", F.floor(F.col("budget") / size).cast("int"))
                                 .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))
                                 .withColumn("ranges", F.ceil(F.sqrt("rows"))).withColumnRenamed("tokens", "leaf_tokens"))
    placed = _placed(sized, shared, keys, seed)
    sums = placed.groupBy(*keys, "range", "rest").agg(F.sum("tokens").alias("tokens"))
    up_to = F.sum("tokens").over(Window.partitionBy(*keys).orderBy("range"))
    # The first range that does not fit as a whole; if all fit, none is cut.
    cut = (sums.withColumn("up_to", up_to).where("up_to > rest").groupBy(*keys)
           .agg(F.min_by(F.struct(F.col("range").alias("cut_range"), (F.col("up_to") - F.col("tokens")).alias("before")), "range").alias("cut")).select(*keys, "cut.*"))
    cut = common.checkpointed(cut)
    inside = _join(placed, cut, keys).where("range = cut_range")
    # Rows that repeat an id stand at the same place: the sum takes them in together.
    taken = F.sum("tokens").over(Window.partitionBy(*keys).orderBy("place", "_id"))
    last = inside.withColumn("taken", taken).where("before + taken <= rest").groupBy(*keys).agg(F.max(F.struct("place", "_id")).alias("last"))
    return common.checkpointed(_join(_join(shared, cut, keys, "left"), last, keys, "left"))


def _placed(rows: DataFrame, leaves: DataFrame, keys: list[str], seed: int) -> DataFrame:
    """Every row with its leaf, its ``place`` in the epoch that the leaf cuts, and the hash range of that place."""
    leaves = leaves.drop("rows")
    joined = _join(rows, F.broadcast(leaves) if leaves.count() <= SMALL_TABLE else leaves, keys)
    return joined.withColumn("place", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "epochs", "_id"), 1)).withColumn(
        "range", F.shiftright(F.shiftright("place", 32) * F.col("ranges"), 31))


def copies(docs: DataFrame, leaves: DataFrame, levels: Mapping[str, str], seed: int = 17) -> DataFrame:
    """``docs`` as a column ``_row`` with the number of ``_copies`` that the mix takes of each row, 0 included."""
    keys = [f"_level{i}" for i in range(len(levels))]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), F.col("doc_id").alias("_id"), *(F.expr(c).alias(k) for k, c in zip(keys, levels.values())))
    found = _placed(rows, leaves, keys, seed)
    before_cut = F.col("cut_range").isNull() | (F.col("range") < F.col("cut_range")) | (
        (F.col("range") == F.col("cut_range")) & F.coalesce(F.struct("place", "_id") <= F.col("last"), F.lit(False)))
    in_prefix = before_cut & ((F.col("rest") > 0) | (F.col("leaf_tokens") == 0))
    return found.select("_row", *keys, "budget", (F.col("epochs") + in_prefix.cast("int")).alias("_copies"))


def mix(docs: DataFrame, levels: Mapping[str, str], tokens: str, **options) -> DataFrame:
    """``docs`` as the mix takes them: rows left out are gone, repeated ones come once for each epoch.

    Options are those of ``plan``.
    """
    taken = copies(docs, plan(docs, levels, tokens, **options), levels, options.get("seed", 17))
    return taken.select("_row", F.explode(F.expr("array_repeat(0, _copies)"))).select("_row.*")
