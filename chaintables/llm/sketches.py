"""Near-duplicate documents by similarity sketches: equal shingles, links, groups.

Set: the text with A-Z in lower case is cut at ASCII white space; each run of
``shingle`` words counts once. A text with fewer words is one shingle as a whole, a
text without words (or null) has an empty set, which links with nothing. Two sets
link if their Jaccard similarity is ``percent`` or more; links chain to groups.

Sketch (fast similarity sketching): in each round every shingle falls into one
hashed bin, and a bin keeps the smallest shingle of the first round that reached it.
After as many rounds as there are bins, further rounds aim at one bin each, so none
stays empty however short the text is. Two sets agree in a bin with the probability
of their similarity, and the work is about one pass over a long text's shingles.

Search: the bins are cut into bands, and sets that agree in a whole band meet. With 50
bands of 8 bins, a pair at 80 % is missed once in 10,000 times, one at 90 % practically
never. Equal sets count once. In each band value all sets are first compared with one of
them, on their full shingles. Where that leaves several groups in one band value, the sets
outside its largest group are compared with all others there, again on full shingles, so
no group of n copies is expanded into n * n pairs, and none is cut short.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintables.llm import common

SEED = 42
BANDS, ROWS = 50, 8
#: Shingles of one band value that a task holds at once; more are dealt over several tasks.
PART = 4_000_000
U = np.uint64
GOLDEN = U(0x9E3779B97F4A7C15)


def shingles(text: bytes, shingle: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a UTF-8 text."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, U)
    joined = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(size + 1) - 1
    start = (end - size)[: max(1, len(words) - shingle + 1)].tolist()
    pieces = map(joined.__getitem__, map(slice, start, end[min(shingle, len(words)) - 1:].tolist()))
    return np.unique(np.frombuffer(b"".join(map(xxhash.xxh64_digest, pieces, repeat(SEED))), ">u8").astype(U))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; one to one."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


@cache
def round_seeds(bins: int) -> np.ndarray:
    return mixed(np.arange(1, 2 * bins + 1, dtype=U) * GOLDEN)


def sketch(items: np.ndarray, bins: int = BANDS * ROWS) -> np.ndarray:
    """The content of every bin (round and hash) for a set of at least one shingle; ``bins`` is at most 65,536."""
    seeds, low = round_seeds(bins), U(2**32 - 1)
    out = np.zeros(bins, U)
    filled = np.zeros(bins, bool)
    done = 0
    while done < bins and not filled.all():
        # Rounds are taken together: so many that all bins are likely filled.
        upto = min(bins, done + 1 + int(bins * (np.log(bins) + 2)) // len(items))
        h = mixed(items + seeds[done:upto, None])
        entry = ((h >> U(32)) * U(bins) >> U(32) << U(48)) | (np.arange(done, upto, dtype=U)[:, None] << U(32)) | (h & low)
        entry = np.sort(entry, axis=None)
        at = (entry >> U(48)).astype(np.int64)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        first = first[~filled[at[first]]]
        out[at[first]] = entry[first] & U(2**48 - 1)
        filled[at[first]] = True
        done = upto
    if not filled.all():
        empty = np.flatnonzero(~filled)
        out[empty] = ((U(bins) + empty.astype(U)) << U(32)) | (mixed(items + seeds[bins + empty][:, None]) & low).min(axis=1)
    return out


def band_keys(bins: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One number for the content of each band of ``rows`` bins, different between bands."""
    grid = bins.reshape(-1, rows)
    key = np.arange(len(grid), dtype=U)
    for k in range(rows):
        key = mixed(key * GOLDEN + grid[:, k])
    return key


def set_id(items: np.ndarray) -> int | None:
    return xxhash.xxh3_64_intdigest(items.tobytes()) - 2**63 if len(items) else None


def lists(rows: list[np.ndarray]) -> pa.ListArray:
    flat = np.concatenate(rows) if rows else np.zeros(0, U)
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum([len(r) for r in rows], dtype=np.int64)), pa.int32()), pa.array(flat.view(np.int64)))


def sketched(docs: DataFrame, shingle: int, bands: int, rows: int) -> DataFrame:
    """``(doc_id, n_shingles, set_id, keys)`` of every row; ``keys`` is empty where a task has met the same set before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = {None}
        for batch in batches:
            sizes, ids, keys = [], [], []
            for text in common.utf8(batch.column(1)):
                items = shingles(text, shingle)
                sizes.append(len(items))
                ids.append(set_id(items))
                keys.append(np.zeros(0, U) if ids[-1] in met else band_keys(sketch(items, bands * rows), rows))
                met.add(ids[-1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), lists(keys)], ["doc_id", "n_shingles", "set_id", "keys"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_id long, keys array<long>")


def full_sets(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """``(set_id, items)`` of the documents whose ids ``wanted`` has as ``_wanted``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [shingles(t, shingle) for t in common.utf8(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(map(set_id, items), pa.int64()), lists(items)], ["set_id", "items"])

    rows = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    return rows.join(wanted, F.col("doc_id").eqNullSafe(F.col("_wanted")), "left_semi").select("text").mapInArrow(run, "set_id long, items array<long>")


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` ``(a, b)`` of set ids that link, by their full sets."""
    both = (pairs.join(sets.selectExpr("set_id a", "items a_items"), "a").join(sets.selectExpr("set_id b", "items b_items"), "b")
            .selectExpr("a", "b", "size(a_items) + size(b_items) total", "size(array_intersect(a_items, b_items)) common"))
    return both.where(f"100 * common >= {percent} * (total - common)").select("a", "b")


def cross_links(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between groups that still meet in a band value, as labels of groups.

    ``met`` holds ``(key, set_id, label)``. Sets outside the largest group of their band
    value are compared with every set of another group there. The members of a band
    value are dealt over tasks by their number of shingles; only the sets outside go to each of these.
    """
    sized = met.join(sets.selectExpr("set_id", "size(items) n").distinct(), "set_id")
    groups = sized.groupBy("key", "label").agg(F.count("*").alias("members"), F.sum("n").alias("n"), F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("digest"))
    values = (groups.groupBy("key").agg(F.max_by("label", F.struct("members", "label")).alias("home"), F.count("*").alias("groups"),
                                        F.sum("members").alias("members"), F.sum("n").alias("n"), F.sum("digest").alias("digest"))
              .where("groups > 1 and members > 2")
              # Band values where the same sets meet count once.
              .groupBy("digest", "members", "home").agg(F.min("key").alias("key"), F.max("n").alias("n"))
              .selectExpr("key", "home", f"cast(ceil(n / {PART}) as int) parts"))
    rows = sized.join(values, "key").selectExpr("key", "set_id", "label", "label <> home asks", "parts", "cast(pmod(xxhash64(set_id), parts) as int) part")
    dealt = (rows.selectExpr("key", "part", "false asks", "set_id", "label")
             .union(rows.where("asks").selectExpr("key", "explode(sequence(0, parts - 1)) part", "asks", "set_id", "label"))
             .join(sets, "set_id").select("key", "part", "asks", "label", "items")
             .repartition("key", "part").sortWithinPartitions("key", "part", "asks"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, members, index = None, [], None
        for batch in batches:
            found = []
            for key, part, asks, label, items in zip(*(batch.column(k).to_pylist() for k in range(4)), batch.column(4)):
                items = items.values.to_numpy()
                if (key, part) != here:
                    here, members, index = (key, part), [], None
                if not asks:
                    members.append((label, items))
                    continue
                if not members:  # none of the band value's sets was dealt here
                    continue
                if index is None:
                    index = Index(members)
                found += [(label, other) for other in index.linked(label, items, percent)]
            yield common.rows_of(schema, zip(*found) if found else [[], []])

    return dealt.mapInArrow(run, "a long, b long").distinct()


class Index:
    """Shingle sets by shingle, to compare one set with all of them at once."""

    def __init__(self, members: list[tuple[int, np.ndarray]]) -> None:
        self.labels = np.array([label for label, _ in members], np.int64)
        self.sizes = np.array([len(items) for _, items in members], np.int64)
        items = np.concatenate([items for _, items in members])
        order = np.argsort(items, kind="stable")
        self.items, self.owner = items[order], np.repeat(np.arange(len(members)), self.sizes)[order]

    def linked(self, label: int, items: np.ndarray, percent: int) -> list[int]:
        """Labels other than ``label`` that have a set similar to ``items``."""
        low, high = np.searchsorted(self.items, items, "left"), np.searchsorted(self.items, items, "right")
        count = high - low
        at = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
        shared = np.bincount(self.owner[at], minlength=len(self.sizes))
        close = 100 * shared >= percent * (self.sizes + len(items) - shared)
        return np.unique(self.labels[close & (self.labels != label)]).tolist()


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own
    included. Repeated rows each get a row. A row with a null ``doc_id`` takes part and gets
    the smallest id of its group, null if there is none. A text without words stands alone.
    Other columns of ``docs`` are not read. An empty table gives no rows.
    """
    prints = common.stored(sketched(docs, shingle, bands, rows))
    met = prints.selectExpr("set_id", "explode(keys) key").repartition("key")
    shared = met.groupBy("key").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).where("first <> last").drop("last")
    met = common.stored(met.join(shared, "key").distinct())
    owners = prints.join(met.select("set_id").distinct(), "set_id").groupBy("set_id").agg(F.min("doc_id").alias("_wanted"))
    sets = common.stored(full_sets(docs, owners.select("_wanted"), shingle))
    roots = common.components(similar(met.where("set_id <> first").selectExpr("set_id a", "first b").distinct(), sets, percent))
    labelled = met.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").selectExpr("key", "set_id", "coalesce(root, set_id) label")
    more = common.components(cross_links(labelled, sets, percent)).toDF("root", "further")
    label = F.coalesce("further", "root", "set_id").alias("label")
    first = prints.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    grouped = (first.where("set_id is not null").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("root", F.coalesce("root", "set_id")).join(more, "root", "left").select("set_id", "first_id", label))
    smallest = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    found = grouped.join(smallest, "label").select("set_id", "component_id")
    return prints.join(found, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
