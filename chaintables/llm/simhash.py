"""Near-duplicate documents by SimHash: fingerprints a few bits apart link, links chain to groups.

Fingerprint: the text with A-Z in lower case is cut at ASCII white space; each
run of ``shingle`` words, joined by a blank, is hashed with XXH64 (seed 42). A bit
is set if it is set in over half of the hashes. A text with fewer words counts
as one shingle, a text without words (or null) has fingerprint zero.

Search: two fingerprints that differ in at most ``bits`` bits agree in at least
one of ``bits + 1`` blocks. Rows meet by block, and within a block a trie of the
fingerprints is joined with itself: pairs of nodes descend together and carry the
bits that already differ, and a pair over the budget is dropped with all below
it. A step goes down four binary levels at once. The search is exact. Copies with
equal fingerprints count once; a block value shared by many different
fingerprints is split into parts that are joined pair by pair, each in its own task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintables.llm import common

SEED = 42
#: Different fingerprints of one block value that a task joins at once.
PART = 20_000
#: Node pairs that descend together; bounds a task's memory.
FRONT = 500_000
POPCOUNT = np.array([bin(i).count("1") for i in range(16)], np.uint8)


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text as an unsigned number."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(size + 1) - 1
    start = (end - size)[: max(1, len(words) - shingle + 1)].tolist()
    pieces = map(joined.__getitem__, map(slice, start, end[min(shingle, len(words)) - 1:].tolist()))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, pieces, repeat(SEED))), np.uint8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 19):
        ones += np.unpackbits(hashes[at: at + (1 << 19)]).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(start)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, simhash)`` of every row; ``simhash`` holds the 64 bits as a signed long."""
    schema = pa.schema([("doc_id", pa.int64()), ("simhash", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in common.utf8(batch.column(1))], np.uint64)
            yield common.rows_of(schema, (batch.column(0), found.view(np.int64)))

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, "doc_id long, simhash long")


def trie_pairs(keys: np.ndarray, values: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of 64-bit ``values`` with equal ``keys`` that differ in at most ``bits`` bits.

    Rows are sorted by key and value and do not repeat. Each key has a trie of its own; all descend together.
    """
    new_key = np.append(True, keys[1:] != keys[:-1])
    roots = starts = np.flatnonzero(new_key)  # first row of every node
    levels = []  # of each level: first child and number of children of every node, digit of every child
    for depth in range(1, 17):
        prefixes = values >> np.uint64(64 - 4 * depth)
        below = np.flatnonzero(new_key | np.append(True, prefixes[1:] != prefixes[:-1]))
        first = np.searchsorted(below, starts)
        levels.append((first, np.append(first[1:], len(below)) - first, (prefixes[below] & np.uint64(15)).astype(np.uint8)))
        starts = below
    top = np.flatnonzero(np.append(roots[1:], len(keys)) - roots > 1)
    todo = [(0, top, top, np.zeros(len(top), np.uint8))]
    while todo:
        depth, left, right, errors = todo.pop()
        if depth == 16:
            yield left, right
            continue
        if len(left) > FRONT:
            todo += [(depth, left[i: i + FRONT], right[i: i + FRONT], errors[i: i + FRONT]) for i in range(0, len(left), FRONT)]
            continue
        first, count, digit = levels[depth]
        # Every child of the left node with every child of the right node.
        fan = count[left] * count[right]
        pair = np.repeat(np.arange(len(left)), fan)
        k = np.arange(len(pair)) - np.repeat(np.cumsum(fan) - fan, fan)
        a, b = first[left[pair]] + k // count[right[pair]], first[right[pair]] + k % count[right[pair]]
        wrong = errors[pair] + POPCOUNT[digit[a] ^ digit[b]]
        keep = (wrong <= bits) & ((a < b) | ((a == b) & (depth < 15)))
        if keep.any():
            todo.append((depth + 1, a[keep], b[keep], wrong[keep]))


def link_roots(keys: np.ndarray, values: np.ndarray, bits: int) -> np.ndarray:
    """For each row the first row that links reach within its key; rows as for ``trie_pairs``."""
    root = np.arange(len(values))
    for a, b in trie_pairs(keys, values, bits):
        while True:
            x, y = root[a], root[b]
            if not (apart := x != y).any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
    return root


def links(prints: DataFrame, bits: int = 3) -> DataFrame:
    """Edges ``(a, b)`` that connect all different ``simhash`` values at most ``bits`` bits apart.

    Within a block value only a spanning set of the links comes out, so a group
    of n near copies gives at most n edges for each block, not n * n.
    """
    blocks = bits + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    # The digits of a block keep their place, so values of different blocks cannot be confused.
    masks = [(1 << y) - (1 << x) - ((1 << 64) if y == 64 else 0) for x, y in zip(edges, edges[1:])]
    keys = ", ".join(f"struct({i} block, simhash & {mask}L value)" for i, mask in enumerate(masks))
    met = prints.select("simhash").distinct().selectExpr("simhash", f"inline(array({keys}))")
    hot = met.groupBy("block", "value").count().where(f"count > {PART}").selectExpr("block", "value", f"cast(ceil(count / {PART}) as int) parts")
    dealt = (met.join(hot, ["block", "value"], "left")
             .selectExpr("block", "value", "simhash", "coalesce(parts, 1) parts", "cast(pmod(xxhash64(simhash), coalesce(parts, 1)) as int) part")
             .selectExpr("block", "value", "simhash", "part", "explode(sequence(0, parts - 1)) other")
             .selectExpr("xxhash64(block, value, least(part, other), greatest(part, other)) task", "simhash")
             .repartition("task").sortWithinPartitions("task", "simhash"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def spanning(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((values.view(np.uint64), keys))
        keys, values = keys[order], values[order]
        root = link_roots(keys, values.view(np.uint64), bits)
        tied = root != np.arange(len(values))
        return common.rows_of(schema, (values[tied], values[root[tied]]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = values = np.zeros(0, np.int64)
        for batch in batches:
            keys, values = np.append(keys, batch.column(0).to_numpy()), np.append(values, batch.column(1).to_numpy())
            # The last key may go on in the next batch.
            if len(keys) > FRONT and (whole := int(np.searchsorted(keys, keys[-1]))):
                yield spanning(keys[:whole], values[:whole])
                keys, values = keys[whole:], values[whole:]
        if len(keys):
            yield spanning(keys, values)

    return dealt.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``simhash``, ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own
    included. Repeated rows each get a row. A null ``doc_id`` takes part in the
    search and gets the smallest id of its group, null if there is none.
    Other columns of ``docs`` are not read. An empty table gives no rows.
    """
    prints = common.checkpointed(fingerprints(docs, shingle))
    distinct = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    roots = common.components(links(prints, bits)).withColumnRenamed("node", "simhash")
    grouped = distinct.join(roots, "simhash", "left").selectExpr("simhash", "first_id", "coalesce(root, simhash) root")
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(grouped.join(smallest, "root").select("simhash", "component_id"), "simhash").select("doc_id", "simhash", "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``.

    Rows that repeat that ``doc_id`` count as copies too. Rows whose group has no id are kept.
    """
    found = near_duplicates(docs, shingle, bits)
    kept = common.checkpointed(found.where("doc_id = component_id").groupBy("doc_id").count().selectExpr("doc_id _kept_id", "count _copies"))
    nameless = docs.where("doc_id is null") if found.where("component_id is null").limit(1).count() else docs.limit(0)
    same_id = F.col("doc_id") == F.col("_kept_id")
    once = docs.join(kept.where("_copies = 1"), same_id, "left_semi")
    if kept.where("_copies > 1").limit(1).count():
        once = once.union(docs.join(kept.where("_copies > 1"), same_id, "left_semi").dropDuplicates(["doc_id"]))
    return once.union(nameless)
