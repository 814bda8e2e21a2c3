"""Passages that documents share, with up to a few words changed, from their first word to their last.

Words are repeated where they stand

* in a run of ``LEAST`` words that another document has too, or
* in a run of ``SHINGLE`` words within ``NEAR`` words of such a run, if another document
  has both likewise; no more than ``CHANGED`` words in a row may differ on the way there.

Both are found by grouping hashes over all documents, never by comparing documents in
pairs. So nothing depends on how many documents have a passage or on which of them
are looked at, and the work grows with the text.

Two steps keep the groups small. Seeds tell where to look for runs: of each ``REACH``
neighbouring runs of ``WORDS`` words the one with the smallest hash is a seed (winnowing), so
any ``LEAST`` words that two texts share hold a seed that both have. And words beside a run
matter only where the documents that have the run go on differently.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintables.llm import common

WORDS, REACH, SHINGLE = 10, 10, 5
LEAST = REACH + WORDS - 1
#: Jaccard similarity that a passage has at least to an equally long one with the same repeated runs of ``SHINGLE`` words.
SIMILARITY = 0.8
#: Words that may be changed or added in one place.
CHANGED = 8
#: How far beside a repeated run shorter ones count.
NEAR = 32
#: Places with the same run that are compared at once; of more, every run of words beside them becomes a row.
GROUP = 1000
#: What a row tells of: a repeated run, or words before or behind one.
RUN, BEFORE, BEHIND = range(3)
MIX = np.random.default_rng(5).integers(1, 2**63, 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def run_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words."""
    starts = max(len(codes) - size + 1, 0)
    found = np.zeros(starts, np.uint64)
    for k in range(size):
        found = (found ^ (found >> np.uint64(31))) * MIX[0] + codes[k: k + starts]
    return (found ^ (found >> np.uint64(29))) * MIX[1]


def word_places(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, index of the text and place in it of every word of all texts, and how many words each text has."""
    words = [text.lower().split() for text in texts]
    sizes = np.array(list(map(len, words)))
    codes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, chain.from_iterable(words))), ">u8").astype(np.uint64)
    return codes, np.repeat(np.arange(len(texts)), sizes), np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes), sizes


def seeds(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the text, first word and hash of every seed. Texts under ``LEAST`` words have none."""
    codes, text, at, sizes = word_places(texts)
    found = run_hashes(codes, WORDS)
    starts = len(found)
    if starts < REACH:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64)
    lowest = found[: starts - REACH + 1].copy()
    for k in range(1, REACH):
        np.minimum(lowest, found[k: k + len(lowest)], out=lowest)
    # Runs that reach into the next text don't count.
    lowest[(at > sizes[text] - LEAST)[: len(lowest)]] = 0
    # Every place that holds the smallest hash of a run around it.
    padded = np.concatenate([np.zeros(REACH - 1, np.uint64), lowest, np.zeros(REACH - 1, np.uint64)])
    highest = padded[:starts].copy()
    for k in range(1, REACH):
        np.maximum(highest, padded[k: k + starts], out=highest)
    chosen = np.flatnonzero((found == highest) & (highest > 0))
    return text[chosen], at[chosen].astype(np.int32), found[chosen].view(np.int64)


def runs_around(texts: list[bytes], text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs of ``LEAST`` words that hold a seed at word ``at`` of a ``text``.

    Returns index of the text, first word and hash of each, and the words before and behind it.
    """
    codes, text_of, place, sizes = word_places(texts)
    # Runs stay within the text of their seed.
    first = at[:, None] - np.arange(REACH)
    starts = np.unique(((np.cumsum(sizes) - sizes)[text][:, None] + first)[(first >= 0) & (first <= (sizes[text] - LEAST)[:, None])])
    text, at = text_of[starts], place[starts]
    sides = np.concatenate([[0], codes, [0]]).astype(np.uint64).astype(np.uint32).view(np.int32)
    before, behind = np.where(at > 0, sides[starts], 0), np.where(at + LEAST < sizes[text], sides[starts + LEAST + 1], 0)
    return text, at.astype(np.int32), run_hashes(codes, LEAST)[starts].view(np.int64), before, behind


def words_beside(texts: list[bytes], text: np.ndarray, side: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of the ``NEAR`` words before or behind the run of ``LEAST`` words at word ``at`` of a ``text``, a row for each; 0 past the ends of the text."""
    codes, _, _, sizes = word_places(texts)
    place = np.where(side == BEHIND, at + LEAST, at - NEAR)[:, None] + np.arange(NEAR)
    inside = (place >= 0) & (place < sizes[text][:, None])
    return np.where(inside, codes.astype(np.uint32)[np.where(inside, (np.cumsum(sizes) - sizes)[text][:, None] + place, 0)], np.uint32(0))


def runs_beside(words: np.ndarray, side: np.ndarray, at: np.ndarray, content: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of ``SHINGLE`` words in each row of ``words_beside``.

    Returns the index of the row, the first word, and a hash of the run, the side and ``content``.
    """
    steps = NEAR - SHINGLE + 1
    short = np.append(run_hashes(words.reshape(-1).astype(np.uint64), SHINGLE), np.zeros(SHINGLE - 1, np.uint64)).reshape(-1, NEAR)[:, :steps]
    past = np.cumsum(np.pad(words == 0, ((0, 0), (1, 0))), 1)
    k, step = np.nonzero(past[:, SHINGLE:] == past[:, :steps])
    mixed = (content.view(np.uint64)[k] + side[k].astype(np.uint64)) * MIX[0] ^ short[k, step]
    return k, (np.where(side == BEHIND, at + LEAST, at - NEAR)[k] + step).astype(np.int32), ((mixed ^ (mixed >> np.uint64(32))) * MIX[1]).view(np.int64)


def beyond(side: np.ndarray, edge: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Whether the runs of ``SHINGLE`` words at ``word`` reach beyond the edge of the repeated run they stand beside."""
    return np.where(side == BEHIND, word + SHINGLE > edge, word < edge)


def joined(passages: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Passages ``(start, end, first document)`` in order, those that overlap or touch as one."""
    out: list[tuple[int, int, int]] = []
    for start, end, first in sorted(passages):
        if out and start <= out[-1][1]:
            start, end, first = out[-1][0], max(end, out[-1][1]), min(first, out.pop()[2])
        out.append((start, end, first))
    return out


def extended(runs: list[tuple[int, int, int]], beside: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int]]:
    """Passages ``(start, end, first document)`` from repeated runs and the repeated words beside them.

    ``beside`` has the side, the edge of the repeated run there, the first word of the words
    beside it and the first document that has both. Each passage is at least ``SIMILARITY``
    alike and cannot be made longer.
    """
    runs = sorted(runs)
    parts, alike = list(runs), [(start, end) for start, end, _ in runs]
    heads = [start for start, _, _ in runs]
    reached: dict[tuple[int, int], int] = {}
    for side, edge, word, first in sorted(beside, key=lambda b: b[2] if b[0] == BEHIND else -b[2]):
        if side == BEHIND:
            end = reached.get((side, edge)) or runs[bisect_left(heads, edge) - 1][1]
            if word - end <= CHANGED:
                reached[side, edge] = max(end, word + SHINGLE)
                parts.append((min(end, word), word + SHINGLE, first))
                alike.append((word, word + SHINGLE))
        else:
            start = reached.get((side, edge), runs[bisect_right(heads, edge) - 1][0])
            if start - word - SHINGLE <= CHANGED:
                reached[side, edge] = min(start, word)
                parts.append((word, max(start, word + SHINGLE), first))
                alike.append((word, word + SHINGLE))
    if not parts:
        return []
    same: list[list[int]] = []  # first words of repeated runs of SHINGLE words
    for start, end in sorted(alike):
        if same and start <= same[-1][1]:
            same[-1][1] = max(same[-1][1], end - SHINGLE + 1)
        else:
            same.append([start, end - SHINGLE + 1])
    found, done = [], 0
    for _, high, first in joined(parts):
        edges, done = same[done: (upto := bisect_left(same, [high], done))], upto
        if len(edges) == 1:
            if edges[0][1] + SHINGLE - 1 - edges[0][0] >= LEAST:
                found.append((edges[0][0], edges[0][1] + SHINGLE - 1, first))
            continue
        starts, ends = np.array(edges).T
        count = np.append(0, np.cumsum(ends - starts))
        ends = ends + SHINGLE - 1
        last = -1
        for k in range(len(edges)):
            both, size = count[k + 1:] - count[k], ends[k:] - starts[k]
            good = np.flatnonzero((both >= SIMILARITY * (2 * (size - SHINGLE + 1) - both)) & (size >= LEAST))
            if len(good) and k + good[-1] > last:
                last = int(k + good[-1])
                found.append((int(starts[k]), int(ends[last]), first))
    return found


def stretches(doc: int, passages: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The stretches of a document that an earlier one has, then those that it has first.

    Words that an earlier document has don't count as its own, so each word stays in the first document that has it.
    """
    earlier = joined([p for p in passages if p[2] != doc])
    own = []
    for start, end, _ in joined([p for p in passages if p[2] == doc]):
        for left, right, _ in earlier:
            if start < right and left < end:
                own.append((start, left, doc))
                start = right
        own.append((start, end, doc))
    return earlier + [p for p in own if p[1] - p[0] >= LEAST]


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Stretches of documents that other documents have too, with up to a few words changed.

    Returns for each stretch ``doc_id``, ``first_word`` and ``end_word`` (counted from 0,
    the end exclusive), ``first_doc_id``, the smallest id of a document found to have a part of
    it, and ``removed``, true where that is another document. Stretches of a document don't
    overlap, and what is removed from one stays in an earlier one. Documents without repeats
    have no row; nor have passages repeated only within one document. Rows without id
    or with null text are not searched; rows that repeat an id count as one document.
    """
    docs = docs.where("doc_id is not null and text is not null").selectExpr("cast(doc_id as bigint) doc_id", "text")
    several = (F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    seed = pa.schema([("doc_id", pa.int64()), ("at", pa.int32()), ("content", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in common.slices(batches, 100):
            text, at, content = seeds(common.utf8(part.column(1)))
            yield common.rows_of(seed, (part.column(0).to_numpy()[text], at, content))

    cuts = docs.mapInArrow(cut, "doc_id long, at int, content long")
    # Grouped tables are written before they are joined, so that Spark can split content that very many documents have.
    known = common.stored(cuts.groupBy("content").agg(*several).where("low <> high").select("content"))
    met = cuts.join(known, "content", "left_semi").groupBy("doc_id").agg(F.collect_list("at").alias("places"))
    run = pa.schema([*seed, ("before", pa.int32()), ("behind", pa.int32())])

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in common.slices(batches, 100):
            places = part.column(2)
            text, *columns = runs_around(common.utf8(part.column(1)), np.repeat(np.arange(len(part)), places.value_lengths().to_numpy()), places.flatten().to_numpy())
            yield common.rows_of(run, (part.column(0).to_numpy()[text], *columns))

    runs = common.stored(docs.join(met, "doc_id").select("doc_id", "text", "places").mapInArrow(widen, "doc_id long, at int, content long, before int, behind int"))
    # Only where documents go on differently can they have more in common beyond the difference.
    shared = common.stored(runs.groupBy("content").agg(*several, *(F.expr(f"min({side}) <> max({side}) {side}") for side in ("before", "behind"))).where("low <> high").drop("high"))
    repeated = runs.selectExpr("content", "doc_id", "at", "behind = 0 last").join(shared, "content").groupBy("doc_id").agg(
        F.collect_list(F.struct("at", "last", "low", "before", "behind", F.expr("if(before or behind, content, 0) content"))))
    place = pa.schema([("doc_id", pa.int64()), ("side", pa.int8()), ("at", pa.int32()), ("end", pa.int32()), ("first", pa.int64()), ("content", pa.int64()), ("open", pa.bool_())])

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Repeated runs of each document, those that earlier ones have also apart, and the places where documents go on differently."""
        for batch in batches:
            places = batch.column(1)
            doc = np.repeat(batch.column(0).to_numpy(), places.value_lengths().to_numpy())
            columns = [doc, *(x.to_numpy(zero_copy_only=False) for x in places.flatten().flatten())]
            order = np.lexsort((columns[1], doc))
            doc, at, ends_text, low, before, behind, content = (x[order] for x in columns)
            start, end, whole = np.zeros((3, len(doc)), np.int32)
            for chosen, firsts in ((np.arange(len(doc)), doc), (np.flatnonzero(low < doc), low)):
                if not len(chosen):
                    continue
                new = (np.diff(doc[chosen]) != 0) | (np.diff(at[chosen]) > LEAST - SHINGLE + 1)
                heads = np.append(0, np.flatnonzero(new) + 1)
                sizes = np.diff(np.append(heads, len(chosen)))
                first, last = chosen[heads], chosen[heads + sizes - 1]
                start[chosen], end[chosen] = np.repeat(at[first], sizes), np.repeat(at[last] + LEAST, sizes)
                whole[chosen] = np.repeat(ends_text[last], sizes)
                n = len(heads)
                yield common.rows_of(place, (doc[first], np.full(n, RUN), at[first], at[last] + LEAST, np.minimum.reduceat(firsts[chosen], heads), np.zeros(n, np.int64), np.zeros(n, bool)))
            for side, differs, edge, is_open in ((BEFORE, before, start, (start > 0) & (at - NEAR < start)), (BEHIND, behind, end, (whole == 0) & (at + LEAST + NEAR > end))):
                k = np.flatnonzero(differs)
                yield common.rows_of(place, (doc[k], np.full(len(k), side), at[k], edge[k], low[k], content[k], is_open[k]))

    covered = common.stored(repeated.mapInArrow(cover, "doc_id long, side byte, at int, end int, first long, content long, open boolean"))
    # Where one document needs the words beside a run, all that have the run tell theirs.
    edges = covered.where(f"side <> {RUN}")
    wanted = common.stored(edges.groupBy("side", "content").agg(F.max("open").alias("wanted"), (F.count("*") > GROUP).alias("many")).where("wanted").drop("wanted"))
    asked = edges.join(wanted, ["side", "content"]).groupBy("doc_id").agg(F.collect_list(F.struct("side", "at", "end", "open", "content", "many")).alias("places"))
    alike = pa.schema([("doc_id", pa.int64()), ("side", pa.int8()), ("edge", pa.int32()), ("word", pa.int32()), ("low", pa.int64())])
    found_beside = pa.schema([*list(alike)[:4], ("open", pa.bool_()), ("content", pa.int64()), ("words", pa.binary())])

    def look_beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words beside each place in one row, or a row for each run of them where very many documents have the place."""
        for part in common.slices(batches):
            places = part.column(2)
            sizes = places.value_lengths().to_numpy()
            side, at, edge, is_open, content, many = (x.to_numpy(zero_copy_only=False) for x in places.flatten().flatten())
            text = np.repeat(np.arange(len(part)), sizes)
            doc = part.column(0).to_numpy()[text]
            words = words_beside(common.utf8(part.column(1)), text, side, at)
            few = np.flatnonzero(~many)
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * NEAR), len(few), [None, pa.py_buffer(words[few].tobytes())])
            yield common.rows_of(found_beside, (doc[few], side[few], edge[few], at[few], is_open[few], content[few], packed.cast(pa.binary())))
            most = np.flatnonzero(many)
            if len(most):
                k, word, content = runs_beside(words[most], side[most], at[most], content[most])
                k = most[k]
                needed = is_open[k] & beyond(side[k], edge[k], word)
                # Of documents that only tell theirs, the first and the last with the same words are enough.
                order = np.lexsort((doc[k], content))
                new = np.diff(content[order]) != 0
                kept = order[needed[order] | np.append(True, new)[:len(order)] | np.append(new, True)[:len(order)]]
                yield common.rows_of(found_beside, (doc[k][kept], side[k][kept], edge[k][kept], word[kept], needed[kept], content[kept], pa.nulls(len(kept), pa.binary())))

    beside = common.stored(docs.join(asked, "doc_id").select("doc_id", "text", "places").mapInArrow(look_beside, "doc_id long, side byte, edge int, word int, open boolean, content long, words binary"))
    groups = beside.where("words is not null").groupBy("side", "content").agg(F.collect_list(F.struct("doc_id", "edge", "word", "open", "words")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What documents that share a run have in common beside it."""
        for part in common.slices(batches, 200):
            sizes = part.column(2).value_lengths().to_numpy()
            side, content = (np.repeat(part.column(c).to_numpy(), sizes) for c in (0, 1))
            *columns, words = part.column(2).flatten().flatten()
            doc, edge, at, is_open = (x.to_numpy(zero_copy_only=False) for x in columns)
            k, word, both = runs_beside(np.frombuffer(b"".join(words.to_pylist()), np.uint32).reshape(-1, NEAR), side, at, content)
            order = np.lexsort((doc[k], both))
            k, word, both = k[order], word[order], both[order]
            heads = np.flatnonzero(np.append(True, np.diff(both) != 0)[:len(both)])
            counts = np.diff(np.append(heads, len(both)))
            low, high = (np.repeat(doc[k[x]], counts) for x in (heads, heads + counts - 1))
            good = np.flatnonzero((low != high) & is_open[k] & beyond(side[k], edge[k], word))
            yield common.rows_of(alike, (doc[k[good]], side[k[good]], edge[k[good]], word[good], low[good]))

    single = beside.where("words is null")
    both = common.stored(single.groupBy("content").agg(*several).where("low <> high").select("content", "low"))
    found = covered.where(f"side = {RUN}").select("doc_id", "side", "at", "end", "first").union(
        groups.mapInArrow(compare, "doc_id long, side byte, edge int, word int, low long")).union(
        single.where("open").join(both, "content").select("doc_id", "side", "edge", "word", "low"))
    of_document = found.groupBy("doc_id").agg(F.collect_set(F.struct("side", "at", "end", "first")))
    stretch_of = pa.schema([("doc_id", pa.int64()), ("first_word", pa.int32()), ("end_word", pa.int32()), ("first_doc_id", pa.int64()), ("removed", pa.bool_())])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            rows = zip(*(c.to_pylist() for c in batch.column(1).flatten().flatten()))
            for doc, n in zip(batch.column(0).to_pylist(), batch.column(1).value_lengths().to_pylist()):
                places = list(islice(rows, n))
                runs, beside = [p[1:] for p in places if p[0] == RUN], [p for p in places if p[0] != RUN]
                earlier = extended([r for r in runs if r[2] != doc], [b for b in beside if b[3] != doc])
                own = extended([r for r in runs if r[2] == doc], [(*b[:3], doc) for b in beside])
                out += [(doc, *s, s[2] != doc) for s in stretches(doc, earlier + own)]
            yield common.rows_of(stretch_of, zip(*out) if out else [[]] * 5)

    return of_document.mapInArrow(settle, "doc_id long, first_word int, end_word int, first_doc_id long, removed boolean")
