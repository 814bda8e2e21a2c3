"""Toxic text by a small convolutional network over hashed word embeddings.

A word is embedded as the sum of hashed vectors for itself and for its first four and
five letters, so that endings do not hide a known stem. Filters that look at one, two
and three words in a row slide over the whole text; the strongest response of each
filter decides. Training reads every labelled document: each task learns from its share,
and after each pass over the texts the networks of all tasks are averaged.
The score does not know the language; the threshold for flagging a document may
differ by language, as base rates and vocabularies do.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintables.llm import common

#: Labelled texts that one task learns from, about; more are dealt over several tasks.
PART = 20_000
#: Labels that are sent to every task to find their documents; more are joined by a shuffle.
SMALL_TABLE = 2_000_000
BUCKETS, DEPTH, FILTERS, WIDTHS = 1 << 18, 12, 8, (1, 2, 3)
#: The three buckets of a word as one number.
PLACES = np.array([BUCKETS**2, BUCKETS, 1], np.int64)
#: Words that go through the filters at once.
CHUNK = 50_000
#: Thresholds to choose from.
CUTS = np.linspace(0.05, 0.95, 19)
WORD = re.compile(r"\w+")


def word_buckets(words: list[str], known: dict[str, tuple[int, int, int]]) -> np.ndarray:
    """Hash buckets (from 1) of every word and its stems; ``known`` keeps those of words seen before."""
    if len(known) > 500_000:
        known.clear()
    for w in [w for w in set(words) if w not in known]:
        known[w] = tuple(zlib.crc32(x.encode("utf-8", "replace")) % (BUCKETS - 1) + 1 for x in (w, "4" + w[:4], "5" + w[:5]))
    return np.array([known[w] for w in words], np.int32).reshape(-1, 3)


@dataclass
class Network:
    """``vectors`` are those of the buckets met in training; ``row`` finds them, 0 being no vector."""

    row: np.ndarray
    vectors: np.ndarray
    filters: np.ndarray  # depth x (filter of each place of each width)
    bias: np.ndarray
    out: np.ndarray
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def respond(self, rows: np.ndarray) -> np.ndarray:
        """Response of every filter at every word; words past the end count as zero."""
        n, at = len(rows), 0
        words = self.vectors[rows[:, 0]] + self.vectors[rows[:, 1]] + self.vectors[rows[:, 2]]
        parts = words @ self.filters
        found = np.tile(self.bias, (n, 1))
        for w, width in enumerate(WIDTHS):
            for k in range(width):
                found[: max(0, n - k), w * FILTERS: (w + 1) * FILTERS] += parts[k:, at: at + FILTERS]
                at += FILTERS
        return found

    def chances(self, texts: Iterable[np.ndarray]) -> np.ndarray:
        """Chance of being toxic for every whole text, given as the buckets of its words."""
        found = []
        for buckets in texts:
            best = np.zeros(len(self.bias), np.float32)
            # Parts of a long text overlap by what the widest filter sees.
            for at in range(0, len(buckets), CHUNK):
                np.maximum(best, self.respond(self.row[buckets[at: at + CHUNK + WIDTHS[-1] - 1]]).max(0), out=best)
            found.append(best)
        best = np.array(found, np.float32).reshape(-1, len(self.bias))
        return 1 / (1 + np.exp(-np.clip(best @ self.out[:-1] + self.out[-1], -30, 30).astype(np.float64)))

    def score(self, texts: list[str], known: dict) -> np.ndarray:
        """Chance of being toxic for every whole text."""
        return self.chances(word_buckets(WORD.findall(t.lower()), known) for t in texts)


def network(row: np.ndarray, weights: np.ndarray) -> Network:
    """The network whose numbers stand in ``weights``: a row for each vector, then those of the filters, bias and out.

    Its arrays are views, so what it learns is written to ``weights``.
    """
    columns, kinds = FILTERS * sum(WIDTHS), FILTERS * len(WIDTHS)
    vectors = int(row.max()) + 1
    rest = weights[vectors:].reshape(-1)
    filters, bias, out = np.split(rest[: DEPTH * columns + 2 * kinds + 1], [DEPTH * columns, DEPTH * columns + kinds])
    return Network(row, weights[:vectors], filters.reshape(DEPTH, columns), bias, out)


def first_weights(row: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Random numbers to start from, laid out for ``network``."""
    columns, kinds, vectors = FILTERS * sum(WIDTHS), FILTERS * len(WIDTHS), int(row.max()) + 1
    weights = np.zeros((vectors + -(-(DEPTH * columns + 2 * kinds + 1) // DEPTH), DEPTH), np.float32)
    net = network(row, weights)
    net.vectors[:] = rng.normal(0, 0.1, net.vectors.shape)
    net.vectors[0] = 0
    net.filters[:] = rng.normal(0, 0.3, net.filters.shape)
    net.out[:-1] = rng.normal(0, 0.3, kinds)
    return weights


def learn(net: Network, past: Network, texts: Iterable[tuple[np.ndarray, float]]) -> None:
    """One pass of AdaGrad over whole texts, given as the buckets of their words and their label; ``past`` holds the sums of squared slopes."""
    # Filter and place of every column of ``filters``.
    filter_of, place_of = np.array([(w * FILTERS + f, k) for w, width in enumerate(WIDTHS) for k in range(width) for f in range(FILTERS)]).T

    def step(which: str, at, slope: np.ndarray) -> None:
        weights, squares = getattr(net, which), getattr(past, which)
        squares[at] += slope**2
        weights[at] -= 0.1 * slope / np.sqrt(squares[at])

    for buckets, toxic in texts:
        # A text without words is harmless; that pins down the score where no filter responds.
        step("out", slice(-1, None), np.full(1, 0.05 / (1 + np.exp(-net.out[-1])), np.float32))
        rows = net.row[buckets]
        if not len(rows):
            continue
        response = net.respond(rows)
        top = response.argmax(0)
        pooled = np.maximum(response[top, np.arange(len(top))], 0)
        error = 1 / (1 + np.exp(-np.clip(pooled @ net.out[:-1] + net.out[-1], -30, 30))) - toxic
        if abs(error) < 0.02:
            continue
        back = error * net.out[:-1] * (pooled > 0)
        at = top[filter_of] + place_of
        used = np.flatnonzero((back[filter_of] != 0) & (at < len(rows)))
        words, slope = rows[at[used]], back[filter_of[used]][:, None]
        to_filters = np.zeros_like(net.filters)
        to_filters[:, used] = (slope * net.vectors[words].sum(1)).T
        met, place = np.unique(words, return_inverse=True)
        to_vectors = np.zeros((len(met), DEPTH), np.float32)
        np.add.at(to_vectors, place.reshape(-1), np.repeat(slope * net.filters[:, used].T, words.shape[1], 0))
        to_vectors[met == 0] = 0
        step("out", slice(None), error * np.append(pooled, 1).astype(np.float32))
        step("bias", slice(None), back)
        step("filters", slice(None), to_filters)
        step("vectors", met, to_vectors)


def thresholds(levels: np.ndarray, toxic: np.ndarray, langs: list[str | None], n: np.ndarray, least: int = 10) -> dict[str | None, float]:
    """For each language the threshold with the best F1; the entry None serves languages with fewer than ``least`` toxic texts.

    Each entry of the arrays stands for ``n`` texts that reach the first ``levels`` of the ``CUTS``.
    """
    found: dict[str | None, float] = {}
    langs_ = np.array([x or "" for x in langs], object)
    for lang in [None, *sorted({x for x in langs if x})]:
        mine = n * (True if lang is None else langs_ == lang)
        total = (mine * toxic).sum()
        if lang is None or total >= least:
            f1 = np.array([2 * (mine * toxic * (levels > k)).sum() / max(1, total + (mine * (levels > k)).sum()) for k in range(len(CUTS))])
            # The middle of the best cuts leaves most room on both sides.
            found[lang] = float(np.median(CUTS[f1 == f1.max()])) if total else 0.5
    return found


def labelled_words(docs: DataFrame, labels: DataFrame, part: int) -> DataFrame:
    """``(_id, words, lang, toxic)`` of every labelled document, about ``part`` of them in each partition, in an order that doesn't follow their ids."""
    named = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").cast("float").alias("_toxic"))
    total = named.count()
    schema = pa.schema([("_id", pa.int64()), ("words", pa.binary()), ("lang", pa.string()), ("toxic", pa.float32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, int, int]] = {}
        for part in common.slices(batches):
            words = [(word_buckets(WORD.findall((t or "").lower()), known) @ PLACES).tobytes() for t in part.column(1).to_pylist()]
            yield common.rows_of(schema, (part.column(0), words, part.column(2), part.column(3)))

    texts = docs.join(F.broadcast(named) if total <= SMALL_TABLE else named, F.col("doc_id") == F.col("_id")).selectExpr("cast(_id as bigint) _id", "text", "lang", "_toxic")
    return common.checkpointed(texts.mapInArrow(run, "_id long, words binary, lang string, toxic float")
                               .repartition(max(1, -(-total // part)), "_id").sortWithinPartitions(F.xxhash64("_id"), "_id"))


def read_words(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, pa.Array]]:
    """Words, labels and languages of ``labelled_words``, one batch at a time, each in order of the ids.

    Words stay packed until ``unpacked`` reads a text, so a task holds no more than one batch.
    """
    for batch in batches:
        batch = batch.take(pa.array(np.argsort(batch.column(0).to_numpy(), kind="stable")))
        yield batch.column(1), batch.column(3).to_numpy(), batch.column(2)


def unpacked(words: pa.Scalar) -> np.ndarray:
    """Buckets of the words of one text."""
    return np.frombuffer(words.as_buffer(), np.int64)[:, None] // PLACES % BUCKETS


def fit(docs: DataFrame, labels: DataFrame, part: int = PART, seed: int = 11, epochs: int = 4) -> Network:
    """Learn from all ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) names; buckets in fewer than three of them get no vector.

    Every fifth text is held back to choose the threshold of each language. Rows with a
    null label or id are not used. The driver holds the network, never the texts.
    """
    texts = labelled_words(docs, labels, part)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, np.int64)  # no word has bucket 0, so that counts the texts
        for words, _, _ in read_words(batches):
            for text in words:
                seen[np.append(0, np.unique(unpacked(text)))] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(seen)), pa.array(seen[seen > 0])], ["bucket", "n"])

    counts = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(BUCKETS, np.int64)
    seen[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    total, seen[0] = int(seen[0]), 0
    row = np.zeros(BUCKETS, np.int32)
    kept = np.flatnonzero(seen >= min(3, max(1, total)))
    row[kept] = np.arange(1, len(kept) + 1)
    rng = np.random.default_rng(seed)
    weights = first_weights(row, rng)
    squares = np.full_like(weights, 1e-3)
    names = [f"{kind}{k}" for kind in "ws" for k in range(DEPTH)]

    for epoch in range(epochs):
        def teach(batches: Iterator[pa.RecordBatch], epoch=epoch, weights=weights, squares=squares) -> Iterator[pa.RecordBatch]:
            mine, past, draw = weights.copy(), squares.copy(), deepcopy(rng)
            for words, toxic, _ in read_words(batches):
                chosen = [i for i in range(len(words)) if i % 5 or total < 50]
                for _ in range(epoch + 1):  # a new order in each pass
                    order = draw.permutation(chosen)
                learn(network(row, mine), network(row, past), ((unpacked(words[i]), toxic[i]) for i in order.astype(int).tolist()))
            changed = np.flatnonzero((past != squares).any(1))
            yield pa.RecordBatch.from_arrays([pa.array(changed), *map(pa.array, np.hstack([mine, past])[changed].T.copy())], ["slot", *names])

        # Vectors are averaged over the tasks that met their words.
        learnt = texts.mapInArrow(teach, "slot long, " + ", ".join(f"{c} float" for c in names)).groupBy("slot").agg(*(F.avg(c).cast("float").alias(c) for c in names)).toArrow()
        found = np.array([learnt[c].to_numpy() for c in names], np.float32).T
        weights, squares = weights.copy(), squares.copy()
        weights[learnt["slot"].to_numpy()], squares[learnt["slot"].to_numpy()] = found[:, :DEPTH], found[:, DEPTH:]
    net = network(row, weights)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in read_words(batches):
            words, toxic, langs = (x[::5] for x in columns)
            yield pa.RecordBatch.from_arrays([langs, pa.array(toxic == 1), pa.array(np.searchsorted(CUTS, net.chances(map(unpacked, words)), "right"), pa.int64())], ["lang", "toxic", "level"])

    held = texts.mapInArrow(judge, "lang string, toxic boolean, level long").groupBy("lang", "toxic", "level").count().toArrow()
    net.thresholds = thresholds(held["level"].to_numpy(), np.array(held["toxic"].to_pylist(), bool), held["lang"].to_pylist(), held["count"].to_numpy())
    return net


def score(docs: DataFrame, net: Network) -> DataFrame:
    """``(doc_id, score, threshold)`` of every row; null text counts as empty, the threshold is that of its language."""
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("threshold", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, int, int]] = {}
        for part in common.slices(batches):
            cuts = [net.thresholds.get(x, net.thresholds.get(None, 0.5)) for x in part.column(2).to_pylist()]
            yield common.rows_of(schema, (part.column(0), net.score([t or "" for t in part.column(1).to_pylist()], known), cuts))

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text", "lang").mapInArrow(run, "doc_id long, score double, threshold double")
