"""Quality classifier learnt from good examples and unlabelled text.

Bad web text comes in endless kinds, so nobody labels it well; good text is easy
to point at. The classifier therefore minimises the non-negative risk for
positive and unlabelled data (Kiryo et al., 2017): the loss on bad text is taken
as the loss on all unlabelled text less the share that the good text in it
causes, and that difference may not fall below zero. It needs the share of good
text among the unlabelled, which is estimated first from the scores of a
positive-against-unlabelled classifier: in the score range where good text is
most over-represented, unlabelled rows are (nearly) all good (best bin
estimation; Garg et al., 2021).

The scores are probabilities of a small neural network over the make-up of a
whole text: which characters follow which words, how often words, neighbours and
lines repeat, and lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintables.llm import common

#: Texts that training reads at most: good ones, and unlabelled ones.
TRAINING_ROWS = 15_000
#: Classes of bytes: every ASCII sign of its own; letters, digits, white space and other scripts together.
CLASSES = np.full(256, 37, np.int64)
CLASSES[:128] = [32 if chr(i).islower() else 33 if chr(i).isupper() else 34 if chr(i).isdigit() else 35 if chr(i).isspace() else 36 for i in range(128)]
CLASSES[[i for i in range(33, 127) if not chr(i).isalnum()]] = range(32)
SIZE = 38 + 8


def features(text: bytes) -> np.ndarray:
    """Numbers that describe the make-up of a UTF-8 text. An empty text gives zeros."""
    out = np.zeros(SIZE, np.float32)
    words = text.split()
    if not words:
        return out
    counts = np.bincount(CLASSES[np.frombuffer(text, np.uint8)], minlength=38)
    out[:38] = np.sqrt(counts / len(text))
    lines = [x for x in text.split(b"\n") if x]
    n = len(words)
    out[38:] = (
        np.log(n) / 10,
        np.log(len(text) / n) / 3,
        len(set(words)) / n,
        np.log(len(set(words))) / np.log(n + 1),
        sum(map(eq, words, words[1:])) / n,
        sum(map(eq, words, words[2:])) / n,
        1 - len(set(lines)) / len(lines),
        np.log(len(text) / len(lines)) / 10,
    )
    return out


@dataclass
class Network:
    """Two-layer network over standardised features; ``prior`` is the share of good text it was trained for."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    prior: float = 0.5

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b, c, d = self.weights
        hidden = np.maximum(x @ a + b, 0)
        return hidden, hidden @ c + d[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.forward((x - self.mean) / self.scale)[1], -30, 30)))


def train(good: np.ndarray, mixed: np.ndarray, prior: float | None, seed: int = 7, epochs: int = 30, hidden: int = 24) -> Network:
    """Network that minimises the non-negative risk for ``prior``; without one, good against unlabelled rows."""
    rng = np.random.default_rng(seed)
    both = np.vstack([good, mixed])
    net = Network(both.mean(0), both.std(0) + 1e-3, [rng.normal(0, 0.2, (good.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.2, hidden), np.zeros(1)], prior or 0.5)
    good, mixed = (good - net.mean) / net.scale, (mixed - net.mean) / net.scale
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights]
    step, batches = 0, max(1, -(-len(mixed) // 256))
    for epoch in range(max(epochs, 600 // batches)):
        p_order, u_order = rng.permutation(len(good)), rng.permutation(len(mixed))
        for k in range(batches):
            p, u = good[p_order[np.arange(k * 256, k * 256 + 256) % len(good)]], mixed[u_order[k::batches]]
            x = np.vstack([p, u])
            h, z = net.forward(x)
            chance = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            n = len(p)
            if prior is None:
                slope = np.r_[(chance[:n] - 1) / n, chance[n:] / len(u)] / 2
            else:
                # Loss of calling a row bad is -log(1 - chance), with slope ``chance``.
                bad = np.r_[-prior * chance[:n] / n, chance[n:] / len(u)]
                risk = np.logaddexp(0, z[n:]).mean() - prior * np.logaddexp(0, z[:n]).mean()
                slope = np.r_[prior * (chance[:n] - 1) / n, np.zeros(len(u))] + bad if risk >= 0 else -bad
            back = slope[:, None] * net.weights[2] * (h > 0)
            step += 1
            for w, (m, v), g in zip(net.weights, moments, (x.T @ back, back.sum(0), h.T @ slope, slope.sum(keepdims=True)), strict=True):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def estimate_prior(good: np.ndarray, mixed: np.ndarray, seed: int = 7) -> float:
    """Share of good rows among ``mixed``, from scores of rows that the scoring network has not seen."""
    net = train(good[::2], mixed[::2], None, seed, epochs=10)
    p, u = np.sort(net.score(good[1::2])), np.sort(net.score(mixed[1::2]))
    if not len(p) or not len(u):
        return 0.5
    cuts = np.unique(p)
    above_p, above_u = 1 - np.searchsorted(p, cuts) / len(p), 1 - np.searchsorted(u, cuts) / len(u)
    doubt = np.sqrt(np.log(40) / 2)
    bound = (above_u + doubt / np.sqrt(len(u)) + doubt / np.sqrt(len(p))) / above_p
    best = bound.argmin()
    return float(np.clip(above_u[best] / above_p[best], 0.02, 0.98))


def fit(docs: DataFrame, good_ids: DataFrame, prior: float | None = None, rows: int = TRAINING_ROWS, seed: int = 7) -> Network:
    """Learn from the ``docs`` named in ``good_ids`` (column ``doc_id``) and from ``docs`` as unlabelled text.

    Both sets are samples by hash of about ``rows`` texts; their features come to
    the driver, some 200 bytes each. Whole texts are read. ``prior`` is estimated
    unless given. Where good or other texts are missing, every text scores 0.5.
    """
    named = common.hash_sample(good_ids.where("doc_id is not null").select(F.col("doc_id").alias("_good_id")).distinct(), "_good_id", rows, seed)
    share = min(1.0, rows / max(1, docs.count()))
    drawn = (docs.select("doc_id", "text").join(F.broadcast(named), F.col("doc_id") == F.col("_good_id"), "left")
             .select("text", F.col("_good_id").isNotNull().alias("good"), (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) < int(share * (1 << 40))).alias("drawn"))
             .where("good or drawn"))
    schema = pa.schema([("x", pa.binary()), ("good", pa.bool_()), ("drawn", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield common.rows_of(schema, ([features(t).tobytes() for t in common.utf8(batch.column(0))], batch.column(1), batch.column(2)))

    table = drawn.mapInArrow(run, "x binary, good boolean, drawn boolean").toArrow()
    x = np.frombuffer(b"".join(table["x"].to_pylist()), np.float32).reshape(-1, SIZE).astype(np.float64)
    # The order in which tasks end must not matter.
    order = np.lexsort(x.T)
    x, is_good, is_drawn = x[order], np.array(table["good"], bool)[order], np.array(table["drawn"], bool)[order]
    if not is_good.any() or not is_drawn.any():
        return Network(np.zeros(SIZE), np.ones(SIZE), [np.zeros((SIZE, 1)), np.zeros(1), np.zeros(1), np.zeros(1)])
    rng = np.random.default_rng(seed)
    good, mixed = rng.permutation(x[is_good]), rng.permutation(x[is_drawn])
    return train(good, mixed, estimate_prior(good, mixed, seed) if prior is None else prior, seed)


def score(docs: DataFrame, net: Network) -> DataFrame:
    """``(doc_id, score)`` of every row: how likely its whole text is good. Null counts as empty text."""
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield common.rows_of(schema, (batch.column(0), _scores(net, batch.column(1))))

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, net: Network, least: float = 0.3) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text scores ``least`` or more."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(net, batch.column(at)) >= least))

    return docs.mapInArrow(run, docs.schema)


def _scores(net: Network, texts: pa.Array) -> np.ndarray:
    return net.score(np.array([features(t) for t in common.utf8(texts)], np.float64).reshape(-1, SIZE))
