"""Quality rules as a cascade: the rule that rejects most for its cost goes first.

A text is dropped by the first rule that it fails, and later rules are not run on
it. Their order changes the time, never the verdict. It is chosen by measuring on a
sample how long each rule takes and how much it rejects.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chaintables.llm import common

#: Texts on which cost and rejections are measured.
SAMPLE_ROWS = 2_000
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\r\x0b\x0c"


class Text:
    """A UTF-8 text and what rules ask of it, worked out when first asked for."""

    def __init__(self, data: bytes) -> None:
        self.data = data

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that have a word."""
        return [x for x in self.data.split(b"\n") if x.strip(BLANKS)]

    @cached_property
    def word_chars(self) -> int:
        """Characters in words, counted as code points."""
        return len(self.data.decode("utf-8", "replace")) - sum(map(self.data.count, (BLANKS[i: i + 1] for i in range(6))))

    @cached_property
    def symbols(self) -> int:
        return sum(map(self.data.count, (SYMBOLS[i: i + 1] for i in range(8))))

    @cached_property
    def repeated_lines(self) -> int:
        """Lines that equal an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words covered by a run of eight words that the text has more than once."""
        n = len(self.words) - WINDOW + 1
        if n < 2:
            return 0
        codes = np.fromiter(map(hash, self.words), np.int64, len(self.words)).view(np.uint64)
        codes = (codes ^ (codes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
        runs = np.zeros(n, np.uint64)
        for k in range(WINDOW):
            runs = runs * np.uint64(0xD1342543DE82EF95) + codes[k: k + n]
        order = np.argsort(runs, kind="stable")
        same = runs[order[1:]] == runs[order[:-1]]
        if not same.any():
            return 0
        change = np.zeros(len(self.words) + 1, np.int64)
        starts = np.unique(np.append(order[1:][same], order[:-1][same]))
        change[starts] += 1
        np.subtract.at(change, starts + WINDOW, 1)
        return int((np.cumsum(change[:-1]) > 0).sum())


@dataclass(frozen=True)
class Rule:
    """``passes`` says whether a text is good enough in one respect."""

    name: str
    passes: Callable[[Text], bool]


def _capitals(text: Text) -> bool:
    kinds = np.bincount(np.frombuffer(text.data, np.uint8), minlength=256)
    upper, lower = kinds[65:91].sum(), kinds[97:123].sum()
    return upper <= 0.4 * (upper + lower)


def _varied(text: Text) -> bool:
    """Adjacent words seldom equal each other in prose."""
    return sum(a == b for a, b in zip(text.words, text.words[1:])) <= 0.2 * len(text.words)


WEB_TEXT_RULES = (
    Rule("word length", lambda t: 2 * len(t.words) <= t.word_chars <= 16 * len(t.words)),
    Rule("symbols", lambda t: 10 * t.symbols <= len(t.words)),
    Rule("repeated lines", lambda t: 2 * sum(map(len, set(t.lines))) >= sum(map(len, t.lines))),
    Rule("capitals", _capitals),
    Rule("repeated neighbours", _varied),
    Rule("exclamations", lambda t: 5 * t.data.count(b"!!") <= len(t.words)),
)


def passes(text: Text, rules: Sequence[Rule]) -> bool:
    """Whether the text passes all rules; those after the first failure are not run."""
    return all(rule.passes(text) for rule in rules)


def ordered(docs: DataFrame, rules: Sequence[Rule] = WEB_TEXT_RULES, rows: int = SAMPLE_ROWS, seed: int = 3) -> list[Rule]:
    """``rules`` by rejections per second on about ``rows`` texts, the highest first; ties keep their order."""
    schema = pa.schema([("rule", pa.int32()), ("seconds", pa.float64()), ("rejected", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = [0.0] * len(rules), [0] * len(rules)
        for batch in batches:
            for data in common.utf8(batch.column(0)):
                for k, rule in enumerate(rules):
                    text, began = Text(data), time.perf_counter()
                    rejected[k] += not rule.passes(text)
                    seconds[k] += time.perf_counter() - began
        yield common.rows_of(schema, (range(len(rules)), seconds, rejected))

    measured = common.hash_sample(docs, "doc_id", rows, seed).select("text").mapInArrow(run, "rule int, seconds double, rejected long")
    sums = {r["rule"]: r["rejected"] / (r["seconds"] + 1e-9) for r in measured.groupBy("rule").agg({"seconds": "sum", "rejected": "sum"}).toDF("rule", "seconds", "rejected").collect()}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: -sums.get(k, 0))]


def judge(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """One row per row of ``docs`` with its counts and whether it is kept.

    ``n_words``; ``word_chars``; ``n_symbols``; ``n_dup_lines``; ``n_repeat_words``;
    ``base_failed`` for fewer than 20 words or over 30 percent of them in repeated
    runs; ``kept`` if that is false and all ``rules`` pass. Rules are ordered by
    measurement unless given. Null text counts as empty and fails.
    """
    chosen = ordered(docs) if rules is None else rules
    schema = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), ("base_failed", pa.bool_()), ("kept", pa.bool_())])

    def row(data: bytes) -> tuple:
        text = Text(data)
        n = len(text.words)
        failed = n < 20 or 100 * text.repeated_words > 30 * n
        return n, text.word_chars, text.symbols, text.repeated_lines, text.repeated_words, failed, not failed and bool(passes(text, chosen))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row(data) for data in common.utf8(batch.column(1))]
            yield common.rows_of(schema, (batch.column(0), *zip(*rows)) if rows else [[]] * 8)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean")
