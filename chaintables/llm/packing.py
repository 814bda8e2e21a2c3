"""Pack documents into as few training sequences of fixed length as can be.

Each document is tokenised and ended by an end token. Only one that is longer than a
sequence is cut: full pieces from its end, so that just the first piece is shorter.
Shorter pieces share sequences.

Which lengths go together depends on nothing but how many pieces there are of
each length: a table of at most ``capacity`` numbers, whatever the size of the corpus.
``bin_completion`` solves that table on the driver. Executors then number the pieces
of each length, and the number says which sequence and place a piece gets.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintables.llm import common

#: How lengths fill a sequence, and how many sequences are filled so.
Pattern = tuple[tuple[int, ...], int]

#: How a byte-level tokenizer cuts a text into the words that it encodes one by one.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: The fast encoder goes through white space by recursion, which a run of a million blanks overflows.
LONG_BLANK = re.compile(r"\s{10000}")


class Encoder:
    """Token ids of texts as little-endian 32-bit numbers, by the JSON file of a byte-level BPE tokenizer.

    The file's vocabulary is read into an encoder that needs a fifth of the time of
    the library that the file is made for, and gives the same ids. A special token's
    name in a text becomes that token, as it does there. Texts with very long white space go to that library.
    """

    def __init__(self, path: str) -> None:
        import tiktoken

        self.path = path
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        self.special = {t["content"]: t["id"] for t in found["added_tokens"]}
        # Bytes that print stand for themselves in the file, the others for signs from 256 on.
        printed = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        byte = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printed}))}
        ranks = {bytes(byte[c] for c in word): i for word, i in found["model"]["vocab"].items() if word not in self.special}
        self.core = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=self.special)

    @cached_property
    def plain(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def encode(self, text: str) -> bytes:
        if LONG_BLANK.search(text):
            return np.array(self.plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        special = any(name in text for name in self.special)
        ids = self.core.encode(text, allowed_special="all") if special else self.core.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()


def pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` of every piece of every row.

    ``tokenizer`` is a file that every executor can open. Null text counts as
    empty and gives one piece with the end token.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            out = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text or "") + end
                cuts = [0, *range(len(ids) // 4 % capacity or capacity, len(ids) // 4 + 1, capacity)]
                out += [(doc, k, a, b - a, zlib.crc32(ids[4 * a: 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield common.rows_of(schema, zip(*out) if out else [[]] * 5)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Longest first, each into the fullest sequence that still has room."""
    open_: dict[int, list[Pattern]] = {}  # by room left
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            room = min((r for r in open_ if r >= size), default=None)
            (filling, times) = open_[room].pop() if room is not None else ((), left)
            if room is not None and not open_[room]:
                del open_[room]
            used = min(left, times)
            if used < times:
                open_.setdefault(room, []).append((filling, times - used))
            open_.setdefault((capacity if room is None else room) - size, []).append(((*filling, size), used))
            left -= used
    return [p for group in open_.values() for p in group]


def fillings(counts: dict[int, int], sizes: list[int], largest: int, capacity: int, steps: int, most: int) -> list[tuple[int, ...]]:
    """Undominated fillings around one piece of the ``largest`` size, least waste first.

    A filling is dominated if another piece still fits, or if one of its pieces
    could give way to a longer one: what the longer leaves over is easier to place.
    ``sizes`` are those with pieces left, longest first. The search ends after
    ``steps`` steps or once ``most`` fillings without waste are found.
    """
    found: dict[tuple[int, ...], int] = {}
    chosen = [largest]
    perfect = 0

    def search(at: int, room: int) -> None:
        nonlocal steps, perfect
        for i in range(int(np.searchsorted(descending, -room)) if room < sizes[at] else at, len(sizes)) if at < len(sizes) else ():
            steps -= 1
            if steps < 0 or perfect >= most:
                return
            size = sizes[i]
            if counts[size] > chosen.count(size):
                chosen.append(size)
                search(i, room - size)
                chosen.pop()
        if any(s <= room and counts[s] > chosen.count(s) for s in reversed(sizes)):
            return
        swap = room and any(x < s <= x + room and counts[s] > chosen.count(s) for x in set(chosen[1:]) for s in sizes)
        if not swap:
            found[tuple(chosen)] = room
            perfect += room == 0

    descending = -np.array(sizes)
    search(0, capacity - largest)
    return sorted(found, key=found.get)


#: Branches of the first search and of the next; steps and fillings without waste that each looks at for one piece.
SEARCHES = ((3_000, 400, 1), (100, 2_000, 20))


def bin_completion(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that place ``counts[size]`` pieces of every size in as few sequences as it can.

    Branch and bound over bin completions: take the longest piece left, try the
    undominated fillings around it, each as often as the pieces allow and then less
    often. A branch ends when the sequences so far and the least number for the
    rest reach the best solution known; the first of these is best fit. The answer
    is optimal if it meets the lower bound or if the search ends by itself. It
    otherwise ends after a fixed number of branches. A narrow search comes first; where it
    misses the bound, a wider one follows.
    """
    counts = {s: n for s, n in counts.items() if n}
    best, fewest = best_fit(counts, capacity), lower_bound(counts, capacity)
    for nodes, steps, most in SEARCHES:
        if sum(n for _, n in best) > fewest:
            best = branch_and_bound(counts, capacity, best, fewest, nodes, steps, most)
    return best


def branch_and_bound(counts: dict[int, int], capacity: int, best: list[Pattern], fewest: int, nodes: int, steps: int, most: int) -> list[Pattern]:
    """The best solution found, or ``best`` itself; ends once it needs ``fewest`` sequences."""
    total = sum(s * n for s, n in counts.items())
    bins = sum(n for _, n in best)
    left, taken = dict(counts), []  # taken: filling, times
    used, rest = 0, total
    stack: list[list] = []  # of each branch: its fillings, the next one, times that it may still be taken

    def open_branch() -> None:
        sizes = sorted((s for s, n in left.items() if n), reverse=True)
        stack.append([fillings(left, sizes, sizes[0], capacity, steps, most), 0, None])

    open_branch()
    while stack and bins > fewest and nodes > 0:
        branch = stack[-1]
        if len(taken) >= len(stack):  # back from below: take the filling once less, then try the next
            filling, times = taken.pop()
            for s in filling:
                left[s] += times
            used, rest = used - times, rest + times * sum(filling)
            branch[2] = times - 1
            if not branch[2]:
                branch[1], branch[2] = branch[1] + 1, None
        if branch[1] >= len(branch[0]):
            stack.pop()
            continue
        nodes -= 1
        filling = branch[0][branch[1]]
        times = branch[2] or min(left[s] // n for s, n in Counter(filling).items())
        taken.append((filling, times))
        for s in filling:
            left[s] -= times
        used, rest = used + times, rest - times * sum(filling)
        if not rest:
            if used < bins:
                best, bins = list(taken), used
        elif used + -(-rest // capacity) < bins:
            open_branch()
    return best


def lower_bound(counts: dict[int, int], capacity: int) -> int:
    """Sequences needed at least: by volume, and by pieces too long to share one (Martello and Toth)."""
    bound = -(-sum(s * n for s, n in counts.items()) // capacity)
    for small in {0, *(s for s in counts if s <= capacity // 2)}:
        alone = sum(n for s, n in counts.items() if s > capacity - small)
        half = sum(n for s, n in counts.items() if capacity // 2 < s <= capacity - small)
        room = half * capacity - sum(s * n for s, n in counts.items() if capacity // 2 < s <= capacity - small)
        volume = sum(s * n for s, n in counts.items() if small <= s <= capacity // 2)
        bound = max(bound, alone + half + max(0, -(-(volume - room) // capacity)))
    return bound


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """``pieces`` of ``docs`` with the ``sequence_id`` and ``offset`` that each gets.

    Every row is placed, repeated rows each by themselves. An empty table gives no rows.
    """
    cut = common.checkpointed(pieces(docs, tokenizer, capacity, end_id))
    counts = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    patterns = bin_completion(counts, capacity)
    # For each length: from which number on a pattern takes its pieces, its first sequence, pieces in a sequence, first offset.
    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    met: Counter[int] = Counter()
    first = 0
    for filling, times in patterns:
        offset = 0
        for size, n in Counter(filling).items():
            slots.setdefault(size, []).append((met[size], first, n, offset))
            met[size] += times * n
            offset += size * n
        first += times
    tables = {size: np.array(rows, np.int64).T for size, rows in slots.items()}
    # Number the pieces of a length: by hash part, then within the part.
    parts = max(1, int(sum(counts.values()) ** 0.5))
    cut = cut.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sums = cut.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = sums.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    row = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32"))
    numbered = cut.withColumn("number", row - 1).join(before, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("number") + F.col("before")).alias("number"))
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), *((c, pa.int64()) for c in ("start", "length", "ids_crc32", "sequence_id", "offset"))])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            sequence, offset = np.empty_like(length), np.empty_like(length)
            for size in np.unique(length):
                at = np.flatnonzero(length == size)
                since, start, n, begin = tables[int(size)]
                k = np.searchsorted(since, number[at], "right") - 1
                nth = number[at] - since[k]
                sequence[at], offset[at] = start[k] + nth // n[k], begin[k] + nth % n[k] * size
            yield common.rows_of(schema, (*batch.columns[:5], sequence, offset))

    return numbered.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
