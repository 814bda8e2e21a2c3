"""Secrets in text: patterns for keys and assignments, and a guess-cost estimate for passwords in context.

Three patterns give the ``assign``, ``access`` and ``hex`` spans (``PATTERNS``).
Values that stand in a credential context without matching them, such as
``passphrase is ...`` or a quoted value with other signs, are judged by how many
guesses an attacker needs: dynamic programming finds the cheapest way to build the
value from common words, dates, repeats, keyboard walks and brute-force characters.
Values that cost at least ``STRONG_BITS`` give ``guess`` spans. Placeholders such as
``changeme2024`` stay below that.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame

from chaintables.llm import common

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
#: A run of the characters is taken whole, so asking for the least length finds what checking it afterwards would.
ACCESS = re.compile("AKIA[A-Z0-9]{12,}")
HEX = re.compile("[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "guess")
#: Contexts wider than the pattern's: more names, ``is`` as the link, any signs in a quoted value.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|api[_-]?key|credentials?)["']?\s{0,3}(?:[:=]{1,2}>?|\b(is)\b:?)\s{0,3}(?:"([^"\n]{8,})"|'([^'\n]{8,})'|([^\s"']{8,}))""", re.I | re.A)
HINTS = ("passw", "secret", "token", "apikey", "api_key", "api-key", "passphrase", "passcode", "pwd", "credential")
STRONG_BITS = 40.0

#: Words that people put into passwords, the most common first.
COMMON_WORDS = """password admin welcome letmein login master secret dragon monkey shadow sunshine princess football
baseball superman batman trustno hello freedom whatever flower summer winter spring autumn monday friday january
february march april june july august september october november december love angel jesus ninja mustang access
hunter killer soccer hockey george charlie andrew michelle jessica pepper daniel thomas jordan michael computer
internet server database default example sample test testing user guest root change changeme please enter your here
insert value placeholder none null true false string token key pass word company office home house family money
happy lucky magic orange purple yellow silver golden diamond blue green black white red cat dog tiger lion eagle""".split()
KEYBOARD = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED = str.maketrans('~!@#$%^&*()_+{}|:"<>?', "`1234567890-=[]\\;',./")
LEET = str.maketrans("430157$@!", "aeoistsai")
DATE = re.compile(r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:(?:19|20)\d\d|\d\d)|(?:19|20)\d\d")
KEYS = {c: (row, at) for row, keys in enumerate(KEYBOARD) for at, c in enumerate(keys)}


def _near(a: str, b: str) -> bool:
    """Whether two keys touch; rows are shifted by about half a key."""
    if a not in KEYS or b not in KEYS or a == b:
        return False
    (r, x), (s, y) = sorted((KEYS[a], KEYS[b]))
    return s == r and abs(x - y) == 1 or s == r + 1 and y - x in (-1, 0)


def guess_bits(value: str, words: dict[str, int] | None = None) -> float:
    """Binary logarithm of the guesses for ``value``, by its cheapest segmentation.

    Costs: a word its rank, and a bit or two for capitals and swapped digits; a
    date 15 bits, a year 7; a further copy of the last one to eight characters 2
    bits; a keyboard walk of three keys or more 6 bits and 2 for each step; any
    other character the logarithm of its kind's count; each segment a bit besides.
    ``words`` maps words to ranks from 1. Time grows in proportion to the length.
    """
    words = COMMON if words is None else words
    low = value.lower()
    plain, keys, n = low.translate(LEET), low.translate(SHIFTED), len(value)
    if len(plain) != n:  # a letter whose lower case is longer
        low = plain = keys = value
    longest = max(map(len, words), default=0)
    best, walk = [0.0] + [float("inf")] * n, [float("inf")] * (n + 1)
    lone = [3.33 if c.isdigit() else 4.71 if c.islower() or c.isupper() else 5.05 if c.isascii() else 8.0 for c in value]
    brute = [float("inf")] * (n + 1)
    for i in range(n):
        # Segments that end here are complete: ``best[i]`` is final.
        brute[i + 1] = min(best[i] + 1, brute[i]) + lone[i]
        if i >= 2 and _near(keys[i - 2], keys[i - 1]) and _near(keys[i - 1], keys[i]):
            walk[i + 1] = min(walk[i], best[i - 2] + 1 + 6 + 2) + 2
        best[i + 1] = min(best[i + 1], brute[i + 1], walk[i + 1])
        for size in range(3, min(longest, n - i) + 1):
            rank = words.get(low[i: i + size]) or words.get(plain[i: i + size])
            if rank:
                text = value[i: i + size]
                extra = (text != low[i: i + size]) * (1 if text.istitle() or text.isupper() else 3) + (low[i: i + size] not in words) * 2
                best[i + size] = min(best[i + size], best[i] + 1 + log2(rank + 1) + extra)
        if value[i].isdigit() and (m := DATE.match(value, i)):
            best[m.end()] = min(best[m.end()], best[i] + 1 + (7 if m.end() - i == 4 else 15))
        for size in range(1, min(8, i, n - i) + 1):
            if value.startswith(value[i - size: i], i):
                best[i + size] = min(best[i + size], best[i] + 2)
    return best[n]


COMMON = {w: rank for rank, w in enumerate(dict.fromkeys(COMMON_WORDS), 1)}


def _wordlike(value: str) -> bool:
    """Letters that read like a word or name. Without quotes after ``password is``, that is prose and no secret."""
    bare = value.strip(".,;:!?()")
    return all(part.isalpha() and part[1:] == part[1:].lower() for part in re.split("[ '-]", bare) if part)


def find(text: str, strong_bits: float = STRONG_BITS) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret, by start and then kind as listed in ``KINDS``.

    Offsets count code points, the end is exclusive. A ``guess`` span covers the
    whole value and may overlap a pattern's span, as where a password starts with plain
    characters and goes on with other signs. None comes out for a value that a pattern covers.
    """
    spans = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(hint in lower for hint in HINTS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
        taken = [(a, b) for a, _, b in spans]
        for m in CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            # Behind a value without quotes, closing punctuation belongs to the text around it.
            least = end if text[start - 1] in "\"'" else start + len(text[start:end].rstrip(",;:.)]}>"))
            if not any(a <= start and least <= b for a, b in taken) and not (m[1] and m.lastindex == 4 and _wordlike(text[start:end])) and guess_bits(text[start:end]) >= strong_bits:
                spans.append((start, 3, end))
    return [(a, b, KINDS[k]) for a, k, b in sorted(spans)]


def scan(docs: DataFrame, strong_bits: float = STRONG_BITS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``secrets``, an array of ``start``, ``end``, ``kind``.

    Whole texts are searched; null counts as empty. Repeated rows each get a row.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
    schema = pa.schema([("doc_id", pa.int64()), ("secrets", pa.list_(span))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("start", "end", "kind"), s)) for s in find(t or "", strong_bits)] for t in batch.column(1).to_pylist()]
            yield common.rows_of(schema, (batch.column(0), found))

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, "doc_id long, secrets array<struct<start: long, end: long, kind: string>>")


def redact(docs: DataFrame, mask: str = "[SECRET]", strong_bits: float = STRONG_BITS) -> DataFrame:
    """``docs`` with every secret replaced by ``mask``; ``n_chars``, where present, follows the text.

    Overlapping spans are replaced together. Texts without secrets, nulls
    included, and all other columns stay as they are.
    """
    at, count = docs.columns.index("text"), docs.columns.index("n_chars") if "n_chars" in docs.columns else None

    def clean(text: str | None) -> str | None:
        spans = find(text, strong_bits) if text else []
        if not spans:
            return text
        out, done = [], 0
        for start, end, _ in spans:
            if start >= done:
                out += [text[done:start], mask]
            done = max(done, end)
        return "".join(out) + text[done:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch.column(at).to_pylist()
            new = [clean(t) for t in old]
            batch = batch.set_column(at, batch.schema.field(at), pa.array(new, batch.schema.field(at).type))
            if count is not None:
                sizes = [n if a == b else len(b) for n, a, b in zip(batch.column(count).to_pylist(), old, new)]
                batch = batch.set_column(count, batch.schema.field(count), pa.array(sizes, batch.schema.field(count).type))
            yield batch

    return docs.mapInArrow(run, docs.schema)


def digest(spans: list[tuple[int, int, str]]) -> str:
    """Lower-case SHA-256 of spans written ``kind:start:end`` with commas between."""
    return hashlib.sha256(written(spans).encode()).hexdigest()


def written(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
