"""Similarity sketches, conversation repair and prefix trie on built rows. All texts and chat turns are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from chaintables.llm import dialogues, prefixes, sketches

TURNS = "conv_id long, turn long, role string, text string, edit string, node long"


def edited(rng: random.Random, words: list[str], share: float) -> str:
    return " ".join(rng.choice("abcdefgh") * 3 if rng.random() < share else w for w in words)


def grouped(texts: list[str], percent: int) -> list[int]:
    """Smallest index that links reach, by comparing all pairs."""
    sets = [set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} - {()} for w in (t.lower().split() for t in texts)]
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return root


def test_sketches_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(5)
    for size in (1, 7, 90, 4_000):
        items = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        assert (sketches.sketch(items) == sketches.sketch(items.copy())).all()
        assert np.isin(sketches.sketch(items) >> np.uint64(32), np.arange(800)).all()
    same = []
    for _ in range(60):
        items = rng.integers(0, 2**64, 120, dtype=np.uint64)
        a, b = np.unique(items[:100]), np.unique(items[20:])
        same.append((sketches.sketch(a) == sketches.sketch(b)).mean())
    assert abs(np.mean(same) - 80 / 120) < 0.02


def test_groups_match_all_pairs(spark, monkeypatch):
    rng = random.Random(6)
    texts = []
    for _ in range(12):
        base = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(rng.choice([3, 12, 60, 200]))]
        texts += [edited(rng, base, share) for share in (0, 0, 0.02, 0.04, 0.06, 0.09, 0.12)]
    # A chain of copies, each a little further from the first, and unrelated texts with a common passage.
    chain = ["".join(rng.choices("klmnop", k=5)) for _ in range(100)]
    for _ in range(40):
        chain[rng.randrange(100)] = "".join(rng.choices("qrstuv", k=5))
        texts.append(" ".join(chain))
    passage = " ".join("".join(rng.choices("wxyz", k=5)) for _ in range(60))
    texts += [passage + " " + " ".join("".join(rng.choices("abc", k=6)) for _ in range(20)) for _ in range(30)]
    rng.shuffle(texts)
    monkeypatch.setattr(sketches, "PART", 500)  # large band values are dealt over several tasks
    found = sketches.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shingle=2)
    got = {r.doc_id: r.component_id for r in found.collect()}
    assert [got[i] for i in range(len(texts))] == grouped(texts, 80)


def test_similar_documents_with_odd_rows(spark, odd_docs, no_docs):
    found = sketches.near_duplicates(odd_docs, shingle=2).collect()
    assert len(found) == 10
    group = {r.doc_id: (r.n_shingles, r.component_id) for r in found}
    assert group[1][1] == group[2][1] == 1 and group[3] == (0, 3) and group[7] == (0, 7) and group[5] == (1, 5) and group[None][1] is None
    assert sketches.near_duplicates(no_docs).count() == 0


def test_repair_of_odd_conversations(spark):
    rows = [(1, None, "system", "Be brief.", "x", 1), (1, 0, "user", "Hello there.", None, None), (1, 0, "user", "Hello there.", None, None),
            (1, 2, "assistant", "Hi, how can I", None, None), (2, 0, None, None, None, None), (None, 0, "tool", "Result: 5.", None, None),
            (3, 5, "assistant", "One.", None, None), (3, 4, "assistant", "Two.", None, None)]
    found = {r.conv_id: r for r in dialogues.report(dialogues.repair(spark.createDataFrame(rows, TURNS))).collect()}
    assert set(found) == {1, 2, 3, None}
    assert (found[1].audit, found[1].cost, found[1].duplicate, found[1].truncated, found[1].gaps) == ("KKDK", 7, 1, 1, 1)
    assert (found[2].audit, found[2].cost, found[2].blank) == ("D", 4, 1)
    assert (found[3].audit, found[3].cost, found[3].illegal) == ("RK", 3, 1)
    assert (found[None].audit, found[None].cost) == ("D", 4)
    assert dialogues.report(dialogues.repair(spark.createDataFrame([], TURNS))).count() == 0


def test_long_conversation_keeps_its_state_across_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        turns = spark.range(5_001).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
        found = dialogues.report(dialogues.repair(turns)).first()
        assert found.audit == "K" * 5_001 + "I" and found.cost == 3 and found.gaps == 0
        nodes = prefixes.trie(turns)
        assert nodes.count() == 5_002 and nodes.agg(F.sum("n_leaves"), F.sum("saved_tokens")).first()[:] == (5_002, 0)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_trie_of_odd_conversations(spark):
    rows = [(4, 0, "user", "Hi", None, 9), (4, 1, "assistant", None, None, 9), (6, 0, "user", "Hi", None, None), (6, 1, "assistant", "", None, None),
            (9, None, "user", "Hi", None, None), (None, 0, "user", "Hi", None, None)]
    nodes = {(r.conv_id, r.depth): r for r in prefixes.trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(2,)], "conv_id long")).collect()}
    assert set(nodes) == {(2, 0), (4, 1), (4, 2)}
    assert nodes[2, 0][2:7] == (None, 4, 1, 1, 4) and nodes[4, 1][2:7] == (2, 3, 1, 1, 4) and nodes[4, 2][2:7] == (4, 2, 0, 1, 0)
    assert prefixes.trie(spark.createDataFrame([], TURNS)).count() == 0
