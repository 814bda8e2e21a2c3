"""Lag reports against a plain scan of the polls, on the small tables and the ones with odd rows."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from helpers import assert_same_bag

from chaintables import catalog
from chaintables.operators.bundle import raw_bundle
from chaintables.operators.validation import atomic_blocks
from chaintables.sources import read_table


def valid_polls(spark, base):
    """(chain, upstream, time, poll, head) of polls with a readable head, in order of time."""
    rows = []
    for r in read_table(spark, base, "head_polls").collect():
        if r.head_hex is not None and re.fullmatch(r"(0[xX])?[0-9a-fA-F]+", r.head_hex.strip()):
            rows.append((r.chain_uid, r.upstream, r.observed_at, r.poll_id, int(r.head_hex, 16)))
    return sorted(rows, key=lambda r: (r[2], r[3]))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_realtime_lag(spark, request, folder):
    base = request.getfixturevalue(folder)
    landing = read_table(spark, base, "rpc_landing")
    bundle = raw_bundle(landing)
    fetched = {(r.chain_uid, r.block_number): r.fetched_at for r in bundle.select("chain_uid", "block_number", "fetched_at").collect()}
    done = [(r.chain_uid, r.block_number) for r in atomic_blocks(bundle).where("complete").collect()]
    seen = landing.where("outcome = 'success'").select("chain_uid", "block_number", "fetched_at").collect()
    expected = []
    for chain, _, t, poll, head in valid_polls(spark, base):
        processed = max((b for c, b in done if c == chain and fetched[c, b] <= t), default=None)
        landed = max((r.block_number for r in seen if r.chain_uid == chain and r.fetched_at <= t), default=None)
        expected.append((poll, chain, head, processed, None if processed is None else head - processed,
                         None if landed is None else head - landed))
    assert_same_bag(catalog.realtime_lag(spark, base).collect(), expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_upstream_head_lag(spark, request, folder):
    base = request.getfixturevalue(folder)
    polls = valid_polls(spark, base)
    lags, back, last = defaultdict(list), defaultdict(int), {}
    for chain, upstream, t, _, head in polls:
        best = max(h for c, _, u, _, h in polls if c == chain and u <= t)
        lags[chain, upstream].append(best - head)
        back[chain, upstream] += head < last.get((chain, upstream), head)
        last[chain, upstream] = head
    expected = [(*k, len(v), max(v), sum(v) / len(v), back[k]) for k, v in lags.items()]
    assert_same_bag(catalog.upstream_head_lag(spark, base).collect(), expected)
