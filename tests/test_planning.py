"""Range planning, head following, entity closure and cursors on small inputs."""

from __future__ import annotations

from datetime import datetime

import pandas as pd

from chaintables.plans import cursor as C
from chaintables.plans import runs as P

RUNS = ("run_id long, requested_at timestamp, pipeline string, chain_name string, network string, mode string, "
        "from_block string, to_block string, entities array<string>, delay_ms int")


def run(rid, mode="backfill", f="10", t="12", entities=("block",), chain="Corvane", network="mainnet"):
    return (rid, datetime(2026, 1, 1), " My Pipe! ", chain, network, mode, f, t, list(entities), 0)


def test_inclusive_range_and_rejected_runs(spark):
    runs = spark.createDataFrame([run(1), run(2, f="15", t="12"), run(3, mode="realtime", f="latest", t=None),
                                  run(4, mode=" BACKFILL ", f=" 20 ", t="20")], RUNS)
    got = sorted((r.run_id, r.block_number) for r in P.block_range(runs, chunk_blocks=2).collect())
    assert got == [(1, 10), (1, 11), (1, 12), (4, 20)]


def test_entity_closure_and_methods(spark):
    runs = spark.createDataFrame([run(1, f="26", t="26", entities=("Transaction ", "log", "log", "nft"))], RUNS)
    rows = P.request_plan(runs).collect()
    assert rows[0].entities == ["block", "log", "receipt", "transaction"]
    params = {r.method: r.params for r in rows}
    assert params == {"eth_getBlockByNumber": '["0x1a",true]', "eth_getBlockReceipts": '["0x1a"]'}


def test_names_normalise(spark):
    runs = spark.createDataFrame([run(1), run(2, mode="Realtime", f="Checkpoint", t=None)], RUNS)
    rows = {r.run_id: r for r in P.normalize_names(runs).collect()}
    assert rows[1].pipeline_name == "my_pipe" and rows[1].chain_name == "corvane"
    assert rows[2].mode == "checkpointed_latest"


POLLS = "poll_id long, chain_uid string, upstream string, observed_at timestamp, head_hex string"


def test_contiguous_cursor_holds_at_gap(spark):
    profiles = spark.createDataFrame(
        [("c1", "Corvane", "evm", "mainnet", 3.0, "block", ["block"], 15, True)],
        "chain_uid string, chain_name string, chain_type string, network string, interval_seconds double, "
        "primary_unit string, entities array<string>, finality_blocks int, reorg_supported boolean")
    runs = spark.createDataFrame([run(1, f="100", t="103")], RUNS)
    atomic = spark.createDataFrame([("c1", 100, True), ("c1", 101, False), ("c1", 102, True), ("c1", 99, True)],
                                   "chain_uid string, block_number long, complete boolean")
    r = C.contiguous_cursor(runs, profiles, atomic).first()
    assert (r.cursor, r.first_gap, r.completed) == (100, 101, 2)


class _State:
    def __init__(self):
        self.exists, self.get = False, None

    def update(self, value):
        self.exists, self.get = True, value
