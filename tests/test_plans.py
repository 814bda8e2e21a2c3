"""Plan shape: expensive expressions are evaluated once, not re-run by pushed filters."""

from __future__ import annotations

import contextlib
import io

from helpers import assert_same_bag
from pyspark.sql import functions as F

from chaintables import catalog
from chaintables.operators import bundle as B
from chaintables.operators import delivery as DL
from chaintables.operators import entities as E
from chaintables.operators import feed as W
from chaintables.operators import validation as V
from chaintables.operators.traces import EXPANSION_STAGES
from chaintables.plans import runs as P
from chaintables.sources import read_table
from chaintables.streaming.ingest import touched_span


def _physical(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("extended")
    return buf.getvalue().split("== Physical Plan ==", 1)[1]


def test_each_payload_is_parsed_once(spark, sf001):
    for name in ("parse_blocks", "parse_transactions", "parse_receipts", "parse_logs",
                 "parse_traces_nested", "parse_traces_flat"):
        plan = _physical(getattr(catalog, name)(spark, sf001))
        assert plan.count("parseJson(") == 1, name
    # Validation parses the three payloads of a block once each.
    assert _physical(catalog.atomic_blocks(spark, sf001)).count("parseJson(") == 3


def test_feed_parses_headers_once(spark, sf0001):
    """Logs and traces take their block from the headers' own rows; the plan of the messages parses payloads of entities only."""
    done = V.complete_bundle(B.raw_bundle(read_table(spark, sf0001, "rpc_landing"))).checkpoint()
    profiles = read_table(spark, sf0001, "chain_profiles")
    messages = W.entity_feed(done, P.topic_route(profiles), profiles, now_ms=5)
    # Transactions, receipts, logs, and traces of either form.
    assert _physical(messages).count("parseJson(") == 5


def test_checks_do_not_copy_lists(spark, sf0001):
    """Lists are typed as what a check reads of them, not as variants with all that they hold."""
    bundle = spark.createDataFrame([], "payload string").selectExpr("try_parse_json(payload) v")
    for check in (E.header_ok, E.transactions_ok, E.receipts_ok):
        assert "ArrayType(VariantType" not in _physical(bundle.select(check("v"))), check.__name__


def test_call_tree_expansion_is_not_duplicated(spark, sf001):
    plan = _physical(catalog.parse_traces_nested(spark, sf001))
    # One aggregate per expansion stage, plus the two of the wide hex decoder.
    assert plan.count("aggregate(") <= len(EXPANSION_STAGES) + 2


def test_touched_span_reaches_the_scan(spark, sf001):
    """The per-chain height span of a micro-batch is pushed to the Parquet scan and
    keeps exactly the rows inside each chain's span."""
    landing = read_table(spark, sf001, "rpc_landing")
    keys = landing.select("chain_uid", "block_number").distinct().orderBy("chain_uid", "block_number")
    touched = keys.limit(3)
    spans = {r["chain_uid"]: (r["lo"], r["hi"]) for r in touched.groupBy("chain_uid").agg(
        F.min("block_number").alias("lo"), F.max("block_number").alias("hi")).collect()}
    read = read_table(spark, sf001, "rpc_landing").where(touched_span(touched))
    plan = _physical(read)
    assert "PushedFilters" in plan and "block_number" in plan.split("PushedFilters", 1)[1].split("\n")[0]
    got = read.select("chain_uid", "block_number").collect()
    want = [r for r in landing.select("chain_uid", "block_number").collect()
            if r["chain_uid"] in spans
            and spans[r["chain_uid"]][0] <= r["block_number"] <= spans[r["chain_uid"]][1]]
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_a_late_row_adds_only_its_own_heights(spark):
    keys = spark.createDataFrame([("a", 7)] + [("a", 1_000_000 + i) for i in range(20)] + [("b", 5)], "chain_uid string, block_number long")
    blocks = spark.range(0, 1_000_030).selectExpr("'a' chain_uid", "id block_number").union(spark.range(10).selectExpr("'b'", "id"))
    assert_same_bag(blocks.where(touched_span(keys)).collect(), keys.collect())


def test_routes_are_sent_to_the_entity_rows(spark, sf001):
    """Entity rows come out of generators, whose output the planner takes for tiny."""
    profiles = read_table(spark, sf001, "chain_profiles")
    chain = profiles.first()["chain_uid"]
    ids = spark.range(1).selectExpr(f"'{chain}' chain_uid", "'block' entity", "explode(sequence(1L, 5000L)) block_number", "'x' id")
    routed = DL.route_entities(ids, P.topic_route(profiles), profiles)
    top = next(line for line in _physical(routed).splitlines() if "Join" in line)
    assert "Broadcast" in top and "BuildRight" in top
    assert routed.count() == 5000


def test_delivered_messages_are_not_gathered(spark):
    expected = spark.sql("select * from values ('t', 'a', 1L), ('t', 'a', 1L), ('t', 'b', 2L), ('u', 'a', 3L) as e(topic, id, block_number)")
    log = spark.sql("select * from values ('t', 'a', true), ('t', 'b', false), ('u', 'b', true) as d(topic, msg_key, delivered)")
    missing = DL.delivery_completeness(expected, log)
    assert "Broadcast" not in _physical(missing)
    assert_same_bag(missing.collect(), [("t", "b", 2), ("u", "a", 3)])
