"""Enrichment rules on built rows, and streams that must end equal to their batch form."""

from __future__ import annotations

from helpers import assert_same_bag

from chaintables import catalog
from chaintables.operators import enrich as J
from chaintables.operators import entities as E
from chaintables.operators.bundle import raw_bundle
from chaintables.operators.sinks import new_output_dir
from chaintables.sources import read_table
from chaintables.streaming import ingest as SI

BUNDLE = ("chain_uid string, block_number long, block_payload string, receipts_payload string, "
          "traces_payload string, traces_method string, fetched_at timestamp")


def test_later_receipt_with_same_hash_wins(spark):
    # Made-up block and receipts: two receipts share a hash; the later one wins.
    block = ('{"number":"0x1","hash":"0xb","parentHash":"0xa","timestamp":"0x10",'
             '"transactions":[{"hash":"0xt1","from":"0xf","value":"0x1"},{"hash":null,"from":"0xf"}]}')
    receipts = ('[{"blockNumber":"0x1","blockHash":"0xb","transactionHash":"0xt1","transactionIndex":"0x0",'
                '"status":"0x0"},{"blockNumber":"0x1","blockHash":"0xb","transactionHash":"0xt1",'
                '"transactionIndex":"0x0","status":"0x1","gasUsed":"0x5"}]')
    b = spark.createDataFrame([("c", 1, block, receipts, None, None, None)], BUNDLE)
    rows = J.enrich_transactions(E.parse_transactions(b), E.parse_receipts(b, with_position=True)).collect()
    by_index = {r.transaction_index: r for r in rows}
    assert by_index[0].receipt_status == 1 and by_index[0].receipt_gas_used == 5
    assert by_index[1].receipt_status is None


def test_log_block_context_overwrites(spark, sf001):
    b = raw_bundle(read_table(spark, sf001, "rpc_landing"))
    headers = {(r.chain_uid, r.number): (r.hash, r.timestamp) for r in E.parse_blocks(b).collect()}
    own = {(r.chain_uid, r.block_number, r.transaction_hash, r.log_index): r.block_hash
           for r in E.parse_logs(b).collect()}
    rows = J.enrich_logs(E.parse_logs(b), E.parse_blocks(b)).collect()
    assert len(rows) == len(own)
    for r in rows:
        key = (r.chain_uid, r.block_number)
        if key in headers:
            assert (r.block_hash, r.block_timestamp) == headers[key]
        else:
            assert r.block_timestamp is None
            assert r.block_hash == own[(r.chain_uid, r.block_number, r.transaction_hash, r.log_index)]


def test_stream_ingest_equals_batch(spark, odd):
    got = SI.stream_ingest(spark, odd, new_output_dir(spark, "t_stream")).select(*catalog.ENRICHED_TX_COLUMNS)
    assert_same_bag(got.collect(), catalog.enrich_transactions(spark, odd).collect(), "stream_ingest")
