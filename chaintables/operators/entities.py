"""Typed block, transaction, receipt and log rows from the current payloads.

Every parser here is narrow: it reads one bundle row (all responses of one
block), parses the payload text to VARIANT once, and explodes arrays with
``posexplode``, so no exchange is added after the bundle. Validation follows
the wire rules: required keys must be present (a JSON null value still counts
as present), and one bad element voids the block's rows for that entity,
because the block must be re-fetched as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintables.functions.hexnum import decode_hex_columns
from chaintables.functions.jsonv import (
    UNREAD, field, is_json_null, json_list, select_parsed, sql_has_key, sql_list, sql_string_only, sql_text,
)

BLOCK_REQUIRED = ("number", "hash", "parentHash")
RECEIPT_REQUIRED = ("blockNumber", "blockHash", "transactionHash", "transactionIndex")
LOG_REQUIRED = ("logIndex", "transactionHash", "transactionIndex", "blockHash", "blockNumber",
                "address", "data", "topics")
# Header quantities that default to 0x0 when the key is absent (JSON null stays null).
HEADER_DEFAULTED = ("difficulty", "totalDifficulty", "size", "gasLimit", "gasUsed", "timestamp")


def _all_keys(v: str, keys) -> str:
    """SQL: the object ``v`` holds every key of ``keys``."""
    return "(" + " AND ".join(sql_has_key(v, k) for k in keys) + ")"


# Column lists below are SQL text over the variant column or generator output
# named ``v``, handed to ``selectExpr`` in one call per projection.

def _hex(v: str, key: str) -> str:
    """SQL: raw hex text of ``key`` (null for absent or non-string JSON); decoded later."""
    return sql_string_only(v, key)


def _hex_defaulted(v: str, key: str) -> str:
    """SQL: raw hex text of ``key``, or '0x0' when the key is absent (JSON null stays null)."""
    return f"CASE WHEN NOT {sql_has_key(v, key)} THEN '0x0' ELSE {sql_string_only(v, key)} END"


# Validity checks take the name of a parsed variant column and return one
# expression each. Lists are typed as what a check reads of them: as variants, every
# element would be copied, with all that it holds, to see whether it has a key.

def _keys_of(keys) -> str:
    """SQL type of an object of which only ``keys`` are read; JSON null stays apart from an absent key."""
    return f"struct<{','.join(f'{k}:variant' for k in keys)}>"


def _has_keys(e: str, keys) -> str:
    """SQL: the element ``e`` of a list of ``_keys_of(keys)`` is an object with all of them."""
    return "(" + " AND ".join(f"{e}.{k} IS NOT NULL" for k in keys) + ")"


def _absent_or_list(v: str, key: str) -> str:
    """SQL: ``v`` has no ``key``, or a list there."""
    return f"({sql_list(v, key, UNREAD)} IS NOT NULL OR NOT {sql_has_key(v, key)})"


def header_ok(bv: str) -> Column:
    """Block payload is an object holding number, hash and parentHash, whose transactions are absent or a list."""
    return F.expr(f"({_all_keys(bv, BLOCK_REQUIRED)} AND {_absent_or_list(bv, 'transactions')})")


def transactions_ok(bv: str) -> Column:
    """transactions is absent or an array of objects (JSON null or hashes fail)."""
    objects = f"forall({sql_list(bv, 'transactions', UNREAD)}, en_t -> en_t IS NOT NULL)"
    return F.expr(f"({_absent_or_list(bv, 'transactions')} AND coalesce({objects}, true))")


HEADER_BIGINT = ("number", "nonce", "size", "gas_limit", "gas_used", "timestamp", "blob_gas_used",
                 "excess_blob_gas")
#: Commitments of a header, copied as text.
BLOCK_ROOTS = {"sha3_uncles": "sha3Uncles", "logs_bloom": "logsBloom", "transactions_root": "transactionsRoot",
               "state_root": "stateRoot", "receipts_root": "receiptsRoot", "withdrawals_root": "withdrawalsRoot"}
HEADER_DECIMAL = ("difficulty", "total_difficulty", "base_fee_per_gas")


def header_columns(bv: str, payload: str) -> list[str]:
    """SQL header columns of the parsed block payload ``bv`` (its text is ``payload``);
    quantities still as hex text (finish with
    ``decode_hex_columns(df, HEADER_BIGINT, HEADER_DECIMAL)``)."""
    # ``header_ok`` leaves only headers whose transactions are absent or a list.
    count = f"CAST(size(coalesce({sql_list(bv, 'transactions', UNREAD)}, array())) AS BIGINT)"
    return [
        f"{_hex(bv, 'number')} AS number",
        f"{sql_text(bv, 'hash')} AS hash",
        f"{sql_text(bv, 'parentHash')} AS parent_hash",
        f"{sql_text(bv, 'miner')} AS miner",
        f"{_hex(bv, 'nonce')} AS nonce",
        f"{_hex_defaulted(bv, 'difficulty')} AS difficulty",
        f"{_hex_defaulted(bv, 'totalDifficulty')} AS total_difficulty",
        f"{_hex(bv, 'baseFeePerGas')} AS base_fee_per_gas",
        f"{_hex_defaulted(bv, 'size')} AS size",
        f"{_hex_defaulted(bv, 'gasLimit')} AS gas_limit",
        f"{_hex_defaulted(bv, 'gasUsed')} AS gas_used",
        f"{_hex_defaulted(bv, 'timestamp')} AS timestamp",
        f"{_hex(bv, 'blobGasUsed')} AS blob_gas_used",
        f"{_hex(bv, 'excessBlobGas')} AS excess_blob_gas",
        f"{count} AS transaction_count",
        f"coalesce(get_json_object({payload}, '$.withdrawals'), '[]') AS withdrawals",
        f"{sql_text(bv, 'extraData')} AS extra_data",
        *(f"{sql_text(bv, key)} AS {name}" for name, key in BLOCK_ROOTS.items()),
    ]


BLOCK_COLUMNS = ["chain_uid", "number", "hash", "parent_hash", "miner", "nonce", "difficulty",
                 "total_difficulty", "base_fee_per_gas", "size", "gas_limit", "gas_used",
                 "timestamp", "blob_gas_used", "excess_blob_gas", "transaction_count",
                 "withdrawals", "extra_data"]


def parse_blocks(bundle: DataFrame) -> DataFrame:
    """One typed header row per block whose payload holds number, hash and parentHash and no other transactions than a list."""
    raw = (select_parsed(bundle, ["chain_uid", "block_payload"], _bv="block_payload")
           .where(header_ok("_bv"))
           .selectExpr("chain_uid", *header_columns("_bv", "block_payload")))
    return decode_hex_columns(raw, HEADER_BIGINT, HEADER_DECIMAL)


TRANSACTION_COLUMNS = ["chain_uid", "block_number", "transaction_index", "hash", "block_hash",
                       "block_timestamp", "from_address", "to_address", "nonce", "value", "gas",
                       "gas_price", "max_fee_per_gas", "max_priority_fee_per_gas",
                       "max_fee_per_blob_gas", "transaction_type", "chain_id", "input",
                       "blob_versioned_hashes"]


TX_BIGINT = ("block_number", "block_timestamp", "nonce", "gas", "transaction_type", "chain_id", "v")
TX_DECIMAL = ("value", "gas_price", "max_fee_per_gas", "max_priority_fee_per_gas",
              "max_fee_per_blob_gas")


def parse_transactions(bundle: DataFrame) -> DataFrame:
    """One row per full transaction object; ``transaction_index`` is the array position."""
    blocks = (select_parsed(bundle, ["chain_uid"], _bv="block_payload")
              .where(header_ok("_bv") & transactions_ok("_bv"))
              .selectExpr("chain_uid",
                          f"{_hex('_bv', 'number')} AS block_number",
                          f"{sql_text('_bv', 'hash')} AS block_hash",
                          f"{_hex_defaulted('_bv', 'timestamp')} AS block_timestamp",
                          f"posexplode({sql_list('_bv', 'transactions')}) AS (_pos, _tx)"))
    t = "_tx"
    blob_hashes = sql_list(t, "blobVersionedHashes", "string")
    raw = blocks.selectExpr(
        "chain_uid", "block_number",
        "CAST(_pos AS BIGINT) AS transaction_index",
        f"{sql_text(t, 'hash')} AS hash",
        "block_hash", "block_timestamp",
        f"{sql_text(t, 'from')} AS from_address",
        f"{sql_text(t, 'to')} AS to_address",
        f"{_hex(t, 'nonce')} AS nonce",
        f"{_hex(t, 'value')} AS value",
        f"{_hex(t, 'gas')} AS gas",
        f"{_hex(t, 'gasPrice')} AS gas_price",
        f"{_hex(t, 'maxFeePerGas')} AS max_fee_per_gas",
        f"{_hex(t, 'maxPriorityFeePerGas')} AS max_priority_fee_per_gas",
        f"{_hex(t, 'maxFeePerBlobGas')} AS max_fee_per_blob_gas",
        f"{_hex(t, 'type')} AS transaction_type",
        f"{_hex(t, 'chainId')} AS chain_id",
        f"{sql_text(t, 'input')} AS input",
        f"coalesce({blob_hashes}, CAST(array() AS ARRAY<STRING>)) AS blob_versioned_hashes",
        f"{_hex(t, 'v')} AS v", f"{sql_text(t, 'r')} AS r", f"{sql_text(t, 's')} AS s",
    )
    return decode_hex_columns(raw, TX_BIGINT, TX_DECIMAL)


def receipts_ok(rv: str) -> Column:
    """Receipts payload is an array whose elements all hold the required keys."""
    receipts = sql_list(rv, "", _keys_of(RECEIPT_REQUIRED))
    return F.expr(f"coalesce(forall({receipts}, en_r -> {_has_keys('en_r', RECEIPT_REQUIRED)}), false)")


def logs_ok(rv: str) -> Column:
    """Every receipt's logs is absent or an array, and every log holds the required keys."""
    logs = sql_list("en_r.logs", "", _keys_of(LOG_REQUIRED))
    receipt_logs_ok = f"(en_r.logs IS NULL OR coalesce(forall({logs}, en_l -> {_has_keys('en_l', LOG_REQUIRED)}), false))"
    return F.expr(f"coalesce(forall({sql_list(rv, '', _keys_of(['logs']))}, en_r -> {receipt_logs_ok}), false)")


RECEIPT_COLUMNS = ["chain_uid", "block_number", "transaction_hash", "transaction_index",
                   "block_hash", "from_address", "to_address", "contract_address", "status",
                   "gas_used", "cumulative_gas_used", "effective_gas_price", "transaction_type",
                   "l1_fee", "l1_gas_used", "l1_gas_price", "l1_fee_scalar", "blob_gas_price",
                   "blob_gas_used"]


RECEIPT_BIGINT = ("block_number", "transaction_index", "status", "gas_used", "cumulative_gas_used",
                  "transaction_type", "l1_gas_used", "blob_gas_used")
RECEIPT_DECIMAL = ("effective_gas_price", "l1_fee", "l1_gas_price", "blob_gas_price")


def receipt_columns(r: str) -> list[str]:
    """SQL receipt columns of the receipt variant ``r``, quantities still as hex text
    (see ``decode_hex_columns``)."""
    return [
        f"{_hex(r, 'blockNumber')} AS block_number",
        f"{sql_text(r, 'transactionHash')} AS transaction_hash",
        f"{_hex(r, 'transactionIndex')} AS transaction_index",
        f"{sql_text(r, 'blockHash')} AS block_hash",
        f"{sql_text(r, 'from')} AS from_address",
        f"{sql_text(r, 'to')} AS to_address",
        f"{sql_text(r, 'contractAddress')} AS contract_address",
        f"{_hex(r, 'status')} AS status",
        f"{_hex(r, 'gasUsed')} AS gas_used",
        f"{_hex(r, 'cumulativeGasUsed')} AS cumulative_gas_used",
        f"{_hex(r, 'effectiveGasPrice')} AS effective_gas_price",
        f"{_hex(r, 'type')} AS transaction_type",
        f"{_hex(r, 'l1Fee')} AS l1_fee",
        f"{_hex(r, 'l1GasUsed')} AS l1_gas_used",
        f"{_hex(r, 'l1GasPrice')} AS l1_gas_price",
        f"{sql_text(r, 'l1FeeScalar')} AS l1_fee_scalar",
        f"{_hex(r, 'blobGasPrice')} AS blob_gas_price",
        f"{_hex(r, 'blobGasUsed')} AS blob_gas_used",
    ]


def parse_receipts(bundle: DataFrame, with_position: bool = False) -> DataFrame:
    """One typed receipt row per element of a valid receipts array.

    ``with_position`` adds ``receipt_pos`` (the array position), used to let
    the later of two receipts with one hash win in enrichment.
    """
    rv = F.col("_rv")
    exploded = (select_parsed(bundle, ["chain_uid"], _rv="receipts_payload")
                .where(receipts_ok("_rv"))
                .selectExpr("chain_uid", f"posexplode({sql_list('_rv', '')}) AS (_pos, _r)"))
    cols = ["chain_uid", *receipt_columns("_r")]
    if with_position:
        cols.append("CAST(_pos AS BIGINT) AS receipt_pos")
    return decode_hex_columns(exploded.selectExpr(*cols), RECEIPT_BIGINT, RECEIPT_DECIMAL)


LOG_COLUMNS = ["chain_uid", "block_number", "log_index", "transaction_hash", "transaction_index",
               "block_hash", "address", "data", "topics", "removed", "block_timestamp"]


def parse_logs(bundle: DataFrame) -> DataFrame:
    """One row per log nested in a valid receipts array; block_timestamp is left null."""
    rv = F.col("_rv")
    all_logs = F.flatten(F.transform(
        json_list(rv, "", "struct<logs:array<variant>>"),
        lambda r: F.coalesce(r["logs"], F.array().cast("array<variant>"))))
    exploded = (select_parsed(bundle, ["chain_uid"], _rv="receipts_payload")
                .where(logs_ok("_rv"))
                .select("chain_uid", F.explode(all_logs).alias("_l")))
    lg = "_l"
    removed = (f"CASE WHEN NOT {sql_has_key(lg, 'removed')} THEN false "
               f"ELSE try_variant_get({lg}, '$.removed', 'boolean') END")
    raw = exploded.selectExpr(
        "chain_uid",
        f"{_hex(lg, 'blockNumber')} AS block_number",
        f"{_hex(lg, 'logIndex')} AS log_index",
        f"{sql_text(lg, 'transactionHash')} AS transaction_hash",
        f"{_hex(lg, 'transactionIndex')} AS transaction_index",
        f"{sql_text(lg, 'blockHash')} AS block_hash",
        f"{sql_text(lg, 'address')} AS address",
        f"{sql_text(lg, 'data')} AS data",
        f"{sql_list(lg, 'topics', 'string')} AS topics",
        f"{removed} AS removed",
        "CAST(NULL AS BIGINT) AS block_timestamp",
    )
    return decode_hex_columns(raw, ("block_number", "log_index", "transaction_index"))


__all__ = ["parse_blocks", "parse_transactions", "parse_receipts", "parse_logs",
           "header_ok", "transactions_ok", "receipts_ok", "logs_ok", "field", "is_json_null"]
