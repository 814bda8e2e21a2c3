"""Which fields the upstreams of each chain send, leave out or send as null."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintables.operators.bundle import NESTED_TRACE_METHOD


def _not_json(name: str):
    raise ValueError(f"{name} is not JSON")


def read_json(text: str | None):
    """A JSON text with its numbers left as text; None for null, or if it isn't JSON."""
    try:
        return None if text is None else json.loads(text, parse_int=str, parse_float=str, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return None


def objects_in(value) -> list[dict]:
    """The objects among the elements of a list; none for any other value."""
    return [x for x in value if isinstance(x, dict)] if isinstance(value, list) else []


def calls_below(roots: list[dict]) -> Iterator[dict]:
    """The calls ``roots`` and all calls that they made, at any depth."""
    left = list(roots)
    while left:
        call = left.pop()
        yield call
        left += objects_in(call.get("calls"))


def objects_by_kind(block: str | None, receipts: str | None, traces: str | None, traces_method: str | None) -> Iterator[tuple[str, dict]]:
    """Every object of a block's responses with its kind."""
    for header in objects_in([read_json(block)]):
        yield "block", header
        for transaction in objects_in(header.get("transactions")):
            yield "transaction", transaction
    for receipt in objects_in(read_json(receipts)):
        yield "receipt", receipt
        for log in objects_in(receipt.get("logs")):
            yield "log", log
    entries = objects_in(read_json(traces))
    if traces_method == NESTED_TRACE_METHOD:
        entries = calls_below(objects_in([e.get("result") for e in entries]))
    for trace in entries:
        yield "trace", trace


_COUNTS = pa.schema([("chain_uid", pa.string()), ("kind", pa.string()), ("field", pa.string()), ("present", pa.int64()), ("nulls", pa.int64())])


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of one batch: a row per field, and one without a field for the objects themselves."""
    for batch in batches:
        present, nulls = Counter(), Counter()
        for chain, *responses in zip(*(c.to_pylist() for c in batch.columns)):
            for kind, found in objects_by_kind(*responses):
                present[chain, kind, None] += 1
                for field, value in found.items():
                    present[chain, kind, field] += 1
                    if value is None:
                        nulls[chain, kind, field] += 1
        # Half of a surrogate pair, which JSON can escape, is no valid text.
        rows = [(chain, kind, field and field.encode("utf-8", "replace").decode(), n, nulls[chain, kind, field])
                for (chain, kind, field), n in present.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(_COUNTS.names, r)) for r in rows], schema=_COUNTS)


def payload_field_report(bundle: DataFrame) -> DataFrame:
    """One row per chain, kind of object and field that at least one such object has.

    Kinds: block, transaction, receipt, log and trace. ``objects`` counts all objects of
    the kind on the chain, ``present`` those with the field and ``nulls`` those where it is
    null. Responses are read as they came, also where the entity parsers reject them. Each task
    counts its own responses, so only counts are shuffled.
    """
    counts = (bundle.select("chain_uid", "block_payload", "receipts_payload", "traces_payload", "traces_method")
              .mapInArrow(_count_fields, "chain_uid string, kind string, field string, present long, nulls long")
              .groupBy("chain_uid", "kind", "field").agg(F.sum("present").alias("present"), F.sum("nulls").alias("nulls")))
    per_kind = F.max(F.when(F.col("field").isNull(), F.col("present"))).over(Window.partitionBy("chain_uid", "kind"))
    return (counts.withColumn("objects", per_kind).where(F.col("field").isNotNull())
            .select("chain_uid", "kind", "field", "objects", "present", "nulls"))
