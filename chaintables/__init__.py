"""chaintables: landed EVM JSON-RPC responses to typed chain tables on Spark.

The package turns raw JSON-RPC payloads, as they land from an ingestion
service, into typed block, transaction, receipt, log and trace tables, and
runs the control jobs around them: dead-letter state, gap-aware cursors,
range planning and delivery/latency reports.

Layout:
  functions/  Column-level building blocks (hex decoding, JSON access, names)
  sources/    Readers for the landed tables and their schemas
  operators/  DataFrame -> DataFrame transformations (parse, enrich, dlq, ...)
  plans/      Run planning: ranges, request plans, heads, cursors, jobs
  streaming/  Structured Streaming forms of the same transformations
  catalog     One callable per named query, taking (spark, base_dir)
"""

__version__ = "0.1.0"
