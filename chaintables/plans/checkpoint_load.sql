-- Current cursor per identity key; tombstones give no row.
WITH l AS (
  SELECT msg_key, arg_max(c, "offset") AS c, max("offset") AS "offset"
  FROM (SELECT *, struct_pack(cursor, status, updated_at_ms, pipeline, chain_uid, chain_type, network, mode,
                              primary_unit, entities, error, id, ingest_timestamp) AS c FROM cursor_log)
  WHERE msg_key IS NOT NULL GROUP BY msg_key)
SELECT msg_key, "offset", c.cursor AS cursor, coalesce(c.status, 'running') AS status,
       coalesce(c.updated_at_ms, 0) AS updated_at_ms, c.pipeline AS pipeline, c.mode AS mode, c.error AS error
FROM l
WHERE NOT (c.cursor IS NULL AND c.status IS NULL AND c.updated_at_ms IS NULL AND c.pipeline IS NULL
           AND c.chain_uid IS NULL AND c.chain_type IS NULL AND c.network IS NULL AND c.mode IS NULL
           AND c.primary_unit IS NULL AND c.entities IS NULL AND c.error IS NULL AND c.id IS NULL
           AND c.ingest_timestamp IS NULL)
