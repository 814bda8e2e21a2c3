-- Open and closed backlog per (entity, stage, status) of the current records.
WITH now AS (SELECT max(ingest_timestamp) AS t FROM dlq_log),
cur AS (SELECT * FROM dlq_log QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC) = 1)
SELECT entity, stage, status, count(*) AS records,
       count(DISTINCT nullif(block_number, 0)) AS blocks,
       count(*) FILTER (WHERE stage = 'rpc') AS rpc_errors,
       min(first_seen_at) AS oldest_first_seen_at,
       (SELECT t FROM now) - min(first_seen_at) AS max_age_ms
FROM cur GROUP BY entity, stage, status
