-- Due records at the latest ingest time of the log, and the wait of the others.
WITH now AS (SELECT max(ingest_timestamp) AS t FROM dlq_log),
cur AS (SELECT * FROM dlq_log QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC) = 1)
SELECT id, status,
       status IN ('pending', 'retrying') AND retry_count < max_retry
         AND (next_retry_at IS NULL OR next_retry_at = 0 OR next_retry_at <= now.t) AS eligible,
       CASE WHEN next_retry_at IS NULL OR next_retry_at = 0 THEN 0
            ELSE greatest(next_retry_at - now.t, 0) END AS delay_ms
FROM cur, now
