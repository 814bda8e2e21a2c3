-- Next retry time of each current record: now + 1000 * 2^max(retry_count - 1, 0).
WITH cur AS (SELECT * FROM dlq_log QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC) = 1)
SELECT id, retry_count,
       1767225600000 + 1000 * CAST(pow(2, greatest(retry_count - 1, 0)) AS BIGINT) AS next_retry
FROM cur
