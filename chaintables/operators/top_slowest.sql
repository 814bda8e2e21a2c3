-- The five slowest landed fetches.
SELECT CAST(row_number() OVER (ORDER BY latency_ms DESC, block_number, request_id) AS INTEGER) AS rank,
       request_id, method, block_number, latency_ms
FROM rpc_landing WHERE latency_ms IS NOT NULL
ORDER BY latency_ms DESC, block_number, request_id LIMIT 5
