-- Current successful response per (chain, block, method), one row per block.
WITH ok AS (SELECT * FROM rpc_landing WHERE outcome = 'success' AND payload IS NOT NULL),
cur AS (SELECT chain_uid, block_number, method, arg_max(payload, (fetched_at, request_id)) AS payload,
               max(fetched_at) AS fetched_at
        FROM ok GROUP BY ALL),
p AS (SELECT chain_uid, block_number,
        max(payload) FILTER (WHERE method = 'eth_getBlockByNumber') AS block_payload,
        max(payload) FILTER (WHERE method = 'eth_getBlockReceipts') AS receipts_payload,
        max(payload) FILTER (WHERE method = 'debug_traceBlockByNumber') AS nested,
        max(payload) FILTER (WHERE method = 'trace_block') AS flat,
        max(fetched_at) FILTER (WHERE method = 'eth_getBlockByNumber') AS fb,
        max(fetched_at) FILTER (WHERE method = 'eth_getBlockReceipts') AS fr,
        max(fetched_at) FILTER (WHERE method = 'debug_traceBlockByNumber') AS fn,
        max(fetched_at) FILTER (WHERE method = 'trace_block') AS ff
      FROM cur GROUP BY ALL)
SELECT chain_uid, block_number, block_payload, receipts_payload, coalesce(nested, flat) AS traces_payload,
       CASE WHEN nested IS NOT NULL THEN 'debug_traceBlockByNumber'
            WHEN flat IS NOT NULL THEN 'trace_block' END AS traces_method,
       greatest(fb, fr, CASE WHEN nested IS NOT NULL THEN fn ELSE ff END) AS fetched_at
FROM p
