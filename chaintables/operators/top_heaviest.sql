-- The five largest landed payloads by UTF-8 bytes.
SELECT CAST(row_number() OVER (ORDER BY octet_length(encode(payload)) DESC, block_number, request_id) AS INTEGER) AS rank,
       request_id, method, block_number, octet_length(encode(payload)) AS bytes
FROM rpc_landing WHERE payload IS NOT NULL
ORDER BY bytes DESC, block_number, request_id LIMIT 5
