-- Load statistics of the default replay selection.
WITH cur AS (SELECT * FROM dlq_log QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC) = 1),
firsts AS (SELECT id, min("offset") AS first_offset FROM dlq_log GROUP BY id),
kept AS (SELECT cur.*, first_offset FROM cur JOIN firsts USING (id)
         WHERE status = 'failed' AND block_number IS NOT NULL AND block_number <> 0),
blocks AS (SELECT block_number, min(first_offset) AS f FROM kept GROUP BY block_number ORDER BY f LIMIT 100)
SELECT (SELECT count(*) FROM dlq_log) AS scanned, (SELECT count(*) FROM cur) AS latest,
       (SELECT count(*) FROM kept) AS matched, (SELECT count(*) FROM blocks) AS blocks
