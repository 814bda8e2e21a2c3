-- Blocks of failed current records in first-seen order, capped at 100, ascending.
WITH cur AS (SELECT * FROM dlq_log QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC) = 1),
firsts AS (SELECT id, min("offset") AS first_offset FROM dlq_log GROUP BY id),
kept AS (SELECT cur.*, first_offset FROM cur JOIN firsts USING (id)
         WHERE status = 'failed' AND block_number IS NOT NULL AND block_number <> 0),
per_block AS (SELECT block_number, min(first_offset) AS first_offset FROM kept GROUP BY block_number)
SELECT block_number, first_offset FROM per_block ORDER BY first_offset LIMIT 100
