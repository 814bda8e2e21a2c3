-- Chain profile of each run by (name, network), ignoring case and surrounding blanks.
WITH m AS (
  SELECT r.run_id, p.chain_uid, p.chain_type, p.interval_seconds, p.primary_unit, p.finality_blocks
  FROM ingest_runs r LEFT JOIN chain_profiles p
    ON lower(trim(r.chain_name)) = lower(trim(p.chain_name)) AND lower(trim(r.network)) = lower(trim(p.network))),
c AS (SELECT run_id, count(chain_uid) AS n, any_value(chain_uid) AS chain_uid, any_value(chain_type) AS chain_type,
             any_value(interval_seconds) AS interval_seconds, any_value(primary_unit) AS primary_unit,
             any_value(finality_blocks) AS finality_blocks
      FROM m GROUP BY run_id)
SELECT run_id, CASE WHEN n = 1 THEN 'ok' WHEN n = 0 THEN 'missing' ELSE 'duplicate' END AS lookup_status,
       CASE WHEN n = 1 THEN chain_uid END AS chain_uid, CASE WHEN n = 1 THEN chain_type END AS chain_type,
       CASE WHEN n = 1 THEN interval_seconds END AS interval_seconds,
       CASE WHEN n = 1 THEN primary_unit END AS primary_unit,
       CASE WHEN n = 1 THEN finality_blocks END AS finality_blocks
FROM c
