-- Canonical identifiers of run requests.
WITH n AS (
  SELECT run_id,
    coalesce(nullif(regexp_replace(regexp_replace(lower(trim(pipeline)), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), ''), 'unknown') AS pipeline_name,
    coalesce(nullif(regexp_replace(regexp_replace(lower(trim(chain_name)), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), ''), 'unknown') AS chain_name,
    coalesce(nullif(regexp_replace(regexp_replace(lower(trim(network)), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), ''), 'unknown') AS network,
    coalesce(nullif(regexp_replace(regexp_replace(lower(trim(mode)), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), ''), 'unknown') AS mode,
    lower(trim(from_block)) AS fb
  FROM ingest_runs)
SELECT run_id, pipeline_name, chain_name, network,
       CASE WHEN mode = 'realtime' AND fb = 'checkpoint' THEN 'checkpointed_latest' ELSE mode END AS mode
FROM n
