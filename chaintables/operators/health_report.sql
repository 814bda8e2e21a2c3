-- Endpoint health per method.
WITH a AS (
  SELECT method, count(*) AS total, count(*) FILTER (WHERE outcome <> 'success') AS errors,
         (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1e6 AS span_s,
         coalesce(sum(octet_length(encode(payload))), 0) AS payload_bytes,
         coalesce(avg(latency_ms), 0.0) AS latency_mean_ms, coalesce(min(latency_ms), 0.0) AS latency_min_ms,
         coalesce(max(latency_ms), 0.0) AS latency_max_ms, count(payload) AS np
  FROM rpc_landing GROUP BY method)
SELECT method, total, errors, span_s,
       CASE WHEN span_s > 0 THEN total / span_s ELSE 0.0 END AS rps, payload_bytes,
       CASE WHEN span_s > 0 THEN payload_bytes / 1e6 / span_s ELSE 0.0 END AS mb_per_s,
       latency_mean_ms, latency_min_ms, latency_max_ms,
       CASE WHEN np > 0 THEN payload_bytes / np ELSE 0.0 END AS payload_mean_bytes
FROM a
