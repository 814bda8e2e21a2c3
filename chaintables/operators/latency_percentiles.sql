-- Index-based percentiles: value at 0-based rank min(floor(n*p/100), n-1).
WITH r AS (
  SELECT method, latency_ms, row_number() OVER (PARTITION BY method ORDER BY latency_ms) - 1 AS k,
         count(*) OVER (PARTITION BY method) AS n
  FROM rpc_landing WHERE latency_ms IS NOT NULL)
SELECT method, any_value(n) AS n,
       max(latency_ms) FILTER (WHERE k = least(n * 50 // 100, n - 1)) AS p50,
       max(latency_ms) FILTER (WHERE k = least(n * 90 // 100, n - 1)) AS p90,
       max(latency_ms) FILTER (WHERE k = least(n * 95 // 100, n - 1)) AS p95,
       max(latency_ms) FILTER (WHERE k = least(n * 99 // 100, n - 1)) AS p99
FROM r GROUP BY method
