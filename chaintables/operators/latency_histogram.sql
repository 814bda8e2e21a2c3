-- Fixed-bound histogram of latency, queue wait and their sum per method.
WITH s AS (
  SELECT method, 'latency' AS series, latency_ms AS v FROM rpc_landing
  UNION ALL SELECT method, 'queue_wait', queue_wait_ms FROM rpc_landing
  UNION ALL SELECT method, 'total', latency_ms + queue_wait_ms FROM rpc_landing)
SELECT method, series,
       CASE WHEN v <= 10 THEN 10.0 WHEN v <= 25 THEN 25.0 WHEN v <= 50 THEN 50.0 WHEN v <= 100 THEN 100.0
            WHEN v <= 250 THEN 250.0 WHEN v <= 500 THEN 500.0 WHEN v <= 1000 THEN 1000.0
            WHEN v <= 2500 THEN 2500.0 WHEN v <= 5000 THEN 5000.0 ELSE 'infinity'::DOUBLE END AS le,
       count(*) AS count
FROM s WHERE v IS NOT NULL GROUP BY ALL
