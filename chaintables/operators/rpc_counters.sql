-- Request counters by method and outcome.
SELECT method, outcome, count(*) AS requests, coalesce(sum(attempts - 1), 0) AS retries,
       coalesce(sum(latency_ms), 0.0) AS latency_sum_ms, count(latency_ms) AS latency_count,
       max(latency_ms) AS latency_max_ms
FROM rpc_landing GROUP BY method, outcome
