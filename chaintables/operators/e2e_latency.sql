-- Latency breakdown of delivered messages per topic.
SELECT topic, count(*) AS messages,
       avg(ingest_timestamp - event_time_ms) AS ingest_lag_ms_avg,
       avg(epoch_ms(append_time) - ingest_timestamp) AS append_lag_ms_avg,
       avg(epoch_ms(append_time) - event_time_ms) AS total_ms_avg,
       max(epoch_ms(append_time) - event_time_ms) AS total_ms_max
FROM delivery_log WHERE delivered GROUP BY topic
