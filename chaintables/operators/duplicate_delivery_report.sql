-- Keys delivered more than once per topic and the surplus messages.
WITH k AS (SELECT topic, msg_key, count(*) AS n FROM delivery_log WHERE delivered GROUP BY 1, 2)
SELECT topic, count(*) AS keys, count(*) FILTER (WHERE n > 1) AS duplicated_keys,
       sum(n) - count(*) AS surplus
FROM k GROUP BY topic
