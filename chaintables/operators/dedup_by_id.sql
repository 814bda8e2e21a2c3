-- Latest delivered message per (topic, key), with the number of delivered copies.
WITH d AS (SELECT * FROM delivery_log WHERE delivered),
c AS (SELECT topic, msg_key, count(*) AS copies FROM d GROUP BY ALL),
l AS (SELECT topic, msg_key, delivery_id FROM d
      QUALIFY row_number() OVER (PARTITION BY topic, msg_key
                                 ORDER BY append_time DESC NULLS LAST, delivery_id DESC) = 1)
SELECT topic, msg_key, delivery_id, copies FROM l JOIN c USING (topic, msg_key)
