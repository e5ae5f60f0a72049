-- topic_key_counts: records per topic and key.
-- DuckDB SQL over the shop tables registered as views under their names.
WITH raw AS (
  SELECT DISTINCT ON (seq) seq, topic, key FROM (
    SELECT seq, topic, key FROM purchase_msgs UNION ALL SELECT seq, topic, key FROM shipment_msgs
    UNION ALL SELECT seq, topic, key FROM reorder_msgs UNION ALL SELECT seq, topic, key FROM feed_msgs)
  ORDER BY seq)
SELECT topic, key, count(*) AS n FROM raw WHERE key IS NOT NULL GROUP BY topic, key
