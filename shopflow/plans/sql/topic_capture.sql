-- topic_capture: all topic records, one row per seq.
-- DuckDB SQL over the shop tables registered as views under their names.
SELECT DISTINCT ON (seq) seq, topic, topic_partition, topic_offset, ts, key, value FROM (
  SELECT * FROM purchase_msgs UNION ALL SELECT * FROM shipment_msgs
  UNION ALL SELECT * FROM reorder_msgs UNION ALL SELECT * FROM feed_msgs)
ORDER BY seq
