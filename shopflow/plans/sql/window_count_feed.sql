-- window_count_feed: windowed key counts as records.
-- DuckDB SQL over the shop tables registered as views under their names.
WITH raw AS (
  SELECT DISTINCT ON (seq) seq, ts, topic, key FROM feed_msgs
  WHERE topic IN ('my-reply-topic', 'max-topic') AND key IS NOT NULL ORDER BY seq)
SELECT window_start, window_end, topic, key, key || '-->' || CAST(n AS VARCHAR) AS value FROM (
  SELECT to_timestamp((epoch_us(ts) // 120000000) * 120) AS window_start, to_timestamp((epoch_us(ts) // 120000000 + 1) * 120) AS window_end, CASE WHEN topic = 'my-reply-topic' THEN 'xmin' ELSE 'imax' END AS topic, key, count(*) AS n
  FROM raw GROUP BY ALL)
