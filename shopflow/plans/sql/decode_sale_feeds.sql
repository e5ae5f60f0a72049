-- decode_sale_feeds: the three sale feeds, typed.
-- DuckDB SQL over the shop tables registered as views under their names.
WITH f_raw AS (SELECT DISTINCT ON (seq) seq, ts, topic, key, value FROM feed_msgs ORDER BY seq),
feeds AS (
  SELECT seq, ts, topic AS feed, key AS item, CAST(NULL AS DECIMAL(18,4)) AS unit_price,
         CAST(NULL AS DECIMAL(18,4)) AS amount
  FROM f_raw WHERE topic = 'my-reply-topic' AND key IS NOT NULL AND key <> ''
  UNION ALL
  SELECT seq, ts, topic, k[1], TRY_CAST(k[2] AS DECIMAL(18,4)), CAST(NULL AS DECIMAL(18,4))
  FROM (SELECT *, string_split(key, '$') AS k FROM f_raw WHERE topic = 'max-topic' AND key IS NOT NULL)
  WHERE len(k) = 2 AND k[1] <> '' AND regexp_full_match(k[2], '[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') AND TRY_CAST(k[2] AS DECIMAL(18,4)) IS NOT NULL
  UNION ALL
  SELECT seq, ts, topic, value, CAST(NULL AS DECIMAL(18,4)), TRY_CAST(key AS DECIMAL(18,4))
  FROM f_raw
  WHERE topic = 'profit-topic' AND value IS NOT NULL AND value <> '' AND key IS NOT NULL
    AND regexp_full_match(key, '[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') AND TRY_CAST(key AS DECIMAL(18,4)) IS NOT NULL)
SELECT seq, ts, feed, item, unit_price, amount FROM feeds
