-- financial_summary: report 5.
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
    AND regexp_full_match(key, '[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') AND TRY_CAST(key AS DECIMAL(18,4)) IS NOT NULL),
s_raw AS (SELECT DISTINCT ON (seq) seq, ts, value FROM shipment_msgs ORDER BY seq),
s_split AS (SELECT seq, ts, string_split(value, '$') AS f FROM s_raw WHERE value IS NOT NULL),
shipments AS (
  SELECT seq, ts, f[1] AS item, TRY_CAST(f[2] AS BIGINT) AS qty, TRY_CAST(f[3] AS DECIMAL(18,4)) AS unit_cost
  FROM s_split
  WHERE len(f) = 3 AND f[1] <> ''
    AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) > 0
    AND regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') AND TRY_CAST(f[3] AS DECIMAL(18,4)) IS NOT NULL)
, t AS (SELECT CAST((SELECT coalesce(sum(amount), 0) FROM feeds WHERE feed = 'profit-topic') AS DECIMAL(38,4)) AS revenue, CAST((SELECT coalesce(sum(qty * unit_cost), 0) FROM shipments) AS DECIMAL(38,4)) AS expenses)
SELECT revenue, expenses, CAST(revenue - expenses AS DECIMAL(38,4)) AS profit,
       CASE WHEN expenses <> 0 THEN CAST(round((revenue - expenses) * 100 / expenses, 2) AS DECIMAL(38,2)) END AS roi_pct
FROM t
