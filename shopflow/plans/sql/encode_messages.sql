-- encode_messages: decoded records written back in wire form.
-- DuckDB SQL over the shop tables registered as views under their names.
WITH p_raw AS (SELECT DISTINCT ON (seq) seq, ts, value FROM purchase_msgs ORDER BY seq),
p_split AS (SELECT seq, ts, string_split(value, '$') AS f FROM p_raw WHERE value IS NOT NULL),
purchases AS (
  SELECT seq, ts, TRY_CAST(f[1] AS BIGINT) AS item_id, TRY_CAST(f[2] AS DECIMAL(18,4)) AS offered_price,
         TRY_CAST(f[3] AS BIGINT) AS qty, f[4] AS customer
  FROM p_split
  WHERE len(f) = 4 AND f[4] <> ''
    AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[2], '[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') AND TRY_CAST(f[2] AS DECIMAL(18,4)) IS NOT NULL
    AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) > 0),
s_raw AS (SELECT DISTINCT ON (seq) seq, ts, value FROM shipment_msgs ORDER BY seq),
s_split AS (SELECT seq, ts, string_split(value, '$') AS f FROM s_raw WHERE value IS NOT NULL),
shipments AS (
  SELECT seq, ts, f[1] AS item, TRY_CAST(f[2] AS BIGINT) AS qty, TRY_CAST(f[3] AS DECIMAL(18,4)) AS unit_cost
  FROM s_split
  WHERE len(f) = 3 AND f[1] <> ''
    AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) > 0
    AND regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') AND TRY_CAST(f[3] AS DECIMAL(18,4)) IS NOT NULL),
r_raw AS (SELECT DISTINCT ON (seq) seq, ts, value FROM reorder_msgs ORDER BY seq),
r_split AS (SELECT seq, ts, string_split(value, '$') AS f FROM r_raw WHERE value IS NOT NULL),
reorders AS (
  SELECT seq, ts, f[1] AS item, TRY_CAST(f[2] AS BIGINT) AS qty, CAST(NULL AS VARCHAR) AS reason
  FROM r_split
  WHERE len(f) = 2 AND f[1] <> ''
    AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)
SELECT seq, ts, 'purchases-topic' AS topic, 'purchases' AS key,
       CAST(item_id AS VARCHAR) || '$' || regexp_replace(CAST(CAST(offered_price AS DECIMAL(18,4)) AS VARCHAR), '0{1,3}$', '') || '$' || CAST(qty AS VARCHAR) || '$' || customer AS value
FROM purchases
UNION ALL
SELECT seq, ts, 'shipments-topic', item || '$' || CAST(qty AS VARCHAR) || '$' || regexp_replace(CAST(CAST(unit_cost AS DECIMAL(18,4)) AS VARCHAR), '0{1,3}$', ''),
       item || '$' || CAST(qty AS VARCHAR) || '$' || regexp_replace(CAST(CAST(unit_cost AS DECIMAL(18,4)) AS VARCHAR), '0{1,3}$', '')
FROM shipments
UNION ALL
SELECT seq, ts, 'reorder-topic', item || '$' || CAST(qty AS VARCHAR), item || '$' || CAST(qty AS VARCHAR)
FROM reorders
