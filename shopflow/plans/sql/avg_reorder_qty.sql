-- avg_reorder_qty: report 4.
-- DuckDB SQL over the shop tables registered as views under their names.
WITH r_raw AS (SELECT DISTINCT ON (seq) seq, ts, value FROM reorder_msgs ORDER BY seq),
r_split AS (SELECT seq, ts, string_split(value, '$') AS f FROM r_raw WHERE value IS NOT NULL),
reorders AS (
  SELECT seq, ts, f[1] AS item, TRY_CAST(f[2] AS BIGINT) AS qty, CAST(NULL AS VARCHAR) AS reason
  FROM r_split
  WHERE len(f) = 2 AND f[1] <> ''
    AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)
SELECT item, count(*) AS n_reorders, CAST(sum(qty) AS BIGINT) AS total_qty,
       CAST(trunc(CAST(sum(qty) AS DOUBLE) / count(*)) AS BIGINT) AS avg_qty
FROM reorders GROUP BY item
