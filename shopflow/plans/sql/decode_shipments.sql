-- decode_shipments: the valid shipment records, typed.
-- DuckDB SQL over the shop tables registered as views under their names.
WITH s_raw AS (SELECT DISTINCT ON (seq) seq, ts, value FROM shipment_msgs ORDER BY seq),
s_split AS (SELECT seq, ts, string_split(value, '$') AS f FROM s_raw WHERE value IS NOT NULL),
shipments AS (
  SELECT seq, ts, f[1] AS item, TRY_CAST(f[2] AS BIGINT) AS qty, TRY_CAST(f[3] AS DECIMAL(18,4)) AS unit_cost
  FROM s_split
  WHERE len(f) = 3 AND f[1] <> ''
    AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) > 0
    AND regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') AND TRY_CAST(f[3] AS DECIMAL(18,4)) IS NOT NULL)
SELECT seq, ts, item, qty, unit_cost FROM shipments
