-- decode_purchases: the valid purchase records, typed, one row per seq.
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
    AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) > 0)
SELECT seq, ts, item_id, offered_price, qty, customer FROM purchases
