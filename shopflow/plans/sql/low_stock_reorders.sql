-- low_stock_reorders: reorders of purchases leaving low stock, judged alone.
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
items AS (SELECT item_id, item, CAST(price AS DECIMAL(18,4)) AS price, stock, stock_initial FROM shop_items),
lookup AS (
  SELECT p.seq, p.ts, p.item_id, p.offered_price, p.qty, p.customer, i.item, i.price, i.stock, i.stock_initial
  FROM purchases p JOIN items i ON p.item_id = i.item_id),
checked AS (SELECT *, abs(price - offered_price) <= 0.10 AS price_ok FROM lookup)
SELECT seq, ts, item, stock_initial - (stock - qty) AS qty, 'low_stock' AS reason
FROM checked
WHERE price_ok AND qty <= stock AND stock_initial IS NOT NULL AND stock_initial <> 0
  AND CAST(stock - qty AS DOUBLE) / stock_initial < 0.25
