-- register_items: new item names with new ids.
-- DuckDB SQL over the shop tables registered as views under their names.
WITH s_raw AS (SELECT DISTINCT ON (seq) seq, ts, value FROM shipment_msgs ORDER BY seq),
s_split AS (SELECT seq, ts, string_split(value, '$') AS f FROM s_raw WHERE value IS NOT NULL),
shipments AS (
  SELECT seq, ts, f[1] AS item, TRY_CAST(f[2] AS BIGINT) AS qty, TRY_CAST(f[3] AS DECIMAL(18,4)) AS unit_cost
  FROM s_split
  WHERE len(f) = 3 AND f[1] <> ''
    AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) > 0
    AND regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') AND TRY_CAST(f[3] AS DECIMAL(18,4)) IS NOT NULL),
firsts AS (
  SELECT item, arg_min(struct_pack(ts := ts, seq := seq, qty := qty, unit_cost := unit_cost), struct_pack(ts := ts, seq := seq)) AS f
  FROM shipments WHERE item NOT IN (SELECT item FROM shop_items WHERE item IS NOT NULL) GROUP BY item),
registered AS (
  SELECT (SELECT coalesce(max(item_id), 0) FROM shop_items) + row_number() OVER (ORDER BY f.ts, f.seq) AS item_id,
         item, f.seq AS first_seq, f.ts AS first_ts,
         CAST(round(f.unit_cost * 1.30, 4) AS DECIMAL(18,4)) AS price, f.qty AS stock_initial
  FROM firsts)
SELECT * FROM registered
