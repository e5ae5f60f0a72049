-- price_reorders: reorders priced at the quote in force.
-- DuckDB SQL over the shop tables registered as views under their names.
WITH r_raw AS (SELECT DISTINCT ON (seq) seq, ts, value FROM reorder_msgs ORDER BY seq),
r_split AS (SELECT seq, ts, string_split(value, '$') AS f FROM r_raw WHERE value IS NOT NULL),
reorders AS (
  SELECT seq, ts, f[1] AS item, TRY_CAST(f[2] AS BIGINT) AS qty, CAST(NULL AS VARCHAR) AS reason
  FROM r_split
  WHERE len(f) = 2 AND f[1] <> ''
    AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)
, quotes AS (
  SELECT quote_id, item, CAST(unit_cost AS DECIMAL(18,4)) AS unit_cost, quoted_at
  FROM supplier_quotes WHERE unit_cost IS NOT NULL AND unit_cost > 0),
matched AS (
  SELECT r.seq, r.ts, r.item, r.qty,
         arg_max(struct_pack(unit_cost := q.unit_cost, quote_id := q.quote_id), struct_pack(t := q.quoted_at, id := q.quote_id)) AS q
  FROM reorders r JOIN quotes q ON q.item = r.item AND q.quoted_at <= r.ts
  WHERE r.qty > 0
  GROUP BY r.seq, r.ts, r.item, r.qty)
SELECT seq, ts, item, qty, q.unit_cost AS unit_cost, q.quote_id AS quote_id FROM matched
