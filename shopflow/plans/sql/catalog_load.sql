-- catalog_load: the item table with money prices.
-- DuckDB SQL over the shop tables registered as views under their names.
WITH items AS (SELECT item_id, item, CAST(price AS DECIMAL(18,4)) AS price, stock, stock_initial FROM shop_items)
SELECT * FROM items
