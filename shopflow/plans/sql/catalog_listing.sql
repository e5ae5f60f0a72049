-- catalog_listing: every item by id and name.
-- DuckDB SQL over the shop tables registered as views under their names.
SELECT item_id, item FROM shop_items
