-- malformed_messages: records that fail to decode, with the first reason.
-- DuckDB SQL over the shop tables registered as views under their names.
WITH raw AS (
  SELECT DISTINCT ON (seq) * FROM (
    SELECT * FROM purchase_msgs UNION ALL SELECT * FROM shipment_msgs UNION ALL SELECT * FROM reorder_msgs)
  ORDER BY seq),
split AS (SELECT *, string_split(value, '$') AS f FROM raw),
judged AS (
  SELECT seq, topic, topic_partition, topic_offset, ts, key, value,
    CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN topic = 'purchases-topic' THEN CASE
        WHEN len(f) <> 4 THEN 'field_count'
        WHEN f[1] = '' OR f[2] = '' OR f[3] = '' OR f[4] = '' THEN 'empty_field'
        WHEN NOT (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)
          OR NOT (regexp_full_match(f[2], '[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') AND TRY_CAST(f[2] AS DECIMAL(18,4)) IS NOT NULL)
          OR NOT (regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL) THEN 'bad_number'
        WHEN TRY_CAST(f[3] AS BIGINT) <= 0 THEN 'bad_quantity' END
      WHEN topic = 'shipments-topic' THEN CASE
        WHEN len(f) <> 3 THEN 'field_count'
        WHEN f[1] = '' OR f[2] = '' OR f[3] = '' THEN 'empty_field'
        WHEN NOT (regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)
          OR NOT (regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') AND TRY_CAST(f[3] AS DECIMAL(18,4)) IS NOT NULL) THEN 'bad_number'
        WHEN TRY_CAST(f[2] AS BIGINT) <= 0 THEN 'bad_quantity' END
      WHEN topic = 'reorder-topic' THEN CASE
        WHEN len(f) <> 2 THEN 'field_count'
        WHEN f[1] = '' OR f[2] = '' THEN 'empty_field'
        WHEN NOT (regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL) THEN 'bad_number' END
    END AS reason
  FROM split)
SELECT * FROM judged WHERE reason IS NOT NULL
