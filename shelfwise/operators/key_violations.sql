-- Declared key values that hold a null or repeat, per base table.
WITH k AS (
  SELECT 'dim_store' AS table_name, coalesce(CAST(store_id AS VARCHAR), 'NULL') AS key_value, store_id IS NULL AS has_null FROM dim_store
  UNION ALL SELECT 'dim_product', coalesce(CAST(product_id AS VARCHAR), 'NULL'), product_id IS NULL FROM dim_product
  UNION ALL SELECT 'fact_daily_sales',
         concat_ws('|', coalesce(strftime(sale_date, '%Y-%m-%d'), 'NULL'), coalesce(CAST(store_id AS VARCHAR), 'NULL'), coalesce(CAST(product_id AS VARCHAR), 'NULL')),
         sale_date IS NULL OR store_id IS NULL OR product_id IS NULL FROM fact_daily_sales
  UNION ALL SELECT 'weather_data', concat_ws('|', coalesce(strftime(date, '%Y-%m-%d'), 'NULL'), coalesce(postcode, 'NULL')),
         date IS NULL OR postcode IS NULL FROM weather_data
  UNION ALL SELECT 'events_data', concat_ws('|', coalesce(strftime(date, '%Y-%m-%d'), 'NULL'), coalesce(postcode, 'NULL')),
         date IS NULL OR postcode IS NULL FROM events_data
)
SELECT table_name, key_value, CASE WHEN bool_or(has_null) THEN 'null' ELSE 'duplicate' END AS violation, count(*) AS row_count
FROM k GROUP BY table_name, key_value
HAVING bool_or(has_null) OR count(*) > 1
