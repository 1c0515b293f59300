-- Per base table and check, the number of failing rows.
WITH k AS (
  SELECT 'dim_store' AS t, store_id IS NULL AS nk, count(*) OVER (PARTITION BY store_id) AS kc FROM dim_store
  UNION ALL SELECT 'dim_product', product_id IS NULL, count(*) OVER (PARTITION BY product_id) FROM dim_product
  UNION ALL SELECT 'fact_daily_sales', sale_date IS NULL OR store_id IS NULL OR product_id IS NULL,
         count(*) OVER (PARTITION BY sale_date, store_id, product_id) FROM fact_daily_sales
  UNION ALL SELECT 'weather_data', date IS NULL OR postcode IS NULL, count(*) OVER (PARTITION BY date, postcode) FROM weather_data
  UNION ALL SELECT 'events_data', date IS NULL OR postcode IS NULL, count(*) OVER (PARTITION BY date, postcode) FROM events_data
), tabs AS (SELECT * FROM (VALUES ('dim_store'), ('dim_product'), ('fact_daily_sales'), ('weather_data'), ('events_data')) v(t)),
rep AS (
  SELECT 'dim_store' AS t, count(*) - count(DISTINCT (store_id, division, state_abbr, postcode, latitude, longitude, store_name)) AS v FROM dim_store
  UNION ALL SELECT 'dim_product', count(*) - count(DISTINCT (product_id, category, product_name, brand)) FROM dim_product
  UNION ALL SELECT 'fact_daily_sales', count(*) - count(DISTINCT (sale_date, store_id, product_id, gross_revenue, gross_profit, quantity_sold, loaded_at)) FROM fact_daily_sales
  UNION ALL SELECT 'weather_data', count(*) - count(DISTINCT (date, postcode, weather_condition, temperature, wind_speed, precipitation, severity_level)) FROM weather_data
  UNION ALL SELECT 'events_data', count(*) - count(DISTINCT (date, postcode, event_type, event_description, impact_radius_km, severity_score)) FROM events_data
)
SELECT tabs.t AS table_name, 'rows' AS check_name, (SELECT count(*) FROM k WHERE k.t = tabs.t) AS row_count FROM tabs
UNION ALL SELECT t, 'exact_repeats', v FROM rep
UNION ALL SELECT tabs.t, 'null_key', (SELECT count(*) FROM k WHERE k.t = tabs.t AND nk) FROM tabs
UNION ALL SELECT tabs.t, 'duplicate_key', (SELECT count(*) FROM k WHERE k.t = tabs.t AND NOT nk AND kc > 1) FROM tabs
UNION ALL SELECT 'fact_daily_sales', 'orphan_store', count(*) FROM fact_daily_sales WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM dim_store)
UNION ALL SELECT 'fact_daily_sales', 'orphan_product', count(*) FROM fact_daily_sales WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product)
UNION ALL SELECT 'fact_daily_sales', 'negative_revenue', count(*) FROM fact_daily_sales WHERE gross_revenue < 0
