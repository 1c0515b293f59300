-- Row count of each base table.
SELECT 'dim_store' AS table_name, count(*) AS record_count FROM dim_store
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'fact_daily_sales', count(*) FROM fact_daily_sales
UNION ALL SELECT 'weather_data', count(*) FROM weather_data
UNION ALL SELECT 'events_data', count(*) FROM events_data
