-- Row counts and date ranges of the five base tables.
SELECT 'dim_store' AS table_name, count(*) AS record_count, NULL::DATE AS min_date, NULL::DATE AS max_date FROM dim_store
UNION ALL SELECT 'dim_product', count(*), NULL, NULL FROM dim_product
UNION ALL SELECT 'fact_daily_sales', count(*), min(sale_date), max(sale_date) FROM fact_daily_sales
UNION ALL SELECT 'weather_data', count(*), min(date), max(date) FROM weather_data
UNION ALL SELECT 'events_data', count(*), min(date), max(date) FROM events_data
