-- Earliest and latest date of each dated base table.
SELECT 'fact_daily_sales' AS table_name, min(sale_date) AS min_date, max(sale_date) AS max_date FROM fact_daily_sales
UNION ALL SELECT 'weather_data', min(date), max(date) FROM weather_data
UNION ALL SELECT 'events_data', min(date), max(date) FROM events_data
