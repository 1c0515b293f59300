-- Sales rows whose key hash (first 8 hex digits of MD5 of the key text) modulo 100 is below 70.
SELECT * FROM fact_daily_sales
WHERE ('0x' || substr(md5(concat_ws('|', coalesce(strftime(sale_date, '%Y-%m-%d'), 'NULL'), coalesce(CAST(store_id AS VARCHAR), 'NULL'), coalesce(CAST(product_id AS VARCHAR), 'NULL'))), 1, 8))::BIGINT % 100 < 70
