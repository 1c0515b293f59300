-- Correlation of daily revenue with each weather reading of the store's postcodes, per store and per category over all stores.
WITH sales AS (
  SELECT f.store_id, f.sale_date, f.gross_revenue, f.gross_profit, f.quantity_sold,
         CASE p.category WHEN 'Hardware' THEN 'Hardware & Tools' WHEN 'Apparel' THEN 'Clothing & Fashion' WHEN 'Home' THEN 'Home & Living' WHEN 'Electronics' THEN 'Technology' WHEN 'Food' THEN 'Food & Beverages' ELSE 'Other' END AS business_category
  FROM fact_daily_sales f JOIN dim_product p ON f.product_id = p.product_id
  WHERE f.store_id IS NOT NULL AND f.sale_date >= DATE '2024-01-01'
), days AS (
  SELECT 'store' AS level, store_id, NULL AS business_category, sale_date, sum(gross_revenue)::DOUBLE AS y FROM sales GROUP BY ALL
  UNION ALL SELECT 'category', store_id, business_category, sale_date, sum(gross_revenue)::DOUBLE FROM sales GROUP BY ALL
), pairs AS (
  SELECT d.level, CASE WHEN d.level = 'store' THEN d.store_id END AS store_id, d.business_category, d.y,
         w.temperature::DOUBLE AS t, w.wind_speed::DOUBLE AS s, w.precipitation::DOUBLE AS r
  FROM days d JOIN (SELECT DISTINCT store_id, postcode FROM dim_store) p ON p.store_id = d.store_id
  JOIN weather_data w ON w.postcode = p.postcode AND w.date = d.sale_date
)
SELECT level, store_id, business_category,
       count(*) FILTER (y IS NOT NULL AND t IS NOT NULL) AS n_temperature_pairs, corr(y, t) AS corr_temperature,
       count(*) FILTER (y IS NOT NULL AND s IS NOT NULL) AS n_wind_pairs, corr(y, s) AS corr_wind,
       count(*) FILTER (y IS NOT NULL AND r IS NOT NULL) AS n_rain_pairs, corr(y, r) AS corr_rain
FROM pairs GROUP BY ALL
