-- Monthly revenue and profit per store, category and pair, leaving out a month that ends after the latest sale date.
WITH sales AS (
  SELECT f.store_id, f.sale_date, f.gross_revenue, f.gross_profit, f.quantity_sold,
         CASE p.category WHEN 'Hardware' THEN 'Hardware & Tools' WHEN 'Apparel' THEN 'Clothing & Fashion' WHEN 'Home' THEN 'Home & Living' WHEN 'Electronics' THEN 'Technology' WHEN 'Food' THEN 'Food & Beverages' ELSE 'Other' END AS business_category
  FROM fact_daily_sales f JOIN dim_product p ON f.product_id = p.product_id
  WHERE f.store_id IS NOT NULL AND f.sale_date >= DATE '2024-01-01'
), members AS (
  SELECT 'store' AS level, store_id, NULL AS business_category, sale_date, gross_revenue, gross_profit FROM sales
  UNION ALL SELECT 'category', NULL, business_category, sale_date, gross_revenue, gross_profit FROM sales
  UNION ALL SELECT 'store and category', store_id, business_category, sale_date, gross_revenue, gross_profit FROM sales
)
SELECT level, store_id, business_category, CAST(date_trunc('month', sale_date) AS DATE) AS bucket_start, last_day(sale_date) AS bucket_end,
       CAST(sum(gross_revenue) AS DECIMAL(20,2)) AS total_revenue, CAST(sum(gross_profit) AS DECIMAL(20,2)) AS total_profit,
       CAST(day(last_day(sale_date)) AS INTEGER) AS days_in_bucket, sum(gross_revenue)::DOUBLE / day(last_day(sale_date)) AS daily_rate
FROM members WHERE last_day(sale_date) <= (SELECT max(sale_date) FROM sales)
GROUP BY level, store_id, business_category, bucket_start, last_day(sale_date), day(last_day(sale_date))
