-- Products ranked by profit within business category and year, running share and tier.
WITH y AS (
  SELECT CASE p.category WHEN 'Hardware' THEN 'Hardware & Tools' WHEN 'Apparel' THEN 'Clothing & Fashion' WHEN 'Home' THEN 'Home & Living' WHEN 'Electronics' THEN 'Technology' WHEN 'Food' THEN 'Food & Beverages' ELSE 'Other' END AS business_category, p.product_id, p.product_name, CAST(year(f.sale_date) AS INTEGER) AS year,
         CAST(sum(f.gross_revenue) AS DECIMAL(20,2)) AS total_revenue, CAST(sum(f.gross_profit) AS DECIMAL(20,2)) AS total_profit
  FROM fact_daily_sales f JOIN dim_product p ON f.product_id = p.product_id LEFT JOIN dim_store s ON f.store_id = s.store_id
  WHERE f.sale_date >= DATE '2024-01-01'
  GROUP BY 1, 2, 3, 4
), w AS (
  SELECT *, CAST(sum(total_profit) OVER (PARTITION BY business_category, year ORDER BY total_profit DESC NULLS LAST
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS running_total_profit,
         CAST(sum(total_profit) OVER (PARTITION BY business_category, year) AS DECIMAL(20,2)) AS category_total_profit FROM y
), c AS (SELECT *, CAST(CASE WHEN category_total_profit IS NULL OR category_total_profit = 0 OR running_total_profit IS NULL THEN NULL ELSE CAST(sign(running_total_profit) * sign(category_total_profit) * ((abs(CAST(running_total_profit * 100 AS HUGEINT)) * 20000 + abs(CAST(category_total_profit * 100 AS HUGEINT))) // (2 * abs(CAST(category_total_profit * 100 AS HUGEINT)))) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(10,2)) AS cumulative_percentage FROM w)
SELECT *, CASE WHEN cumulative_percentage <= 80 THEN 'Top Performers (80%)' ELSE 'Underperformers (20%)' END AS performance_tier FROM c
