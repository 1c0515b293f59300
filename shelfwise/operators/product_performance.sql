-- Daily product measures by state and division since 2024; unknown stores keep null state and division.
WITH prod AS (
  SELECT 'Product Performance' AS analysis_type, p.product_id, p.product_name, p.category, p.brand, s.state_abbr, s.division, f.sale_date,
         CAST(SUM(f.gross_revenue) AS DECIMAL(20,2)) AS daily_revenue,
         CAST(SUM(f.gross_profit) AS DECIMAL(20,2)) AS daily_profit,
         CAST(SUM(f.quantity_sold) AS BIGINT) AS daily_quantity_sold
  FROM fact_daily_sales f JOIN dim_product p ON f.product_id = p.product_id
  LEFT JOIN dim_store s ON f.store_id = s.store_id
  WHERE f.sale_date >= DATE '2024-01-01'
  GROUP BY p.product_id, p.product_name, p.category, p.brand, s.state_abbr, s.division, f.sale_date
)
SELECT analysis_type, product_id, product_name, category, brand, state_abbr, division, sale_date,
       daily_revenue, daily_profit, CAST(CASE WHEN daily_revenue IS NULL OR daily_revenue = 0 OR daily_profit IS NULL THEN NULL ELSE CAST(sign(daily_profit) * sign(daily_revenue) * ((abs(CAST(daily_profit * 100 AS HUGEINT)) * 20000 + abs(CAST(daily_revenue * 100 AS HUGEINT))) // (2 * abs(CAST(daily_revenue * 100 AS HUGEINT)))) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(10,2)) AS profit_margin_pct,
       daily_quantity_sold, CAST(year(sale_date) AS INTEGER) AS year, CAST(quarter(sale_date) AS INTEGER) AS quarter,
       CAST(month(sale_date) AS INTEGER) AS month, CASE category WHEN 'Hardware' THEN 'Hardware & Tools' WHEN 'Apparel' THEN 'Clothing & Fashion' WHEN 'Home' THEN 'Home & Living' WHEN 'Electronics' THEN 'Technology' WHEN 'Food' THEN 'Food & Beverages' ELSE 'Other' END AS business_category
FROM prod
