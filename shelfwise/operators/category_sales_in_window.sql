-- Revenue by business category for QLD, 2024-02-01..2024-02-15.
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
SELECT CASE category WHEN 'Hardware' THEN 'Hardware & Tools' WHEN 'Apparel' THEN 'Clothing & Fashion' WHEN 'Home' THEN 'Home & Living' WHEN 'Electronics' THEN 'Technology' WHEN 'Food' THEN 'Food & Beverages' ELSE 'Other' END AS business_category, CAST(sum(daily_revenue) AS DECIMAL(20,2)) AS total_revenue
FROM prod WHERE state_abbr = 'QLD' AND sale_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-15'
GROUP BY 1 ORDER BY total_revenue DESC
