-- Year-to-date revenue per state against last year's, split into volume, price and product range.
WITH sales AS (
  SELECT s.state_abbr, f.product_id, f.sale_date, f.gross_revenue AS r, f.quantity_sold AS u
  FROM fact_daily_sales f JOIN dim_product p ON f.product_id = p.product_id LEFT JOIN dim_store s ON f.store_id = s.store_id
  WHERE f.sale_date >= DATE '2024-01-01'
), latest AS (SELECT max(sale_date) AS d FROM sales), spans AS (
  SELECT CAST(date_trunc('year', d) AS DATE) AS s, d AS e, CAST(date_trunc('year', d) - INTERVAL 1 YEAR AS DATE) AS ps, CAST(d - INTERVAL 1 YEAR AS DATE) AS pe FROM latest
), products AS (
  SELECT state_abbr, product_id,
         coalesce(sum(r) FILTER (sale_date BETWEEN s AND e), 0) AS r, coalesce(sum(u) FILTER (sale_date BETWEEN s AND e), 0) AS u,
         coalesce(sum(r) FILTER (sale_date BETWEEN ps AND pe), 0) AS pr, coalesce(sum(u) FILTER (sale_date BETWEEN ps AND pe), 0) AS pu
  FROM sales, spans WHERE state_abbr IS NOT NULL AND (sale_date BETWEEN s AND e OR sale_date BETWEEN ps AND pe) GROUP BY ALL
)
SELECT state_abbr, CAST(sum(pr) AS DECIMAL(20,2)) AS prior_revenue, CAST(sum(r) AS DECIMAL(20,2)) AS current_revenue,
       count(*) FILTER (u > 0 AND pu > 0) AS comparable_products,
       coalesce(sum((u - pu)::DOUBLE * (pr::DOUBLE / pu)) FILTER (u > 0 AND pu > 0), 0) AS volume_effect,
       coalesce(sum((r::DOUBLE / u - pr::DOUBLE / pu) * u) FILTER (u > 0 AND pu > 0), 0) AS price_effect,
       CAST(coalesce(sum(r - pr) FILTER (NOT (u > 0 AND pu > 0)), 0) AS DECIMAL(20,2)) AS range_effect
FROM products GROUP BY state_abbr
