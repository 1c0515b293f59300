-- Revenue and profit by state and division for calendar year 2025.
WITH perf AS (
  SELECT s.store_id, s.store_name, s.division, s.state_abbr, s.postcode, f.sale_date,
         CAST(SUM(f.gross_revenue) AS DECIMAL(20,2)) AS daily_revenue,
         CAST(SUM(f.gross_profit) AS DECIMAL(20,2)) AS daily_profit,
         CAST(SUM(f.quantity_sold) AS BIGINT) AS daily_quantity_sold
  FROM fact_daily_sales f JOIN dim_store s ON f.store_id = s.store_id
  WHERE f.sale_date >= DATE '2024-01-01'
  GROUP BY s.store_id, s.store_name, s.division, s.state_abbr, s.postcode, f.sale_date
)
SELECT state_abbr, division, CAST(sum(daily_revenue) AS DECIMAL(20,2)) AS ytd_revenue,
       CAST(sum(daily_profit) AS DECIMAL(20,2)) AS ytd_profit
FROM perf WHERE year(sale_date) = 2025 GROUP BY state_abbr, division
