-- Store daily revenue and profit scaled by their state's trend factor (profit by its square).
WITH perf AS (
  SELECT s.store_id, s.store_name, s.division, s.state_abbr, s.postcode, f.sale_date,
         CAST(SUM(f.gross_revenue) AS DECIMAL(20,2)) AS daily_revenue,
         CAST(SUM(f.gross_profit) AS DECIMAL(20,2)) AS daily_profit,
         CAST(SUM(f.quantity_sold) AS BIGINT) AS daily_quantity_sold
  FROM fact_daily_sales f JOIN dim_store s ON f.store_id = s.store_id
  WHERE f.sale_date >= DATE '2024-01-01'
  GROUP BY s.store_id, s.store_name, s.division, s.state_abbr, s.postcode, f.sale_date
),
t AS (SELECT p.*, coalesce(CAST(s.level + s.slope * (p.sale_date - s.origin_date) AS DECIMAL(10,7)), 1) AS f
      FROM perf p LEFT JOIN state_trends s ON s.state_abbr = p.state_abbr)
SELECT store_id, store_name, division, state_abbr, postcode, sale_date, daily_revenue, daily_profit,
       CAST(f AS DECIMAL(20,7)) AS trend_factor,
       CAST(round(daily_revenue * f, 2) AS DECIMAL(20,2)) AS adjusted_revenue,
       CAST(round(CAST(daily_profit AS DECIMAL(16,2)) * CAST(f * f AS DECIMAL(21,14)), 2) AS DECIMAL(20,2)) AS adjusted_profit
FROM t
