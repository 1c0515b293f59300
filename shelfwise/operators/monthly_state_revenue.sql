-- Monthly revenue per state in 2024-01-01..2025-09-30 with counts and spread of all state-months.
WITH perf AS (
  SELECT s.store_id, s.store_name, s.division, s.state_abbr, s.postcode, f.sale_date,
         CAST(SUM(f.gross_revenue) AS DECIMAL(20,2)) AS daily_revenue,
         CAST(SUM(f.gross_profit) AS DECIMAL(20,2)) AS daily_profit,
         CAST(SUM(f.quantity_sold) AS BIGINT) AS daily_quantity_sold
  FROM fact_daily_sales f JOIN dim_store s ON f.store_id = s.store_id
  WHERE f.sale_date >= DATE '2024-01-01'
  GROUP BY s.store_id, s.store_name, s.division, s.state_abbr, s.postcode, f.sale_date
),
m AS (
  SELECT state_abbr, CAST(date_trunc('month', sale_date) AS DATE) AS month,
         CAST(sum(daily_revenue) AS DECIMAL(20,2)) AS monthly_revenue
  FROM perf WHERE sale_date BETWEEN DATE '2024-01-01' AND DATE '2025-09-30'
  GROUP BY state_abbr, month
)
SELECT state_abbr, month, monthly_revenue,
       (SELECT count(DISTINCT month) FROM m) AS distinct_months,
       (SELECT count(DISTINCT state_abbr) FROM m) AS distinct_states,
       (SELECT min(monthly_revenue) FROM m) AS min_monthly_revenue,
       (SELECT max(monthly_revenue) FROM m) AS max_monthly_revenue,
       (SELECT avg(monthly_revenue)::DOUBLE FROM m) AS avg_monthly_revenue
FROM m ORDER BY state_abbr NULLS LAST, month DESC NULLS LAST
