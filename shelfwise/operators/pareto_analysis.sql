-- Stores ranked by profit within state and year: running share (RANGE frame) and 80/20 tier.
WITH y AS (
  SELECT s.state_abbr, s.store_id, s.store_name, s.division, CAST(year(f.sale_date) AS INTEGER) AS year,
         CAST(sum(f.gross_revenue) AS DECIMAL(20,2)) AS total_revenue,
         CAST(sum(f.gross_profit) AS DECIMAL(20,2)) AS total_profit
  FROM fact_daily_sales f JOIN dim_store s ON f.store_id = s.store_id
  WHERE f.sale_date >= DATE '2024-01-01'
  GROUP BY s.state_abbr, s.store_id, s.store_name, s.division, year
), w AS (
  SELECT *,
    CAST(sum(total_profit) OVER (PARTITION BY state_abbr, year ORDER BY total_profit DESC NULLS LAST
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS running_total_profit,
    CAST(sum(total_profit) OVER (PARTITION BY state_abbr, year) AS DECIMAL(20,2)) AS state_total_profit
  FROM y
), c AS (
  SELECT *, CAST(CASE WHEN state_total_profit IS NULL OR state_total_profit = 0 OR running_total_profit IS NULL THEN NULL ELSE CAST(sign(running_total_profit) * sign(state_total_profit) * ((abs(CAST(running_total_profit * 100 AS HUGEINT)) * 20000 + abs(CAST(state_total_profit * 100 AS HUGEINT))) // (2 * abs(CAST(state_total_profit * 100 AS HUGEINT)))) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(10,2)) AS cumulative_percentage FROM w
)
SELECT 'Pareto Analysis' AS analysis_type, state_abbr, store_id, store_name, division, year, total_revenue, total_profit,
       CAST(CASE WHEN total_revenue IS NULL OR total_revenue = 0 OR total_profit IS NULL THEN NULL ELSE CAST(sign(total_profit) * sign(total_revenue) * ((abs(CAST(total_profit * 100 AS HUGEINT)) * 20000 + abs(CAST(total_revenue * 100 AS HUGEINT))) // (2 * abs(CAST(total_revenue * 100 AS HUGEINT)))) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(10,2)) AS profit_margin_pct,
       running_total_profit, state_total_profit, cumulative_percentage,
       CASE WHEN cumulative_percentage <= 80 THEN 'Top Performers (80%)' ELSE 'Underperformers (20%)' END AS performance_tier
FROM c
