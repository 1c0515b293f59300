-- QLD 2024 stores whose cumulative profit share is at most 80%.
WITH y AS (
  SELECT s.state_abbr, s.store_id, s.store_name, s.division, CAST(year(f.sale_date) AS INTEGER) AS year,
         CAST(sum(f.gross_profit) AS DECIMAL(20,2)) AS total_profit
  FROM fact_daily_sales f JOIN dim_store s ON f.store_id = s.store_id
  WHERE f.sale_date >= DATE '2024-01-01'
  GROUP BY s.state_abbr, s.store_id, s.store_name, s.division, year
), w AS (
  SELECT *,
    sum(total_profit) OVER (PARTITION BY state_abbr, year ORDER BY total_profit DESC NULLS LAST
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
    sum(total_profit) OVER (PARTITION BY state_abbr, year) AS total
  FROM y
), c AS (SELECT *, CAST(CASE WHEN total IS NULL OR total = 0 OR running IS NULL THEN NULL ELSE CAST(sign(running) * sign(total) * ((abs(CAST(running * 100 AS HUGEINT)) * 20000 + abs(CAST(total * 100 AS HUGEINT))) // (2 * abs(CAST(total * 100 AS HUGEINT)))) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(10,2)) AS cumulative_percentage FROM w)
SELECT store_id, store_name, division, total_profit, cumulative_percentage
FROM c WHERE state_abbr = 'QLD' AND year = 2024 AND cumulative_percentage <= 80
ORDER BY total_profit DESC
