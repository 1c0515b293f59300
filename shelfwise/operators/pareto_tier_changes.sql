-- Stores present in consecutive years with their tier before and after.
WITH y AS (
  SELECT s.state_abbr, s.store_id, s.store_name, s.division, CAST(year(f.sale_date) AS INTEGER) AS year,
         CAST(sum(f.gross_revenue) AS DECIMAL(20,2)) AS total_revenue, CAST(sum(f.gross_profit) AS DECIMAL(20,2)) AS total_profit
  FROM fact_daily_sales f JOIN dim_store s ON f.store_id = s.store_id
  WHERE f.sale_date >= DATE '2024-01-01'
  GROUP BY s.state_abbr, s.store_id, s.store_name, s.division, year
),
w AS (SELECT *, sum(total_profit) OVER (PARTITION BY state_abbr, year ORDER BY total_profit DESC NULLS LAST
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
             sum(total_profit) OVER (PARTITION BY state_abbr, year) AS total FROM y),
c AS (SELECT *, CAST(CASE WHEN total IS NULL OR total = 0 OR running IS NULL THEN NULL ELSE CAST(sign(running) * sign(total) * ((abs(CAST(running * 100 AS HUGEINT)) * 20000 + abs(CAST(total * 100 AS HUGEINT))) // (2 * abs(CAST(total * 100 AS HUGEINT)))) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(10,2)) AS cp FROM w),
t AS (SELECT *, CASE WHEN cp <= 80 THEN 'Top Performers (80%)' ELSE 'Underperformers (20%)' END AS tier FROM c)
SELECT a.state_abbr, a.store_id, a.store_name, a.division, a.year AS year_before, b.year AS year_after, a.tier, b.tier, a.cp, b.cp,
       CASE WHEN a.tier = 'Underperformers (20%)' AND b.tier = 'Top Performers (80%)' THEN 'promoted'
            WHEN a.tier = 'Top Performers (80%)' AND b.tier = 'Underperformers (20%)' THEN 'demoted' ELSE 'unchanged' END
FROM t a JOIN t b ON a.state_abbr IS NOT DISTINCT FROM b.state_abbr AND a.store_id = b.store_id
  AND a.store_name IS NOT DISTINCT FROM b.store_name AND a.division IS NOT DISTINCT FROM b.division AND b.year = a.year + 1
