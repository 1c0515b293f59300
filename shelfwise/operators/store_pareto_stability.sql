-- Per state and consecutive years: the earlier year's top-tier stores still top-tier a year later,
-- and the share of the state's profit they hold in each year.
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
t AS (SELECT *, CASE WHEN cp <= 80 THEN 'Top Performers (80%)' ELSE 'Underperformers (20%)' END AS tier FROM c),
st AS (SELECT DISTINCT state_abbr, year, total FROM t),
pairs AS (SELECT a.state_abbr, a.year AS year_before, b.year AS year_after, a.total AS total_before, b.total AS total_after
          FROM st a JOIN st b ON a.state_abbr IS NOT DISTINCT FROM b.state_abbr AND b.year = a.year + 1),
moves AS (SELECT a.state_abbr, a.year AS year_before, a.total_profit AS profit_before, b.tier AS tier_after, b.total_profit AS profit_after
          FROM t a LEFT JOIN t b ON a.state_abbr IS NOT DISTINCT FROM b.state_abbr AND a.store_id = b.store_id
            AND a.store_name IS NOT DISTINCT FROM b.store_name AND a.division IS NOT DISTINCT FROM b.division AND b.year = a.year + 1
          WHERE a.tier = 'Top Performers (80%)'),
agg AS (SELECT state_abbr, year_before, count(*) AS n_top,
               count(CASE WHEN tier_after = 'Top Performers (80%)' THEN 1 END) AS n_kept,
               sum(profit_before) AS p_top,
               sum(CASE WHEN tier_after = 'Top Performers (80%)' THEN profit_after END) AS p_kept
        FROM moves GROUP BY state_abbr, year_before),
r AS (SELECT p.*, coalesce(g.n_top, 0) AS n_top, coalesce(g.n_kept, 0) AS n_kept, coalesce(g.p_top, 0) AS p_top,
             CAST(coalesce(g.p_kept, 0) AS DECIMAL(20,2)) AS p_kept
      FROM pairs p LEFT JOIN agg g ON p.state_abbr IS NOT DISTINCT FROM g.state_abbr AND p.year_before = g.year_before)
SELECT state_abbr, year_before, year_after, n_top AS top_stores_before, n_kept AS retained_stores,
       CAST(CASE WHEN n_top = 0 THEN NULL ELSE ((n_kept * 20000 + n_top) // (2 * n_top)) * 0.01 END AS DECIMAL(10,2)) AS retention_pct,
       CAST(CASE WHEN total_before IS NULL OR total_before = 0 OR p_top IS NULL THEN NULL ELSE CAST(sign(p_top) * sign(total_before) * ((abs(CAST(p_top * 100 AS HUGEINT)) * 20000 + abs(CAST(total_before * 100 AS HUGEINT))) // (2 * abs(CAST(total_before * 100 AS HUGEINT)))) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(10,2)) AS top_profit_share_before_pct,
       p_kept AS retained_profit_after,
       CAST(CASE WHEN total_after IS NULL OR total_after = 0 OR p_kept IS NULL THEN NULL ELSE CAST(sign(p_kept) * sign(total_after) * ((abs(CAST(p_kept * 100 AS HUGEINT)) * 20000 + abs(CAST(total_after * 100 AS HUGEINT))) // (2 * abs(CAST(total_after * 100 AS HUGEINT)))) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(10,2)) AS retained_profit_share_after_pct
FROM r
