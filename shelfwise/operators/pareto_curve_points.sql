-- Pareto curve: cumulative share of stores against cumulative share of profit, ties by store columns.
WITH y AS (
  SELECT s.state_abbr, s.store_id, s.store_name, s.division, CAST(year(f.sale_date) AS INTEGER) AS year,
         CAST(sum(f.gross_revenue) AS DECIMAL(20,2)) AS total_revenue, CAST(sum(f.gross_profit) AS DECIMAL(20,2)) AS total_profit
  FROM fact_daily_sales f JOIN dim_store s ON f.store_id = s.store_id
  WHERE f.sale_date >= DATE '2024-01-01'
  GROUP BY s.state_abbr, s.store_id, s.store_name, s.division, year
),
o AS (SELECT *, coalesce(total_profit, 0) AS x,
        row_number() OVER (PARTITION BY state_abbr, year ORDER BY coalesce(total_profit, 0) DESC, store_id, store_name NULLS FIRST, division NULLS FIRST) AS i,
        count(*) OVER (PARTITION BY state_abbr, year) AS n,
        sum(coalesce(total_profit, 0)) OVER (PARTITION BY state_abbr, year) AS tot FROM y)
SELECT state_abbr, year, store_id, store_name, division, CAST(i AS INTEGER) AS store_rank, i::DOUBLE / n AS store_share,
       (sum(x) OVER (PARTITION BY state_abbr, year ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE / nullif(tot, 0)::DOUBLE AS profit_share
FROM o
