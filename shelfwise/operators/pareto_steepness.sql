-- Per state and year: top-fifth profit share, Gini coefficient and steep or flat label.
WITH y AS (
  SELECT s.state_abbr, s.store_id, s.store_name, s.division, CAST(year(f.sale_date) AS INTEGER) AS year,
         CAST(sum(f.gross_revenue) AS DECIMAL(20,2)) AS total_revenue, CAST(sum(f.gross_profit) AS DECIMAL(20,2)) AS total_profit
  FROM fact_daily_sales f JOIN dim_store s ON f.store_id = s.store_id
  WHERE f.sale_date >= DATE '2024-01-01'
  GROUP BY s.state_abbr, s.store_id, s.store_name, s.division, year
),
o AS (SELECT state_abbr, year, coalesce(total_profit, 0) AS x,
        row_number() OVER (PARTITION BY state_abbr, year ORDER BY coalesce(total_profit, 0) DESC, store_id, store_name NULLS FIRST, division NULLS FIRST) AS i,
        count(*) OVER (PARTITION BY state_abbr, year) AS n FROM y),
g AS (SELECT state_abbr, year, any_value(n) AS n, sum(x) AS total, sum(x) FILTER (WHERE i <= ceil(n / 5.0)) AS top_total,
             sum(i * x) AS weighted, min(x) AS min_x FROM o GROUP BY state_abbr, year),
h AS (SELECT *, CASE WHEN min_x >= 0 AND total <> 0 THEN (n + 1 - 2 * weighted::DOUBLE / total::DOUBLE) / n END AS gini FROM g)
SELECT state_abbr, year, n AS store_count, coalesce(top_total, 0)::DOUBLE / nullif(total, 0)::DOUBLE AS top20_profit_share, gini,
       CASE WHEN gini IS NULL THEN NULL WHEN round(gini, 4) >= 0.4 THEN 'steep' ELSE 'flat' END AS pareto_shape
FROM h
