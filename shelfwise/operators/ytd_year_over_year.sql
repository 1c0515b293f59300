-- Year-to-date revenue by state and division against the same span a year earlier, as of the latest sale date.
WITH perf AS (
  SELECT s.store_id, s.store_name, s.division, s.state_abbr, s.postcode, f.sale_date,
         CAST(SUM(f.gross_revenue) AS DECIMAL(20,2)) AS daily_revenue,
         CAST(SUM(f.gross_profit) AS DECIMAL(20,2)) AS daily_profit,
         CAST(SUM(f.quantity_sold) AS BIGINT) AS daily_quantity_sold
  FROM fact_daily_sales f JOIN dim_store s ON f.store_id = s.store_id
  WHERE f.sale_date >= DATE '2024-01-01'
  GROUP BY s.store_id, s.store_name, s.division, s.state_abbr, s.postcode, f.sale_date
),
b AS (SELECT max(sale_date) AS as_of FROM perf),
r AS (SELECT p.*, b.as_of FROM perf p, b)
SELECT state_abbr, division,
  CAST(coalesce(sum(daily_revenue) FILTER (WHERE sale_date BETWEEN date_trunc('year', as_of) AND as_of), 0) AS DECIMAL(20,2)) AS ytd_revenue,
  CAST(coalesce(sum(daily_revenue) FILTER (WHERE sale_date BETWEEN date_trunc('year', as_of) - INTERVAL 1 YEAR AND as_of - INTERVAL 1 YEAR), 0) AS DECIMAL(20,2)) AS prior_ytd_revenue,
  (coalesce(sum(daily_revenue) FILTER (WHERE sale_date BETWEEN date_trunc('year', as_of) AND as_of), 0)
   - coalesce(sum(daily_revenue) FILTER (WHERE sale_date BETWEEN date_trunc('year', as_of) - INTERVAL 1 YEAR AND as_of - INTERVAL 1 YEAR), 0))::DOUBLE
   / nullif(coalesce(sum(daily_revenue) FILTER (WHERE sale_date BETWEEN date_trunc('year', as_of) - INTERVAL 1 YEAR AND as_of - INTERVAL 1 YEAR), 0), 0)::DOUBLE * 100 AS growth_pct
FROM r
WHERE sale_date BETWEEN date_trunc('year', as_of) AND as_of
   OR sale_date BETWEEN date_trunc('year', as_of) - INTERVAL 1 YEAR AND as_of - INTERVAL 1 YEAR
GROUP BY state_abbr, division
