-- 2025 state comparison by revenue per store against the all-state figure.
WITH perf AS (
  SELECT s.store_id, s.store_name, s.division, s.state_abbr, s.postcode, f.sale_date,
         CAST(SUM(f.gross_revenue) AS DECIMAL(20,2)) AS daily_revenue,
         CAST(SUM(f.gross_profit) AS DECIMAL(20,2)) AS daily_profit,
         CAST(SUM(f.quantity_sold) AS BIGINT) AS daily_quantity_sold
  FROM fact_daily_sales f JOIN dim_store s ON f.store_id = s.store_id
  WHERE f.sale_date >= DATE '2024-01-01'
  GROUP BY s.store_id, s.store_name, s.division, s.state_abbr, s.postcode, f.sale_date
),
s AS (SELECT state_abbr, CAST(sum(daily_revenue) AS DECIMAL(20,2)) AS revenue, CAST(sum(daily_profit) AS DECIMAL(20,2)) AS profit,
             count(DISTINCT store_id) AS store_count
      FROM perf WHERE year(sale_date) = 2025 AND state_abbr IS NOT NULL GROUP BY state_abbr),
t AS (SELECT *, revenue::DOUBLE / store_count AS revenue_per_store,
             (SELECT sum(revenue)::DOUBLE / sum(store_count) FROM s) AS all_state_revenue_per_store FROM s)
SELECT state_abbr, revenue, profit, CAST(CASE WHEN revenue IS NULL OR revenue = 0 OR profit IS NULL THEN NULL ELSE CAST(sign(profit) * sign(revenue) * ((abs(CAST(profit * 100 AS HUGEINT)) * 20000 + abs(CAST(revenue * 100 AS HUGEINT))) // (2 * abs(CAST(revenue * 100 AS HUGEINT)))) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(10,2)) AS profit_margin_pct, store_count,
       revenue_per_store, all_state_revenue_per_store,
       (revenue_per_store - all_state_revenue_per_store) / nullif(all_state_revenue_per_store, 0) * 100 AS gap_pct,
       CAST(rank() OVER (ORDER BY revenue_per_store DESC) AS INTEGER) AS rank_by_revenue_per_store,
       coalesce((revenue_per_store - all_state_revenue_per_store) / nullif(all_state_revenue_per_store, 0) * 100 < 0, false) AS underperforming
FROM t
