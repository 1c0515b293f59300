-- Year to date of each state against last year and all states, with the steepness of its Pareto curve.
WITH perf AS (
  SELECT s.state_abbr, s.store_id, s.store_name, s.division, f.sale_date, f.gross_revenue AS r, f.gross_profit AS p
  FROM fact_daily_sales f JOIN dim_store s ON f.store_id = s.store_id WHERE f.sale_date >= DATE '2024-01-01'
), spans AS (SELECT max(sale_date) AS e, CAST(date_trunc('year', max(sale_date)) AS DATE) AS b FROM perf),
cur AS (SELECT perf.* FROM perf, spans WHERE sale_date BETWEEN b AND e AND state_abbr IS NOT NULL),
prior AS (SELECT state_abbr, sum(r) AS r FROM perf, spans WHERE sale_date BETWEEN b - INTERVAL 1 YEAR AND e - INTERVAL 1 YEAR GROUP BY state_abbr),
s AS (SELECT state_abbr, sum(r) AS revenue, sum(p) AS profit, count(DISTINCT store_id) AS n FROM cur GROUP BY state_abbr),
t AS (SELECT *, revenue::DOUBLE / n AS per_store, (SELECT sum(revenue)::DOUBLE / sum(n) FROM s) AS pooled FROM s),
y AS (SELECT state_abbr, store_id, store_name, division, coalesce(sum(p), 0) AS x FROM cur GROUP BY ALL),
o AS (SELECT *, row_number() OVER (PARTITION BY state_abbr ORDER BY x DESC, store_id, store_name, division) AS i, count(*) OVER (PARTITION BY state_abbr) AS m FROM y),
g AS (SELECT state_abbr, any_value(m) AS m, sum(x) AS total, sum(x) FILTER (i <= ceil(m / 5.0)) AS top, sum(i * x) AS weighted, min(x) AS least FROM o GROUP BY state_abbr),
h AS (SELECT state_abbr, top::DOUBLE / nullif(total, 0)::DOUBLE AS share, CASE WHEN least >= 0 AND total <> 0 THEN (m + 1 - 2 * weighted::DOUBLE / total::DOUBLE) / m END AS gini FROM g)
SELECT t.state_abbr, CAST(revenue AS DECIMAL(20,2)) AS ytd_revenue, CAST(profit AS DECIMAL(20,2)) AS ytd_profit, CAST(coalesce(prior.r, 0) AS DECIMAL(20,2)) AS prior_ytd_revenue,
       (revenue - prior.r)::DOUBLE / nullif(prior.r, 0)::DOUBLE * 100 AS growth_pct, CAST(round(profit::DOUBLE / nullif(revenue, 0)::DOUBLE * 100, 2) AS DECIMAL(10,2)) AS profit_margin_pct,
       n AS store_count, per_store AS revenue_per_store, (per_store - pooled) / pooled * 100 AS gap_pct, CAST(rank() OVER (ORDER BY per_store DESC) AS INTEGER) AS rank_by_revenue_per_store,
       per_store < pooled AS underperforming, share AS top20_profit_share, gini, CASE WHEN gini IS NULL THEN NULL WHEN round(gini, 4) >= 0.4 THEN 'steep' ELSE 'flat' END AS pareto_shape
FROM t LEFT JOIN prior USING (state_abbr) JOIN h USING (state_abbr)
