-- Store uplift (pre against during mean revenue) for every event and non-null state.
WITH perf AS (
  SELECT s.store_id, s.store_name, s.division, s.state_abbr, s.postcode, f.sale_date,
         CAST(SUM(f.gross_revenue) AS DECIMAL(20,2)) AS daily_revenue,
         CAST(SUM(f.gross_profit) AS DECIMAL(20,2)) AS daily_profit,
         CAST(SUM(f.quantity_sold) AS BIGINT) AS daily_quantity_sold
  FROM fact_daily_sales f JOIN dim_store s ON f.store_id = s.store_id
  WHERE f.sale_date >= DATE '2024-01-01'
  GROUP BY s.store_id, s.store_name, s.division, s.state_abbr, s.postcode, f.sale_date
),
labels AS (
  SELECT d.sale_date,
         coalesce(arg_min(c.label, struct_pack(p := c.priority, e := c.entry_id)) FILTER (WHERE c.rule_kind = 'event_name'), 'Normal Period') AS event_name,
         coalesce(arg_min(c.label, struct_pack(p := c.priority, e := c.entry_id)) FILTER (WHERE c.rule_kind = 'event_period'), 'Normal Period') AS event_period
  FROM (SELECT DISTINCT sale_date FROM perf) d
  LEFT JOIN event_calendar c
    ON c.calendar_name = 'current'
   AND (c.start_date IS NULL OR d.sale_date >= c.start_date)
   AND (c.end_date IS NULL OR d.sale_date <= c.end_date)
  GROUP BY d.sale_date
),
impact AS (
  SELECT p.store_id, p.store_name, p.division, p.state_abbr, p.postcode, p.sale_date,
         p.daily_revenue, p.daily_profit,
         CAST(CASE WHEN p.daily_revenue IS NULL OR p.daily_revenue = 0 OR p.daily_profit IS NULL THEN NULL ELSE CAST(sign(p.daily_profit) * sign(p.daily_revenue) * ((abs(CAST(p.daily_profit * 100 AS HUGEINT)) * 20000 + abs(CAST(p.daily_revenue * 100 AS HUGEINT))) // (2 * abs(CAST(p.daily_revenue * 100 AS HUGEINT)))) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(10,2)) AS profit_margin_pct,
         p.daily_quantity_sold, l.event_name, l.event_period
  FROM perf p JOIN labels l ON p.sale_date = l.sale_date
),
agg AS (
  SELECT event_name, state_abbr, store_id, store_name,
         CAST(sum(daily_revenue) FILTER (WHERE event_period = 'Pre-Event') * 100 AS HUGEINT) AS p,
         CAST(count(daily_revenue) FILTER (WHERE event_period = 'Pre-Event') AS HUGEINT) AS pn,
         CAST(sum(daily_revenue) FILTER (WHERE event_period = 'During Event') * 100 AS HUGEINT) AS d,
         CAST(count(daily_revenue) FILTER (WHERE event_period = 'During Event') AS HUGEINT) AS dn,
         count(*) FILTER (WHERE event_period = 'Pre-Event') AS pre_rows,
         count(*) FILTER (WHERE event_period = 'During Event') AS during_rows
  FROM impact WHERE event_name <> 'Normal Period' AND state_abbr IS NOT NULL
  GROUP BY event_name, state_abbr, store_id, store_name
)
SELECT event_name, state_abbr, store_id, store_name,
  CAST(CAST(sign(p) * sign(pn * 100) * ((abs(p) * 200 + abs(pn * 100)) // (2 * nullif(abs(pn * 100), 0))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) AS pre_avg_revenue,
  CAST(CAST(sign(d) * sign(dn * 100) * ((abs(d) * 200 + abs(dn * 100)) // (2 * nullif(abs(dn * 100), 0))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) AS during_avg_revenue,
  CAST(CAST(sign((d * pn - p * dn)) * sign(pn * dn * 100) * ((abs((d * pn - p * dn)) * 200 + abs(pn * dn * 100)) // (2 * nullif(abs(pn * dn * 100), 0))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) AS revenue_change,
  CAST(CAST(sign((d * pn - p * dn) * 100) * sign(p * dn) * ((abs((d * pn - p * dn) * 100) * 200 + abs(p * dn)) // (2 * nullif(abs(p * dn), 0))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(10,2)) AS pct_change
FROM agg WHERE pre_rows > 0 AND during_rows > 0
