-- Event uplift of stores in postcodes where the event was recorded within its calendar range, against the rest.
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
names AS (SELECT label, start_date, end_date FROM event_calendar WHERE calendar_name = 'current' AND rule_kind = 'event_name'),
local AS (SELECT DISTINCT n.label AS event_name, e.postcode FROM events_data e JOIN names n ON e.event_type = n.label
          AND (n.start_date IS NULL OR e.date >= n.start_date) AND (n.end_date IS NULL OR e.date <= n.end_date)),
r AS (SELECT i.*, l.postcode IS NOT NULL AS is_local FROM impact i
      LEFT JOIN local l ON l.event_name = i.event_name AND l.postcode = i.postcode
      WHERE i.event_name <> 'Normal Period' AND i.state_abbr IS NOT NULL AND i.event_period IN ('Pre-Event', 'During Event'))
SELECT event_name, state_abbr, is_local AS local, count(DISTINCT store_id) AS stores,
       avg(daily_revenue) FILTER (WHERE event_period = 'Pre-Event')::DOUBLE AS pre_avg_revenue,
       avg(daily_revenue) FILTER (WHERE event_period = 'During Event')::DOUBLE AS during_avg_revenue,
       (avg(daily_revenue) FILTER (WHERE event_period = 'During Event')::DOUBLE - avg(daily_revenue) FILTER (WHERE event_period = 'Pre-Event')::DOUBLE)
       / nullif(avg(daily_revenue) FILTER (WHERE event_period = 'Pre-Event')::DOUBLE, 0) * 100 AS pct_change
FROM r GROUP BY event_name, state_abbr, is_local
