-- Store-days with every local curated event of the day attached (or none).
WITH perf AS (
  SELECT s.store_id, s.store_name, s.division, s.state_abbr, s.postcode, f.sale_date,
         CAST(SUM(f.gross_revenue) AS DECIMAL(20,2)) AS daily_revenue,
         CAST(SUM(f.gross_profit) AS DECIMAL(20,2)) AS daily_profit,
         CAST(SUM(f.quantity_sold) AS BIGINT) AS daily_quantity_sold
  FROM fact_daily_sales f JOIN dim_store s ON f.store_id = s.store_id
  WHERE f.sale_date >= DATE '2024-01-01'
  GROUP BY s.store_id, s.store_name, s.division, s.state_abbr, s.postcode, f.sale_date
), cats AS (
  SELECT label, arg_min(event_category, struct_pack(p := priority, e := entry_id)) AS calendar_category
  FROM event_calendar WHERE calendar_name = 'current' AND rule_kind = 'event_name' GROUP BY label
), ecur AS (
  SELECT 'Events Data' AS analysis_type, e.date AS event_date, e.postcode, e.event_type, e.event_description,
         CAST(round(e.impact_radius_km, 1) AS DECIMAL(6,1)) AS impact_radius_km, e.severity_score,
         CAST(year(e.date) AS INTEGER) AS year, CAST(month(e.date) AS INTEGER) AS month,
         CAST(weekofyear(e.date) AS INTEGER) AS week_number,
         coalesce(c.calendar_category, CASE e.event_type WHEN 'Festival' THEN 'Cultural Event'
              WHEN 'Sporting Event' THEN 'Sporting Event' WHEN 'Public Holiday' THEN 'Public Holiday' ELSE 'Other Event' END) AS event_category
  FROM events_data e LEFT JOIN cats c ON e.event_type = c.label
  WHERE e.date >= DATE '2024-01-01' AND e.event_type IS NOT NULL AND e.event_type <> 'Normal Day'
)
SELECT p.store_id, p.store_name, p.division, p.state_abbr, p.postcode, p.sale_date, p.daily_revenue, p.daily_profit,
       CAST(CASE WHEN p.daily_revenue IS NULL OR p.daily_revenue = 0 OR p.daily_profit IS NULL THEN NULL ELSE CAST(sign(p.daily_profit) * sign(p.daily_revenue) * ((abs(CAST(p.daily_profit * 100 AS HUGEINT)) * 20000 + abs(CAST(p.daily_revenue * 100 AS HUGEINT))) // (2 * abs(CAST(p.daily_revenue * 100 AS HUGEINT)))) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(10,2)) AS profit_margin_pct, p.daily_quantity_sold,
       CAST(year(p.sale_date) AS INTEGER), CAST(quarter(p.sale_date) AS INTEGER), CAST(month(p.sale_date) AS INTEGER),
       CAST(weekofyear(p.sale_date) AS INTEGER),
       e.event_type, e.event_description, e.impact_radius_km, e.severity_score, e.event_category
FROM perf p LEFT JOIN ecur e ON e.event_date = p.sale_date AND e.postcode = p.postcode
