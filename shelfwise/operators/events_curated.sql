-- Typed local events since 2024 other than normal days, with calendar or fixed categories.
WITH cats AS (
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
SELECT * FROM ecur
