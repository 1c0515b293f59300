-- Revenue of the stores that each local event reaches, during it and in the 30 days before.
WITH days AS (
  SELECT postcode, event_type, date, max(impact_radius_km) AS radius FROM events_data
  WHERE date >= DATE '2024-01-01' AND event_type IS NOT NULL AND event_type <> 'Normal Day' GROUP BY ALL
), steps AS (
  SELECT *, coalesce(date - lag(date) OVER (PARTITION BY postcode, event_type ORDER BY date) > 3, true) AS starts FROM days
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY postcode, event_type ORDER BY date) AS n FROM steps
), merged AS (
  SELECT postcode, event_type, min(date) AS start_date, max(date) AS end_date, max(radius)::DOUBLE AS radius FROM numbered
  GROUP BY postcode, event_type, n HAVING min(date) >= DATE '2024-01-31'
), middle AS (
  SELECT postcode, avg(latitude::DOUBLE) AS lat, avg(longitude::DOUBLE) AS lon
  FROM (SELECT DISTINCT postcode, latitude, longitude FROM dim_store WHERE latitude IS NOT NULL AND longitude IS NOT NULL) GROUP BY postcode
), reached AS (
  SELECT DISTINCT m.postcode, m.event_type, m.start_date, m.end_date, s.store_id
  FROM merged m LEFT JOIN middle c ON m.postcode = c.postcode JOIN dim_store s ON s.postcode = m.postcode OR 2 * 6371 * asin(sqrt(
    pow(sin(radians(s.latitude - c.lat) / 2), 2) + cos(radians(c.lat)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - c.lon) / 2), 2))) <= m.radius
), sales AS (SELECT store_id, sale_date, sum(gross_revenue) AS r FROM fact_daily_sales GROUP BY ALL),
sums AS (
  SELECT postcode, event_type, start_date, end_date, count(DISTINCT e.store_id) AS stores_reached, end_date - start_date + 1 AS n,
         coalesce(sum(r) FILTER (sale_date >= start_date), 0)::DOUBLE / (end_date - start_date + 1) AS revenue_rate,
         coalesce(sum(r) FILTER (sale_date < start_date), 0)::DOUBLE / 30 AS baseline_revenue_rate
  FROM reached e LEFT JOIN sales s ON s.store_id = e.store_id AND sale_date BETWEEN start_date - 30 AND end_date GROUP BY postcode, event_type, start_date, end_date
)
SELECT * EXCLUDE (n), (revenue_rate - baseline_revenue_rate) * n AS revenue_impact FROM sums
