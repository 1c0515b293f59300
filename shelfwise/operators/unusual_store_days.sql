-- Store-days more than three spreads from the store's line and weekday means, with local events and severe weather.
WITH d AS (
  SELECT store_id, sale_date, CAST(sum(gross_revenue) AS DECIMAL(20,2)) AS revenue, sum(gross_revenue)::DOUBLE AS y, (sale_date - DATE '2024-01-01')::DOUBLE AS x
  FROM fact_daily_sales WHERE store_id IS NOT NULL AND sale_date >= DATE '2024-01-01' GROUP BY store_id, sale_date HAVING sum(gross_revenue) IS NOT NULL
), line AS (
  SELECT store_id, regr_slope(y, x) AS b, avg(y) - regr_slope(y, x) * avg(x) AS a FROM d GROUP BY store_id HAVING count(*) >= 14
), res AS (SELECT d.*, a + b * x AS fit FROM d JOIN line USING (store_id)),
model AS (SELECT *, fit + avg(y - fit) OVER (PARTITION BY store_id, dayofweek(sale_date)) AS expected FROM res),
spread AS (SELECT *, sqrt(avg((y - expected) * (y - expected)) OVER (PARTITION BY store_id)) AS spread FROM model),
odd AS (SELECT * FROM spread WHERE abs(y - expected) > 3 * spread AND abs(y - expected) > 0.01)
SELECT o.store_id, o.sale_date, o.revenue, o.expected AS expected_revenue, (o.y - o.expected) / o.spread AS deviation,
       coalesce((SELECT label FROM event_calendar c WHERE calendar_name = 'current' AND rule_kind = 'event_name'
                 AND (start_date IS NULL OR o.sale_date >= start_date) AND (end_date IS NULL OR o.sale_date <= end_date) ORDER BY priority, entry_id LIMIT 1), 'Normal Period') AS event_name,
       coalesce((SELECT list_sort(list(DISTINCT e.event_type)) FROM events_data e JOIN dim_store s ON s.postcode = e.postcode
                 WHERE s.store_id = o.store_id AND e.date = o.sale_date AND e.event_type <> 'Normal Day'), []) AS local_events,
       EXISTS (SELECT 1 FROM weather_data w JOIN dim_store s ON s.postcode = w.postcode
               WHERE s.store_id = o.store_id AND w.date = o.sale_date AND w.weather_condition = 'Cyclone') AS severe_weather
FROM odd o
