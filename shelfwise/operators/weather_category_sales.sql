-- Store-day revenue by state and the day's most severe local weather category.
WITH perf AS (
  SELECT s.store_id, s.store_name, s.division, s.state_abbr, s.postcode, f.sale_date,
         CAST(SUM(f.gross_revenue) AS DECIMAL(20,2)) AS daily_revenue,
         CAST(SUM(f.gross_profit) AS DECIMAL(20,2)) AS daily_profit,
         CAST(SUM(f.quantity_sold) AS BIGINT) AS daily_quantity_sold
  FROM fact_daily_sales f JOIN dim_store s ON f.store_id = s.store_id
  WHERE f.sale_date >= DATE '2024-01-01'
  GROUP BY s.store_id, s.store_name, s.division, s.state_abbr, s.postcode, f.sale_date
),
sev AS (
  SELECT date, postcode, min(CASE weather_condition WHEN 'Cyclone' THEN 0 WHEN 'Rain' THEN 1
                                   WHEN 'Sunny' THEN 3 WHEN 'Partly Cloudy' THEN 3 ELSE 2 END) AS r
  FROM weather_data GROUP BY date, postcode
)
SELECT p.state_abbr,
       CASE s.r WHEN 0 THEN 'Severe Weather' WHEN 1 THEN 'Wet Weather' WHEN 2 THEN 'Moderate Weather'
                WHEN 3 THEN 'Clear Weather' ELSE 'No Reading' END AS weather_category,
       count(*) AS store_days, CAST(sum(p.daily_revenue) AS DECIMAL(20,2)) AS total_revenue,
       avg(p.daily_revenue)::DOUBLE AS avg_daily_revenue
FROM perf p LEFT JOIN sev s ON s.date = p.sale_date AND s.postcode = p.postcode
GROUP BY 1, 2
