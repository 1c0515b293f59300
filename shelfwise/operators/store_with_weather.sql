-- Store-days with every local weather reading of the day attached (or none).
WITH perf AS (
  SELECT s.store_id, s.store_name, s.division, s.state_abbr, s.postcode, f.sale_date,
         CAST(SUM(f.gross_revenue) AS DECIMAL(20,2)) AS daily_revenue,
         CAST(SUM(f.gross_profit) AS DECIMAL(20,2)) AS daily_profit,
         CAST(SUM(f.quantity_sold) AS BIGINT) AS daily_quantity_sold
  FROM fact_daily_sales f JOIN dim_store s ON f.store_id = s.store_id
  WHERE f.sale_date >= DATE '2024-01-01'
  GROUP BY s.store_id, s.store_name, s.division, s.state_abbr, s.postcode, f.sale_date
), wcur AS (
  SELECT 'Weather Data' AS analysis_type, date AS weather_date, postcode, weather_condition,
         CAST(round(temperature, 1) AS DECIMAL(6,1)) AS temperature_celsius,
         CAST(round(wind_speed, 1) AS DECIMAL(6,1)) AS wind_speed_kmh,
         CAST(round(precipitation, 1) AS DECIMAL(6,1)) AS precipitation_mm,
         severity_level, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(weekofyear(date) AS INTEGER) AS week_number,
         CASE weather_condition WHEN 'Cyclone' THEN 'Severe Weather' WHEN 'Rain' THEN 'Wet Weather'
              WHEN 'Sunny' THEN 'Clear Weather' WHEN 'Partly Cloudy' THEN 'Clear Weather' ELSE 'Moderate Weather' END AS weather_category
  FROM weather_data WHERE date >= DATE '2024-01-01'
)
SELECT p.store_id, p.store_name, p.division, p.state_abbr, p.postcode, p.sale_date, p.daily_revenue, p.daily_profit,
       CAST(CASE WHEN p.daily_revenue IS NULL OR p.daily_revenue = 0 OR p.daily_profit IS NULL THEN NULL ELSE CAST(sign(p.daily_profit) * sign(p.daily_revenue) * ((abs(CAST(p.daily_profit * 100 AS HUGEINT)) * 20000 + abs(CAST(p.daily_revenue * 100 AS HUGEINT))) // (2 * abs(CAST(p.daily_revenue * 100 AS HUGEINT)))) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(10,2)) AS profit_margin_pct, p.daily_quantity_sold,
       CAST(year(p.sale_date) AS INTEGER), CAST(quarter(p.sale_date) AS INTEGER), CAST(month(p.sale_date) AS INTEGER),
       CAST(weekofyear(p.sale_date) AS INTEGER),
       w.weather_condition, w.temperature_celsius, w.wind_speed_kmh, w.precipitation_mm, w.severity_level, w.weather_category
FROM perf p LEFT JOIN wcur w ON w.weather_date = p.sale_date AND w.postcode = p.postcode
