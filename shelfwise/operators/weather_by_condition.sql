-- Cyclone readings by date.
WITH wcur AS (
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
SELECT weather_date, postcode, weather_condition, temperature_celsius, wind_speed_kmh
FROM wcur WHERE weather_condition = 'Cyclone' ORDER BY weather_date
