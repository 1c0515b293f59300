-- One weather reading per date and postcode after text normalisation; conflicting cells left out.
WITH n AS (
  SELECT DISTINCT date, postcode,
         CASE lower(x) WHEN 'sunny' THEN 'Sunny' WHEN 'partly cloudy' THEN 'Partly Cloudy' WHEN 'cloudy' THEN 'Cloudy'
              WHEN 'rain' THEN 'Rain' WHEN 'storm' THEN 'Storm' WHEN 'fog' THEN 'Fog' WHEN 'cyclone' THEN 'Cyclone' ELSE x END AS weather_condition,
         temperature, wind_speed, precipitation, sv AS severity_level
  FROM (SELECT *, regexp_replace(regexp_replace(weather_condition, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS x, regexp_replace(regexp_replace(severity_level, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS sv FROM weather_data)
)
SELECT * FROM n WHERE (date, postcode) IN (SELECT (date, postcode) FROM n GROUP BY date, postcode HAVING count(*) = 1)
