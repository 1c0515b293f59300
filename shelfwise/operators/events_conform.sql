-- One event per date and postcode after trimming text; conflicting cells left out.
WITH n AS (
  SELECT DISTINCT date, postcode, regexp_replace(regexp_replace(event_type, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS event_type,
         regexp_replace(event_description, '^\s+|\s+$', '', 'g') AS event_description, impact_radius_km, severity_score
  FROM events_data
)
SELECT * FROM n WHERE (date, postcode) IN (SELECT (date, postcode) FROM n GROUP BY date, postcode HAVING count(*) = 1)
