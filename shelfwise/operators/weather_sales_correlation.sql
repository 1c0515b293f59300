-- Per state, Pearson correlation of store daily revenue with temperature, wind and rain readings.
WITH perf AS (
  SELECT s.store_id, s.store_name, s.division, s.state_abbr, s.postcode, f.sale_date,
         CAST(SUM(f.gross_revenue) AS DECIMAL(20,2)) AS daily_revenue,
         CAST(SUM(f.gross_profit) AS DECIMAL(20,2)) AS daily_profit,
         CAST(SUM(f.quantity_sold) AS BIGINT) AS daily_quantity_sold
  FROM fact_daily_sales f JOIN dim_store s ON f.store_id = s.store_id
  WHERE f.sale_date >= DATE '2024-01-01'
  GROUP BY s.store_id, s.store_name, s.division, s.state_abbr, s.postcode, f.sale_date
),
p AS (SELECT pf.state_abbr, pf.daily_revenue::DOUBLE AS y, w.temperature::DOUBLE AS t, w.wind_speed::DOUBLE AS v, w.precipitation::DOUBLE AS r
      FROM perf pf JOIN weather_data w ON w.date = pf.sale_date AND w.postcode = pf.postcode)
SELECT state_abbr,
  count(*) FILTER (WHERE y IS NOT NULL AND t IS NOT NULL) AS n_temperature_pairs,
  CASE WHEN count(*) FILTER (WHERE y IS NOT NULL AND t IS NOT NULL) >= 2
        AND stddev_pop(y) FILTER (WHERE t IS NOT NULL) > 0 AND stddev_pop(t) FILTER (WHERE y IS NOT NULL) > 0
       THEN covar_pop(y, t) / (stddev_pop(y) FILTER (WHERE t IS NOT NULL) * stddev_pop(t) FILTER (WHERE y IS NOT NULL)) END AS corr_temperature,
  count(*) FILTER (WHERE y IS NOT NULL AND v IS NOT NULL) AS n_wind_pairs,
  CASE WHEN count(*) FILTER (WHERE y IS NOT NULL AND v IS NOT NULL) >= 2
        AND stddev_pop(y) FILTER (WHERE v IS NOT NULL) > 0 AND stddev_pop(v) FILTER (WHERE y IS NOT NULL) > 0
       THEN covar_pop(y, v) / (stddev_pop(y) FILTER (WHERE v IS NOT NULL) * stddev_pop(v) FILTER (WHERE y IS NOT NULL)) END AS corr_wind,
  count(*) FILTER (WHERE y IS NOT NULL AND r IS NOT NULL) AS n_rain_pairs,
  CASE WHEN count(*) FILTER (WHERE y IS NOT NULL AND r IS NOT NULL) >= 2
        AND stddev_pop(y) FILTER (WHERE r IS NOT NULL) > 0 AND stddev_pop(r) FILTER (WHERE y IS NOT NULL) > 0
       THEN covar_pop(y, r) / (stddev_pop(y) FILTER (WHERE r IS NOT NULL) * stddev_pop(r) FILTER (WHERE y IS NOT NULL)) END AS corr_rain
FROM p GROUP BY state_abbr
