-- Least-squares line over days since each state series' first date, plus weekday mean residuals.
WITH s AS (
  SELECT d.state_abbr AS series, f.sale_date AS d, CAST(sum(f.gross_revenue) AS DECIMAL(20,2)) AS y
  FROM fact_daily_sales f JOIN dim_store d ON f.store_id = d.store_id
  WHERE d.state_abbr IS NOT NULL GROUP BY d.state_abbr, f.sale_date
), pd AS (SELECT series, d, y::DOUBLE AS y, (d - DATE '1970-01-01')::DOUBLE AS x FROM s WHERE y IS NOT NULL),
mo AS (
  SELECT series, min(d) AS first_date, max(d) AS last_date, count(*) AS n_dates, regr_slope(y, x) AS slope,
         avg(y) - regr_slope(y, x) * (avg(x) - (min(d) - DATE '1970-01-01')) AS intercept
  FROM pd GROUP BY series HAVING count(*) >= 14
), res AS (
  SELECT pd.series, dayofweek(pd.d) AS dow, pd.y - (mo.intercept + mo.slope * (pd.d - mo.first_date)) AS r
  FROM pd JOIN mo ON pd.series = mo.series
), model AS (
  SELECT mo.*, [coalesce(avg(r) FILTER (WHERE dow = 0), 0), coalesce(avg(r) FILTER (WHERE dow = 1), 0),
                coalesce(avg(r) FILTER (WHERE dow = 2), 0), coalesce(avg(r) FILTER (WHERE dow = 3), 0),
                coalesce(avg(r) FILTER (WHERE dow = 4), 0), coalesce(avg(r) FILTER (WHERE dow = 5), 0),
                coalesce(avg(r) FILTER (WHERE dow = 6), 0)] AS dow_offsets
  FROM mo JOIN res ON mo.series = res.series
  GROUP BY ALL
)
SELECT series, first_date, last_date, n_dates, intercept, slope, dow_offsets FROM model
