-- Rolling-origin backtest: eight weekly cutoffs per state series, each refitted and scored on the next seven days.
WITH s AS (
  SELECT d.state_abbr AS series, f.sale_date AS d, sum(f.gross_revenue) AS rev
  FROM fact_daily_sales f JOIN dim_store d ON f.store_id = d.store_id
  WHERE d.state_abbr IS NOT NULL GROUP BY 1, 2
), obs AS (SELECT series, d, rev::DOUBLE AS y FROM s WHERE rev IS NOT NULL),
folds AS (SELECT series, CAST(f AS INTEGER) AS fold, max_d - CAST(7 * (9 - f) AS INTEGER) AS cutoff
          FROM (SELECT series, max(d) AS max_d FROM obs GROUP BY series), range(1, 9) AS t(f)),
pd AS (SELECT o.series, fo.fold, fo.cutoff, o.d, o.y, (o.d - DATE '1970-01-01')::DOUBLE AS x
       FROM obs o JOIN folds fo ON o.series = fo.series AND o.d <= fo.cutoff),
mo AS (
  SELECT series, fold, cutoff, min(d) AS first_date, max(d) AS last_date, count(*) AS n_dates, regr_slope(y, x) AS slope,
         avg(y) - regr_slope(y, x) * (avg(x) - (min(d) - DATE '1970-01-01')) AS intercept
  FROM pd GROUP BY series, fold, cutoff HAVING count(*) >= 14
), res AS (
  SELECT pd.series, pd.fold, pd.cutoff, dayofweek(pd.d) AS dow, pd.y - (mo.intercept + mo.slope * (pd.d - mo.first_date)) AS r
  FROM pd pd JOIN mo ON pd.series = mo.series AND pd.fold = mo.fold AND pd.cutoff = mo.cutoff
), model AS (
  SELECT mo.series, mo.fold, mo.cutoff, any_value(mo.first_date) AS first_date, any_value(mo.last_date) AS last_date,
         any_value(mo.intercept) AS intercept, any_value(mo.slope) AS slope,
         [coalesce(avg(r) FILTER (WHERE dow = 0), 0), coalesce(avg(r) FILTER (WHERE dow = 1), 0),
          coalesce(avg(r) FILTER (WHERE dow = 2), 0), coalesce(avg(r) FILTER (WHERE dow = 3), 0),
          coalesce(avg(r) FILTER (WHERE dow = 4), 0), coalesce(avg(r) FILTER (WHERE dow = 5), 0),
          coalesce(avg(r) FILTER (WHERE dow = 6), 0)] AS dow_offsets
  FROM mo JOIN res ON mo.series = res.series AND mo.fold = res.fold AND mo.cutoff = res.cutoff GROUP BY mo.series, mo.fold, mo.cutoff
),
pred AS (SELECT series, fold, cutoff, cutoff + k AS d,
                intercept + slope * (cutoff + k - first_date) + dow_offsets[dayofweek(cutoff + k) + 1] AS forecast
         FROM model, (SELECT CAST(k AS INTEGER) AS k FROM range(1, 8) AS t(k)))
SELECT p.series, p.fold, p.cutoff, count(*) AS n_compared, avg(abs(p.forecast - o.y)) AS mae, avg(p.forecast - o.y) AS bias,
       avg(abs(p.forecast - o.y) / abs(o.y) * 100) FILTER (WHERE o.y <> 0) AS mape
FROM pred p JOIN obs o ON p.series = o.series AND p.d = o.d
GROUP BY p.series, p.fold, p.cutoff
