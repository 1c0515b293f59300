-- Thirty days of trend-plus-weekday forecasts for every store and business category series.
WITH s AS (
  SELECT f.store_id, CASE p.category WHEN 'Hardware' THEN 'Hardware & Tools' WHEN 'Apparel' THEN 'Clothing & Fashion' WHEN 'Home' THEN 'Home & Living' WHEN 'Electronics' THEN 'Technology' WHEN 'Food' THEN 'Food & Beverages' ELSE 'Other' END AS business_category, f.sale_date AS d, sum(f.gross_revenue) AS rev
  FROM fact_daily_sales f JOIN dim_product p ON f.product_id = p.product_id
  WHERE f.store_id IS NOT NULL GROUP BY 1, 2, 3
), pd AS (SELECT store_id, business_category, d, rev::DOUBLE AS y, (d - DATE '1970-01-01')::DOUBLE AS x FROM s WHERE rev IS NOT NULL),
mo AS (
  SELECT store_id, business_category, min(d) AS first_date, max(d) AS last_date, count(*) AS n_dates, regr_slope(y, x) AS slope,
         avg(y) - regr_slope(y, x) * (avg(x) - (min(d) - DATE '1970-01-01')) AS intercept
  FROM pd GROUP BY store_id, business_category HAVING count(*) >= 14
), res AS (
  SELECT pd.store_id, pd.business_category, dayofweek(pd.d) AS dow, pd.y - (mo.intercept + mo.slope * (pd.d - mo.first_date)) AS r
  FROM pd pd JOIN mo ON pd.store_id = mo.store_id AND pd.business_category = mo.business_category
), model AS (
  SELECT mo.store_id, mo.business_category, any_value(mo.first_date) AS first_date, any_value(mo.last_date) AS last_date,
         any_value(mo.intercept) AS intercept, any_value(mo.slope) AS slope,
         [coalesce(avg(r) FILTER (WHERE dow = 0), 0), coalesce(avg(r) FILTER (WHERE dow = 1), 0),
          coalesce(avg(r) FILTER (WHERE dow = 2), 0), coalesce(avg(r) FILTER (WHERE dow = 3), 0),
          coalesce(avg(r) FILTER (WHERE dow = 4), 0), coalesce(avg(r) FILTER (WHERE dow = 5), 0),
          coalesce(avg(r) FILTER (WHERE dow = 6), 0)] AS dow_offsets
  FROM mo JOIN res ON mo.store_id = res.store_id AND mo.business_category = res.business_category GROUP BY mo.store_id, mo.business_category
)
SELECT CAST(store_id AS VARCHAR) || '|' || business_category AS series, store_id, business_category,
       CAST(last_date + k AS TIMESTAMP) AS ts,
       intercept + slope * (last_date + k - first_date) + dow_offsets[dayofweek(last_date + k) + 1] AS forecast
FROM model, (SELECT CAST(k AS INTEGER) AS k FROM range(1, 31) AS t(k))
