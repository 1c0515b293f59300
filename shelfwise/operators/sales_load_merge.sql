-- What each nightly load (the rows of one UTC date) adds to and replaces in the current sales, per sale month.
WITH loads AS (
  SELECT *, CAST(loaded_at::TIMESTAMP AS DATE) AS load_date FROM fact_daily_sales WHERE store_id IS NOT NULL AND product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sale_date, store_id, product_id, load_date ORDER BY loaded_at DESC, gross_revenue DESC NULLS LAST, gross_profit DESC NULLS LAST, quantity_sold DESC NULLS LAST) = 1
), steps AS (
  SELECT *, row_number() OVER k AS step, coalesce(gross_revenue, 0) - coalesce(lag(gross_revenue) OVER k, 0) AS change
  FROM loads WINDOW k AS (PARTITION BY sale_date, store_id, product_id ORDER BY load_date)
)
SELECT load_date, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, count(*) FILTER (step = 1) AS rows_inserted,
       count(*) FILTER (step > 1) AS rows_replaced, CAST(sum(change) AS DECIMAL(20,2)) AS revenue_change
FROM steps GROUP BY ALL
