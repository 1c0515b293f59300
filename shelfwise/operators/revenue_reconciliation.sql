-- Per month, the parts that lie between reported revenue and the revenue of every sale counted once.
WITH f AS (
  SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, coalesce(gross_revenue, 0) AS r, store_id IS NOT NULL AND product_id IS NOT NULL AS whole,
         row_number() OVER (PARTITION BY sale_date, store_id, product_id, gross_revenue, gross_profit, quantity_sold, loaded_at) AS copy,
         row_number() OVER (PARTITION BY sale_date, store_id, product_id ORDER BY loaded_at DESC, gross_revenue DESC NULLS LAST, gross_profit DESC NULLS LAST, quantity_sold DESC NULLS LAST) AS version,
         (SELECT count(*) FROM dim_store s WHERE s.store_id = f.store_id) AS stores
  FROM fact_daily_sales f WHERE sale_date >= DATE '2024-01-01'
)
SELECT sale_month, CAST(coalesce(sum(r) FILTER (whole AND version = 1), 0) AS DECIMAL(20,2)) AS current_revenue,
       CAST(coalesce(sum(r) FILTER (NOT whole), 0) AS DECIMAL(20,2)) AS incomplete_key_revenue,
       CAST(coalesce(sum(r) FILTER (whole AND copy > 1), 0) AS DECIMAL(20,2)) AS redelivered_revenue,
       CAST(coalesce(sum(r) FILTER (whole AND copy = 1), 0) - coalesce(sum(r) FILTER (whole AND version = 1), 0) AS DECIMAL(20,2)) AS superseded_revenue,
       CAST(sum(r) AS DECIMAL(20,2)) AS feed_revenue,
       CAST(coalesce(sum(r) FILTER (stores = 0), 0) AS DECIMAL(20,2)) AS unknown_store_revenue,
       CAST(coalesce(sum(r * (stores - 1)) FILTER (stores > 1), 0) AS DECIMAL(20,2)) AS shared_id_revenue,
       CAST(coalesce(sum(r * stores), 0) AS DECIMAL(20,2)) AS reported_revenue
FROM f GROUP BY sale_month
