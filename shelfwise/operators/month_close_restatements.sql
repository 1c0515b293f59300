-- Each sale's version at the close of its month (day 5 of the next) and today's, summed per month and store.
WITH f AS (
  SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
         CAST(date_trunc('month', sale_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP) AS closes, loaded_at::TIMESTAMP AS arrived
  FROM fact_daily_sales WHERE store_id IS NOT NULL AND product_id IS NOT NULL
), now AS (
  SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY sale_date, store_id, product_id ORDER BY loaded_at DESC, gross_revenue DESC NULLS LAST, gross_profit DESC NULLS LAST, quantity_sold DESC NULLS LAST) = 1
), closed AS (
  SELECT * FROM f WHERE arrived < closes QUALIFY row_number() OVER (PARTITION BY sale_date, store_id, product_id ORDER BY loaded_at DESC, gross_revenue DESC NULLS LAST, gross_profit DESC NULLS LAST, quantity_sold DESC NULLS LAST) = 1
)
SELECT n.sale_month, n.store_id, CAST(coalesce(sum(c.gross_revenue), 0) AS DECIMAL(20,2)) AS closed_revenue,
       CAST(coalesce(sum(n.gross_revenue) FILTER (c.sale_date IS NULL), 0) AS DECIMAL(20,2)) AS late_revenue,
       CAST(coalesce(sum(coalesce(n.gross_revenue, 0) - coalesce(c.gross_revenue, 0)) FILTER (c.sale_date IS NOT NULL), 0) AS DECIMAL(20,2)) AS restated_revenue,
       CAST(coalesce(sum(n.gross_revenue), 0) AS DECIMAL(20,2)) AS current_revenue
FROM now n LEFT JOIN closed c ON c.sale_date = n.sale_date AND c.store_id = n.store_id AND c.product_id = n.product_id
WHERE n.closes <= (SELECT max(loaded_at::TIMESTAMP) FROM fact_daily_sales)
GROUP BY n.sale_month, n.store_id
