-- Every seen (store, product) pair on every day of 2024-01-01..2025-10-11, zero-filled and flagged.
WITH pairs AS (SELECT DISTINCT store_id, product_id FROM fact_daily_sales),
days AS (SELECT CAST(d AS DATE) AS sale_date FROM range(DATE '2024-01-01', DATE '2025-10-12', INTERVAL 1 DAY) t(d)),
sums AS (SELECT sale_date, store_id, product_id, sum(gross_revenue) AS r, sum(gross_profit) AS p, sum(quantity_sold) AS q
         FROM fact_daily_sales WHERE sale_date BETWEEN DATE '2024-01-01' AND DATE '2025-10-11' GROUP BY ALL)
SELECT d.sale_date, pr.store_id, pr.product_id,
       CAST(CASE WHEN s.sale_date IS NULL THEN 0 ELSE s.r END AS DECIMAL(20,2)) AS gross_revenue,
       CAST(CASE WHEN s.sale_date IS NULL THEN 0 ELSE s.p END AS DECIMAL(20,2)) AS gross_profit,
       CAST(CASE WHEN s.sale_date IS NULL THEN 0 ELSE s.q END AS BIGINT) AS quantity_sold,
       s.sale_date IS NULL AS filled
FROM pairs pr CROSS JOIN days d
LEFT JOIN sums s ON s.sale_date = d.sale_date AND s.store_id IS NOT DISTINCT FROM pr.store_id AND s.product_id IS NOT DISTINCT FROM pr.product_id
