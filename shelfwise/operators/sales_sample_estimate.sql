-- Revenue per state and year estimated from the 10% key-hash sample.
WITH s AS (
  SELECT * FROM fact_daily_sales
  WHERE ('0x' || substr(md5(concat_ws('|', coalesce(strftime(sale_date, '%Y-%m-%d'), 'NULL'), coalesce(CAST(store_id AS VARCHAR), 'NULL'),
         coalesce(CAST(product_id AS VARCHAR), 'NULL'))), 1, 8))::BIGINT % 100 < 10 AND sale_date >= DATE '2024-01-01'
)
SELECT d.state_abbr, CAST(year(s.sale_date) AS INTEGER) AS year, count(*) AS sampled_rows, sum(s.gross_revenue)::DOUBLE * 10 AS estimated_revenue
FROM s JOIN dim_store d ON s.store_id = d.store_id WHERE d.state_abbr IS NOT NULL GROUP BY 1, 2
