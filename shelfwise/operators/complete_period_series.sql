-- Monthly revenue per state with a daily rate, leaving out a month that ends after the latest sale date.
WITH perf AS (
  SELECT s.store_id, s.store_name, s.division, s.state_abbr, s.postcode, f.sale_date,
         CAST(SUM(f.gross_revenue) AS DECIMAL(20,2)) AS daily_revenue,
         CAST(SUM(f.gross_profit) AS DECIMAL(20,2)) AS daily_profit,
         CAST(SUM(f.quantity_sold) AS BIGINT) AS daily_quantity_sold
  FROM fact_daily_sales f JOIN dim_store s ON f.store_id = s.store_id
  WHERE f.sale_date >= DATE '2024-01-01'
  GROUP BY s.store_id, s.store_name, s.division, s.state_abbr, s.postcode, f.sale_date
),
b AS (SELECT max(sale_date) AS as_of FROM perf),
m AS (SELECT state_abbr, CAST(date_trunc('month', sale_date) AS DATE) AS bucket_start, last_day(sale_date) AS bucket_end,
             CAST(sum(daily_revenue) AS DECIMAL(20,2)) AS total_revenue
      FROM perf, b WHERE sale_date <= as_of GROUP BY ALL)
SELECT state_abbr, bucket_start, bucket_end, total_revenue, CAST(bucket_end - bucket_start + 1 AS INTEGER) AS days_in_bucket,
       total_revenue::DOUBLE / (bucket_end - bucket_start + 1) AS daily_rate
FROM m, b WHERE bucket_end <= as_of
