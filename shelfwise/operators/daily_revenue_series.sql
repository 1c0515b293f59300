-- Total daily revenue per non-null state over all dates, as a timestamped series.
SELECT s.state_abbr AS series, CAST(f.sale_date AS TIMESTAMP) AS ts, CAST(sum(f.gross_revenue) AS DECIMAL(20,2)) AS total_revenue
FROM fact_daily_sales f JOIN dim_store s ON f.store_id = s.store_id
WHERE s.state_abbr IS NOT NULL
GROUP BY s.state_abbr, f.sale_date
