-- Every sales row with its sale month.
SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month FROM fact_daily_sales
