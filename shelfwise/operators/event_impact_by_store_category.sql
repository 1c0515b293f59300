-- During and post daily rates of each current-calendar event against the 30 days before it, per store, category and pair.
WITH sales AS (
  SELECT f.store_id, f.sale_date, f.gross_revenue, f.gross_profit, f.quantity_sold,
         CASE p.category WHEN 'Hardware' THEN 'Hardware & Tools' WHEN 'Apparel' THEN 'Clothing & Fashion' WHEN 'Home' THEN 'Home & Living' WHEN 'Electronics' THEN 'Technology' WHEN 'Food' THEN 'Food & Beverages' ELSE 'Other' END AS business_category
  FROM fact_daily_sales f JOIN dim_product p ON f.product_id = p.product_id
  WHERE f.store_id IS NOT NULL
), members AS (
  SELECT 'store' AS level, store_id, NULL AS business_category, sale_date, gross_revenue AS r, gross_profit AS p, quantity_sold AS u FROM sales
  UNION ALL SELECT 'category', NULL, business_category, sale_date, gross_revenue, gross_profit, quantity_sold FROM sales
  UNION ALL SELECT 'store and category', store_id, business_category, sale_date, gross_revenue, gross_profit, quantity_sold FROM sales
), win AS (
  SELECT n.label AS event_name, p.label AS event_window, p.start_date AS s, p.end_date AS e
  FROM event_calendar n JOIN event_calendar p ON p.start_date >= n.start_date AND p.end_date <= n.end_date
  WHERE n.calendar_name = 'current' AND p.calendar_name = 'current' AND n.rule_kind = 'event_name' AND p.rule_kind = 'event_period'
    AND p.label IN ('During Event', 'Post-Event')
), spans AS (
  SELECT w.*, b.s - 30 AS bs, b.s - 1 AS be, w.e - w.s + 1 AS days
  FROM win w JOIN win b ON b.event_name = w.event_name AND b.event_window = 'During Event'
), sums AS (
  SELECT event_name, event_window, level, store_id, business_category, days,
         coalesce(sum(r) FILTER (sale_date >= s), 0)::DOUBLE / days AS wr, coalesce(sum(r) FILTER (sale_date <= be), 0)::DOUBLE / 30 AS br,
         coalesce(sum(p) FILTER (sale_date >= s), 0)::DOUBLE / days AS wp, coalesce(sum(p) FILTER (sale_date <= be), 0)::DOUBLE / 30 AS bp,
         coalesce(sum(u) FILTER (sale_date >= s), 0)::DOUBLE / days AS wu, coalesce(sum(u) FILTER (sale_date <= be), 0)::DOUBLE / 30 AS bu
  FROM spans JOIN members ON sale_date BETWEEN s AND e OR sale_date BETWEEN bs AND be
  GROUP BY event_name, event_window, level, store_id, business_category, days
)
SELECT event_name, event_window, level, store_id, business_category, CAST(days AS INTEGER) AS window_days, wr AS revenue_rate, br AS baseline_revenue_rate,
       (wr - br) * days AS revenue_impact, (wp - bp) * days AS profit_impact, (wu - bu) * days AS units_impact
FROM sums
