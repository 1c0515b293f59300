-- Daily revenue of each business category before, during and after each event, by state.
WITH rows AS (
  SELECT s.state_abbr, CASE p.category WHEN 'Hardware' THEN 'Hardware & Tools' WHEN 'Apparel' THEN 'Clothing & Fashion' WHEN 'Home' THEN 'Home & Living' WHEN 'Electronics' THEN 'Technology' WHEN 'Food' THEN 'Food & Beverages' ELSE 'Other' END AS business_category, f.sale_date, f.gross_revenue
  FROM fact_daily_sales f JOIN dim_product p ON f.product_id = p.product_id LEFT JOIN dim_store s ON f.store_id = s.store_id
  WHERE f.sale_date >= DATE '2024-01-01'
), labels AS (
  SELECT d.sale_date,
         coalesce(arg_min(c.label, struct_pack(p := c.priority, e := c.entry_id)) FILTER (WHERE c.rule_kind = 'event_name'), 'Normal Period') AS event_name,
         coalesce(arg_min(c.label, struct_pack(p := c.priority, e := c.entry_id)) FILTER (WHERE c.rule_kind = 'event_period'), 'Normal Period') AS event_period
  FROM (SELECT DISTINCT sale_date FROM rows) d
  LEFT JOIN event_calendar c
    ON c.calendar_name = 'current'
   AND (c.start_date IS NULL OR d.sale_date >= c.start_date)
   AND (c.end_date IS NULL OR d.sale_date <= c.end_date)
  GROUP BY d.sale_date
),
names AS (SELECT label AS event_name, start_date AS ns, end_date AS ne FROM event_calendar WHERE calendar_name = 'current' AND rule_kind = 'event_name'),
days AS (
  SELECT n.event_name,
         sum(c.end_date - c.start_date + 1) FILTER (WHERE c.label = 'Pre-Event') AS pre_days,
         sum(c.end_date - c.start_date + 1) FILTER (WHERE c.label = 'During Event') AS during_days,
         sum(c.end_date - c.start_date + 1) FILTER (WHERE c.label = 'Post-Event') AS post_days
  FROM names n JOIN event_calendar c ON c.calendar_name = 'current' AND c.rule_kind = 'event_period'
   AND c.start_date >= n.ns AND c.end_date <= n.ne GROUP BY n.event_name
), sums AS (
  SELECT l.event_name, r.state_abbr, r.business_category,
         coalesce(sum(r.gross_revenue) FILTER (WHERE l.event_period = 'Pre-Event'), 0)::DOUBLE AS pre,
         coalesce(sum(r.gross_revenue) FILTER (WHERE l.event_period = 'During Event'), 0)::DOUBLE AS dur,
         coalesce(sum(r.gross_revenue) FILTER (WHERE l.event_period = 'Post-Event'), 0)::DOUBLE AS post
  FROM rows r JOIN labels l ON r.sale_date = l.sale_date
  WHERE l.event_name <> 'Normal Period' AND l.event_period IN ('Pre-Event', 'During Event', 'Post-Event')
  GROUP BY ALL
)
SELECT s.event_name, s.state_abbr, s.business_category, pre / pre_days AS pre_daily_revenue, dur / during_days AS during_daily_revenue,
       post / post_days AS post_daily_revenue, (dur / during_days - pre / pre_days) / nullif(pre / pre_days, 0) * 100 AS during_vs_pre_pct
FROM sums s LEFT JOIN days d ON s.event_name = d.event_name
