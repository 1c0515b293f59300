-- Low and high what-if revenue against actual revenue by state and category, for rule-matched sales.
WITH rows AS (
  SELECT row_number() OVER () AS rid, f.sale_date, s.state_abbr, s.postcode, p.category, f.gross_revenue
  FROM fact_daily_sales f JOIN dim_store s ON f.store_id = s.store_id JOIN dim_product p ON f.product_id = p.product_id
), m AS (
  SELECT r.rid, arg_min(struct_pack(lo := q.multiplier_low, hi := q.multiplier_high), q.priority) AS rule
  FROM rows r JOIN scenario_rules q
    ON r.sale_date BETWEEN q.start_date AND q.end_date
   AND (q.postcodes IS NULL OR list_contains(q.postcodes, r.postcode))
   AND (q.postcode_prefix IS NULL OR starts_with(r.postcode, q.postcode_prefix))
   AND (q.category IS NULL OR r.category = q.category)
  GROUP BY r.rid
)
SELECT state_abbr, category, count(*) AS matched_rows, CAST(sum(gross_revenue) AS DECIMAL(20,2)) AS actual_revenue,
       CAST(sum(round(gross_revenue * m.rule.lo, 2)) AS DECIMAL(20,2)) AS low_revenue,
       CAST(sum(round(gross_revenue * m.rule.hi, 2)) AS DECIMAL(20,2)) AS high_revenue
FROM rows r JOIN m ON r.rid = m.rid GROUP BY state_abbr, category
