-- Low-case what-if revenue: the lowest-priority matching rule's multiplier, 1 when none matches.
WITH rows AS (
  SELECT row_number() OVER () AS rid, f.sale_date, f.store_id, f.product_id, s.state_abbr, s.postcode, p.category, f.gross_revenue
  FROM fact_daily_sales f JOIN dim_store s ON f.store_id = s.store_id JOIN dim_product p ON f.product_id = p.product_id
), m AS (
  SELECT r.rid, arg_min(struct_pack(rule_id := q.rule_id, mult := q.multiplier_low), q.priority) AS rule
  FROM rows r JOIN scenario_rules q
    ON r.sale_date BETWEEN q.start_date AND q.end_date
   AND (q.postcodes IS NULL OR list_contains(q.postcodes, r.postcode))
   AND (q.postcode_prefix IS NULL OR starts_with(r.postcode, q.postcode_prefix))
   AND (q.category IS NULL OR r.category = q.category)
  GROUP BY r.rid
)
SELECT r.sale_date, r.store_id, r.product_id, r.state_abbr, r.postcode, r.category, r.gross_revenue,
       m.rule.rule_id AS rule_id, coalesce(m.rule.mult, 1)::DECIMAL(6,3) AS multiplier,
       CAST(round(r.gross_revenue * coalesce(m.rule.mult, 1::DECIMAL(6,3)), 2) AS DECIMAL(20,2)) AS scenario_revenue
FROM rows r LEFT JOIN m ON r.rid = m.rid
