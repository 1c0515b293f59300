-- Profit and units rebuilt from positive revenue with the category's margin and unit price.
SELECT f.sale_date, f.store_id, f.product_id, p.category, f.gross_revenue,
       CAST(round(f.gross_revenue * m.margin, 2) AS DECIMAL(20,2)) AS derived_profit,
       CASE WHEN m.unit_price > 0 THEN greatest(1, CAST(floor(CAST(f.gross_revenue * 100 AS BIGINT) // CAST(m.unit_price * 100 AS BIGINT)) AS BIGINT)) END AS derived_units
FROM fact_daily_sales f JOIN dim_product p ON f.product_id = p.product_id
LEFT JOIN category_margins m ON m.category = p.category
WHERE f.gross_revenue > 0
