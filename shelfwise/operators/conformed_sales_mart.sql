-- Every current sale once, with the store and product on whose cleaned rows all agree.
WITH sales AS (
  SELECT * FROM fact_daily_sales WHERE store_id IS NOT NULL AND product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sale_date, store_id, product_id ORDER BY loaded_at DESC, gross_revenue DESC NULLS LAST, gross_profit DESC NULLS LAST, quantity_sold DESC NULLS LAST) = 1
), stores AS (
  SELECT DISTINCT store_id, regexp_replace(division, '^\s+|\s+$', '', 'g') AS division, CASE lower(regexp_replace(state_abbr, '^\s+|\s+$', '', 'g')) WHEN 'nsw' THEN 'NSW' WHEN 'vic' THEN 'VIC' WHEN 'qld' THEN 'QLD' WHEN 'wa' THEN 'WA' WHEN 'sa' THEN 'SA' WHEN 'tas' THEN 'TAS' ELSE regexp_replace(state_abbr, '^\s+|\s+$', '', 'g') END AS state_abbr,
         regexp_replace(postcode, '^\s+|\s+$', '', 'g') AS postcode, regexp_replace(store_name, '^\s+|\s+$', '', 'g') AS store_name FROM dim_store
), products AS (
  SELECT DISTINCT product_id, CASE lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) WHEN 'hardware' THEN 'Hardware' WHEN 'apparel' THEN 'Apparel' WHEN 'home' THEN 'Home' WHEN 'electronics' THEN 'Electronics' WHEN 'food' THEN 'Food' WHEN 'garden' THEN 'Garden' ELSE regexp_replace(category, '^\s+|\s+$', '', 'g') END AS category,
         regexp_replace(product_name, '^\s+|\s+$', '', 'g') AS product_name, regexp_replace(brand, '^\s+|\s+$', '', 'g') AS brand FROM dim_product
), s AS (SELECT * FROM stores QUALIFY count(*) OVER (PARTITION BY store_id) = 1),
p AS (SELECT * FROM products QUALIFY count(*) OVER (PARTITION BY product_id) = 1)
SELECT f.sale_date, f.store_id, f.product_id, f.gross_revenue, f.gross_profit, f.quantity_sold,
       CASE WHEN s.store_id IS NOT NULL THEN 'matched' WHEN f.store_id IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) THEN 'ambiguous' ELSE 'missing' END AS store_match,
       s.division, s.state_abbr, s.postcode, s.store_name,
       CASE WHEN p.product_id IS NOT NULL THEN 'matched' WHEN f.product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'ambiguous' ELSE 'missing' END AS product_match,
       p.category, p.product_name, p.brand,
       CASE p.category WHEN 'Hardware' THEN 'Hardware & Tools' WHEN 'Apparel' THEN 'Clothing & Fashion' WHEN 'Home' THEN 'Home & Living' WHEN 'Electronics' THEN 'Technology' WHEN 'Food' THEN 'Food & Beverages' ELSE 'Other' END AS business_category
FROM sales f LEFT JOIN s ON s.store_id = f.store_id LEFT JOIN p ON p.product_id = f.product_id
