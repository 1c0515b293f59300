-- Sales rows whose non-null store or product id has no dimension row.
SELECT f.*,
  CASE WHEN f.store_id IS NOT NULL AND f.store_id NOT IN (SELECT store_id FROM dim_store)
        AND f.product_id IS NOT NULL AND f.product_id NOT IN (SELECT product_id FROM dim_product) THEN 'both'
       WHEN f.store_id IS NOT NULL AND f.store_id NOT IN (SELECT store_id FROM dim_store) THEN 'dim_store'
       ELSE 'dim_product' END AS missing_parent
FROM fact_daily_sales f
WHERE (f.store_id IS NOT NULL AND f.store_id NOT IN (SELECT store_id FROM dim_store))
   OR (f.product_id IS NOT NULL AND f.product_id NOT IN (SELECT product_id FROM dim_product))
