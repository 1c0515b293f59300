-- Each distinct store id with its hash bucket modulo 121 and weighted cohort label.
WITH b AS (
  SELECT DISTINCT store_id, ('0x' || substr(md5(CAST(store_id AS VARCHAR)), 1, 8))::BIGINT % 121 AS bucket FROM dim_store
)
SELECT store_id, bucket, CASE WHEN bucket < 40 THEN 'A' WHEN bucket < 80 THEN 'B' WHEN bucket < 121 THEN 'C' END AS cohort FROM b
