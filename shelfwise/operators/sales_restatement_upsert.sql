-- One row per complete sale key: latest load wins, then larger revenue, profit, units (nulls lowest).
SELECT sale_date, store_id, product_id, w.gross_revenue, w.gross_profit, w.quantity_sold, w.loaded_at FROM (
  SELECT sale_date, store_id, product_id,
         arg_max(struct_pack(loaded_at := loaded_at, gross_revenue := gross_revenue, gross_profit := gross_profit, quantity_sold := quantity_sold),
                 struct_pack(a := loaded_at, b := coalesce(gross_revenue, -1e9), bn := gross_revenue IS NOT NULL,
                             c := coalesce(gross_profit, -1e9), cn := gross_profit IS NOT NULL,
                             d := coalesce(quantity_sold, -9223372036854775807), dn := quantity_sold IS NOT NULL)) AS w
  FROM fact_daily_sales WHERE sale_date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY sale_date, store_id, product_id)
