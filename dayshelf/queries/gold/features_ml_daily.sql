-- uses: fact_days
SELECT id_product, id_store, target_date, sales_qty, stockout FROM fact_days
