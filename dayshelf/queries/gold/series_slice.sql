-- uses: fact_days
SELECT
    id_store, id_product, target_date,
    (row_number() OVER (PARTITION BY id_product ORDER BY target_date))::INT AS day_no,
    delivery_qty, sales_qty, return_qty
FROM fact_days
WHERE id_store = 100190001 AND id_product IN (10010001, 10010002, 10010003)
