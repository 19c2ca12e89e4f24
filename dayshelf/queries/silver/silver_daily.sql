-- uses: flagged_days, product_ids, store_ids
-- Without the lineage columns, whose values depend on the run and on Spark's hash.
SELECT
    id_product, id_store, target_date, sales_qty, 0::DECIMAL(18, 4) AS return_qty, delivery_qty, stockout,
    _customer_id, number_product, number_store
FROM flagged_days
LEFT JOIN product_ids USING (_customer_id, number_product)
LEFT JOIN store_ids USING (_customer_id, number_store)
