-- uses: daily_movements, product_ids, store_ids
SELECT
    _customer_id, number_store, number_product, target_date, sales_qty, delivery_qty,
    CASE
        WHEN target_date IS NULL THEN 'no_date'
        WHEN year(target_date) NOT BETWEEN 2018 AND 2035 THEN 'date_out_of_range'
        WHEN number_store IS NULL THEN 'no_store'
        WHEN number_product IS NULL THEN 'no_product'
        WHEN id_store IS NULL THEN 'unmapped_store'
        WHEN id_product IS NULL THEN 'unmapped_product'
    END AS reason
FROM daily_movements
LEFT JOIN product_ids USING (_customer_id, number_product)
LEFT JOIN store_ids USING (_customer_id, number_store)
WHERE reason IS NOT NULL
