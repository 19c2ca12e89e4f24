-- uses: merge_delivery_feeds, rules_in_force, product_ids, store_ids
SELECT
    id_product, id_store, target_date,
    0::DECIMAL(18, 4) AS sales_qty,
    0::DECIMAL(18, 4) AS return_qty,
    sum(delivery_qty)::DECIMAL(18, 4) AS delivery_qty,
    false AS stockout
FROM merge_delivery_feeds
JOIN rules_in_force USING (_customer_id, number_product)
JOIN product_ids USING (_customer_id, number_product)
JOIN store_ids USING (_customer_id, number_store)
WHERE year(target_date) BETWEEN 2018 AND 2035
GROUP BY id_product, id_store, target_date
