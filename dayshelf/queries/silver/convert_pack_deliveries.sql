-- uses: merge_delivery_feeds, rules_in_force
SELECT
    _customer_id, number_store, target_date, delivery_batch,
    line.number_product AS number_pack,
    line.delivery_qty AS pack_qty,
    factor,
    content AS number_product,
    round(line.delivery_qty::DECIMAL(24, 4) * factor, 4)::DECIMAL(18, 4) AS delivery_qty
FROM merge_delivery_feeds AS line
JOIN rules_in_force USING (_customer_id, number_product)
