-- uses: merge_delivery_feeds, rules_in_force
SELECT
    _customer_id, number_store, sold_as AS number_product, target_date,
    sum(coalesce(unpacked, delivery_qty))::DECIMAL(18, 4) AS delivery_qty,
    coalesce(sum(unpacked), 0)::DECIMAL(18, 4) AS from_packs_qty
FROM (
    SELECT *, coalesce(content, number_product) AS sold_as, round(delivery_qty::DECIMAL(24, 4) * factor, 4) AS unpacked
    FROM merge_delivery_feeds
    LEFT JOIN rules_in_force USING (_customer_id, number_product)
)
GROUP BY _customer_id, number_store, sold_as, target_date
