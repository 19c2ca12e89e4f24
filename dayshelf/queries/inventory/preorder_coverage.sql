-- uses: typed_items, daily_deliveries
WITH preorders AS (
    SELECT _customer_id, number_store, number_product, target_date, sum(preorder_qty)::DECIMAL(18, 4) AS preorder_qty
    FROM (SELECT DISTINCT * EXCLUDE (entry_no, item_no, first_sale, last_sale) FROM typed_items)
    WHERE target_date IS NOT NULL AND number_store IS NOT NULL AND number_product IS NOT NULL AND preorder_qty > 0
    GROUP BY ALL
)
SELECT
    preorders.*,
    coalesce(delivery_qty, 0) AS delivery_qty,
    greatest(preorder_qty - coalesce(delivery_qty, 0), 0)::DECIMAL(18, 4) AS shortfall_qty
FROM preorders
LEFT JOIN daily_deliveries USING (_customer_id, number_store, number_product, target_date)
