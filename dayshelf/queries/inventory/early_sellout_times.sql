-- uses: typed_items
SELECT
    _customer_id, number_store, number_product, target_date,
    min(first_sale) AS first_sale_second,
    max(last_sale) AS last_sale_second,
    max(max(last_sale)) OVER (PARTITION BY _customer_id, number_store, target_date) - max(last_sale) AS seconds_early
FROM typed_items
WHERE target_date IS NOT NULL AND number_store IS NOT NULL AND number_product IS NOT NULL AND sales_qty > 0
GROUP BY _customer_id, number_store, number_product, target_date
