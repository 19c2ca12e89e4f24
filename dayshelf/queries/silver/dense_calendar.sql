-- uses: flagged_days
SELECT
    _customer_id, number_store, number_product, target_date,
    coalesce(sales_qty, 0) AS sales_qty,
    coalesce(delivery_qty, 0) AS delivery_qty,
    coalesce(observed.stockout, false) AS stockout,
    observed.stockout IS NULL AS added
FROM (
    SELECT
        _customer_id, number_store, number_product,
        unnest(generate_series(min(target_date), max(target_date), INTERVAL 1 DAY))::DATE AS target_date
    FROM flagged_days
    GROUP BY _customer_id, number_store, number_product
)
LEFT JOIN flagged_days AS observed USING (_customer_id, number_store, number_product, target_date)
