-- uses: flagged_days
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT
        *,
        dense_rank() OVER (ORDER BY _customer_id, number_store, number_product) AS series,
        row_number() OVER (PARTITION BY _customer_id, number_store, number_product ORDER BY target_date) AS step
    FROM flagged_days
),
mornings(series, step, opening) AS (
    SELECT series, step, 0::DECIMAL(28, 4) FROM numbered WHERE step = 1
    UNION ALL
    SELECT series, step + 1, greatest(opening + delivery_qty - sales_qty, 0) FROM mornings JOIN numbered USING (series, step)
)
SELECT
    _customer_id, number_store, number_product, target_date,
    greatest(opening + delivery_qty - sales_qty, 0)::DECIMAL(28, 4) AS carried_stock,
    greatest(sales_qty - opening - delivery_qty, 0)::DECIMAL(28, 4) AS uncovered_qty,
    step > 1 AND opening = 0 AND sales_qty > 0 AS stockout,
    (step > 1 AND opening = 0 AND sales_qty > 0) != numbered.stockout AS flag_differs
FROM numbered
JOIN mornings USING (series, step)
