-- uses: silver_daily
SELECT
    kind, _customer_id, local_number,
    count(*) AS row_count,
    min(target_date) AS first_date,
    max(target_date) AS last_date,
    sum(sales_qty)::DECIMAL(28, 4) AS sales_qty,
    sum(delivery_qty)::DECIMAL(28, 4) AS delivery_qty
FROM (
    SELECT 'product' AS kind, number_product AS local_number, * FROM silver_daily WHERE id_product IS NULL
    UNION ALL SELECT 'store', number_store, * FROM silver_daily WHERE id_store IS NULL
)
GROUP BY ALL
