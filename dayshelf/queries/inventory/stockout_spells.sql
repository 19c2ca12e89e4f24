-- uses: fact_days
SELECT
    id_store, id_product,
    min(target_date) AS start_date,
    max(target_date) AS end_date,
    count(*)::INT AS spell_days,
    sum(sales_qty)::DECIMAL(20, 2) AS sales_qty,
    sum(delivery_qty)::DECIMAL(20, 2) AS delivery_qty,
    max(target_date) = max(last_day) AS ongoing
FROM (
    SELECT
        *,
        max(target_date) OVER (PARTITION BY id_store, id_product) AS last_day,
        target_date - (row_number() OVER (PARTITION BY id_store, id_product, stockout ORDER BY target_date))::INT AS spell
    FROM fact_days
)
WHERE stockout
GROUP BY id_store, id_product, spell
