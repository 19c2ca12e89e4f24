-- uses: silver_daily, pack_days
WITH sparse AS (
    FROM silver_daily WHERE id_product IS NOT NULL AND id_store IS NOT NULL
    UNION ALL BY NAME
    FROM pack_days
),
calendar AS (
    SELECT id_product, id_store, unnest(generate_series(min(target_date), max(target_date), INTERVAL 1 DAY))::DATE AS target_date
    FROM sparse
    GROUP BY id_product, id_store
)
SELECT
    id_product, id_store, target_date,
    try_cast(round(coalesce(sum(sales_qty), 0), 2) AS DECIMAL(10, 2)) AS sales_qty,
    try_cast(round(coalesce(sum(return_qty), 0), 2) AS DECIMAL(10, 2)) AS return_qty,
    try_cast(round(coalesce(sum(delivery_qty), 0), 2) AS DECIMAL(10, 2)) AS delivery_qty,
    coalesce(bool_or(stockout), false) AS stockout
FROM calendar
LEFT JOIN sparse USING (id_product, id_store, target_date)
GROUP BY ALL
