-- uses: daily_revenue
WITH calendar AS (
    SELECT
        _customer_id, number_store, number_product,
        unnest(generate_series(min(target_date), max(target_date), INTERVAL 1 DAY))::DATE AS target_date
    FROM daily_revenue
    GROUP BY _customer_id, number_store, number_product
),
neighbours AS (
    SELECT
        *,
        lag(unit_price IGNORE NULLS) OVER series AS earlier,
        lead(unit_price IGNORE NULLS) OVER series AS later
    FROM calendar
    LEFT JOIN daily_revenue USING (_customer_id, number_store, number_product, target_date)
    WINDOW series AS (PARTITION BY _customer_id, number_store, number_product ORDER BY target_date)
)
SELECT
    _customer_id, number_store, number_product, target_date,
    coalesce(unit_price, earlier, later) AS price,
    CASE
        WHEN unit_price IS NOT NULL THEN 'own'
        WHEN earlier IS NOT NULL THEN 'forward'
        WHEN later IS NOT NULL THEN 'backward'
        ELSE 'none'
    END AS price_source
FROM neighbours
