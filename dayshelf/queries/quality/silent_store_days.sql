-- uses: merge_sales_feeds
WITH selling_days AS (
    SELECT _customer_id, number_store, target_date, sum(sales_qty) AS sold
    FROM merge_sales_feeds
    WHERE sales_qty > 0 AND number_store IS NOT NULL AND number_product IS NOT NULL
        AND year(target_date) BETWEEN 2018 AND 2035
    GROUP BY ALL
),
calendar AS (
    SELECT
        _customer_id, number_store,
        unnest(generate_series(min(target_date), max(target_date), INTERVAL 1 DAY))::DATE AS target_date
    FROM selling_days
    GROUP BY _customer_id, number_store
)
SELECT
    _customer_id, number_store, target_date,
    avg((sold IS NOT NULL)::INT) OVER same_weekday AS selling_share,
    avg(sold) OVER same_weekday AS usual_qty
FROM calendar
LEFT JOIN selling_days USING (_customer_id, number_store, target_date)
WINDOW same_weekday AS (PARTITION BY _customer_id, number_store, isodow(target_date))
QUALIFY sold IS NULL AND selling_share >= 0.75
