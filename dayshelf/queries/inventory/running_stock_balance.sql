-- uses: daily_movements
SELECT
    *,
    (sum(delivery_qty - sales_qty) OVER series)::DECIMAL(28, 4) AS net_total,
    greatest(net_total, 0) AS stock_balance
FROM daily_movements
WHERE number_store IS NOT NULL AND number_product IS NOT NULL AND year(target_date) BETWEEN 2018 AND 2035
WINDOW series AS (PARTITION BY _customer_id, number_store, number_product ORDER BY target_date)
