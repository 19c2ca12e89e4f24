-- uses: flagged_days
SELECT
    _customer_id, number_store, number_product,
    max(target_date) AS last_date,
    arg_max(stock_balance, target_date) AS stock_balance,
    arg_max(stockout, target_date) AS stockout,
    count(*) FILTER (stockout) AS stockout_days,
    max(target_date) FILTER (stockout) AS last_stockout_date
FROM flagged_days
GROUP BY ALL
