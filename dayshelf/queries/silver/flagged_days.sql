-- uses: running_stock_balance
SELECT *, coalesce(lag(stock_balance) OVER series = 0 AND sales_qty > 0, false) AS stockout
FROM running_stock_balance
WINDOW series AS (PARTITION BY _customer_id, number_store, number_product ORDER BY target_date)
