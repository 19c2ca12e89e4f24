-- uses: running_stock_balance, merge_sales_feeds
WITH split AS (
    SELECT
        _customer_id, number_store, number_product, target_date,
        coalesce(sum(line.sales_qty) FILTER (line.sales_qty > 0), 0)::DECIMAL(18, 4) AS sales_qty,
        coalesce(-sum(line.sales_qty) FILTER (line.sales_qty < 0), 0)::DECIMAL(18, 4) AS return_qty,
        day.delivery_qty
    FROM running_stock_balance AS day
    LEFT JOIN merge_sales_feeds AS line USING (_customer_id, number_store, number_product, target_date)
    GROUP BY ALL
),
balanced AS (
    SELECT *, greatest(sum(delivery_qty + return_qty - sales_qty) OVER series, 0)::DECIMAL(28, 4) AS stock_balance
    FROM split
    WINDOW series AS (PARTITION BY _customer_id, number_store, number_product ORDER BY target_date)
)
SELECT *, coalesce(lag(stock_balance) OVER in_order = 0 AND sales_qty >= 1, false) AS stockout
FROM balanced
WINDOW in_order AS (PARTITION BY _customer_id, number_store, number_product ORDER BY target_date)
